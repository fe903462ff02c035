import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from claimstar.llm import jobs, simple8b
from claimstar.llm.token_files import Segment, read_token_files, write_token_files
from claimstar.llm.tokenizer import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    load_reference_tokenizer,
    make_edge_case_documents,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

VALUES = st.integers(0, 63).flatmap(
    lambda bits: st.sampled_from([2**bits - 1, 2**bits // 2, -(2**bits)])
)
RUNS = st.lists(
    st.tuples(VALUES, st.sampled_from([1, 1, 2, 7, 61, 240, 1500])), max_size=12
)


def expected_rows(rows):
    tokenizer = load_reference_tokenizer(jobs.TRAINING_TOKENIZER)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    ):
        ids = [*encode_with_reference(tokenizer, text), 1]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        start += len(ids)


@settings(max_examples=150, deadline=None)
@given(RUNS, st.data())
def test_simple8b_round_trips_arbitrary_integers_and_slices(runs, data):
    values = np.array([value for value, count in runs for _ in range(count)], np.int64)
    words, offsets = simple8b.pack(values)
    assert simple8b.unpack(words, offsets, 0, len(values)).tolist() == values.tolist()
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert (
        simple8b.unpack(words, offsets, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_simple8b_matches_hand_computed_words():
    words, offsets = simple8b.pack(
        np.array([0] * 240 + [1, 2, 3, 2**15 - 1, -1, 40_000, 5])
    )
    packed_4x15_bits = 12 << 60 | 1 | 2 << 15 | 3 << 30 | (2**15 - 1) << 45
    escaped = [1 << 60 | 15, 2**64 - 1]
    assert words.tolist() == [
        0,
        packed_4x15_bits,
        *escaped,
        14 << 60 | 40_000 | 5 << 30,
    ]
    assert offsets.tolist() == [0, 5]


def test_simple8b_round_trips_millions_of_ids():
    values = np.random.default_rng(1).zipf(1.2, 2_500_000) % 50_000
    assert (simple8b.unpack(*simple8b.pack(values), 0, len(values)) == values).all()


def test_edge_case_documents_round_trip_across_multiple_files(
    spark, tmp_path, nothing_broadcast
):
    rows = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS, start=-4),
        (2**63 - 1, "last"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    folder = str(tmp_path / "tokens")
    write_token_files(
        docs, folder, tokenizer_path(jobs.TRAINING_TOKENIZER), end_id=1, ids_per_file=40
    )
    assert_same_rows(read_token_files(spark, folder).collect(), expected_rows(rows))

    contents = [
        path.read_bytes() for path in (tmp_path / "tokens/segments").glob("part-*")
    ]
    assert len(contents) > 5 and sum(
        Segment(content).header.n_docs for content in contents
    ) == len(rows)
    with pytest.raises(ValueError, match="cut off"):
        Segment(contents[0][:-8])
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            docs, folder, tokenizer_path(jobs.TRAINING_TOKENIZER), end_id=1
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(jobs.TRAINING_TOKENIZER),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_job_matches_reference(spark, small_tables):
    expected = [row[:-1] for row in expected_rows(read_documents(small_tables))]
    assert_same_rows(jobs.packed_token_files(spark, small_tables).collect(), expected)
