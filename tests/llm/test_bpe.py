import hashlib
import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstar.llm import jobs
from claimstar.llm.bpe import BytePairCodec, decode_documents, encode_documents
from claimstar.llm.pair_index import MergeTable
from claimstar.llm.tokenizer import WordCache, build_library_encoder, tokenizer_path
from claimstar.sources.tables import create_arrow_dataframe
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

TOKENIZERS = [jobs.TRAINING_TOKENIZER, jobs.COUNTING_TOKENIZER]
FRAGMENTS = st.sampled_from(
    [*sorted(set("".join(EDGE_CASE_TEXTS))), " ", " ", "\n", "the", "<|endoftext|>"]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join)


@cache
def encoders(name):
    definition = Path(tokenizer_path(name)).read_text()
    return (
        load_reference_tokenizer(name),
        BytePairCodec(definition),
        WordCache(build_library_encoder(definition), max_bytes=2000),
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(name, texts):
    reference, codec, small_cache = encoders(name)
    expected = [encode_with_reference(reference, text) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert small_cache.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_handles_edge_case_rows(spark, name):
    rows = [
        *make_edge_case_documents(),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "ab" * 20_000 + "z" * 20_001),
    ]
    reference = load_reference_tokenizer(name)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_path(name),
        decoded=True,
    )
    expected = [
        (doc_id, encode_with_reference(reference, text)) for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, ids, reference.decode(ids, False)) for doc_id, ids in expected],
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_decoding_matches_reference_and_skips_invalid_ids(spark, name):
    id_lists = [
        list(range(100, 400)),
        [49406, 49407, 50256],
        [],
        None,
        [5, None, -1, 10**6, 6],
    ]
    ids_df = with_conflicting_columns(
        create_arrow_dataframe(
            spark, enumerate(id_lists), "doc_id long, ids array<int>"
        )
    )
    reference = load_reference_tokenizer(name)
    filtered_ids = [
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    ]
    expected = [
        (doc_id, reference.decode(ids, False))
        for doc_id, ids in enumerate(filtered_ids)
    ]
    assert_same_rows(decode_documents(ids_df, tokenizer_path(name)).collect(), expected)


def test_handles_empty_input(spark):
    assert (
        encode_documents(
            documents(spark, []), tokenizer_path(jobs.TRAINING_TOKENIZER)
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        encode_documents(documents(spark, []), str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="later merge"):
        MergeTable([(3, 1, 4), (1, 2, 3)])


def test_round_trip_job_matches_reference_tokenizer(spark, small_tables):
    reference = load_reference_tokenizer(jobs.TRAINING_TOKENIZER)

    def compute_count_and_digests(text):
        ids = encode_with_reference(reference, text)
        payloads = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    expected = [
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in read_documents(small_tables)
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, small_tables).collect(), expected)
