import random

import pytest

from claimstar.llm import jobs, token_counts
from claimstar.llm.token_counts import count_tokens
from claimstar.llm.tokenizer import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    load_reference_tokenizer,
    make_edge_case_documents,
    prose,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_token_counts(tokenizer_name, rows):
    tokenizer = load_reference_tokenizer(tokenizer_name)
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(tokenizer, text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.TRAINING_TOKENIZER])
def test_small_chunks_of_edge_case_text_match_unchunked_counts(spark, name):
    rng = random.Random(1)
    fragments = [
        text[start : start + 16]
        for text in EDGE_CASE_TEXTS
        for start in range(len(text))
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 120))))
        for doc_id in range(300)
    ]
    rows += [
        (length, prose(80, length)[:length])
        for length in (127, 128, 129, 191, 192, 193, 256, 320, 321)
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(name), chunk_chars=128, overlap_chars=64
    )
    assert_same_rows(counts.collect(), reference_token_counts(name, rows))


@pytest.mark.parametrize(
    "middle, overlaps",
    [
        ("", [64]),
        ("q" * 300, [64, 512]),
        (" " * 2500, [64, 4096]),
        ("q" * 300 + " " * 2500, [64, 512, 4096]),
    ],
    ids=["prose", "short run", "long run", "short run, then long run"],
)
def test_overlap_grows_only_until_chunk_boundaries_align(
    spark, monkeypatch, middle, overlaps
):
    attempts = []
    original_chunks = token_counts._chunks
    monkeypatch.setattr(
        token_counts,
        "_chunks",
        lambda *args: attempts.append(args[-1]) or original_chunks(*args),
    )
    rows = [(1, prose(200, 1) + middle + prose(2000, 2))]
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(jobs.COUNTING_TOKENIZER), 200, 64
    )
    assert counts.collect() == reference_token_counts(jobs.COUNTING_TOKENIZER, rows)
    assert attempts == overlaps


def test_counts_match_reference_on_edge_cases(spark, nothing_broadcast):
    rows = [*make_edge_case_documents(), *[(7, "a😀 " * 30_000)] * 3]
    docs = with_conflicting_columns(documents(spark, rows))
    counts = count_tokens(docs, tokenizer_path(jobs.COUNTING_TOKENIZER))
    assert_same_rows(
        counts.collect(), reference_token_counts(jobs.COUNTING_TOKENIZER, rows)
    )


def test_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path(jobs.COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_job_matches_reference(spark, tables):
    expected = [
        (*row, row[-1] > 512)
        for row in reference_token_counts(
            jobs.COUNTING_TOKENIZER, read_documents(tables)
        )
    ]
    assert_same_rows(jobs.token_counts(spark, tables).collect(), expected)


def test_retry_is_deferred_until_overlap_covers_unbroken_run(spark, monkeypatch):
    attempts = []
    original_chunks = token_counts._chunks

    def record_attempt(pending, size, overlap):
        attempts.append((overlap, pending.count()))
        return original_chunks(pending, size, overlap)

    monkeypatch.setattr(token_counts, "_chunks", record_attempt)
    rows = [
        (1, "to be " * 100),
        (2, "a" * 230 + " to be" * 400),
        (3, "to be " * 30 + "b" * 20_000 + " or not" * 50),
    ]
    counts = count_tokens(
        documents(spark, rows), tokenizer_path(jobs.COUNTING_TOKENIZER), 128, 64
    )
    assert sorted(counts.collect()) == reference_token_counts(
        jobs.COUNTING_TOKENIZER, rows
    )
    assert attempts == [(64, 3), (512, 1), (32_768, 1)]
