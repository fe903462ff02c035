import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from claimstar.llm import jobs
from claimstar.llm.label_model import fit_label_model
from claimstar.llm.quality import assess_quality, drop_low_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    prose,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile("[^ \t-\r]+")


def compute_base_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a", "b", "ab", " ", " ", "\n", "\r", "|"], k=count))
        for count in range(150)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, "x " * 50_000, "x\n \n \nx\nx \n"]
        ),
    ]
    verdicts = assess_quality(with_conflicting_columns(documents(spark, rows))).verdicts
    assert_same_rows(
        verdicts.select(BASE_COLUMNS).collect(),
        [compute_base_metrics(*row) for row in rows],
    )
    assert verdicts.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_rejection_requires_multiple_negative_votes(spark):
    clean = [(doc_id, prose(100, doc_id)) for doc_id in range(40)]
    price_text = prose(100, 50) + " $5" * 2 + " $$$$$$$$$$$"
    all_caps_text = "!! ".join(prose(100, 51).upper().split())
    verdicts = assess_quality(
        documents(spark, [*clean, (50, price_text), (51, all_caps_text)])
    ).verdicts
    assert [row.doc_id for row in verdicts.where("NOT kept").collect()] == [51]
    assert -1 in verdicts.where("doc_id = 50").first().votes


def test_filter_preserves_columns_and_duplicate_rows(spark, nothing_broadcast):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    filtered = drop_low_quality(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "text").collect(),
        [row for row in make_edge_case_documents() if row[1]],
    )


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = {"sharp": 0.95, "fair": 0.8, "middling": 0.8, "blunt": 0.6}
    pattern_counts = Counter()
    for _ in range(20_000):
        true_label = rng.choice([1, 1, -1])
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        )
        pattern_counts[tuple(vote if rng.random() < 0.8 else 0 for vote in votes)] += 1
    model = fit_label_model(pattern_counts, dict.fromkeys(accuracies, 0.8))
    assert model.accuracies == pytest.approx(accuracies, abs=0.08)
    assert (
        model.accuracies["sharp"]
        > model.accuracies["fair"] + 0.05
        > model.accuracies["blunt"] + 0.15
    )
    assert model.prior == pytest.approx(2 / 3, abs=0.06)


def test_job_agrees_with_held_out_labels(spark, tables):
    rows = jobs.quality_verdicts(spark, tables).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        [compute_base_metrics(*row) for row in read_documents(tables)],
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tables}/labels.parquet").to_pylist()
    }
    confusion = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert confusion[1, True] >= 0.99 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.9 * (confusion[0, True] + confusion[0, False]) > 0
