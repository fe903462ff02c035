import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from claimstar.llm import jobs
from claimstar.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from claimstar.sources.tables import create_arrow_dataframe
from tests.llm.corpora import (
    documents,
    generate_random_words,
    make_edge_case_documents,
    prose,
    read_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, settings


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_arrow_dataframe(spark, rows, "item_id long, text string")
    )


def has_ngram_overlap(doc_words, item_words):
    ngram_size, max_mismatches = (
        (13, 3) if len(item_words) >= 13 else (len(item_words), 0)
    )
    return len(item_words) >= 8 and any(
        sum(
            doc_words[doc_start + i] != item_words[item_start + i]
            for i in range(ngram_size)
        )
        <= max_mismatches
        for doc_start in range(len(doc_words) - ngram_size + 1)
        for item_start in range(len(item_words) - ngram_size + 1)
    )


@pytest.mark.parametrize(
    "tuning, max_broadcast_seeds", [({}, 10**6), (NO_BROADCAST_SETTINGS, 0)]
)
def test_overlaps_match_brute_force_on_small_vocabulary(
    spark, tuning, max_broadcast_seeds
):
    rng = random.Random(1)
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(80)]
    items = [rng.choices("abc", k=count) for count in (13, 14, 20, 30, 40)] + [
        texts[3][:9],
        texts[4][:7],
    ]
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    with settings(spark, tuning):
        overlaps_df = find_overlaps(
            documents(spark, doc_rows),
            benchmark(spark, item_rows),
            max_broadcast_seeds=max_broadcast_seeds,
        )
    expected = {
        (i, j)
        for i, _ in doc_rows
        for j, _ in item_rows
        if has_ngram_overlap(texts[i], items[j])
    }
    assert {(row.doc_id, row.item_id) for row in overlaps_df.collect()} == expected
    assert len(expected) > 5


def test_splitting_skewed_seeds_from_shared_prefix_preserves_matches(
    spark, nothing_broadcast
):
    prefix = generate_random_words(10, 0)
    items = [
        (item_id, " ".join(prefix + generate_random_words(8, item_id + 1)))
        for item_id in range(60)
    ]
    docs = [
        (1, " ".join(prefix + generate_random_words(8, 100))),
        (2, " ".join(prefix[:8] + generate_random_words(8, 101))),
    ]
    overlaps_df = find_overlaps(
        documents(spark, docs),
        benchmark(spark, items),
        max_broadcast_seeds=0,
        places_per_list=4,
    )
    assert_same_rows(
        overlaps_df.drop("key").collect(),
        [(1, item_id, 0, 10, 10) for item_id, _ in items],
    )


def test_tolerates_three_substitutions_but_not_four(spark):
    item_words = generate_random_words(13, 1)
    rows = []
    for changed_positions in [*combinations(range(13), 3), (0, 4, 8, 12)]:
        passage = [
            "other" if i in changed_positions else word
            for i, word in enumerate(item_words)
        ]
        rows.append(
            (
                len(rows),
                " ".join([*generate_random_words(len(rows), 2), *passage, "end"]),
            )
        )
    overlaps = find_overlaps(
        documents(spark, rows), benchmark(spark, [(1, " ".join(item_words))])
    ).collect()
    assert sorted(row.doc_id for row in overlaps) == list(range(len(rows) - 1))
    assert all(
        row.matched == 10 and row.doc_id <= row.start < row.end <= row.doc_id + 13
        for row in overlaps
    )


def test_handles_edge_case_rows(spark):
    item = prose(20, 9)
    contaminated = [
        (6, prose(30_000, 6) + " " + item.upper().replace(" ", ",\n")),
        (None, item),
        (4, item),
        (4, item),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), *contaminated])
    )
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, prose(20, 8)),
            (3, None),
            (4, ""),
            (5, "the"),
        ],
    )
    expected = [(row[0], False, 0, 0) for row in make_edge_case_documents()] + [
        (row[0], True, 1, 20) for row in contaminated
    ]
    assert_same_rows(flag_contaminated(docs_df, items_df).collect(), expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(), make_edge_case_documents()
    )


def test_handles_empty_input(spark):
    assert flag_contaminated(
        documents(spark, []), benchmark(spark, [(1, prose(20, 1))])
    ).isEmpty()
    assert flag_contaminated(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, False, 0, 0)]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=["11111"])


def test_job_flags_exactly_the_contaminated_documents(spark, tables):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams,
            pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_documents(tables)
    ]
    assert_same_rows(
        [row[:2] for row in jobs.benchmark_contamination(spark, tables).collect()],
        expected,
    )
