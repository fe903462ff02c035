import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstar.llm import jobs, near_duplicates, signatures
from claimstar.llm.alignment import DistanceBounds, are_similar, banded_distance
from claimstar.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from claimstar.llm.order_minhash import OrderMinHash, hash_words
from claimstar.llm.signatures import (
    candidate_buckets,
    find_overlapping_texts,
    compute_signatures,
)
from claimstar.operators import joins
from claimstar.sources.tables import create_arrow_dataframe
from tests.llm.corpora import (
    documents,
    generate_random_words,
    make_edge_case_documents,
    read_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    find_table_scans,
    written_plans,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=25).map(
    lambda values: np.array(values, np.uint32)
)


def reference_edit_distance(left, right):
    right, offsets = np.array(right), np.arange(len(right) + 1)
    row = offsets
    for i, value in enumerate(left, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != value)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_near_duplicate(left, right):
    return 5 * reference_edit_distance(left, right) <= max(len(left), len(right))


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng.randint(0, 1), rng.random()
        )
    return words


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = [low if label == high else label for label in labels]
    return labels


def make_labelled_words_df(spark, texts):
    word_hashes = hash_words(pa.array(map(" ".join, texts)))
    nodes = range(len(texts))
    words = [hashes.tobytes() for hashes in word_hashes]
    columns = {
        "node": nodes,
        "label": nodes,
        "words": words,
        "length": list(map(len, word_hashes)),
    }
    return spark.createDataFrame(pa.table(columns))


def sketch_match_rate(*texts):
    first, second = OrderMinHash(sketches=512).sketch_all(
        hash_words(pa.array(map(" ".join, texts)))
    )
    return (first == second).mean()


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_distance_and_bounds_agree_with_reference(left, right, max_distance):
    distance = reference_edit_distance(left, right)
    assert banded_distance(left, right, max_distance) == (
        distance if distance <= max_distance else None
    )
    similarity = 1 - distance / max(len(left), len(right))
    assert (
        len(
            DistanceBounds([left, right]).possibly_similar(0, np.array([1]), similarity)
        )
        == 1
    )


def test_similarity_threshold_is_inclusive():
    words = np.arange(1000, dtype=np.uint32)
    assert are_similar(words, words[:800], 0.8) and not are_similar(
        words, words[:799], 0.8
    )


@pytest.mark.parametrize("begin", [0, 40, 79])
def test_tolerates_contiguous_replacement_up_to_20_percent(begin):
    words = np.arange(100, dtype=np.uint32)
    config = near_duplicates.SimilarityConfig(0.8, OrderMinHash())
    variants = [
        np.where((words >= begin) & (words < begin + count), words + 100, words)
        for count in (20, 21)
    ]
    assert [config.holds(words, variant) for variant in variants] == [True, False]


def test_unchanged_words_between_edits_count_as_matches():
    words = np.arange(100, dtype=np.uint32)
    edited = np.where((words < 40) & (words % 4 == 0), words + 100, words)
    assert near_duplicates.SimilarityConfig(0.8, OrderMinHash()).holds(words, edited)


@pytest.mark.parametrize("similarity, unchanged", [(0.8, (0, 1, 2, 3)), (0.4, (1, 3))])
def test_clusters_similar_texts_without_shared_shingles(spark, similarity, unchanged):
    texts = []
    for length in (5, 10, 100, 1000):
        words = generate_random_words(length, length)
        texts += [
            words,
            [
                word if i % 5 in unchanged else f"{word}x"
                for i, word in enumerate(words)
            ],
        ]
        words = generate_random_words(length, length + 1)
        texts += [words, [word for i, word in enumerate(words) if i % 5 in unchanged]]
    below_threshold = [
        word if i % 5 in unchanged and i != 1 else f"{word}y"
        for i, word in enumerate(texts[8])
    ]
    docs_df = documents(spark, enumerate(map(" ".join, [*texts, below_threshold])))
    class_ids = [
        row.class_id
        for row in sorted(near_duplicate_classes(docs_df, similarity).collect())
    ]
    assert class_ids == [doc_id - doc_id % 2 for doc_id in range(17)]


@settings(max_examples=1000, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 60), st.integers(0, 20))
def test_similar_texts_exceed_signature_overlap_threshold_for_any_word_grades(
    seed, length, num_edits
):
    rng = random.Random(seed)
    words = generate_random_words(length, seed)
    words = rng.choices(words, k=length)
    texts = hash_words(
        pa.array(
            map(
                " ".join,
                [words, apply_random_edits(words, min(num_edits, length - 1), rng)],
            )
        )
    )
    similarity = 1 - reference_edit_distance(*texts) / max(map(len, texts))
    grades = np.array(rng.choices(rng.choices(range(8), k=4), k=64), np.int8)
    hashes, text_indices, is_probe, overlap_thresholds = compute_signatures(
        texts, grades, similarity
    )
    overlap_counts = [
        np.isin(hashes[is_probe & (text_indices == i)], hashes[text_indices != i]).sum()
        for i in (0, 1)
    ]
    assert overlap_thresholds.min() >= 0 and (overlap_counts > overlap_thresholds).any()


def test_sketches_are_sensitive_to_order_and_repetition():
    first = generate_random_words(400, 1)
    second = generate_random_words(400, 2)
    assert sketch_match_rate(first + second, first + second[:240]) == pytest.approx(
        0.8**3, abs=0.08
    )
    assert sketch_match_rate(first + second, second + first) == pytest.approx(
        0.25, abs=0.08
    )
    assert sketch_match_rate(first, first * 2) == pytest.approx(0.125, abs=0.06)


@pytest.mark.parametrize("block_texts", [7, 512])
def test_skewed_buckets_preserve_clusters(spark, nothing_broadcast, block_texts):
    rng = random.Random(1)
    passage = generate_random_words(60, 1)
    original = generate_random_words(70, 2)
    texts = [
        passage + generate_random_words(rng.randint(8, 40), rng.random())
        for _ in range(60)
    ]
    texts += [apply_random_edits(words, 3, rng) for words in texts[:20]]
    texts += [apply_random_edits(original, rng.randint(0, 14), rng) for _ in range(50)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 5, rng))
    rng.shuffle(texts)
    doc_texts = list(map(" ".join, texts))
    pairs = combinations(range(len(texts)), 2)
    expected = find_connected_components(
        len(texts), [(i, j) for i, j in pairs if is_near_duplicate(texts[i], texts[j])]
    )
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(doc_texts)), block_texts=block_texts
    )
    assert [row.class_id for row in sorted(classes_df.collect())] == expected
    assert 10 < len(set(expected)) < 80


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    max_bucket_sizes = []
    original_mixed_buckets = near_duplicates._mixed_buckets
    passage = generate_random_words(70, 0)

    def record_max_bucket_size(*args):
        buckets_df = original_mixed_buckets(*args)
        max_bucket_sizes.append(
            buckets_df.selectExpr("coalesce(max(size), 0)").first()[0]
        )
        return buckets_df

    monkeypatch.setattr(near_duplicates, "_mixed_buckets", record_max_bucket_size)
    texts = [
        " ".join(passage + generate_random_words(30, seed)) for seed in range(1, 3001)
    ]
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(texts + [f"{text} again" for text in texts[:500]]))
    )
    assert [row.class_id for row in sorted(classes_df.collect())] == [
        *range(3000),
        *range(500),
    ]
    _, sketch_bucket_sizes = np.unique(
        OrderMinHash().sketch_all(hash_words(pa.array(texts))), return_counts=True
    )
    assert sketch_bucket_sizes.max() > 800 and max(max_bucket_sizes) < 20


def test_texts_with_coincidental_bigram_overlap_are_not_bucketed(spark, monkeypatch):
    node_counts = []
    original_mixed_buckets = near_duplicates._mixed_buckets

    def record_node_count(labelled_df, block_texts):
        node_counts.append(labelled_df.select("node").distinct().count())
        return original_mixed_buckets(labelled_df, block_texts)

    monkeypatch.setattr(near_duplicates, "_mixed_buckets", record_node_count)
    rng = random.Random(3)
    vocabulary = generate_random_words(300, 3)
    texts = [rng.choices(vocabulary, k=100) for _ in range(1000)]
    texts.append([word if i % 5 else f"{word}x" for i, word in enumerate(texts[0])])
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert [row.class_id for row in sorted(classes_df.collect())] == [*range(1000), 0]
    assert node_counts == [2, 2]


@pytest.mark.parametrize("similarity, spacing", [(0.5, 1), (0.8, 3), (0.9, 5)])
def test_detects_overlap_when_every_allowed_edit_breaks_an_ngram(
    spark, monkeypatch, similarity, spacing
):
    monkeypatch.setattr(signatures, "WORDS_PER_PASS", 4000)
    texts = []
    for length in range(1, 80):
        words = generate_random_words(length, length)
        num_edits = int(length * (1 - similarity) / similarity + 1e-6)
        edited = list(words)
        for edit in reversed(range(num_edits)):
            edited.insert(edit * spacing + 1, f"{length}x{edit}")
        texts += [words, edited]
    overlapping_df = find_overlapping_texts(
        make_labelled_words_df(spark, [*texts, generate_random_words(60, 100)]),
        similarity,
    )
    assert sorted(row.node for row in overlapping_df.collect()) == list(
        range(len(texts))
    )


def test_non_probe_members_are_paired_only_with_probe_members(spark):
    rows = [(0, node, node, 10, node < 3) for node in range(400)]
    members_df = create_arrow_dataframe(
        spark, rows, "bucket long, node long, label long, length int, seeks boolean"
    )
    assignments = near_duplicates._assign_tiles(
        members_df, members_df.select("node"), ["node"], 8
    ).collect()
    assert len(assignments) < 2 * len(rows)
    for probe_node in range(3):
        tiles = {(row.low, row.high) for row in assignments if row.node == probe_node}
        assert {row.node for row in assignments if (row.low, row.high) in tiles} == set(
            range(400)
        )


def test_counts_every_occurrence_of_repeated_signature(spark):
    repeated_words = generate_random_words(2, 0) * 45
    texts = [generate_random_words(10, seed) + repeated_words for seed in (1, 2)]
    probes_df = candidate_buckets(make_labelled_words_df(spark, texts), 0.8).where(
        "seeks"
    )
    assert {row.node for row in probes_df.collect()} == {0, 1}


def test_texts_are_shuffled_once_per_step(spark, nothing_broadcast):
    docs_df = documents(
        spark,
        enumerate(" ".join(generate_random_words(30, seed % 5)) for seed in range(10)),
    )
    with written_plans(spark) as plans:
        plans.append(get_physical_plan(drop_near_duplicates(docs_df)))
    post_join_plans = [
        plan.partition("ShuffledHashJoin")[0]
        for plan in plans
        if "SortAggregate(key=[key" in plan
    ]
    assert len(post_join_plans) == 3 and not any(
        "Exchange" in fragment for fragment in post_join_plans
    )


def test_scans_documents_once_and_fetches_words_only_for_near_duplicates(
    spark, tmp_path, monkeypatch
):
    fetch_counts = []
    original_fetch_words = near_duplicates._fetch_words

    def record_fetch_count(*args):
        words_df = original_fetch_words(*args)
        fetch_counts.append(words_df.count())
        return words_df

    monkeypatch.setattr(near_duplicates, "_fetch_words", record_fetch_count)
    texts = [" ".join(generate_random_words(60, seed)) for seed in range(100)]
    path = str(tmp_path / "documents")
    documents(
        spark, enumerate(texts + [f"{text} again" for text in texts[:5]])
    ).write.parquet(path)
    with written_plans(spark) as plans:
        classes_df = near_duplicate_classes(spark.read.parquet(path))
    assert [row.class_id for row in sorted(classes_df.collect())] == [
        *range(100),
        *range(5),
    ]
    assert len(find_table_scans("documents", *plans)) == 1 and fetch_counts == [10, 5]


def test_saturated_bloom_filter_preserves_clusters_with_null_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", 1)
    originals = [generate_random_words(50, seed) for seed in range(30)]
    edited = [
        [word if i % 5 else f"{word}x" for i, word in enumerate(words)]
        for words in originals
    ]
    rows = list(enumerate(map(" ".join, originals + edited)))
    edge_cases = [
        (None, None),
        (None, None),
        (60, ""),
        (0, "another text under a used id"),
    ]
    classes_df = near_duplicate_classes(
        documents(spark, rows + rows[:30] + edge_cases)
    ).drop("key")
    clustered_rows = [
        (doc_id, doc_id % 30, doc_id < 30) for doc_id, _ in rows + rows[:30]
    ]
    assert_same_rows(
        classes_df.collect(),
        [*clustered_rows, *[(None, None, True)] * 2, (60, None, False), (0, 0, True)],
    )


def test_handles_edge_case_rows(spark):
    edge_cases = make_edge_case_documents()
    longest_text = edge_cases[-2][1]
    words = generate_random_words(200, 7)
    extra_rows = [
        (6, longest_text.upper() + " more"),
        (7, " \n"),
        (8, " ".join(words)),
        (9, " ".join(words[100:] + words[:100])),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*edge_cases, *extra_rows]))
    blank_rows = [
        (None, None, True),
        (1, None, False),
        (2, None, False),
        (7, None, False),
    ]
    canonical_rows = [(doc_id, doc_id, True) for doc_id in (None, 3, 3, 4, 4, 5, 8, 9)]
    assert_same_rows(
        near_duplicate_classes(docs_df).drop("key").collect(),
        [*blank_rows, *canonical_rows, (6, 5, False)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        [row[:1] for row in deduped_df.collect()],
        [(doc_id,) for doc_id in (None, None, 3, 4, 4, 5, 8, 9)],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force_clustering(spark, tables):
    texts = [text.lower().split() for _, text in sorted(read_documents(tables))]
    word_sets = list(map(set, texts))
    candidate_pairs = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if 5 * len(word_sets[i] - word_sets[j])
        <= (max_length := max(len(texts[i]), len(texts[j])))
        and 5 * abs(len(texts[i]) - len(texts[j])) <= max_length
        and 2 * len(word_sets[i] & word_sets[j]) >= len(word_sets[i])
    ]
    expected = find_connected_components(
        len(texts),
        [(i, j) for i, j in candidate_pairs if is_near_duplicate(texts[i], texts[j])],
    )
    class_ids = [
        row.class_id for row in sorted(jobs.near_duplicates(spark, tables).collect())
    ]
    assert all(
        expected[doc_id] == expected[class_id]
        for doc_id, class_id in enumerate(class_ids)
    )
    assert class_ids == expected and len(set(expected)) < len(texts)
