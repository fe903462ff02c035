import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimstar.llm import jobs
from claimstar.llm.sharding import (
    GroupRange,
    assign_shards,
    compute_shard_starts,
    write_shards,
)
from claimstar.sources.tables import create_arrow_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def optimal_shard_capacity(sizes, shards):
    """Return the smallest possible maximum shard load over all contiguous partitions of the sizes."""

    @cache
    def min_capacity(start, n_shards):
        if n_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity(split, n_shards - 1))
            for split in range(start + 1, len(sizes) + 1)
        )

    return min_capacity(0, shards)


def compute_shard_loads(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "seed, shards, stretches_per_pass", [(1, 5, 16), (2, 9, 64), (3, 3, 2**15)]
)
def test_shard_capacity_is_optimal(spark, seed, shards, stretches_per_pass):
    rng = random.Random(seed)
    ids = sorted([-(2**62), 2**63 - 1, *rng.sample(range(-500, 5000), 118)])
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in ids]
    docs = create_arrow_dataframe(
        spark, zip(ids, map(str, ids), sizes), "doc_id long, text string, tokens long"
    )
    assignments = assign_shards(
        docs, shards, size=col("tokens"), stretches_per_pass=stretches_per_pass
    )
    rows = sorted(assignments.collect())
    assert max(compute_shard_loads(rows).values()) == optimal_shard_capacity(
        sizes, shards
    )
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert sorted(compute_shard_loads(rows)) == list(range(shards))
    assert_slots_are_contiguous(rows)


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 200), min_size=1, max_size=30),
    st.integers(1, 9),
)
def test_search_finds_optimal_boundaries_when_ranges_are_only_bisected(sizes, shards):
    def bisect_ranges(ranges):
        splits = ((first, (first + last) // 2, last) for first, last, _ in ranges)
        halves = (
            half
            for first, middle, last in splits
            for half in ((first, middle), (middle + 1, last))
        )
        return [
            GroupRange(first, last, sum(sizes[first : last + 1]))
            for first, last in halves
        ]

    starts = compute_shard_starts(
        GroupRange(0, len(sizes) - 1, sum(sizes)), max(sizes), shards, bisect_ranges
    )
    loads = [
        sum(sizes[start:stop]) for start, stop in pairwise([0, *starts, len(sizes)])
    ]
    assert max(loads) == optimal_shard_capacity(sizes, shards)
    assert len(loads) == min(shards, len(sizes)) and min(loads) > max(
        0, max(loads) - 2 * max(sizes)
    )


def test_oversized_group_is_not_split_and_other_shards_are_balanced(
    spark, nothing_broadcast
):
    texts = [
        (doc_id, "same" if doc_id % 3 == 0 else f"{doc_id:04d}")
        for doc_id in range(900)
    ]
    rows = assign_shards(documents(spark, texts), 7).collect()
    assert {row.shard for row in rows if row.doc_id % 3 == 0} == {0}
    assert compute_shard_loads(rows) == {0: 300 * 12} | dict.fromkeys(
        range(1, 7), 100 * 12
    )
    assert_slots_are_contiguous(rows)


def test_no_shard_is_left_empty(spark):
    rows = assign_shards(
        documents(spark, [(doc_id, f"{doc_id:02d}") for doc_id in range(9)]), 8
    ).collect()
    assert sorted(compute_shard_loads(rows).values()) == [10] * 7 + [20]


def test_assigns_and_writes_edge_case_documents(spark, tmp_path):
    edge_cases = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, edge_cases))
    assignments = assign_shards(docs, 24)
    rows = assignments.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_cases]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(raw) + 8, zlib.crc32(raw)) for doc_id, raw in encoded],
    )
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )
    assert_slots_are_contiguous(rows)

    write_shards(docs, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written.select("document.doc_id", "shard").collect(),
        [(row.doc_id, row.shard) for row in rows],
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_job_balances_shards_and_colocates_duplicates(spark, tables):
    rows = jobs.balanced_shards(spark, tables).collect()
    texts = dict(read_documents(tables))
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert (
        len(compute_shard_loads(rows)) == 24
        and max(compute_shard_loads(rows).values())
        < 1.1 * sum(compute_shard_loads(rows).values()) / 24
    )
    assert_slots_are_contiguous(rows)
