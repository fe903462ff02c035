"""Test the generic operators against brute-force results, with and without broadcast joins."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from claimstar.operators.asof import asof_join_forward
from claimstar.operators.components import connected_components
from claimstar.operators.dedup import dedup_by_key, first_per_key, last_per_key
from claimstar.operators.joins import filter_by_keys, lookup_join
from claimstar.operators.numbering import (
    number_rows,
    number_stored_rows,
    rank_descending,
    running_total,
)
from claimstar.operators.revisions import apply_summary_deltas, revisions
from claimstar.sources.scratch import materialize
from claimstar.sources.tables import create_arrow_dataframe
from tests import support
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs still span multiple partitions."""
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


texts = st.sampled_from(
    [None, "", " ", "a", " a", "a ", "a\t", "A", "é", "\uffff", "😀"]
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts, texts), min_size=20), st.integers(1, 4))
def test_dedup_keeps_first_row_in_byte_order_regardless_of_input_order_and_partitioning(
    spark, rows, num_partitions
):
    groups = {}
    for row in sorted(
        rows, key=lambda row: [(text is None, (text or "").encode()) for text in row]
    ):
        groups.setdefault(row[0] and row[0].strip(" "), []).append(row)
    df = create_arrow_dataframe(
        spark, rows, "id string, a string, b string"
    ).repartition(num_partitions)
    expected = [(key, *group[0][1:], len(group)) for key, group in groups.items()]
    assert collect_sorted_rows(dedup_by_key(df, "id")) == sort_rows(expected)


def test_first_and_last_per_key_keep_whole_rows(spark):
    versions = [("z", 1, 1), (None, 1, 3), ("a", 1, 2), ("only", None, 1)]
    df = create_arrow_dataframe(spark, versions, "text string, id int, at int")
    assert collect_sorted_rows(first_per_key(df, ["id"], ["at"])) == [
        ("only", None, 1),
        ("z", 1, 1),
    ]
    assert collect_sorted_rows(last_per_key(df, ["id"], ["at"])) == [
        ("only", None, 1),
        (None, 1, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, nothing_broadcast, how):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id DIV 6 AS value"
    )
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS name")
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in support.get_physical_plan(joined)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_lookup_distributes_skewed_key_across_partitions(
    spark, nothing_broadcast, many_tasks, hot_key
):
    skewed_df = spark.range(20_000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", "id AS value"
    )
    joined = lookup_join(skewed_df, spark.range(20_000).toDF("key"), ["key"], "left")
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                joined.groupBy(spark_partition_id()).count()
            )
        )
        < 20_000 / 3
    )


def test_bloom_filtered_semi_join_matches_plain_semi_join(spark, nothing_broadcast):
    df = spark.range(200_000).selectExpr(
        "if(id = 5, NULL, concat('C', id DIV 2)) AS key", "id AS value"
    )
    keys_df = spark.range(-10, 3000).selectExpr(
        "if(id = 1, NULL, concat('C', id DIV 3 * 101)) AS key"
    )
    matched_df = filter_by_keys(df, keys_df, "key")
    assert "bit_or" in support.get_physical_plan(matched_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        df.join(keys_df, "key", "left_semi")
    )


def test_asof_join_forward_matches_first_strictly_later_event(spark):
    randrange = random.Random(1).randrange
    start = date(2021, 1, 1)
    rows = [
        (randrange(4), start + timedelta(randrange(12)), row_id) for row_id in range(80)
    ]
    events = [
        (randrange(3), start + timedelta(randrange(12)), event_id)
        for event_id in range(25)
    ]
    joined = asof_join_forward(
        create_arrow_dataframe(spark, rows, "key int, day date, row int"),
        create_arrow_dataframe(spark, events, "key int, day date, event int"),
        ["key"],
        "day",
    )
    later_events = {
        row_id: [
            (event_day, event_id)
            for event_key, event_day, event_id in events
            if event_key == key and event_day > day
        ]
        for key, day, row_id in rows
    }
    expected = {
        row_id: min(candidates)[1] if candidates else None
        for row_id, candidates in later_events.items()
    }
    assert dict(collect_sorted_rows(joined.select("row", "next.event"))) == expected


def test_row_numbers_are_contiguous_and_independent_of_file_splits(spark):
    numbered = number_rows(
        spark.range(5000).repartition(7).where("id % 10 != 3"), "number", start=2**40
    )
    baseline_rows = collect_sorted_rows(numbered.rows)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        assert collect_sorted_rows(numbered.rows.where("id % 2 = 0")) == [
            row for row in baseline_rows if row[1] % 2 == 0
        ]
    assert [number for number, _ in baseline_rows] == list(range(2**40, 2**40 + 4500))
    assert numbered.size == 4500


def test_number_stored_rows_rejects_filtered_input(spark):
    with pytest.raises(ValueError, match="filtered out"):
        number_stored_rows(
            materialize(spark.range(100), "numbers").where("id % 2 = 1"), "number"
        )


def test_running_total_accumulates_large_group_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    rows = [
        (rng.choice([5, rng.randrange(30)]), position, rng.randrange(-3, 9))
        for position in range(600)
    ]
    totals, expected = Counter(), []
    for group, position, weight in reversed(rows):
        totals[group] += weight
        expected.append((group, position, weight, totals[group]))
    df = create_arrow_dataframe(spark, rows, "g int, position int, weight int")
    assert collect_sorted_rows(
        running_total(df, "g", [desc("position")], col("weight"), "total")
    ) == sort_rows(expected)


def test_tied_values_get_same_rank(spark, many_tasks):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randrange(25) / 8) for _ in range(300)]
    expected = [
        (
            group,
            value,
            1
            + sum(
                other_group == group and other_value > value
                for other_group, other_value in rows
            ),
        )
        for group, value in rows
    ]
    ranked = rank_descending(
        create_arrow_dataframe(spark, rows, "g string, v double"), "g", "v", "rank"
    )
    assert collect_sorted_rows(ranked) == sort_rows(expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = list(range(150))
    expected = [set(chain), {1000, *range(1001, 1100)}, {-3, -2, -1}, {5000}]
    edges = [*zip(chain, chain[1:]), *((leaf, 1000) for leaf in range(1001, 1100))]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (5000, 5000)]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(create_arrow_dataframe(spark, edges, "a long, b long"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_revisions_retract_only_superseded_versions(spark):
    schema = "id string, version int, amount int"
    history_rows = [
        ("newer", 1, 5),
        ("newer", 2, 6),
        ("late", 9, 1),
        ("seen", 1, 1),
        ("base", None, 4),
    ]
    incoming_rows = [
        ("newer", 3, 7),
        ("late", 8, 2),
        ("seen", 1, 1),
        ("base", 1, 3),
        ("new", 1, 8),
    ] * 2
    history_df = create_arrow_dataframe(spark, history_rows, schema)
    incoming_df = create_arrow_dataframe(spark, incoming_rows, schema)
    assert collect_sorted_rows(
        revisions(history_df, incoming_df, "id", ["version"])
    ) == sort_rows(
        [
            ("newer", 3, 7, 1),
            ("newer", 2, 6, -1),
            ("base", 1, 3, 1),
            ("base", None, 4, -1),
            ("new", 1, 8, 1),
        ]
    )


def test_apply_summary_deltas_drops_groups_with_zero_count(spark):
    summary = create_arrow_dataframe(spark, [("a", 1), ("b", 2)], "g string, n long")
    deltas = create_arrow_dataframe(
        spark, [("a", -1), ("b", 1), ("c", 1)], "g string, n long"
    )
    assert collect_sorted_rows(
        apply_summary_deltas(summary, deltas, ["g"], count="n")
    ) == [("b", 3), ("c", 1)]
