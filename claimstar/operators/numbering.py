"""Consecutive row numbers and running totals, without processing a whole table or large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
)

from claimstar.operators.joins import lookup_join
from claimstar.sources.scratch import materialize


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(rows: DataFrame, name: str, start: int = 1) -> NumberedRows:
    """Prepend a column of consecutive row numbers beginning at `start`, assigned in no particular order."""
    return number_stored_rows(materialize(rows, "numbered"), name, start)


def number_stored_rows(stored: DataFrame, name: str, start: int = 1) -> NumberedRows:
    """Number rows like `number_rows`, for a DataFrame that reads whole Parquet files.

    A row's number is its index within its file plus the file's offset. This avoids shuffling the rows and,
    because the files are immutable, is deterministic across task retries.
    """
    indexed = stored.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.row_index AS _position",
    )
    file_stats = indexed.groupBy("_file").agg(
        expr("count(*) AS size"), expr("max(_position) + 1 AS span")
    )

    # Sum row counts in 1,024 hash buckets (`shelf`), so a window covers only one bucket's files or the bucket totals.
    bucketed = file_stats.withColumn("shelf", expr("_file & 1023"))
    bucket_stats = bucketed.groupBy("shelf").agg(
        expr("sum(size) AS size"), expr("sum(span - size) AS gaps")
    )
    bucket_stats = bucket_stats.selectExpr(
        "shelf", "gaps", "sum(size) OVER (ORDER BY shelf) - size AS before"
    )
    offset_sql = f"{start} + before + sum(size) OVER (PARTITION BY shelf ORDER BY _file) - size AS _first"
    metrics = Observation()
    files = bucketed.join(broadcast(bucket_stats), "shelf").selectExpr("*", offset_sql)
    observed = files.observe(
        metrics,
        expr("coalesce(sum(size), 0) AS size"),
        expr("count_if(gaps != 0) AS faults"),
    )
    offsets = materialize(observed.select("_file", "_first", "size"), "file-offsets")
    if metrics.get["faults"]:
        raise ValueError(
            "some rows of the files are filtered out or repeated; use number_rows"
        )
    joined = lookup_join(
        indexed, offsets.drop("size"), ["_file"], key_source=offsets, key_count="size"
    )
    return NumberedRows(
        joined.selectExpr(f"_first + _position AS {name}", *stored.columns),
        metrics.get["size"],
    )


def running_total(
    rows: DataFrame,
    group: str,
    order: Sequence[Column | str],
    weight: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `weight` per group, including the current row. A weight of 1 gives row numbers.

    `group` must be non-null and `order` must have no ties within a group. Rows are range-partitioned by group and
    order, so a large group spans many tasks. Only a partition's last group can continue into later partitions, so
    carrying totals across partition boundaries needs at most two rows per partition.
    """
    repartitioned = rows.withColumn("_weight", weight).repartitionByRange(group, *order)
    partitioned = materialize(
        repartitioned.withColumn("_slice", spark_partition_id()), "slices"
    )

    bounds = partitioned.groupBy("_slice").agg(
        array_distinct(array(F.min(group), F.max(group))).alias("ends")
    )
    boundary_groups = materialize(
        bounds.select("_slice", explode("ends").alias(group)), "slice-borders"
    )
    boundary_rows = lookup_join(partitioned, boundary_groups, ["_slice", group])
    partial_sums = boundary_rows.groupBy("_slice", group).agg(
        F.sum("_weight").alias("part")
    )
    offset = F.sum("part").over(Window.partitionBy(group).orderBy("_slice")) - col(
        "part"
    )
    offsets = materialize(
        partial_sums.select("_slice", group, offset.alias("_carry")), "slice-carries"
    )

    window = (
        Window.partitionBy("_slice", group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_weight").over(window) + coalesce("_carry", lit(0))
    return lookup_join(partitioned, offsets, ["_slice", group], "left").select(
        *rows.columns, total.alias(name)
    )


def rank_descending(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Rank rows within each group by descending value, with ties sharing a rank. `rows` is read twice."""
    value_counts = rows.groupBy(group, value).agg(count("*").alias("_tied"))
    cumulative_counts = running_total(
        value_counts, group, [desc(value)], col("_tied"), "_reached"
    )
    ranks = cumulative_counts.select(
        group, value, (col("_reached") - col("_tied") + 1).alias(name)
    )
    return lookup_join(rows, materialize(ranks, "ranks"), [group, value]).select(
        *rows.columns, name
    )
