"""Queries that find violations of key, not-null and maximum length constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from claimstar.functions.rules import Rules, any_match
from claimstar.operators.joins import fits_broadcast, flag_matches
from claimstar.sources.scratch import materialize


def not_null_rules(columns: Iterable[str]) -> Rules:
    """Build a not-null rule for each required column."""
    return {f"Missing {name}": f"`{name}` IS NULL" for name in columns}


def max_length_rules(max_lengths: Mapping[str, int]) -> Rules:
    """Build a maximum length rule for each string column, measured in characters."""
    return {
        f"Over-long {name}": f"length(`{name}`) > {max_length}"
        for name, max_length in max_lengths.items()
    }


def foreign_key_rules(columns: Iterable[str]) -> Rules:
    """Build one rule per foreign key, to apply to the output of `flag_foreign_keys`. Nulls are not violations."""
    return {
        f"Unknown {name}": f"`{name}` IS NOT NULL AND NOT `known_{name}`"
        for name in columns
    }


def flag_foreign_keys(
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    key_source: DataFrame | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Add a `known_<column>` flag per foreign key. Each parent table must have a unique key named `<column>`.

    A parent too large to broadcast is not joined to `df`. Instead, the distinct keys are anti-joined against it and
    rows are checked against the usually small set of orphan keys. Keys come from `key_source`, which must contain every
    key in `df`. If the orphan keys are also too large to broadcast, this falls back to a shuffle join and passes
    `split_copies` on to `lookup_join`. Each input row is always returned exactly once.
    """
    key_source = df if key_source is None else key_source
    for column, parent in parents.items():
        flag = f"known_{column}"
        if fits_broadcast(parent):
            df = flag_matches(df, parent, column, flag)
            continue
        orphan_keys = materialize(
            key_source.select(column).distinct().join(parent, column, "left_anti"),
            "unknown-keys",
        )
        df = flag_matches(
            df, orphan_keys, column, flag, key_source, split_copies
        ).withColumn(flag, ~col(flag))
    return df


def unknown_keys(
    df: DataFrame,
    row_id: str,
    parents: Mapping[str, DataFrame],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return one violation per input row and foreign key whose value is missing from the parent table."""
    rules = foreign_key_rules(parents)
    violation_exprs = ", ".join(
        f"if({condition}, struct('{name}' AS column_name, string(`{name}`) AS bad_value), NULL)"
        for name, condition in zip(parents, rules.values())
    )
    orphan_rows = flag_foreign_keys(df, parents, key_source).where(any_match(rules))
    return orphan_rows.selectExpr(
        row_id, f"inline(array_compact(array({violation_exprs})))"
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate non-null values of `key`, each with its `row_count`."""
    counts = (
        df.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias("row_count"))
    )
    return counts.where("row_count > 1")


def null_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the row count and null count for each column."""
    return _aggregate_per_column(
        df,
        {
            name: [
                expr("count(*) AS rows_checked"),
                expr(f"count_if(`{name}` IS NULL) AS null_rows"),
            ]
            for name in columns
        },
    )


def length_violation_counts(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return each string column's character limit, the number of values exceeding it and the longest length found."""
    return _aggregate_per_column(
        df,
        {
            name: [
                lit(max_length).alias("max_width"),
                expr(f"count_if(length(`{name}`) > {max_length}) AS overlong_rows"),
                expr(f"max(length(`{name}`)) AS longest"),
            ]
            for name, max_length in max_lengths.items()
        },
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute the aggregates of all columns in one pass and return one row per column."""
    entries = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
