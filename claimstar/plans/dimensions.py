"""Load staged rows into the dimensions, enforcing unique, not-null and maximum length constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from claimstar.functions.rules import first_match
from claimstar.model.star import normalize_dimension, with_weekend_flag
from claimstar.operators.constraints import (
    not_null_rules,
    repeated_keys,
    max_length_rules,
)
from claimstar.operators.joins import flag_matches, lookup_join
from claimstar.schema import DIM_DATE, DIMENSIONS, Dimension
from claimstar.session import run_concurrently
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse


def rejected_table_name(dimension: Dimension) -> str:
    """Return the name of the table of rows rejected by the dimension's last load, with their `copies` and reason."""
    return f"{dimension.name}_set_aside"


def reset_dimensions(warehouse: Warehouse) -> None:
    """Truncate all five dimensions, leaving only the default "no denial" reason."""
    empty_dfs = {
        dim: create_arrow_dataframe(warehouse.spark, [], dim.schema)
        for dim in DIMENSIONS
    }
    warehouse.replace_all(
        {dim.name: normalize_dimension(dim, df) for dim, df in empty_dfs.items()}
    )


def insert_missing(
    warehouse: Warehouse, dimension: Dimension, staged: DataFrame
) -> DataFrame:
    """Append and return the staged rows with new keys. Existing keys are never updated.

    A new row is rejected if its value in a unique column is duplicated in staging (exact duplicate rows included) or
    already in use, if a required field is null, or if a string exceeds its maximum length.
    """
    existing = warehouse.read(dimension.name)
    validated = _validate_staged_rows(
        dimension, staged, existing, repeats_conflict=True
    )
    new_rows = lookup_join(
        validated,
        existing.select(dimension.key),
        [dimension.key],
        "left_anti",
        key_source=staged,
    )
    route = expr(
        f"if(rejection_reason IS NULL, '{dimension.name}', '{rejected_table_name(dimension)}')"
    )
    rejected_tables = {rejected_table_name(dimension): validated.columns}
    return warehouse.write_routed(
        new_rows, route, replace=rejected_tables, append=[dimension.name]
    )[dimension.name]


def load_dimensions(
    warehouse: Warehouse, staged: Mapping[Dimension, DataFrame]
) -> dict[Dimension, DataFrame]:
    """Insert new members into several dimensions in one transaction and return the inserted rows by dimension."""
    with warehouse.transaction():
        tasks = [
            partial(insert_missing, warehouse, dimension, df)
            for dimension, df in staged.items()
        ]
        return dict(zip(staged, run_concurrently(warehouse.spark, tasks)))


def upsert(warehouse: Warehouse, dimension: Dimension, staged: DataFrame) -> DataFrame:
    """Upsert staged rows (SCD Type 1) and return the changed rows with their `action`. No rows are deleted.

    Exact duplicates are deduplicated. Rows with conflicting values for a key, or that violate another constraint,
    are rejected.
    """
    existing = warehouse.read(dimension.name)
    columns = list(dimension.columns)
    validated = materialize(
        _validate_staged_rows(dimension, staged, existing, repeats_conflict=False),
        "staged-members",
    )
    valid = validated.where("rejection_reason IS NULL")
    joined = valid.join(
        existing.select(dimension.key, struct(*columns).alias("stored")),
        dimension.key,
        "left",
    )
    changed = joined.where(~col("stored").eqNullSafe(struct(*columns)))
    with_action = changed.selectExpr(
        *columns, "if(stored IS NULL, 'inserted', 'updated') AS action"
    )
    changes = materialize(with_action, "member-changes")
    merged = (
        existing.join(changes, dimension.key, "left_anti")
        .select(*columns)
        .union(changes.drop("action"))
    )
    rejected = validated.where("rejection_reason IS NOT NULL")
    warehouse.replace_all(
        {dimension.name: merged, rejected_table_name(dimension): rejected}
    )
    release_materialized(validated)
    return changes


def _validate_staged_rows(
    dimension: Dimension, staged: DataFrame, existing: DataFrame, repeats_conflict: bool
) -> DataFrame:
    """Return the distinct staged rows with their `copies` count and `rejection_reason` (null if valid)."""
    key = dimension.key
    columns = list(dimension.columns)
    staged = with_weekend_flag(staged) if dimension is DIM_DATE else staged
    distinct_rows = staged.groupBy(*columns).agg(count("*").alias("copies"))

    df = distinct_rows
    rules = {**not_null_rules(dimension.required), **max_length_rules(dimension.widths)}
    for name in dimension.unique:
        duplicate_keys = repeated_keys(
            staged if repeats_conflict else distinct_rows, name
        )
        df = flag_matches(df, duplicate_keys, name, f"repeated_{name}", staged)
        rules[f"Repeated {name}"] = f"repeated_{name}"
    for name in dimension.unique[1:]:
        existing_keys = existing.groupBy(name).agg(
            F.min(key).alias(f"holder_of_{name}")
        )
        df = lookup_join(df, existing_keys, [name], "left", key_source=staged)
        rules[f"Taken {name}"] = f"holder_of_{name} != {key}"
    return df.select(*columns, "copies", first_match(rules).alias("rejection_reason"))
