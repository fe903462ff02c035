"""Jobs that build and maintain the dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from claimstar.model.calendar import find_missing_days
from claimstar.model.star import Star
from claimstar.operators.joins import flag_matches, union_all
from claimstar.plans import cleaning, dimensions, facts, staging
from claimstar.schema import (
    DIM_CPT,
    DIM_CSV_LINES,
    DIM_DATE,
    DIM_DENIAL_REASON,
    DIM_PAYER,
    DIM_PROVIDER,
    DIMENSIONS,
    PROVIDER_ROSTER,
    RAW_CLAIMS,
    Dimension,
)
from claimstar.session import run_concurrently
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse

CALENDAR_END = date(2025, 12, 31)

# The human-readable label column for each dimension.
LABELS = {
    DIM_PROVIDER: "provider_name",
    DIM_PAYER: "payer_name",
    DIM_CPT: "description",
    DIM_DENIAL_REASON: "denial_description",
    DIM_DATE: "weekday_name",
}


def load_dimensions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new members from the five archived dimension files into the warehouse, and return all members."""
    return union_all(
        members_df.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"string({dimension.key}) AS member_key",
            f"{LABELS[dimension]} AS label",
            "is_weekend" if dimension is DIM_DATE else "int(NULL) AS is_weekend",
            "inserted",
        )
        for dimension, members_df in _load_archived_dimensions(
            Warehouse(spark, output), folder, DIMENSIONS
        ).items()
    )


def dim_date_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new dates from the archived calendar file, and return all dates with raw row counts by service date."""
    calendar_df = _load_archived_dimensions(
        Warehouse(spark, output), folder, [DIM_DATE]
    )[DIM_DATE]
    claims_df = cleaning.standardize(
        read_table(spark, folder, RAW_CLAIMS), ["service_date"]
    )
    daily_counts_df = claims_df.groupBy(col("service_date").alias("date_key")).agg(
        expr("count(*) AS raw_rows")
    )
    return calendar_df.join(daily_counts_df, "date_key", "left").fillna({"raw_rows": 0})


def dim_insert_missing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert new providers from the roster, rejecting constraint violations and leaving existing rows unchanged."""
    warehouse = Warehouse(spark, output)
    _seed_dimensions(warehouse, folder, [DIM_PROVIDER])
    inserted_df = dimensions.insert_missing(
        warehouse, DIM_PROVIDER, read_table(spark, folder, PROVIDER_ROSTER)
    )
    return flag_matches(
        warehouse.read(DIM_PROVIDER.name), inserted_df, DIM_PROVIDER.key, "inserted"
    )


def upsert_providers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the roster into the provider dimension so reports show current specialties and departments."""
    warehouse = Warehouse(spark, output)
    _seed_dimensions(warehouse, folder, [DIM_PROVIDER])
    changes_df = dimensions.upsert(
        warehouse, DIM_PROVIDER, read_table(spark, folder, PROVIDER_ROSTER)
    )
    merged_df = warehouse.read(DIM_PROVIDER.name).join(
        changes_df.select("provider_id", "action"), "provider_id", "left"
    )
    return merged_df.fillna({"action": "unchanged"})


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates missing from the date dimension through 2025, which are needed to load later claims."""
    return find_missing_days(read_table(spark, folder, DIM_DATE), through=CALENDAR_END)


def dim_sentinel_member(spark: SparkSession, folder: str) -> DataFrame:
    """Add the not-denied member to the denial reasons, and count the claims that each member holds."""
    star = Star.from_folder(spark, folder)
    counts_df = star.totals(["denial_code"], ["claims"])
    members_df = star.members(DIM_DENIAL_REASON).join(counts_df, "denial_code", "left")
    return members_df.selectExpr(
        *DIM_DENIAL_REASON.columns, "coalesce(claims, 0) AS claim_count"
    )


def _seed_dimensions(
    warehouse: Warehouse, folder: str, wanted: Sequence[Dimension]
) -> None:
    """Copy the requested dimensions from `folder` into the warehouse, skipping any that already exist."""
    missing_dimensions = [
        dimension for dimension in wanted if dimension.name not in warehouse
    ]
    facts.copy_dimensions(
        Star.from_folder(warehouse.spark, folder), warehouse, missing_dimensions
    )


def _load_archived_dimensions(
    warehouse: Warehouse, folder: str, wanted: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Load the requested dimensions from their archived files, and return each with new members flagged `inserted`."""
    lines = staging.archived_dimension_lines(
        read_table(warehouse.spark, folder, DIM_CSV_LINES)
    )
    with warehouse.transaction():
        staging_task = partial(
            staging.stage_lines, warehouse, {dim: lines[dim] for dim in wanted}
        )
        run_concurrently(
            warehouse.spark,
            [staging_task, partial(_seed_dimensions, warehouse, folder, wanted)],
        )
        staged_dfs = {dim: staging.read_staged_rows(warehouse, dim) for dim in wanted}
        inserted_dfs = dimensions.load_dimensions(warehouse, staged_dfs)
    return {
        dim: flag_matches(
            warehouse.read(dim.name), inserted_dfs[dim], dim.key, "inserted"
        )
        for dim in wanted
    }
