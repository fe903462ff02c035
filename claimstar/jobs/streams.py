"""Streaming jobs that process all available `claim_feed` data and then stop.

Rerunning with the same `output` reads only new files. To run a job continuously, build it from `claimstar.streaming`
and call its `start` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimstar.model.star import Star
from claimstar.plans import facts
from claimstar.schema import CLAIM_FEED, DIM_PAYER, FACT_CLAIMS
from claimstar.sources.tables import read_table, table_path
from claimstar.sources.warehouse import Warehouse
from claimstar.streaming import claims, monitors
from claimstar.streaming.runner import read_feed

# Split a backlog into micro-batches of about this size to limit reprocessing after an interruption.
MICRO_BATCH_BYTES = 64 * 1024**3


def stream_fact_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load claims as the feed's batches arrive in order: validate, quarantine, and insert each new claim once."""
    warehouse = facts.seed_if_missing(
        Warehouse(spark, output), Star.from_folder(spark, folder)
    )
    # No micro-batch size limit: splitting by size could process a later feed batch before part of an earlier one.
    claims.fact_load(
        read_feed(spark, table_path(folder, CLAIM_FEED)), warehouse
    ).catch_up()
    max_seed_key = (
        read_table(spark, folder, FACT_CLAIMS)
        .selectExpr("coalesce(max(claim_key), 0)")
        .scalar()
    )
    inserted_df = facts.read_fact(warehouse).where(col("claim_key") > max_seed_key)
    lineage_df = warehouse.read(facts.INSERTED_RECORDS).select(
        "claim_id", "record_id", "batch_no"
    )
    return inserted_df.join(lineage_df, "claim_id").selectExpr(
        *FACT_CLAIMS.columns, "record_id", "batch_no"
    )


def stream_claim_status(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain each claim's current status, handling late, duplicate and out-of-order records."""
    warehouse = Warehouse(spark, output)
    claims.claim_status(_feed(spark, folder), warehouse).catch_up()
    return warehouse.read(claims.STATUSES.name)


def stream_overdue_claims(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag pending claims with no decision within 45 days."""
    warehouse = Warehouse(spark, output)
    claims.overdue_claims(_feed(spark, folder), warehouse).catch_up()
    return warehouse.read(claims.OVERDUE_CLAIMS)


def stream_denial_rate(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a running denial rate per payer, counting each claim once at its latest status."""
    warehouse = Warehouse(spark, output)
    monitors.denial_rate(
        _feed(spark, folder), warehouse, read_table(spark, folder, DIM_PAYER)
    ).catch_up()
    return warehouse.read(monitors.LIVE_DENIAL_RATE)


def stream_quality_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor incoming data quality by counting accepted and rejected records per day and reason."""
    warehouse = Warehouse(spark, output)
    monitors.quality_windows(_feed(spark, folder), warehouse).catch_up()
    return warehouse.read(monitors.DAILY_QUALITY)


def stream_denial_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Alert when a payer's recent denial rate is well above its historical baseline in the fact table."""
    warehouse = Warehouse(spark, output)
    monitors.denial_alerts(
        _feed(spark, folder), warehouse, Star.from_folder(spark, folder)
    ).catch_up()
    return warehouse.read(monitors.DENIAL_ALERTS)


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, CLAIM_FEED), MICRO_BATCH_BYTES)
