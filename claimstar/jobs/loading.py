"""Jobs that load claims into the fact table and keep it up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.model.star import Star
from claimstar.operators.joins import union_all
from claimstar.operators.numbering import number_rows
from claimstar.plans import batches, cleaning, facts, feed, loading, summaries
from claimstar.plans.loading import OnViolation
from claimstar.schema import CLAIM_FEED, FACT_CLAIMS, RAW_CLAIMS
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse


def clean_and_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from the raw export: deduplicate, standardize, quarantine, load and reconcile."""
    return facts.read_fact(_rebuild_warehouse(spark, folder, output))


def strict_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema without dropping claims: each is either loaded into the fact table or quarantined."""
    warehouse = _rebuild_warehouse(spark, folder, output, OnViolation.QUARANTINE)
    loaded_df = facts.read_fact(warehouse).selectExpr("claim_id", "'loaded' AS outcome")
    quarantine_df = warehouse.read(loading.QUARANTINE_LOG)
    return union_all(
        [
            loaded_df,
            quarantine_df.selectExpr(
                "claim_id", "'quarantined' AS outcome", "rejection_reason"
            ),
        ]
    )


def load_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema, reconcile source claim IDs with loaded and quarantined rows, and explain discrepancies."""
    return _rebuild_warehouse(spark, folder, output).read(loading.RECONCILIATION)


def stage_row_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and return raw, deduplicated, quarantined, accepted, violation and inserted row counts."""
    return _rebuild_warehouse(spark, folder, output).read(loading.STAGE_COUNTS)


def fact_insert_missing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the export's claims to the fact table, skipping existing claim IDs, and return the appended rows."""
    warehouse = _seed_warehouse(spark, folder, output)
    last_key = warehouse.mark(facts.LAST_CLAIM_KEY)
    loading.load_export(warehouse, read_table(spark, folder, RAW_CLAIMS))
    return facts.read_fact(warehouse).where(f"claim_key > {last_key}")


def batch_load_with_restart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the feed's batches in order, committing each atomically, and return the row counts per batch."""
    warehouse = _seed_warehouse(spark, folder, output)
    batches.load_batches(warehouse, read_table(spark, folder, CLAIM_FEED))
    return batches.batch_counts(warehouse)


def upsert_resent_claims(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest claim versions into the fact table, e.g. to update a Pending claim resent as Paid."""
    warehouse = _seed_warehouse(spark, folder, output)
    merge_result = feed.merge_latest_versions(
        warehouse, read_table(spark, folder, CLAIM_FEED)
    )
    return merge_result.changed.unionByName(
        merge_result.unchanged.selectExpr("*", "'unchanged' AS action")
    )


def quarantine_replay(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Release the export's quarantined claims that the feed corrects, and keep the rest in quarantine."""
    warehouse = Warehouse(spark, output)
    quarantine_df = cleaning.to_quarantine_entries(
        cleaning.select_invalid_claims(
            cleaning.dedup_and_standardize(read_table(spark, folder, RAW_CLAIMS))
        )
    )
    feed.replay_quarantine(
        warehouse,
        quarantine_df,
        read_table(spark, folder, CLAIM_FEED),
        Star.from_folder(spark, folder),
    )
    released_df = warehouse.read(feed.RELEASED_CLAIMS).selectExpr(
        "claim_id",
        "rejection_reason",
        "true AS released",
        "record_id",
        "corrected_at",
        "claim_status",
        "billed_amount",
    )
    unresolved_df = warehouse.read(loading.QUARANTINE_LOG).selectExpr(
        "claim_id", "rejection_reason", "false AS released"
    )
    return union_all([released_df, unresolved_df])


def monthly_summary_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored payer-by-month summary as each feed batch inserts and updates claims."""
    warehouse = Warehouse(spark, output)
    summaries.refresh_monthly_summary(
        warehouse,
        Star.from_folder(spark, folder),
        read_table(spark, folder, CLAIM_FEED),
    )
    return warehouse.read(summaries.MONTHLY_SUMMARY.name)


def table_replace(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the six star schema tables from `folder` to reset them for later loads, and return the fact table."""
    warehouse = Warehouse(spark, output)
    facts.copy_star(Star.from_folder(spark, folder), warehouse)
    return facts.read_fact(warehouse)


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to the export's valid claims, starting after the fact table's maximum key."""
    last_key = (
        read_table(spark, folder, FACT_CLAIMS)
        .selectExpr("coalesce(max(claim_key), 0)")
        .first()[0]
    )
    valid_df = cleaning.clean_export(read_table(spark, folder, RAW_CLAIMS))
    return number_rows(
        valid_df.select("claim_id"), "claim_key", start=last_key + 1
    ).rows


def _rebuild_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None,
    on_violation: OnViolation = OnViolation.SET_ASIDE,
) -> Warehouse:
    warehouse = Warehouse(spark, output)
    raw_df = read_table(spark, folder, RAW_CLAIMS)
    loading.rebuild_star(
        warehouse, raw_df, Star.from_folder(spark, folder), on_violation
    )
    return warehouse


def _seed_warehouse(spark: SparkSession, folder: str, output: str | None) -> Warehouse:
    return facts.seed_if_missing(
        Warehouse(spark, output), Star.from_folder(spark, folder)
    )
