"""Jobs that check constraints and data quality without loading anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstar.model.star import Star
from claimstar.operators.constraints import null_counts, length_violation_counts
from claimstar.operators.joins import union_all
from claimstar.plans import audits, cleaning, measure_audit
from claimstar.schema import (
    DIM_PROVIDER,
    DIMENSIONS,
    FACT_CLAIMS,
    PROVIDER_ROSTER,
    RAW_CLAIMS,
    Table,
)
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary and unique keys in the star schema and the incoming data."""
    star_dfs = {
        table: read_table(spark, folder, table) for table in (FACT_CLAIMS, *DIMENSIONS)
    }
    keys = [
        (table.name, df, column)
        for table, df in star_dfs.items()
        for column in table.unique
    ]
    keys.append(
        (
            RAW_CLAIMS.name,
            cleaning.trim_text(read_table(spark, folder, RAW_CLAIMS), ["claim_id"]),
            "claim_id",
        )
    )
    keys.append(
        (
            PROVIDER_ROSTER.name,
            read_table(spark, folder, PROVIDER_ROSTER),
            "provider_id",
        )
    )
    return audits.duplicate_key_report(keys)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the required columns of incoming claims and providers."""
    return union_all(
        _add_target_column(
            table,
            null_counts(df, [name for name in df.columns if name in table.required]),
        )
        for table, df in _read_incoming_tables(spark, folder).items()
    )


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Count strings that exceed their target column's maximum length and would fail a load."""
    incoming = _read_incoming_tables(spark, folder)
    return union_all(
        _add_target_column(table, length_violation_counts(df, table.widths))
        for table, df in incoming.items()
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List accepted claims whose provider, payer, procedure, denial code or service date has no dimension match."""
    return audits.unknown_dimension_keys(
        read_table(spark, folder, RAW_CLAIMS), Star.from_folder(spark, folder)
    )


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the export's duplicates, mixed-case statuses, missing dates, non-positive amounts and reversed dates."""
    return audits.quality_profile(read_table(spark, folder, RAW_CLAIMS))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate claim ids with conflicting values, where deduplication loses information."""
    return audits.conflicting_duplicates(read_table(spark, folder, RAW_CLAIMS))


def lost_values_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count values nulled by parse failures in each column and report the most frequent invalid value."""
    return audits.parse_failure_report(read_table(spark, folder, RAW_CLAIMS))


def fact_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List loaded claims with inconsistent status, denial code, dates or payment, which distort the reports."""
    return audits.inconsistent_claims(read_table(spark, folder, FACT_CLAIMS))


def stale_claims(spark: SparkSession, folder: str) -> DataFrame:
    """List resent claims whose updated outcome is ignored by an insert-only load."""
    return audits.stale_claims(
        read_table(spark, folder, RAW_CLAIMS), read_table(spark, folder, FACT_CLAIMS)
    )


def measure_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Reconcile the dashboard measures against the reports and write any mismatched groups."""
    return measure_audit.reconcile_measures(
        Star.from_folder(spark, folder), Warehouse(spark, output)
    )


def _read_incoming_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return {
        FACT_CLAIMS: cleaning.clean_export(read_table(spark, folder, RAW_CLAIMS)),
        DIM_PROVIDER: read_table(spark, folder, PROVIDER_ROSTER),
    }


def _add_target_column(table: Table, audit_df: DataFrame) -> DataFrame:
    return audit_df.select(lit(table.name).alias("target"), "*")
