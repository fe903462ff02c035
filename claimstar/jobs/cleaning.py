"""Jobs that clean `raw_claims`, end to end or one step at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimstar.operators import dedup
from claimstar.plans import cleaning
from claimstar.plans.loading import QUARANTINE_LOG
from claimstar.schema import (
    CLAIM_COLUMNS,
    CLAIM_TYPES,
    DATE,
    ID,
    MONEY,
    PROVIDER_ROSTER,
    RAW_CLAIMS,
)
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse


def dedup_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate raw claims by claim ID before validation, and count the source rows per ID."""
    return cleaning.deduplicate(read_table(spark, folder, RAW_CLAIMS))


def standardize_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Trim raw fields, safely cast IDs, dates and amounts, and normalize the status casing."""
    return cleaning.standardize(read_table(spark, folder, RAW_CLAIMS))


def clean_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's valid, typed claims with defaults filled in and the denied flag set."""
    return cleaning.clean_export(
        read_table(spark, folder, RAW_CLAIMS), count_ids_first=True
    )


def quarantine_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite the quarantine log with each invalid claim, its first failed validation rule and a timestamp."""
    return Warehouse(spark, output).replace(
        QUARANTINE_LOG, cleaning.to_quarantine_entries(reject_invalid(spark, folder))
    )


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the roster by provider ID with the same tie-breaking as claims, and count the source rows per ID."""
    return dedup.dedup_by_key(
        read_table(spark, folder, PROVIDER_ROSTER),
        "provider_id",
        normalize=lambda key: key,
    )


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Trim all raw claim columns, keeping them as strings."""
    return cleaning.trim_text(read_table(spark, folder, RAW_CLAIMS), CLAIM_COLUMNS)


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw denial codes alongside their cleaned values, with blanks converted to null."""
    return _compare_raw_and_typed(spark, folder, ["denial_code"])


def safe_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw provider and payer IDs alongside their parsed integer values."""
    return _compare_raw_and_typed(
        spark,
        folder,
        [name for name, data_type in CLAIM_TYPES.items() if data_type == ID],
    )


def safe_cast_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw service, submission and payment dates alongside their parsed date values."""
    return _compare_raw_and_typed(
        spark,
        folder,
        [name for name, data_type in CLAIM_TYPES.items() if data_type == DATE],
    )


def safe_cast_money(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw billed, allowed and paid amounts alongside their values parsed to two decimal places."""
    return _compare_raw_and_typed(
        spark,
        folder,
        [name for name, data_type in CLAIM_TYPES.items() if data_type == MONEY],
    )


def canonical_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw claim statuses alongside their canonical values."""
    return _compare_raw_and_typed(spark, folder, ["claim_status"])


def reject_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid claims with all typed columns and the first failed validation rule."""
    return cleaning.select_invalid_claims(_read_typed_claims(spark, folder))


def accept_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claims that pass validation, without filling nulls."""
    return cleaning.select_valid_claims(_read_typed_claims(spark, folder))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null denial codes and allowed and paid amounts with defaults for all typed claims, valid or not."""
    return cleaning.fill_defaults(_read_typed_claims(spark, folder))


def denied_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Return each claim's status, denial code and denied flag. The flag depends only on the status."""
    return cleaning.flag_denied(_read_typed_claims(spark, folder)).select(
        "claim_id", "claim_status", "denial_code", "is_denied"
    )


def _read_typed_claims(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_and_standardize(read_table(spark, folder, RAW_CLAIMS))


def _compare_raw_and_typed(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    raw_df = read_table(spark, folder, RAW_CLAIMS)
    comparison_df = raw_df.selectExpr(
        "trim(claim_id) AS claim_id",
        *(f"{name} AS raw_{name}" for name in columns),
        *columns,
    )
    return cleaning.standardize(comparison_df, columns)
