"""Convert a raw export to typed claims: deduplicate, standardize, then validate each claim.

The steps pass extra columns through, so they apply to both exports and feed records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, localtimestamp, when

from claimstar.functions.parsing import (
    blank_to_null,
    normalize_to_vocabulary,
    parse_as,
    parse_date,
)
from claimstar.functions.rules import Rules, first_match
from claimstar.operators.dedup import dedup_by_key, split_possible_duplicates
from claimstar.schema import (
    CLAIM_COLUMNS,
    CLAIM_STATUSES,
    CLAIM_TYPES,
    DATE,
    NO_DENIAL_CODE,
)

# Reasons for quarantining a claim, in order of precedence. They are written to the log verbatim.
REJECTION_RULES: Rules = {
    "Missing or unparseable service_date": "service_date IS NULL",
    "Non-numeric billed_amount": "billed_amount IS NULL",
    "Non-positive billed_amount": "billed_amount <= 0",
    "submitted_date before service_date": "submitted_date < service_date",
    "Unrecognized claim_status": "claim_status IS NULL",
}

# A claim without a submission date violates none of the rules above, but is still invalid.
UNDATED = "Missing or unparseable submitted_date"
VALIDITY_RULES: Rules = {**REJECTION_RULES, UNDATED: "submitted_date IS NULL"}

# Unpaid claims have no amounts and non-denied claims have no denial code. These nulls are expected, not errors.
DEFAULTS = {"denial_code": NO_DENIAL_CODE, "allowed_amount": 0, "paid_amount": 0}


def deduplicate(raw: DataFrame, export_columns: Sequence[str] = ()) -> DataFrame:
    """Return one raw row per trimmed claim id, with the id's row count in `copies`. Rows are not validated first.

    If the rows come from several exports, `export_columns` identify the export and each is deduplicated separately.
    `file_name` is preserved if present, and ties between identical rows go to the first file.
    """
    lineage = ["file_name"] if "file_name" in raw.columns else []
    return dedup_by_key(
        raw.selectExpr(*CLAIM_COLUMNS, *export_columns, *lineage),
        "claim_id",
        within=export_columns,
    )


def reformat_dates(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Rewrite dates matching any of the given Spark datetime patterns as `yyyy-MM-dd`, and add `is_reformatted`."""
    if not formats:
        return raw
    trimmed = {
        name: f"trim({name})" for name, dtype in CLAIM_TYPES.items() if dtype == DATE
    }
    dates = {
        name: when(parse_date(expr).isNull(), parse_date(expr, formats))
        for name, expr in trimmed.items()
    }
    reformatted = {
        name: coalesce(date.cast("string"), name) for name, date in dates.items()
    }
    return raw.withColumns(
        {**reformatted, "is_reformatted": coalesce(*dates.values()).isNotNull()}
    )


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces. Tabs, line ends and no-break spaces stay."""
    return rows.withColumns({name: F.expr(f"trim(`{name}`)") for name in columns})


def parse_column(name: str) -> Column:
    """Parse a trimmed raw column to its target type, returning null for unparseable values."""
    if name == "claim_status":
        return normalize_to_vocabulary(name, CLAIM_STATUSES)
    if name == "denial_code":
        return blank_to_null(name)
    return parse_as(name, CLAIM_TYPES[name])


def standardize(raw: DataFrame, columns: Sequence[str] = CLAIM_COLUMNS) -> DataFrame:
    """Trim the claim columns and convert them to their target types. Malformed values never fail the job."""
    return trim_text(raw, columns).withColumns(
        {name: parse_column(name) for name in columns}
    )


def dedup_and_standardize(raw: DataFrame) -> DataFrame:
    """Return one standardized row per claim in an export.

    The claim id is already trimmed. Leaving it unchanged lets a later join on it reuse the deduplication shuffle.
    """
    return standardize(
        deduplicate(raw).drop("copies"),
        [name for name in CLAIM_COLUMNS if name != "claim_id"],
    )


def select_invalid_claims(
    claims: DataFrame, rules: Rules = REJECTION_RULES
) -> DataFrame:
    """Return the typed claims that violate a rule, with the first violated rule as `rejection_reason`."""
    return claims.withColumn("rejection_reason", first_match(rules)).where(
        "rejection_reason IS NOT NULL"
    )


def select_valid_claims(claims: DataFrame) -> DataFrame:
    """Return the typed claims that violate no rule and have a submission date."""
    return claims.where(
        "billed_amount > 0 AND submitted_date >= service_date AND claim_status IS NOT NULL"
    )


def fill_defaults(
    rows: DataFrame, defaults: Mapping[str, str | int] = DEFAULTS
) -> DataFrame:
    """Replace nulls with each column's default, preserving the column's type."""
    return rows.fillna(dict(defaults))


def flag_denied(rows: DataFrame) -> DataFrame:
    """Add `is_denied` based on the claim status, regardless of the denial code."""
    return rows.withColumn("is_denied", F.expr("if(claim_status = 'Denied', 1, 0)"))


def complete(claims: DataFrame) -> DataFrame:
    """Fill defaults and add `is_denied` so typed claims match the fact table schema, except for the surrogate key."""
    return flag_denied(fill_defaults(claims))


def clean_export(raw: DataFrame, count_ids_first: bool = False) -> DataFrame:
    """Return an export's accepted claims, one per claim id. Ids, column widths and dimension keys are not checked here.

    With `count_ids_first`, rows with a unique id are cleaned without being shuffled. This suits a stored export,
    unless a later step relies on the claims being partitioned and sorted by id.
    """
    if count_ids_first:
        possible_duplicates, unique_rows = split_possible_duplicates(
            raw, "trim(claim_id)"
        )
        deduplicated = dedup_and_standardize(possible_duplicates)
        claims = standardize(unique_rows.select(deduplicated.columns)).unionByName(
            deduplicated
        )
    else:
        claims = dedup_and_standardize(raw)
    return complete(select_valid_claims(claims))


def clean_records(records: DataFrame) -> DataFrame:
    """Clean feed records and keep the valid ones, without deduplicating. Supports streaming DataFrames."""
    return complete(select_valid_claims(standardize(records)))


def claim_versions(records: DataFrame) -> DataFrame:
    """Return the valid feed records that have a non-empty claim id."""
    return clean_records(records).where("claim_id != ''")


def with_logged_at(rows: DataFrame, logged_at: datetime | None = None) -> DataFrame:
    """Add a `logged_at` column with the given local timestamp, defaulting to the current one."""
    timestamp = (
        localtimestamp()
        if logged_at is None
        else lit(logged_at.isoformat()).cast("timestamp_ntz")
    )
    return rows.withColumn("logged_at", timestamp)


def to_quarantine_entries(
    rejected: DataFrame, logged_at: datetime | None = None
) -> DataFrame:
    """Convert rejected claims to quarantine log rows."""
    return with_logged_at(rejected.select("claim_id", "rejection_reason"), logged_at)
