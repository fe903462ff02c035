"""Read-only data quality audits for exports and loaded claims."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit, trim, when

from claimstar.functions.rules import Rules, all_matches, any_match
from claimstar.model.star import Star
from claimstar.operators.constraints import repeated_keys, unknown_keys
from claimstar.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    union_all,
)
from claimstar.plans import cleaning, facts
from claimstar.schema import CLAIM_COLUMNS, CLAIM_TYPES, NO_DENIAL_CODE, TEXT
from claimstar.sources.scratch import materialize
from claimstar.sources.tables import create_arrow_dataframe

QUALITY_ISSUES: Rules = {
    "mixed_case_status": "claim_status != written_status",
    "missing_service_date": "service_date IS NULL",
    "non_positive_billed": "billed_amount <= 0",
    "submitted_before_service": "submitted_date < service_date",
}

CONSISTENCY_RULES: Rules = {
    "paid_without_date": "claim_status = 'Paid' AND paid_date IS NULL",
    "paid_before_submitted": "paid_date < submitted_date",
    "denied_without_code": f"is_denied = 1 AND denial_code = '{NO_DENIAL_CODE}'",
    "code_without_denial": f"is_denied != 1 AND denial_code != '{NO_DENIAL_CODE}'",
    "payment_on_unpaid": "claim_status != 'Paid' AND (paid_date IS NOT NULL OR paid_amount != 0)",
    "paid_over_billed": "paid_amount > billed_amount",
}

# Columns where a parse failure produces null.
CONVERTED_COLUMNS = tuple(
    name
    for name, dtype in CLAIM_TYPES.items()
    if dtype != TEXT or name == "claim_status"
)


def duplicate_key_report(keys: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    """Report duplicate key values for each (table name, DataFrame, key column) tuple."""
    return union_all(
        repeated_keys(rows, column).selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS key_value",
            "row_count",
        )
        for table, rows, column in keys
    )


def unknown_dimension_keys(raw: DataFrame, star: Star) -> DataFrame:
    """Report foreign key values in an export's accepted claims that have no matching dimension row.

    Only claims with an unmatched key in some raw row need cleaning. All of their rows are cleaned, because
    deduplication may keep a valid duplicate instead of the invalid row.
    """
    dim_keys = facts.dimension_keys(star)
    unmatched = unknown_keys(
        facts.clean_foreign_keys(raw).select("claim_id", *dim_keys),
        "claim_id",
        dim_keys,
    )
    candidates = prefilter_by_keys(
        raw, materialize(unmatched.select("claim_id"), "suspect-ids"), "trim(claim_id)"
    )
    # If there are too many candidate ids to prefilter by, re-read the export instead of materializing a full copy.
    rows = raw if candidates is raw else materialize(candidates, "suspect-rows")
    return unknown_keys(
        cleaning.clean_export(rows),
        "claim_id",
        dim_keys,
        facts.clean_foreign_keys(rows),
    )


def quality_profile(raw: DataFrame) -> DataFrame:
    """Count an export's extra duplicate rows and the claims with each quality issue, counting issues independently."""
    claims = cleaning.standardize(
        cleaning.deduplicate(raw).withColumn("written_status", trim("claim_status"))
    )
    counts = claims.selectExpr(
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        *(
            f"count_if({condition}) AS {issue}"
            for issue, condition in QUALITY_ISSUES.items()
        ),
    )
    return counts.unpivot([], counts.columns, "issue", "rows_affected")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Report claim ids whose duplicate rows differ after trimming, along with the conflicting columns."""
    fields = [name for name in CLAIM_COLUMNS if name != "claim_id"]
    versions = _duplicate_id_versions(
        cleaning.trim_text(raw, CLAIM_COLUMNS).where("claim_id != ''")
    )
    conflicts_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in fields
    )
    claims = versions.groupBy("claim_id").agg(
        expr("sum(copies) AS copies"),
        expr("count(*) AS versions"),
        expr(f"concat_ws(',', {conflicts_sql}) AS differing_columns"),
    )
    return claims.where("versions > 1")


def _duplicate_id_versions(rows: DataFrame) -> DataFrame:
    """Return the distinct rows of each duplicated claim id, with their occurrence count in `copies`.

    If the duplicated ids can be broadcast, other rows are filtered out before full-width rows are shuffled. Otherwise
    exact duplicates are aggregated first, so that salting can distribute a hot key in the join.
    """

    def count_duplicates(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*CLAIM_COLUMNS).agg(expr("count(*) AS copies"))

    duplicate_ids = materialize(
        repeated_keys(rows, "claim_id").drop("row_count"), "repeated-ids"
    )
    if fits_broadcast(duplicate_ids):
        return count_duplicates(
            lookup_join(rows, duplicate_ids, ["claim_id"], "left_semi")
        )
    return lookup_join(
        count_duplicates(rows),
        duplicate_ids,
        ["claim_id"],
        "left_semi",
        key_source=rows,
    )


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Report missing, parsed and unparseable counts per converted column, with its most frequent unparseable value."""
    trimmed = cleaning.trim_text(raw, CONVERTED_COLUMNS)
    unparsed = trimmed.select(
        *(
            when(cleaning.parse_column(name).isNull(), coalesce(name, lit(""))).alias(
                name
            )
            for name in CONVERTED_COLUMNS
        )
    )
    # `text` is null for a parsed value, empty for a missing one and otherwise the unparseable input.
    counts = (
        unparsed.unpivot([], list(CONVERTED_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    zeros = create_arrow_dataframe(
        raw.sparkSession, [(name, None, 0) for name in CONVERTED_COLUMNS], counts.schema
    )
    by_column = counts.union(zeros).groupBy("column_name")
    return by_column.agg(
        expr("sum(if(text = '', count, 0)) AS missing_rows"),
        expr("sum(if(text IS NULL, count, 0)) AS parsed_rows"),
        expr("sum(if(text != '', count, 0)) AS lost_rows"),
        expr("min(if(text != '', struct(-count, text), NULL)).text AS top_lost_value"),
        expr("max(if(text != '', count, 0)) AS top_lost_rows"),
    )


def inconsistent_claims(fact: DataFrame) -> DataFrame:
    """Return one row per loaded claim and violated consistency rule on status, denial code, dates and payment."""
    return fact.where(any_match(CONSISTENCY_RULES)).select(
        "claim_id",
        explode(all_matches(CONSISTENCY_RULES)).alias("issue"),
        "payer_id",
        "billed_amount",
        "paid_amount",
    )


def stale_claims(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Return loaded claims that an export resends with a different outcome, which an insert-only load would ignore."""
    outcome = "struct(claim_status, denial_code, paid_date, paid_amount)"
    resent = cleaning.clean_export(raw).selectExpr("claim_id", f"{outcome} AS resent")
    loaded = fact.selectExpr("claim_id", f"{outcome} AS loaded")
    joined = prefilter_by_keys(
        loaded, cleaning.trim_text(raw, ["claim_id"]), "claim_id"
    ).join(resent, "claim_id")
    return joined.where("loaded IS DISTINCT FROM resent").selectExpr(
        "claim_id",
        "loaded.claim_status AS loaded_status",
        "resent.claim_status AS resent_status",
        "loaded.denial_code AS loaded_denial_code",
        "resent.denial_code AS resent_denial_code",
        "loaded.paid_date AS loaded_paid_date",
        "resent.paid_date AS resent_paid_date",
        "resent.paid_amount - loaded.paid_amount AS paid_change",
    )
