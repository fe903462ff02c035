"""DuckDB SQL equivalents of the denial reports."""

from claimstar.jobs.dimensions_sql import REASONS_WITH_SENTINEL


def rounded_quotient_sql(dividend: str, divisor: str, precision: int) -> str:
    """Build a SQL expression for a quotient rounded half away from zero to two decimal places.

    Uses integer arithmetic because DuckDB's regular division is floating-point.
    """
    numer = f"(({dividend}) * 100)::HUGEINT"
    denom = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    hundredths = f"sign({numer}) * sign({denom}) * ((200 * abs({numer}) + abs({denom})) // (2 * abs({denom})))"
    return f"TRY_CAST(({hundredths})::DECIMAL(30,0) * 0.01 AS DECIMAL({precision},2))"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a percentage (0 to 100) rounded to two decimal places."""
    return rounded_quotient_sql(f"100 * {numerator}", denominator, 5)


def denial_rate_sql(group_columns: str, source: str) -> str:
    """Build a query for the claim count, denial count and denial rate per group in `source`."""
    return f"""
        SELECT *, {percent_sql("denied_claims", "total_claims")} AS denial_rate_pct
        FROM (
            SELECT {group_columns}, count(*) AS total_claims, count(*) FILTER (is_denied = 1) AS denied_claims
            FROM {source} GROUP BY ALL)
    """


def aging_bucket(days: str) -> str:
    """Build a SQL expression that maps a number of days to its aging bucket label."""
    bucket_index = (
        f"coalesce(1 + ({days} > 14)::INT + ({days} > 30)::INT + ({days} > 45)::INT, 4)"
    )
    return f"['0-14 days', '15-30 days', '31-45 days', '46+ days'][{bucket_index}]"


def payment_aging_sql(source: str) -> str:
    """Build a query that aggregates the paid claims in `source` by aging bucket."""
    return f"""
        SELECT {aging_bucket("paid_date - submitted_date")} AS payment_aging_bucket,
            count(*) AS claim_count, sum(paid_amount) AS total_paid
        FROM {source} WHERE claim_status = 'Paid' GROUP BY ALL
    """


PAYER_JOIN = "JOIN dim_payer USING (payer_id)"
PROVIDER_JOIN = "JOIN dim_provider USING (provider_id)"
PROCEDURE_JOIN = "JOIN dim_cpt USING (cpt_code)"
REASON_JOIN = f"JOIN ({REASONS_WITH_SENTINEL}) USING (denial_code)"
DATE_JOIN = "JOIN dim_date ON date_key = service_date"

DENIAL_RATE_BY_PAYER = denial_rate_sql(
    "payer_name, payer_type", f"fact_claims {PAYER_JOIN}"
)
DENIAL_RATE_MONTHLY = denial_rate_sql(
    "year, month, month_name", f"fact_claims {DATE_JOIN}"
)
DENIAL_RATE_BY_PROVIDER = (
    denial_rate_sql("provider_name, specialty", f"fact_claims {PROVIDER_JOIN}")
    + "WHERE total_claims >= 50"
)
DENIAL_RATE_BY_PROCEDURE = denial_rate_sql(
    "cpt_code, description, category", f"fact_claims {PROCEDURE_JOIN}"
)
PAYMENT_AGING = payment_aging_sql("fact_claims")

DENIAL_REASONS_BY_PAYER = f"""
    SELECT *, {percent_sql("denial_count", "sum(denial_count) OVER (PARTITION BY payer_name)")} AS pct_of_payers_denials
    FROM (
        SELECT payer_name, denial_code, denial_category, count(*) AS denial_count
        FROM fact_claims {PAYER_JOIN} {REASON_JOIN} WHERE is_denied = 1 GROUP BY ALL)
"""

DENIED_DOLLARS_BY_CATEGORY = f"""
    SELECT *, {rounded_quotient_sql("total_billed_denied", "denial_count", 10)} AS avg_billed_per_denial,
        {percent_sql("total_billed_denied", "sum(total_billed_denied) OVER ()")} AS pct_of_total_denied_dollars
    FROM (
        SELECT denial_category, count(*) AS denial_count, sum(billed_amount) AS total_billed_denied
        FROM fact_claims {REASON_JOIN} WHERE is_denied = 1 GROUP BY ALL)
"""

TOP_DENIAL_CATEGORY_BY_PAYER = f"""
    WITH counts AS (
        SELECT payer_name, denial_category AS top_denial_category, count(*) AS denial_count
        FROM fact_claims {PAYER_JOIN} {REASON_JOIN} WHERE is_denied = 1 GROUP BY ALL)
    SELECT * FROM counts own
    WHERE denial_count = (SELECT max(denial_count) FROM counts WHERE payer_name = own.payer_name)
"""

CLAIM_STATUS_MIX = f"""
    SELECT *, {percent_sql("claim_count", "sum(claim_count) OVER ()")} AS pct_of_claims
    FROM (SELECT claim_status, count(*) AS claim_count FROM fact_claims GROUP BY ALL)
"""

PUBLISH_REPORTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, coalesce(sum({count_column}), 0)::BIGINT AS claims_covered
    FROM ({sql})
    """
    for name, sql, count_column in [
        ("denial_rate_by_payer", DENIAL_RATE_BY_PAYER, "total_claims"),
        ("denial_reasons_by_payer", DENIAL_REASONS_BY_PAYER, "denial_count"),
        ("denied_dollars_by_category", DENIED_DOLLARS_BY_CATEGORY, "denial_count"),
        ("denial_rate_monthly", DENIAL_RATE_MONTHLY, "total_claims"),
        ("denial_rate_by_provider", DENIAL_RATE_BY_PROVIDER, "total_claims"),
        ("denial_rate_by_procedure", DENIAL_RATE_BY_PROCEDURE, "total_claims"),
        ("payment_aging", PAYMENT_AGING, "claim_count"),
        ("top_denial_category_by_payer", TOP_DENIAL_CATEGORY_BY_PAYER, "denial_count"),
    ]
)
