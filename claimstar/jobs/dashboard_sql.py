"""DuckDB reference queries for the dashboard jobs."""

from claimstar.jobs.measures_sql import (
    CORE_MEASURES,
    DENIED_DOLLARS,
    DENIAL_RATE_EXPR,
    share,
)
from claimstar.jobs.reports_sql import (
    DATE_JOIN,
    PAYER_JOIN,
    PROCEDURE_JOIN,
    PROVIDER_JOIN,
    REASON_JOIN,
    payment_aging_sql,
    denial_rate_sql,
)

STAR_JOIN = f"""
    SELECT fact_claims.*, payer_name, payer_type, provider_name, specialty, department, description, category,
        denial_category, denial_description, year, quarter, month, month_name, day, weekday_name,
        (is_weekend = 'True')::INTEGER AS is_weekend
    FROM fact_claims {PAYER_JOIN} {PROVIDER_JOIN} {PROCEDURE_JOIN} {REASON_JOIN} {DATE_JOIN}
"""

REFRESH_MEASURE_MODEL = f"SELECT payer_name, {CORE_MEASURES} FROM fact_claims {PAYER_JOIN} GROUP BY ROLLUP (payer_name)"

SLICER_CUBE = f"""
    WITH cells AS MATERIALIZED (
        SELECT year, payer_type, denial_category, claim_status, {CORE_MEASURES}
        FROM fact_claims {PAYER_JOIN} {REASON_JOIN} {DATE_JOIN} GROUP BY CUBE (year, payer_type, denial_category, claim_status))
    SELECT own.* REPLACE (any_status.paid_claims AS paid_claims, any_status.pending_claims AS pending_claims),
        {share("own.total_denied_billed", "any_reason.total_denied_billed")} AS share_of_denied_dollars,
        if(own.total_claims >= 50, own.denial_rate, NULL) AS rate_min_volume
    FROM cells own
    JOIN cells any_status ON any_status.claim_status ISNULL
        AND any_status.year IS NOT DISTINCT FROM own.year
        AND any_status.payer_type IS NOT DISTINCT FROM own.payer_type
        AND any_status.denial_category IS NOT DISTINCT FROM own.denial_category
    JOIN cells any_reason ON any_reason.denial_category ISNULL
        AND any_reason.year IS NOT DISTINCT FROM own.year
        AND any_reason.payer_type IS NOT DISTINCT FROM own.payer_type
        AND any_reason.claim_status IS NOT DISTINCT FROM own.claim_status
"""

EXECUTIVE_SUMMARY = f"""
    SELECT CASE grouping(year, payer_name) WHEN 1 THEN 'month' WHEN 2 THEN 'payer' ELSE 'kpi' END AS section,
        year, month, payer_name, count(*) AS total_claims, {DENIAL_RATE_EXPR} AS denial_rate,
        {DENIED_DOLLARS} AS total_denied_billed
    FROM fact_claims {PAYER_JOIN} {DATE_JOIN} WHERE year = 2021 GROUP BY GROUPING SETS ((), (year, month), (payer_name))
"""

ROOT_CAUSE_SUMMARY = f"""
    SELECT *,
        1 = rank() OVER (PARTITION BY payer_name ORDER BY denial_count DESC) AS is_top_by_count,
        1 = rank() OVER (PARTITION BY payer_name ORDER BY total_denied_billed DESC) AS is_top_by_dollars
    FROM (
        SELECT payer_name, denial_category, count(*) AS denial_count, sum(billed_amount) AS total_denied_billed
        FROM fact_claims {PAYER_JOIN} {REASON_JOIN} WHERE is_denied = 1 GROUP BY ALL)
"""

PROVIDER_PROCEDURE_DETAIL = f"""
    WITH kept AS (
        SELECT fact_claims.* FROM fact_claims {PAYER_JOIN} {DATE_JOIN}
        WHERE year = 2021 AND payer_type IN ('Private', 'Employer Trust'))
    SELECT 'provider' AS section, provider_name AS label, specialty AS detail, total_claims AS claim_count,
        denied_claims, denial_rate_pct, NULL::DECIMAL(38,2) AS total_paid
    FROM ({denial_rate_sql("provider_name, specialty", f"kept {PROVIDER_JOIN}")}) WHERE total_claims >= 50
    UNION ALL SELECT 'procedure', *, NULL FROM ({denial_rate_sql("cpt_code, description", f"kept {PROCEDURE_JOIN}")})
    UNION ALL SELECT 'aging', payment_aging_bucket, NULL, claim_count, NULL, NULL, total_paid FROM ({payment_aging_sql("kept")})
"""
