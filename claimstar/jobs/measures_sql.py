"""DuckDB SQL equivalents of the measure jobs."""

from claimstar.jobs.reports_sql import (
    DATE_JOIN,
    PAYER_JOIN,
    PROCEDURE_JOIN,
    PROVIDER_JOIN,
    REASON_JOIN,
)

DENIED_COUNT = "count(*) FILTER (is_denied = 1)"
DENIAL_RATE_EXPR = "coalesce(avg((is_denied = 1)::INTEGER), 0)"
PAID_COUNT = "count(*) FILTER (claim_status = 'Paid')"
PENDING_COUNT = "count(*) FILTER (claim_status = 'Pending')"
DENIED_DOLLARS = "coalesce(sum(billed_amount) FILTER (is_denied = 1), 0)"
AVG_DAYS_TO_PAYMENT_EXPR = (
    "avg(paid_date - submitted_date) FILTER (claim_status = 'Paid')"
)

CORE_MEASURES = f"""
    count(*) AS total_claims, {DENIED_COUNT} AS denied_claims, {DENIAL_RATE_EXPR} AS denial_rate,
    {PAID_COUNT} AS paid_claims, {PENDING_COUNT} AS pending_claims,
    coalesce(sum(billed_amount), 0) AS total_billed, {DENIED_DOLLARS} AS total_denied_billed,
    coalesce(sum(paid_amount), 0) AS total_paid, {AVG_DAYS_TO_PAYMENT_EXPR} AS avg_days_to_payment
"""


def share(numerator: str, denominator: str) -> str:
    """Build a SQL expression for an unrounded ratio that is 0 when the denominator is 0."""
    return f"coalesce({numerator}::DOUBLE / nullif({denominator}::DOUBLE, 0), 0)"


TOTAL_CLAIMS = f"SELECT year, month, count(*) AS total_claims FROM fact_claims {DATE_JOIN} GROUP BY ALL"

DENIED_CLAIMS = f"""
    SELECT payer_name, denial_code, {DENIED_COUNT} AS denied_claims FROM fact_claims {PAYER_JOIN} GROUP BY ALL
"""

DENIAL_RATE = f"SELECT department, payer_type, {DENIAL_RATE_EXPR} AS denial_rate FROM fact_claims {PAYER_JOIN} {PROVIDER_JOIN} GROUP BY ALL"

PAID_CLAIMS = f"""
    SELECT payer_name, count(*) FILTER (claim_status = 'Denied') AS total_claims, {PAID_COUNT} AS paid_claims
    FROM fact_claims {PAYER_JOIN} GROUP BY ALL HAVING total_claims > 0
"""

PENDING_CLAIMS = f"""
    SELECT payer_name, year, {PENDING_COUNT} AS pending_claims FROM fact_claims {PAYER_JOIN} {DATE_JOIN} GROUP BY ALL
"""

TOTAL_BILLED = f"""
    SELECT category, year, sum(billed_amount) AS total_billed FROM fact_claims {PROCEDURE_JOIN} {DATE_JOIN} GROUP BY ALL
"""

TOTAL_DENIED_BILLED = f"""
    SELECT specialty, denial_category, {DENIED_DOLLARS} AS total_denied_billed
    FROM fact_claims {PROVIDER_JOIN} {REASON_JOIN} GROUP BY ALL
"""

TOTAL_PAID = f"SELECT payer_type, claim_status, sum(paid_amount) AS total_paid FROM fact_claims {PAYER_JOIN} GROUP BY ALL"

AVG_DAYS_TO_PAYMENT = f"SELECT payer_name, {AVG_DAYS_TO_PAYMENT_EXPR} AS avg_days_to_payment FROM fact_claims {PAYER_JOIN} GROUP BY ALL"

SLICED_MEASURES = f"""
    WITH any_status AS (
        SELECT * FROM fact_claims {PAYER_JOIN} {REASON_JOIN} {DATE_JOIN}
        WHERE year = 2021 AND payer_type IN ('Private', 'Public Assistance')
            AND denial_category IN ('Not Denied', 'Billing Error', 'Approval Missing'))
    SELECT * REPLACE (
        (SELECT {PAID_COUNT} FROM any_status WHERE payer_name = own.payer_name) AS paid_claims,
        (SELECT {PENDING_COUNT} FROM any_status WHERE payer_name = own.payer_name) AS pending_claims)
    FROM (
        SELECT payer_name, claim_status, {CORE_MEASURES}
        FROM any_status WHERE claim_status IN ('Paid', 'Denied') GROUP BY ALL) own
"""

DENIAL_RATE_MOM_CHANGE = f"""
    WITH months AS (
        SELECT payer_name, year, month, count(*) AS total_claims, {DENIAL_RATE_EXPR} AS denial_rate
        FROM fact_claims {PAYER_JOIN} {DATE_JOIN} GROUP BY ALL)
    SELECT own.*, prior.denial_rate AS prior_rate, own.denial_rate - coalesce(prior.denial_rate, 0) AS mom_change
    FROM months own LEFT JOIN months prior
        ON prior.payer_name = own.payer_name AND (own.year - prior.year) * 12 + own.month - prior.month = 1
    WHERE own.year = 2021
"""

DENIAL_RATE_PRIOR_PERIOD = f"""
    WITH days AS (
        SELECT payer_type, service_date, count(*) AS claims, {DENIED_COUNT} AS denials
        FROM fact_claims {PAYER_JOIN} {DATE_JOIN} GROUP BY ALL),
    periods AS (
        SELECT payer_type, grain, date_trunc(grain, service_date)::DATE AS period_start,
            sum(claims)::BIGINT AS total_claims, sum(denials) / sum(claims) AS denial_rate
        FROM (SELECT *, unnest(['day', 'quarter', 'year']) AS grain FROM days) GROUP BY ALL)
    SELECT p.*, coalesce(sum(claims), 0)::BIGINT AS prior_claims, sum(denials) / sum(claims) AS prior_rate
    FROM periods p LEFT JOIN days d
        ON d.payer_type = p.payer_type AND service_date >= period_start - INTERVAL 1 MONTH
        AND service_date < period_start - INTERVAL 1 MONTH + ('1 ' || grain)::INTERVAL
    GROUP BY ALL
"""

SHARE_OF_DENIED_DOLLARS = f"""
    WITH claims AS (SELECT * FROM fact_claims {PAYER_JOIN} {REASON_JOIN} {DATE_JOIN} WHERE year = 2021),
    payers AS (SELECT payer_name, {DENIED_DOLLARS} AS all_reasons_denied_billed FROM claims GROUP BY ALL)
    SELECT *, {share("total_denied_billed", "all_reasons_denied_billed")} AS share_of_denied_dollars
    FROM (
        SELECT payer_name, denial_category, {DENIED_DOLLARS} AS total_denied_billed FROM claims
        WHERE denial_category IN ('Approval Missing', 'Clinical Basis', 'Billing Error') GROUP BY ALL)
    JOIN payers USING (payer_name)
"""

PROVIDER_RATE_MIN_VOLUME = f"""
    SELECT provider_name, year, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
        if(count(*) >= 50, {DENIAL_RATE_EXPR}, NULL) AS rate_min_volume
    FROM fact_claims {PROVIDER_JOIN} {DATE_JOIN} GROUP BY GROUPING SETS ((provider_name, year), (provider_name))
"""

_GROUP_COLUMNS = "year, quarter, payer_type, specialty, category"

EVALUATE_MEASURES = f"""
    WITH claims AS MATERIALIZED (
        SELECT *, claim_status IN ('Paid', 'Denied') AS has_status,
            denial_category IN ('Not Denied', 'Billing Error', 'Approval Missing') AS has_reason
        FROM fact_claims {PAYER_JOIN} {PROVIDER_JOIN} {PROCEDURE_JOIN} {REASON_JOIN} {DATE_JOIN}),
    own AS (SELECT {_GROUP_COLUMNS}, {CORE_MEASURES} FROM claims WHERE has_status AND has_reason AND year = 2021 GROUP BY ALL),
    any_status AS (
        SELECT {_GROUP_COLUMNS}, {PAID_COUNT} AS paid, {PENDING_COUNT} AS pending FROM claims WHERE has_reason GROUP BY ALL),
    any_reason AS (SELECT {_GROUP_COLUMNS}, {DENIED_DOLLARS} AS dollars FROM claims WHERE has_status GROUP BY ALL),
    prior AS (
        SELECT year(later) AS year, quarter(later) AS quarter, payer_type, specialty, category, {DENIAL_RATE_EXPR} AS prior_rate
        FROM (SELECT * EXCLUDE (year, quarter), service_date + INTERVAL 1 MONTH AS later FROM claims)
        WHERE has_status AND has_reason GROUP BY ALL)
    SELECT own.* REPLACE (paid AS paid_claims, pending AS pending_claims),
        prior_rate, denial_rate - coalesce(prior_rate, 0) AS mom_change,
        {share("total_denied_billed", "dollars")} AS share_of_denied_dollars,
        if(total_claims >= 50, denial_rate, NULL) AS rate_min_volume
    FROM own NATURAL JOIN any_status NATURAL JOIN any_reason NATURAL LEFT JOIN prior
"""
