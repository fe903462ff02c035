"""DuckDB reference queries for the analysis jobs. Queries for approximate jobs return exact values."""

from claimstar.jobs.cleaning_sql import valid_claims_sql
from claimstar.jobs.dashboard_sql import STAR_JOIN
from claimstar.jobs.measures_sql import DENIED_COUNT, DENIED_DOLLARS, DENIAL_RATE_EXPR
from claimstar.jobs.reports_sql import (
    DATE_JOIN,
    PAYER_JOIN,
    PROVIDER_JOIN,
    aging_bucket,
    percent_sql,
)

DENIAL_PRIORITY_LIST = f"""
    WITH pairs AS (
        SELECT payer_name, denial_code, count(*) AS denial_count, sum(billed_amount) AS total_denied_billed
        FROM fact_claims {PAYER_JOIN} WHERE is_denied = 1 GROUP BY ALL)
    SELECT *,
        (SELECT 1 + count(*) FROM pairs WHERE total_denied_billed > own.total_denied_billed) AS dollar_rank,
        (SELECT 1 + count(*) FROM pairs WHERE denial_count > own.denial_count) AS count_rank,
        (SELECT sum(total_denied_billed)::DOUBLE FROM pairs WHERE total_denied_billed >= own.total_denied_billed)
            / (SELECT nullif(sum(total_denied_billed)::DOUBLE, 0) FROM pairs) AS cumulative_share
    FROM pairs own
"""

SCRUB_RULE_CANDIDATES = f"""
    WITH pairs AS (
        SELECT payer_id, cpt_code, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
            {DENIED_DOLLARS} AS total_denied_billed
        FROM fact_claims GROUP BY ALL),
    codes AS (
        SELECT payer_id, cpt_code, denial_code AS top_denial_code, count(*) AS top_code_denials
        FROM fact_claims WHERE is_denied = 1 GROUP BY payer_id, cpt_code, denial_code
        QUALIFY 1 = row_number() OVER (PARTITION BY payer_id, cpt_code ORDER BY count(*) DESC, denial_code))
    SELECT *, total_claims >= 50 AND denied_claims * (SELECT count(*) FROM fact_claims)
        > total_claims * (SELECT {DENIED_COUNT} FROM fact_claims) AS is_candidate
    FROM pairs JOIN codes USING (payer_id, cpt_code)
"""

LATE_FILING_IMPACT = f"""
    SELECT payer_id, filed_after, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
        {percent_sql(DENIED_COUNT, "count(*)")} AS denial_rate_pct, {DENIED_DOLLARS} AS total_denied_billed
    FROM (SELECT *, greatest(submitted_date - service_date, 0) AS waited FROM fact_claims)
    ASOF JOIN (VALUES
        (0, '0-7 days'), (8, '8-14 days'), (15, '15-30 days'), (31, '31-60 days'), (61, '61-90 days'),
        (91, '91-120 days'), (121, '121-180 days'), (181, '181-365 days'), (366, '366+ days')
    ) bands(first_day, filed_after) ON waited >= first_day
    GROUP BY payer_id, filed_after
"""

_DRILL_STEPS = "".join(
    f""",
    step_{depth} AS (
        SELECT payer_name, {depth} AS depth, position, attributes[position] AS attribute_value,
            count(*) AS denial_count, sum(billed_amount) AS total_denied_billed
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS position FROM rows_{depth - 1})
        WHERE NOT list_contains(used, position) GROUP BY payer_name, position, attribute_value
        QUALIFY 1 = row_number() OVER (
            PARTITION BY payer_name ORDER BY sum(billed_amount) DESC, position, attribute_value)),
    rows_{depth} AS MATERIALIZED (
        SELECT payer_name, billed_amount, attributes, list_append(used, position) AS used
        FROM rows_{depth - 1} JOIN step_{depth} USING (payer_name) WHERE attributes[position] = attribute_value)"""
    for depth in (1, 2, 3, 4)
)

DENIAL_DRILLDOWN = f"""
    WITH rows_0 AS MATERIALIZED (
        SELECT payer_name, billed_amount, [denial_category, category, specialty, department] AS attributes,
            []::INTEGER[] AS used
        FROM ({STAR_JOIN}) WHERE is_denied = 1) {_DRILL_STEPS}
    SELECT payer_name, depth, ['denial_category', 'category', 'specialty', 'department'][position] AS attribute,
        attribute_value, denial_count, total_denied_billed
    FROM (FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3 UNION ALL FROM step_4)
"""

DENIAL_HOTSPOTS = f"""
    SELECT * FROM (
        SELECT provider_id, payer_id, denial_code, count(*) AS denial_count,
            (SELECT {DENIED_COUNT} FROM fact_claims) AS all_denials
        FROM fact_claims WHERE is_denied = 1 GROUP BY provider_id, payer_id, denial_code)
    WHERE 1000 * denial_count >= all_denials
"""

PAYER_EXCESS_DENIALS = f"""
    SELECT payer_id, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
        {DENIED_DOLLARS} AS total_denied_billed, fsum(rate) AS expected_denials,
        fsum(rate * billed_amount) AS expected_denied_billed,
        {DENIED_COUNT} / nullif(fsum(rate), 0) AS observed_to_expected
    FROM fact_claims JOIN (SELECT cpt_code, {DENIAL_RATE_EXPR} AS rate FROM fact_claims GROUP BY ALL) USING (cpt_code)
    GROUP BY ALL
"""

PROVIDER_PEER_OUTLIERS = f"""
    WITH providers AS (
        SELECT provider_id, specialty, count(*) AS claims, {DENIED_COUNT} AS denials
        FROM fact_claims {PROVIDER_JOIN} GROUP BY ALL),
    compared AS (
        SELECT provider_id, specialty, claims AS total_claims, denials / claims AS denial_rate,
            coalesce(sum(claims) OVER peers, 0)::BIGINT AS peer_claims,
            sum(denials) OVER peers / sum(claims) OVER peers AS peer_rate
        FROM providers
        WINDOW peers AS (
            PARTITION BY specialty ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
    SELECT *, (denial_rate - peer_rate) / nullif(sqrt(peer_rate * (1 - peer_rate) / total_claims), 0) AS z_score,
        rank() OVER (PARTITION BY specialty ORDER BY denial_rate DESC) AS specialty_rank
    FROM compared WHERE total_claims >= 50
"""

_FACTOR_KEYS = {"payer": "payer_id", "procedure": "cpt_code", "provider": "provider_id"}


def _factor_update_sql(dimension: str, iteration: int) -> str:
    names = list(_FACTOR_KEYS)
    ctes = {
        name: f"{name}_{iteration if names.index(name) < names.index(dimension) else iteration - 1}"
        for name in names
    }
    first, second = (name for name in names if name != dimension)
    return f"""
        {dimension}_{iteration} AS MATERIALIZED (
            SELECT {_FACTOR_KEYS[dimension]}, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
                ({DENIED_COUNT} + 1) / ((FROM overall) * fsum(a.factor * b.factor) + 1) AS factor
            FROM fact_claims
            JOIN {ctes[first]} a USING ({_FACTOR_KEYS[first]}) JOIN {ctes[second]} b USING ({_FACTOR_KEYS[second]})
            GROUP BY {_FACTOR_KEYS[dimension]})
    """


ADJUSTED_DENIAL_FACTORS = f"""
    WITH overall AS (SELECT {DENIAL_RATE_EXPR} FROM fact_claims),
    procedure_0 AS (SELECT DISTINCT cpt_code, 1::DOUBLE AS factor FROM fact_claims),
    provider_0 AS (SELECT DISTINCT provider_id, 1::DOUBLE AS factor FROM fact_claims),
    {",".join(_factor_update_sql(dimension, iteration) for iteration in range(1, 11) for dimension in _FACTOR_KEYS)}
    SELECT 'payer' AS dimension, payer_id::TEXT AS member_key, * EXCLUDE (payer_id) FROM payer_10
    UNION ALL SELECT 'procedure', * FROM procedure_10
    UNION ALL SELECT 'provider', provider_id::TEXT, * EXCLUDE (provider_id) FROM provider_10
"""

ROLLING_DENIAL_RATE = f"""
    WITH daily AS (
        SELECT payer_id, service_date, count(*) AS claims, {DENIED_COUNT} AS denials FROM fact_claims GROUP BY ALL),
    spans AS (SELECT payer_id, min(service_date) AS first_day, max(service_date) AS last_day FROM daily GROUP BY ALL)
    SELECT s.payer_id, date_key, coalesce(sum(claims), 0)::BIGINT AS total_claims,
        coalesce(sum(denials), 0)::BIGINT AS denied_claims,
        if(sum(claims) >= 50, sum(denials) / sum(claims), NULL) AS rate_min_volume
    FROM spans s JOIN dim_date ON date_key BETWEEN first_day AND last_day
    LEFT JOIN daily d ON d.payer_id = s.payer_id AND service_date BETWEEN date_key - 29 AND date_key
    GROUP BY ALL
"""

DENIAL_RATE_CHANGE_BREAKDOWN = f"""
    WITH months AS (
        SELECT date_trunc('month', service_date)::DATE AS service_month, payer_name, {DENIAL_RATE_EXPR} AS rate,
            count(*) / sum(count(*)) OVER (PARTITION BY service_month) AS share
        FROM fact_claims {PAYER_JOIN} {DATE_JOIN} GROUP BY service_month, payer_name),
    priors AS (SELECT * REPLACE ((service_month + INTERVAL 1 MONTH)::DATE AS service_month) FROM months)
    SELECT service_month, payer_name, coalesce(m.share, 0) AS claim_share, coalesce(p.share, 0) AS prior_share,
        m.rate AS denial_rate, p.rate AS prior_rate,
        coalesce((m.rate - p.rate) * (m.share + p.share) / 2, 0) AS rate_effect,
        coalesce(m.rate * m.share, 0) - coalesce(p.rate * p.share, 0) - rate_effect AS mix_effect
    FROM months m FULL JOIN priors p USING (service_month, payer_name)
    WHERE service_month IN (SELECT service_month FROM months INTERSECT SELECT service_month FROM priors)
"""

CLAIM_STATUS_TRANSITIONS = f"""
    WITH entries AS (
        FROM ({valid_claims_sql("FROM claim_feed UNION FROM claim_resends")}) WHERE claim_id <> ''
        QUALIFY claim_status IS DISTINCT FROM
            lag(claim_status) OVER (PARTITION BY claim_id ORDER BY changed_at, record_id))
    SELECT from_status, to_status, count(*) AS transitions, avg(days) AS avg_days, max(days) AS max_days
    FROM (
        SELECT lag(claim_status) OVER claim AS from_status, claim_status AS to_status,
            (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER claim)) / 86400000000 AS days
        FROM entries WINDOW claim AS (PARTITION BY claim_id ORDER BY changed_at, record_id))
    WHERE from_status NOTNULL GROUP BY ALL
"""

PENDING_CLAIMS_AGING = f"""
    SELECT payer_name, {aging_bucket("as_of_date - submitted_date")} AS aging_bucket, as_of_date,
        count(*) AS claim_count, sum(billed_amount) AS total_billed,
        max(as_of_date - submitted_date)::INTEGER AS oldest_days
    FROM (SELECT *, max(submitted_date) OVER () AS as_of_date FROM fact_claims) {PAYER_JOIN}
    WHERE claim_status = 'Pending' GROUP BY ALL
"""

_CLOSED_CLAIMS = """
    SELECT *, CASE WHEN claim_status <> 'Pending' THEN coalesce(
        (SELECT min(decided_date) FROM claim_decisions d
            WHERE d.claim_key = f.claim_key AND decided_date >= submitted_date AND decided_date <> '2099-12-31'),
        if(claim_status = 'Paid' AND paid_date >= submitted_date, paid_date, submitted_date)) END AS closed_date
    FROM fact_claims f WHERE submitted_date <= '2021-12-31'
"""

RECEIVABLES_BALANCE = f"""
    WITH claims AS (
        SELECT payer_id, sum(billed_amount) AS dollars, date_trunc('month', submitted_date)::DATE AS opened,
            date_trunc('month', closed_date)::DATE AS closed
        FROM ({_CLOSED_CLAIMS}) GROUP BY ALL),
    months AS (
        SELECT payer_id, unnest(generate_series(min(opened), DATE '2021-12-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM claims GROUP BY payer_id)
    SELECT payer_id, month_start,
        coalesce(sum(dollars) FILTER (opened = month_start), 0) AS submitted_billed,
        coalesce(sum(dollars) FILTER (closed = month_start), 0) AS settled_billed,
        coalesce(sum(dollars) FILTER (closed ISNULL OR closed > month_start), 0) AS outstanding_billed,
        outstanding_billed::DOUBLE
            * (last_day(month_start) - greatest((month_start - INTERVAL 2 MONTH)::DATE, min(opened)) + 1)
            / nullif(sum(dollars) FILTER (opened >= month_start - INTERVAL 2 MONTH)::DOUBLE, 0) AS days_outstanding
    FROM months JOIN claims USING (payer_id) WHERE opened <= month_start GROUP BY payer_id, month_start
"""

DENIAL_DEVELOPMENT = f"""
    WITH claims AS (
        SELECT *, date_trunc('month', service_date)::DATE AS service_month,
            unnest(range(date_diff('month', service_month, DATE '2021-12-01') + 1))::INTEGER AS age_months
        FROM ({_CLOSED_CLAIMS}) WHERE service_date <= '2021-12-31'),
    seen AS (
        SELECT *, last_day(service_month + to_months(age_months)) AS cut_off,
            submitted_date <= cut_off AS is_submitted, coalesce(closed_date <= cut_off, false) AS is_closed
        FROM claims)
    SELECT payer_id, service_month, age_months, count(*) FILTER (is_submitted) AS submitted_claims,
        count(*) FILTER (is_submitted AND NOT is_closed) AS open_claims,
        count(*) FILTER (is_closed AND is_denied = 1) AS denied_claims,
        coalesce(sum(billed_amount) FILTER (is_closed AND is_denied = 1), 0) AS total_denied_billed,
        coalesce(denied_claims / nullif(submitted_claims, 0), 0) AS denial_rate
    FROM seen GROUP BY payer_id, service_month, age_months
"""

REVENUE_WATERFALL = """
    SELECT payer_id, coalesce(sum(billed_amount), 0) AS total_billed,
        coalesce(sum(billed_amount) FILTER (claim_status = 'Denied'), 0) AS denied_billed,
        coalesce(sum(billed_amount) FILTER (claim_status = 'Pending'), 0) AS pending_billed,
        coalesce(sum(billed_amount) FILTER (claim_status NOT IN ('Denied', 'Pending', 'Paid')), 0) AS other_billed,
        coalesce(sum(billed_amount - allowed_amount) FILTER (claim_status = 'Paid'), 0) AS contractual_discount,
        coalesce(sum(allowed_amount - paid_amount) FILTER (claim_status = 'Paid'), 0) AS allowed_unpaid,
        coalesce(sum(paid_amount) FILTER (claim_status = 'Paid'), 0) AS collected,
        coalesce(sum(paid_amount) FILTER (claim_status <> 'Paid'), 0) AS paid_on_other_statuses,
        collected::DOUBLE / nullif(sum(allowed_amount) FILTER (claim_status = 'Paid'), 0)::DOUBLE AS net_collection_rate
    FROM fact_claims GROUP BY ROLLUP (payer_id)
"""

UNDERPAID_CLAIMS = """
    WITH compared AS (
        SELECT *, (100 * billed_amount)::BIGINT AS billed, (100 * paid_amount)::BIGINT AS paid,
            count(*) OVER pair AS pair_claims, sum(paid) OVER pair / sum(billed) OVER pair AS pair_share,
            count(*) OVER payer AS payer_claims, sum(paid) OVER payer / sum(billed) OVER payer AS payer_share,
            (pair_claims * pair_share + 5 * payer_share) / (pair_claims + 5) AS blended
        FROM fact_claims WHERE claim_status = 'Paid' AND billed_amount > 0
        WINDOW pair AS (PARTITION BY payer_id, cpt_code), payer AS (PARTITION BY payer_id))
    SELECT claim_id, payer_id, cpt_code, billed_amount, paid_amount,
        (floor(billed * blended + 0.5)::BIGINT * 0.01)::DECIMAL(22,2) AS expected_paid,
        (expected_paid - paid_amount)::DECIMAL(22,2) AS shortfall, pair_claims, payer_claims
    FROM compared WHERE paid_amount < 0.8 * expected_paid
"""

DENIAL_RECOVERY = """
    SELECT d.claim_id, d.denial_code, d.billed_amount, p.claim_id AS recovered_by, p.paid_amount AS recovered_amount,
        (p.submitted_date - d.submitted_date)::INTEGER AS days_to_rebill
    FROM (FROM fact_claims WHERE is_denied = 1) d
    LEFT JOIN (FROM fact_claims WHERE claim_status = 'Paid') p
        ON p.patient_id = d.patient_id AND p.provider_id = d.provider_id AND p.cpt_code = d.cpt_code
        AND p.service_date = d.service_date AND p.submitted_date > d.submitted_date
    QUALIFY 1 = row_number() OVER (PARTITION BY d.claim_key ORDER BY p.submitted_date, p.claim_key)
"""

REBILL_CLUSTERS = """
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT a.claim_key AS source, b.claim_key AS target
        FROM fact_claims a JOIN fact_claims b USING (patient_id, service_date)
        WHERE a.claim_key <> b.claim_key AND (a.provider_id = b.provider_id)::INT + (a.cpt_code = b.cpt_code)::INT
            + (a.billed_amount = b.billed_amount)::INT >= 2),
    reach AS (FROM links UNION SELECT r.source, l.target FROM reach r JOIN links l ON l.source = r.target)
    SELECT claim_id, claim_status, cluster_key, cluster_size,
        row_number() OVER (PARTITION BY cluster_key ORDER BY submitted_date, claim_key) AS attempt_no
    FROM (SELECT source, min(target) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY ALL)
    JOIN fact_claims ON claim_key = source
"""

EXACT_PATIENT_COUNTS = """
    SELECT payer_id, date_trunc('month', service_date)::DATE AS service_month, count(*) AS total_claims,
        count(DISTINCT patient_id) AS patients, count(DISTINCT patient_id) FILTER (is_denied = 1) AS denied_patients
    FROM fact_claims GROUP BY CUBE (payer_id, service_month)
"""

SORTED_PAYMENT_METRICS = """
    SELECT metric, payer_id, list(value ORDER BY value) AS sorted_values
    FROM (
        SELECT 'days_to_payment' AS metric, payer_id, (paid_date - submitted_date)::DECIMAL(10,2) AS value
        FROM fact_claims WHERE claim_status = 'Paid' AND paid_date NOTNULL
        UNION ALL SELECT 'denied_billed', payer_id, billed_amount FROM fact_claims WHERE is_denied = 1)
    GROUP BY GROUPING SETS ((metric, payer_id), (metric))
"""
