"""DuckDB SQL equivalents of the streaming jobs' output after all available data is processed."""

from claimstar.jobs.cleaning_sql import (
    REJECTION_REASON,
    valid_claims_sql,
    standardize_sql,
)
from claimstar.jobs.loading_sql import LOADABLE_RECORDS
from claimstar.jobs.measures_sql import DENIED_COUNT, DENIED_DOLLARS
from claimstar.jobs.reports_sql import PAYER_JOIN, percent_sql

_DISTINCT_RECORDS = "SELECT DISTINCT * FROM claim_feed"
VALID_RECORDS = (
    f"SELECT * FROM ({valid_claims_sql(_DISTINCT_RECORDS)}) WHERE claim_id <> ''"
)
_IS_LATEST = "1 = row_number() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, record_id DESC)"
_UTC_DAY = "make_timestamp(epoch_us(changed_at))::DATE"

# The claims that the streaming load inserts, without their surrogate keys.
STREAMED_CLAIMS = f"""
    SELECT * EXCLUDE (record_id, batch_no, changed_at), record_id, batch_no
    FROM ({LOADABLE_RECORDS}) ANTI JOIN fact_claims USING (claim_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY batch_no, record_id)
"""

STREAM_CLAIM_STATUS = f"""
    SELECT claim_id, claim_status, denial_code, paid_amount, min(changed_at) OVER claim AS first_changed_at,
        changed_at AS last_changed_at, count(*) OVER claim AS versions, max(is_denied) OVER claim = 1 AS ever_denied
    FROM ({VALID_RECORDS}) WINDOW claim AS (PARTITION BY claim_id) QUALIFY {_IS_LATEST}
"""

STREAM_DENIAL_RATE = f"""
    SELECT payer_name, payer_type, count(*) AS total_claims, {DENIED_COUNT} AS denied_claims,
        {percent_sql(DENIED_COUNT, "count(*)")} AS denial_rate_pct, {DENIED_DOLLARS} AS total_denied_billed
    FROM (SELECT * FROM ({VALID_RECORDS}) QUALIFY {_IS_LATEST}) {PAYER_JOIN} GROUP BY payer_name, payer_type
"""

STREAM_QUALITY_WINDOWS = f"""
    SELECT {_UTC_DAY} AS change_date,
        coalesce({REJECTION_REASON}, if(submitted_date ISNULL, 'Missing or unparseable submitted_date', 'Accepted'))
            AS outcome,
        count(*) AS record_count, coalesce(sum(billed_amount), 0) AS total_billed
    FROM ({standardize_sql(_DISTINCT_RECORDS)}) GROUP BY ALL
"""

STREAM_DENIAL_ALERTS = f"""
    WITH windows AS (
        SELECT payer_id, window_start, count(*) AS decisions, {DENIED_COUNT} AS denials
        FROM (
            SELECT *, date_trunc('week', {_UTC_DAY})::DATE - unnest([0, 7, 14, 21]) AS window_start
            FROM ({valid_claims_sql(_DISTINCT_RECORDS)}) WHERE claim_status IN ('Paid', 'Denied') AND payer_id NOTNULL)
        GROUP BY ALL),
    history AS (
        SELECT payer_id, count(*) AS decided, count(*) FILTER (claim_status = 'Denied') AS denied
        FROM fact_claims WHERE claim_status IN ('Paid', 'Denied') GROUP BY ALL)
    SELECT windows.*, denied / decided AS baseline_rate,
        coalesce(decisions >= 50 AND 2 * denials * decided > 3 * denied * decisions, false) AS is_alert
    FROM windows LEFT JOIN history USING (payer_id)
"""

STREAM_OVERDUE_CLAIMS = f"""
    WITH records AS MATERIALIZED ({VALID_RECORDS}),
    waits AS (
        SELECT claim_id, payer_id, billed_amount, changed_at AS pending_since,
            changed_at + INTERVAL 1080 HOURS AS due_at
        FROM records WHERE claim_status = 'Pending'
        QUALIFY 1 = row_number() OVER (PARTITION BY claim_id ORDER BY changed_at, record_id))
    SELECT * FROM (
        SELECT *, (
            SELECT min(changed_at) FROM records r
            WHERE r.claim_id = w.claim_id AND claim_status <> 'Pending' AND changed_at >= pending_since) AS decided_at
        FROM waits w)
    WHERE due_at < (SELECT max(changed_at) FROM records) AND (decided_at ISNULL OR decided_at > due_at)
"""
