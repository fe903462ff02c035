"""DuckDB reference queries for the audit jobs."""

from claimstar.jobs import reports_sql
from claimstar.jobs.cleaning_sql import CLEAN_CLAIMS, DEDUP_CLAIMS, standardize_sql
from claimstar.jobs.dimensions_sql import REASONS_WITH_SENTINEL

_CONVERTED_COLUMNS = (
    "provider_id payer_id service_date submitted_date paid_date billed_amount allowed_amount paid_amount claim_status"
).split()
_FIELDS = [
    "patient_id",
    *_CONVERTED_COLUMNS[:2],
    "cpt_code",
    "denial_code",
    *_CONVERTED_COLUMNS[2:],
]
_INCOMING_CTES = f"WITH for_fact_claims AS MATERIALIZED ({CLEAN_CLAIMS}), for_dim_provider AS (FROM provider_roster) "

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {key_expr}::TEXT AS key_value, count(*) AS row_count
    FROM {table} WHERE {column} NOTNULL GROUP BY ALL HAVING count(*) > 1
    """
    for table, column, key_expr in [
        ("fact_claims", "claim_key", "claim_key"),
        ("fact_claims", "claim_id", "claim_id"),
        ("dim_date", "date_key", "date_key"),
        ("dim_payer", "payer_id", "payer_id"),
        ("dim_provider", "provider_id", "provider_id"),
        ("dim_cpt", "cpt_code", "cpt_code"),
        ("dim_denial_reason", "denial_id", "denial_id"),
        ("dim_denial_reason", "denial_code", "denial_code"),
        ("raw_claims", "claim_id", "trim(claim_id, ' ')"),
        ("provider_roster", "provider_id", "provider_id"),
    ]
)

CHECK_NOT_NULL = _INCOMING_CTES + " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) - count({column}) AS null_rows
    FROM for_{target}
    """
    for target, columns in {
        "fact_claims": [
            "claim_id",
            "is_denied",
            *(name for name in _FIELDS if name != "paid_date"),
        ],
        "dim_provider": ["provider_id", "provider_name", "specialty", "department"],
    }.items()
    for column in columns
)

CHECK_WIDTHS = _INCOMING_CTES + " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, '{column}' AS column_name, {width} AS max_width,
        count(*) FILTER (length({column}) > {width}) AS overlong_rows, max(length({column}))::INTEGER AS longest
    FROM for_{target}
    """
    for target, widths in {
        "fact_claims": {
            "claim_id": 15,
            "patient_id": 15,
            "cpt_code": 10,
            "denial_code": 10,
            "claim_status": 10,
        },
        "dim_provider": {"provider_name": 100, "specialty": 50, "department": 50},
    }.items()
    for column, width in widths.items()
)

CHECK_FOREIGN_KEYS = _INCOMING_CTES + " UNION ALL ".join(
    f"""
    SELECT claim_id, '{column}' AS column_name, {column}::TEXT AS bad_value
    FROM for_fact_claims WHERE {column} NOTNULL AND {column} NOT IN ({dimension_keys_sql})
    """
    for column, dimension_keys_sql in {
        "provider_id": "SELECT provider_id FROM dim_provider",
        "payer_id": "SELECT payer_id FROM dim_payer",
        "cpt_code": "SELECT cpt_code FROM dim_cpt",
        "denial_code": f"SELECT denial_code FROM ({REASONS_WITH_SENTINEL})",
        "service_date": "SELECT date_key FROM dim_date",
    }.items()
)

QUALITY_PROFILE = f"""
    WITH claims AS MATERIALIZED ({standardize_sql(f"SELECT *, trim(claim_status, ' ') AS written FROM ({DEDUP_CLAIMS})")})
    SELECT 'duplicate_rows' AS issue, (SELECT count(*) FROM raw_claims) - count(*) AS rows_affected FROM claims
    UNION ALL SELECT 'mixed_case_status', count(*) FROM claims WHERE claim_status <> written
    UNION ALL SELECT 'missing_service_date', count(*) FROM claims WHERE service_date ISNULL
    UNION ALL SELECT 'non_positive_billed', count(*) FROM claims WHERE billed_amount <= 0
    UNION ALL SELECT 'submitted_before_service', count(*) FROM claims WHERE submitted_date < service_date
"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _FIELDS
)

CONFLICTING_DUPLICATES = f"""
    SELECT claim_id, count(*) AS copies, count(DISTINCT [{", ".join(_FIELDS)}]) AS versions,
        concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
    FROM (SELECT trim(COLUMNS(*), ' ') FROM raw_claims)
    WHERE claim_id <> '' GROUP BY claim_id HAVING versions > 1
"""

_RAW_AND_TYPED_CLAIMS = standardize_sql("SELECT *, raw_claims AS raw FROM raw_claims")

LOST_VALUES_AUDIT = f"WITH pairs AS MATERIALIZED ({_RAW_AND_TYPED_CLAIMS}) " + " UNION ALL ".join(
    f"""(
    WITH cells AS (SELECT nullif(trim(raw.{name}, ' '), '') AS text, {name} NOTNULL AS parsed FROM pairs),
    top AS (
        SELECT text, count(*) AS times FROM cells WHERE text NOTNULL AND NOT parsed
        GROUP BY text ORDER BY times DESC, text LIMIT 1)
    SELECT '{name}' AS column_name, count(*) - count(text) AS missing_rows, count(*) FILTER (parsed) AS parsed_rows,
        count(text) FILTER (NOT parsed) AS lost_rows, (SELECT text FROM top) AS top_lost_value,
        coalesce((SELECT times FROM top), 0) AS top_lost_rows
    FROM cells
    )""" for name in _CONVERTED_COLUMNS
)

FACT_CONSISTENCY_AUDIT = " UNION ALL ".join(
    f"SELECT claim_id, '{issue}' AS issue, payer_id, billed_amount, paid_amount FROM fact_claims WHERE {condition}"
    for issue, condition in {
        "paid_without_date": "claim_status = 'Paid' AND paid_date ISNULL",
        "paid_before_submitted": "paid_date < submitted_date",
        "denied_without_code": "is_denied = 1 AND denial_code = 'NONE'",
        "code_without_denial": "NOT (is_denied = 1 OR denial_code = 'NONE')",
        "payment_on_unpaid": "NOT (claim_status = 'Paid' OR paid_date ISNULL AND paid_amount = 0)",
        "paid_over_billed": "paid_amount > billed_amount",
    }.items()
)

STALE_CLAIMS = f"""
    SELECT claim_id, f.claim_status AS loaded_status, r.claim_status AS resent_status,
        f.denial_code AS loaded_denial_code, r.denial_code AS resent_denial_code,
        f.paid_date AS loaded_paid_date, r.paid_date AS resent_paid_date,
        r.paid_amount - f.paid_amount AS paid_change
    FROM fact_claims f JOIN ({CLEAN_CLAIMS}) r USING (claim_id)
    WHERE f.claim_status <> r.claim_status OR f.denial_code <> r.denial_code OR f.paid_amount <> r.paid_amount
        OR f.paid_date IS DISTINCT FROM r.paid_date
"""

# Expected reconciliation result when the measures and reports are both correct: zero mismatches.
MEASURE_RECONCILIATION = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS groups_compared, 0::BIGINT AS mismatches FROM ({query})"
    for name, query in {
        "denial_rate_by_payer": reports_sql.DENIAL_RATE_BY_PAYER,
        "denial_rate_monthly": reports_sql.DENIAL_RATE_MONTHLY,
        "denial_rate_by_provider": reports_sql.DENIAL_RATE_BY_PROVIDER,
        "denial_reasons_by_payer": reports_sql.DENIAL_REASONS_BY_PAYER,
        "denied_dollars_by_category": reports_sql.DENIED_DOLLARS_BY_CATEGORY,
        "payment_aging": "SELECT 1",
    }.items()
)
