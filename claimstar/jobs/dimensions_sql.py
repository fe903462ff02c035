"""DuckDB reference queries for the dimension jobs."""

from claimstar.jobs.cleaning_sql import STANDARDIZE_CLAIMS
from claimstar.jobs.staging_sql import STAGED_ROWS

REASONS_WITH_SENTINEL = """
    SELECT * FROM dim_denial_reason WHERE denial_code <> 'NONE'
    UNION ALL SELECT 0, 'NONE', 'Not Denied', 'Claim was not denied'
"""

_PROVIDER_CONSTRAINTS = "length(provider_name) <= 100 AND length(specialty) <= 50 AND length(department) <= 50"


def _insert_missing_sql(
    target_sql: str, staged_sql: str, key: str, constraints: str
) -> str:
    return f"""
        WITH stored AS ({target_sql}), staged AS ({staged_sql})
        SELECT *, false AS inserted FROM stored
        UNION ALL
        SELECT *, true FROM staged s
        WHERE {constraints} AND {key} NOT IN (SELECT {key} FROM stored)
            AND 1 = (SELECT count(*) FROM staged other WHERE other.{key} = s.{key})
    """


_PROVIDERS = _insert_missing_sql(
    "FROM dim_provider",
    STAGED_ROWS["dim_provider"],
    "provider_id",
    _PROVIDER_CONSTRAINTS,
)
_PAYERS = _insert_missing_sql(
    "FROM dim_payer",
    STAGED_ROWS["dim_payer"],
    "payer_id",
    "length(payer_name) <= 100 AND length(payer_type) <= 30",
)
_PROCEDURES = _insert_missing_sql(
    "FROM dim_cpt",
    STAGED_ROWS["dim_cpt"],
    "cpt_code",
    "length(cpt_code) <= 10 AND length(description) <= 150 AND length(category) <= 30",
)
_REASONS = _insert_missing_sql(
    REASONS_WITH_SENTINEL,
    STAGED_ROWS["dim_denial_reason"],
    "denial_code",
    """length(denial_code) <= 10 AND length(denial_category) <= 30 AND length(denial_description) <= 150
        AND denial_id NOT IN (SELECT denial_id FROM stored)
        AND 1 = (SELECT count(*) FROM staged other WHERE other.denial_id = s.denial_id)""",
)
_DAYS_AS_TEXT = _insert_missing_sql(
    "FROM dim_date",
    STAGED_ROWS["dim_date"],
    "date_key",
    """length(month_name) <= 10 AND length(weekday_name) <= 10
        AND day NOTNULL AND month NOTNULL AND quarter NOTNULL AND year NOTNULL""",
)
_DAYS = f"SELECT * REPLACE ((is_weekend IS NOT DISTINCT FROM 'True')::INTEGER AS is_weekend) FROM ({_DAYS_AS_TEXT})"

LOAD_DIMENSIONS = f"""
    SELECT 'dim_date' AS dimension, date_key::TEXT AS member_key, weekday_name AS label, is_weekend, inserted
    FROM ({_DAYS})
    UNION ALL SELECT 'dim_provider', provider_id::TEXT, provider_name, NULL, inserted FROM ({_PROVIDERS})
    UNION ALL SELECT 'dim_payer', payer_id::TEXT, payer_name, NULL, inserted FROM ({_PAYERS})
    UNION ALL SELECT 'dim_cpt', cpt_code, description, NULL, inserted FROM ({_PROCEDURES})
    UNION ALL SELECT 'dim_denial_reason', denial_code, denial_description, NULL, inserted FROM ({_REASONS})
"""

DIM_DATE_LOAD = f"""
    SELECT *, (SELECT count(*) FROM ({STANDARDIZE_CLAIMS}) WHERE service_date = date_key) AS raw_rows FROM ({_DAYS})
"""

DIM_INSERT_MISSING = _insert_missing_sql(
    "FROM dim_provider", "FROM provider_roster", "provider_id", _PROVIDER_CONSTRAINTS
)

UPSERT_PROVIDERS = f"""
    WITH usable AS (
        SELECT * FROM (SELECT DISTINCT * FROM provider_roster)
        QUALIFY count(*) OVER (PARTITION BY provider_id) = 1 AND provider_id NOTNULL AND {_PROVIDER_CONSTRAINTS}),
    changed AS (FROM usable EXCEPT FROM dim_provider)
    SELECT *, if(provider_id IN (SELECT provider_id FROM dim_provider), 'updated', 'inserted') AS action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM dim_provider ANTI JOIN changed USING (provider_id)
"""

CALENDAR_DIMENSION = """
    WITH days AS (
        SELECT unnest(generate_series(min(date_key), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date_key
        FROM dim_date)
    SELECT date_key, day(date_key)::TINYINT AS day, month(date_key)::TINYINT AS month,
        monthname(date_key) AS month_name, quarter(date_key)::TINYINT AS quarter, year(date_key)::SMALLINT AS year,
        dayname(date_key) AS weekday_name, (isodow(date_key) >= 6)::INTEGER AS is_weekend
    FROM days ANTI JOIN dim_date USING (date_key)
"""

DIM_SENTINEL_MEMBER = f"""
    SELECT *, (SELECT count(*) FROM fact_claims f WHERE f.denial_code = r.denial_code) AS claim_count
    FROM ({REASONS_WITH_SENTINEL}) r
"""
