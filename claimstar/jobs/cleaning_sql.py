"""DuckDB reference queries for the cleaning jobs."""


def _parse_integer_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END AS {column}"


def _date(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    format_check = f"regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {trimmed} >= '0001'"
    return f"CASE WHEN {format_check} THEN TRY_CAST({trimmed} AS DATE) END AS {column}"


def _parse_money_sql(column: str) -> str:
    trimmed = f"trim({column}, ' ')"
    format_check = f"regexp_full_match({trimmed}, '[+-]?[0-9]*[.]?[0-9]*') AND regexp_matches({trimmed}, '[0-9]')"
    return f"CASE WHEN {format_check} THEN TRY_CAST({trimmed} AS DECIMAL(10,2)) END AS {column}"


_IDS = f"{_parse_integer_sql('provider_id')}, {_parse_integer_sql('payer_id')}"
_CODE = "nullif(trim(denial_code, ' '), '') AS denial_code"
_DATES = f"{_date('service_date')}, {_date('submitted_date')}, {_date('paid_date')}"
_AMOUNTS = f"{_parse_money_sql('billed_amount')}, {_parse_money_sql('allowed_amount')}, {_parse_money_sql('paid_amount')}"
_STATUS = """
    CASE translate(trim(claim_status, ' '), 'ADEGINOPV', 'adeginopv')
        WHEN 'paid' THEN 'Paid' WHEN 'denied' THEN 'Denied' WHEN 'pending' THEN 'Pending' WHEN 'voided' THEN 'Voided'
    END AS claim_status
"""

REJECTION_REASON = """
    coalesce(
        if(service_date IS NULL, 'Missing or unparseable service_date', NULL),
        if(billed_amount IS NULL, 'Non-numeric billed_amount', NULL),
        if(billed_amount <= 0, 'Non-positive billed_amount', NULL),
        if(submitted_date < service_date, 'submitted_date before service_date', NULL),
        if(claim_status IS NULL, 'Unrecognized claim_status', NULL))
"""


def deduplicate_sql(source: str, extra_keys: str = "") -> str:
    """Build SQL that deduplicates `source` by trimmed claim ID and any `extra_keys`, which need a leading comma."""
    return f"""
        SELECT * REPLACE (trim(r.claim_id, ' ') AS claim_id), count(*) OVER claim AS copies
        FROM ({source}) r
        WINDOW claim AS (PARTITION BY trim(r.claim_id, ' ') {extra_keys})
        QUALIFY 1 = row_number() OVER (claim ORDER BY
            r.claim_id, patient_id, provider_id, payer_id, cpt_code, denial_code, service_date, submitted_date,
            paid_date, billed_amount, allowed_amount, paid_amount, claim_status)
    """


def standardize_sql(source: str) -> str:
    """Build SQL that trims and casts the claim columns of `source`."""
    return f"""
        SELECT * REPLACE (
            trim(claim_id, ' ') AS claim_id, trim(patient_id, ' ') AS patient_id, trim(cpt_code, ' ') AS cpt_code,
            {_IDS}, {_CODE}, {_DATES}, {_AMOUNTS}, {_STATUS})
        FROM ({source})
    """


def fill_defaults_sql(source: str) -> str:
    """Build SQL that fills null denial codes and allowed and paid amounts in a typed `source` with defaults."""
    return f"""
        SELECT * REPLACE (
            coalesce(denial_code, 'NONE') AS denial_code,
            coalesce(allowed_amount, 0)::DECIMAL(10,2) AS allowed_amount,
            coalesce(paid_amount, 0)::DECIMAL(10,2) AS paid_amount)
        FROM ({source})
    """


def valid_claims_sql(source: str) -> str:
    """Build SQL that cleans a raw `source` and keeps the rows that pass row-level validation."""
    return f"""
        SELECT *, (claim_status = 'Denied')::INTEGER AS is_denied
        FROM ({fill_defaults_sql(standardize_sql(source))})
        WHERE {REJECTION_REASON} IS NULL AND submitted_date IS NOT NULL
    """


def _compare_raw_and_typed_sql(columns: str, typed_exprs: str) -> str:
    raw_exprs = ", ".join(f"{column} AS raw_{column}" for column in columns.split())
    return f"SELECT trim(claim_id, ' ') AS claim_id, {raw_exprs}, {typed_exprs} FROM raw_claims"


DEDUP_CLAIMS = deduplicate_sql("FROM raw_claims")
UNIQUE_RAW_CLAIMS = f"SELECT * EXCLUDE (copies) FROM ({DEDUP_CLAIMS})"
TYPED_CLAIMS = standardize_sql(UNIQUE_RAW_CLAIMS)
STANDARDIZE_CLAIMS = standardize_sql("FROM raw_claims")
CLEAN_CLAIMS = valid_claims_sql(UNIQUE_RAW_CLAIMS)

DEDUP_BY_KEY = """
    SELECT *, count(*) OVER (PARTITION BY provider_id) AS copies
    FROM provider_roster
    QUALIFY 1 = row_number() OVER (PARTITION BY provider_id ORDER BY provider_name, specialty, department)
"""

TRIM_TEXT = "SELECT trim(COLUMNS(*), ' ') FROM raw_claims"
BLANK_TO_NULL = _compare_raw_and_typed_sql("denial_code", _CODE)
SAFE_CAST_INT = _compare_raw_and_typed_sql("provider_id payer_id", _IDS)
SAFE_CAST_DATE = _compare_raw_and_typed_sql(
    "service_date submitted_date paid_date", _DATES
)
SAFE_CAST_MONEY = _compare_raw_and_typed_sql(
    "billed_amount allowed_amount paid_amount", _AMOUNTS
)
CANONICAL_STATUS = _compare_raw_and_typed_sql("claim_status", _STATUS)

REJECT_INVALID = f"""
    SELECT *, {REJECTION_REASON} AS rejection_reason FROM ({TYPED_CLAIMS}) WHERE rejection_reason NOTNULL
"""

ACCEPT_VALID = f"SELECT * FROM ({TYPED_CLAIMS}) WHERE {REJECTION_REASON} IS NULL AND submitted_date IS NOT NULL"
FILL_DEFAULTS = fill_defaults_sql(TYPED_CLAIMS)

DENIED_FLAG = f"""
    SELECT claim_id, claim_status, denial_code, (claim_status IS NOT DISTINCT FROM 'Denied')::INTEGER AS is_denied
    FROM ({TYPED_CLAIMS})
"""

# The quarantine log without the run timestamp.
QUARANTINED_CLAIMS = f"SELECT claim_id, rejection_reason FROM ({REJECT_INVALID})"
