"""DuckDB SQL equivalents of the staging jobs."""

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

_CLAIM_FIELDS = dict.fromkeys(
    "claim_id patient_id provider_id payer_id cpt_code denial_code service_date submitted_date paid_date "
    "billed_amount allowed_amount paid_amount claim_status".split(),
    "TEXT",
)

_DIMENSION_FIELDS = {
    "dim_payer": {"payer_id": "BIGINT", "payer_name": "TEXT", "payer_type": "TEXT"},
    "dim_provider": {
        "provider_id": "BIGINT",
        "provider_name": "TEXT",
        "specialty": "TEXT",
        "department": "TEXT",
    },
    "dim_cpt": {"cpt_code": "TEXT", "description": "TEXT", "category": "TEXT"},
    "dim_denial_reason": {
        "denial_id": "BIGINT",
        "denial_code": "TEXT",
        "denial_category": "TEXT",
        "denial_description": "TEXT",
    },
    "dim_date": {
        "date_key": "DATE",
        "day": "TINYINT",
        "month": "TINYINT",
        "month_name": "TEXT",
        "quarter": "TINYINT",
        "year": "SMALLINT",
        "weekday_name": "TEXT",
        "is_weekend": "TEXT",
    },
}


def _safe_cast_sql(expr: str, dtype: str) -> str:
    if dtype == "TEXT":
        return expr
    if dtype == "DATE":
        is_valid_format = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    else:
        is_valid_format = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({expr} AS {dtype}) END"


def _csv_scan_sql(
    source: str, fields: dict[str, str], extra_malformed_condition: str = "false"
) -> str:
    casts = {
        name: _safe_cast_sql(f"f[{index}]", dtype)
        for index, (name, dtype) in enumerate(fields.items(), 1)
    }
    cast_failed = " OR ".join(
        f"(f[{index}] NOTNULL AND ({expr}) ISNULL)"
        for index, expr in enumerate(casts.values(), 1)
    )
    columns = ", ".join(
        f'CASE WHEN NOT is_malformed THEN {expr} END AS "{name}"'
        for name, expr in casts.items()
    )
    return rf"""
        WITH lines AS (SELECT file_name, regexp_replace(line_text, '\r\z', '') AS line FROM {source} AND line_no <> 1),
        split AS (
            SELECT file_name, line, [
                nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS f
            FROM lines WHERE line <> '')
        SELECT file_name,
            NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(fields) - 1}}}') OR {cast_failed} OR {extra_malformed_condition}
                AS is_malformed,
            {columns}
        FROM split
    """


CSV_RAW_SCAN = _csv_scan_sql(
    "claim_csv_lines WHERE true",
    _CLAIM_FIELDS,
    "coalesce(list_max([length(v) FOR v IN f]), 0) > 20",
)

_DIMENSION_SCANS = {
    name: _csv_scan_sql(f"dim_csv_lines WHERE file_name = '{name}.csv'", fields)
    for name, fields in _DIMENSION_FIELDS.items()
}

CSV_TYPED_SCAN = " UNION ALL BY NAME ".join(
    f"({scan})" for scan in _DIMENSION_SCANS.values()
)

_SCANS = {"raw_claims": CSV_RAW_SCAN, **_DIMENSION_SCANS}

# The well-formed rows of each source.
STAGED_ROWS = {
    name: f"SELECT * EXCLUDE (file_name, is_malformed) FROM ({scan}) WHERE NOT is_malformed"
    for name, scan in _SCANS.items()
}

STAGING_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT 'stg_{name}' AS tbl,
        count(*) FILTER (NOT is_malformed) AS rows_loaded, count(*) FILTER (is_malformed) AS lines_malformed
    FROM ({scan})
    """ for name, scan in _SCANS.items())
