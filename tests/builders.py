"""Test data builders for claims and star schemas. Claims are valid by default, and all values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from claimstar import schema
from claimstar.model.star import Star
from claimstar.sources.tables import create_arrow_dataframe
from tests.odd_tables import make_calendar_row

VALID_CLAIM = {
    "claim_id": "C1",
    "patient_id": "P1",
    "provider_id": "1",
    "payer_id": "1",
    "cpt_code": "00100",
    "denial_code": None,
    "service_date": "2021-03-01",
    "submitted_date": "2021-12-01",
    "paid_date": None,
    "billed_amount": "100.00",
    "allowed_amount": None,
    "paid_amount": None,
    "claim_status": "Pending",
}

DIMENSION_ROWS = {
    schema.DIM_PAYER: [
        (1, "Alder", "Private"),
        (2, "Birch", "Public"),
        (3, "Cedar", "Private"),
    ],
    schema.DIM_PROVIDER: [
        (1, "Ash", "Heart", "Clinics"),
        (2, "Elm", "Skin", "Clinics"),
        (3, "Ash", "Heart", "Wards"),
    ],
    schema.DIM_CPT: [("00100", "Brief scan", "Scan"), ("00200", "Repair", "Operation")],
    schema.DIM_DENIAL_REASON: [
        (1, "R1", "Coding", "Wrong code"),
        (2, "R2", "Approval", "No approval"),
    ],
    schema.DIM_DATE: [
        make_calendar_row(date(2020, 1, 1) + timedelta(days)) for days in range(731)
    ],
}


def make_raw_claim(claim_id, **overrides):
    return tuple({**VALID_CLAIM, "claim_id": claim_id, **overrides}.values())


def make_feed_record(record_id, batch_no, day_offset, claim_id, **overrides):
    """Build a feed record for a claim version recorded `day_offset` days after 2022-01-01 UTC."""
    return (
        record_id,
        batch_no,
        datetime(2022, 1, 1, tzinfo=UTC) + timedelta(day_offset),
        *make_raw_claim(claim_id, **overrides),
    )


def make_raw_claims_df(spark, *rows):
    return create_arrow_dataframe(spark, rows, schema.RAW_CLAIMS.schema)


def feed(spark, *records):
    return create_arrow_dataframe(spark, records, schema.CLAIM_FEED.schema)


def notices(spark, *decisions):
    """Build a DataFrame of payer decisions from (claim key, ISO date) pairs."""
    rows = [
        (key, iso_date and date.fromisoformat(iso_date)) for key, iso_date in decisions
    ]
    return create_arrow_dataframe(spark, rows, schema.CLAIM_DECISIONS.schema)


def fact_row(key, **overrides):
    defaults = {
        "claim_id": f"C{key}",
        "denial_code": "NONE",
        "allowed_amount": "0",
        "paid_amount": "0",
    }
    claim = {**VALID_CLAIM, **defaults, **overrides}
    converters = {
        schema.ID: int,
        schema.DATE: date.fromisoformat,
        schema.MONEY: Decimal,
        schema.TEXT: str,
    }
    values = [
        None if claim[name] is None else converters[dtype](str(claim[name]))
        for name, dtype in schema.CLAIM_TYPES.items()
    ]
    return (key, *values, int(claim["claim_status"] == "Denied"))


def make_star(spark, claims=(), **dimension_rows):
    """Build a star schema with one fact row per dict of overrides in `claims`. Claim keys start at 1."""
    table_rows = {
        table: dimension_rows.get(table.name, default_rows)
        for table, default_rows in DIMENSION_ROWS.items()
    }
    table_rows[schema.FACT_CLAIMS] = [
        fact_row(key, **overrides) for key, overrides in enumerate(claims, 1)
    ]
    return Star(
        {
            table.name: create_arrow_dataframe(spark, rows, table.schema)
            for table, rows in table_rows.items()
        }.get
    )
