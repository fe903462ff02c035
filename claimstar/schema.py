"""Schemas, keys and column length limits for every table. Schemas are never inferred from data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
DATE = DateType()
MONEY = DecimalType(10, 2)

CLAIM_STATUSES = ("Paid", "Denied", "Pending", "Voided")

# Default denial reason for claims without a denial code, so an inner join to the dimension does not drop them.
NO_DENIAL_CODE = "NONE"
NO_DENIAL_REASON = (0, NO_DENIAL_CODE, "Not Denied", "Claim was not denied")

# Minimum sample size: rates based on fewer claims are too noisy to publish.
MIN_CLAIMS = 50


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and constraints. Loads must validate the constraints because Parquet does not enforce them."""

    name: str
    columns: Mapping[str, DataType]
    unique: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def key(self) -> str:
        """The natural key that loads use to match existing rows."""
        return self.unique[0]

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension's source file schema and the fact table's foreign key column that references it."""

    fact_column: str


CLAIM_TYPES: Mapping[str, DataType] = {
    "claim_id": TEXT,
    "patient_id": TEXT,
    "provider_id": ID,
    "payer_id": ID,
    "cpt_code": TEXT,
    "denial_code": TEXT,
    "service_date": DATE,
    "submitted_date": DATE,
    "paid_date": DATE,
    "billed_amount": MONEY,
    "allowed_amount": MONEY,
    "paid_amount": MONEY,
    "claim_status": TEXT,
}
CLAIM_COLUMNS = tuple(CLAIM_TYPES)
CLEAN_COLUMNS = (*CLAIM_COLUMNS, "is_denied")

RAW_CLAIMS = Table("raw_claims", dict.fromkeys(CLAIM_COLUMNS, TEXT))

# Maximum field length in a claim file, in characters. A line with a longer field is malformed.
RAW_FIELD_WIDTH = 20

CLAIM_FEED = Table(
    "claim_feed",
    {
        "record_id": ID,
        "batch_no": IntegerType(),
        "changed_at": TimestampType(),
        **RAW_CLAIMS.columns,
    },
)

CLAIM_RESENDS = Table("claim_resends", CLAIM_FEED.columns)

# Sort columns that order a claim's versions in the feed from oldest to newest.
VERSION_ORDER = ("changed_at", "record_id")

FACT_CLAIMS = Table(
    "fact_claims",
    {"claim_key": ID, **CLAIM_TYPES, "is_denied": IntegerType()},
    unique=("claim_id", "claim_key"),
    widths={
        "claim_id": 15,
        "patient_id": 15,
        "cpt_code": 10,
        "denial_code": 10,
        "claim_status": 10,
    },
    optional=("paid_date",),
)

CLAIM_DECISIONS = Table("claim_decisions", {"claim_key": ID, "decided_date": DATE})

# Sentinel value used in a payer's decision notice when the date is unknown.
PLACEHOLDER_DATE = "2099-12-31"

DIM_PROVIDER = Dimension(
    "dim_provider",
    {"provider_id": ID, "provider_name": TEXT, "specialty": TEXT, "department": TEXT},
    unique=("provider_id",),
    widths={"provider_name": 100, "specialty": 50, "department": 50},
    fact_column="provider_id",
)

DIM_PAYER = Dimension(
    "dim_payer",
    {"payer_id": ID, "payer_name": TEXT, "payer_type": TEXT},
    unique=("payer_id",),
    widths={"payer_name": 100, "payer_type": 30},
    fact_column="payer_id",
)

DIM_CPT = Dimension(
    "dim_cpt",
    {"cpt_code": TEXT, "description": TEXT, "category": TEXT},
    unique=("cpt_code",),
    widths={"cpt_code": 10, "description": 150, "category": 30},
    fact_column="cpt_code",
)

DIM_DENIAL_REASON = Dimension(
    "dim_denial_reason",
    {
        "denial_id": ID,
        "denial_code": TEXT,
        "denial_category": TEXT,
        "denial_description": TEXT,
    },
    unique=("denial_code", "denial_id"),
    widths={"denial_code": 10, "denial_category": 30, "denial_description": 150},
    fact_column="denial_code",
)

DIM_DATE = Dimension(
    "dim_date",
    {
        "date_key": DATE,
        "day": ByteType(),
        "month": ByteType(),
        "month_name": TEXT,
        "quarter": ByteType(),
        "year": ShortType(),
        "weekday_name": TEXT,
        "is_weekend": TEXT,
    },
    unique=("date_key",),
    widths={"month_name": 10, "weekday_name": 10},
    fact_column="service_date",
)

# Ordered to match the fact table's columns. Unknown keys are reported in this order too.
DIMENSIONS = (DIM_PROVIDER, DIM_PAYER, DIM_CPT, DIM_DENIAL_REASON, DIM_DATE)

PROVIDER_ROSTER = Table("provider_roster", DIM_PROVIDER.columns)

CLAIM_CSV_LINES = Table(
    "claim_csv_lines", {"file_name": TEXT, "line_no": ID, "line_text": TEXT}
)
DIM_CSV_LINES = Table("dim_csv_lines", CLAIM_CSV_LINES.columns)
