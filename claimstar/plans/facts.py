"""Fact table storage layout, surrogate key assignment and constraint validation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from claimstar.functions.dates import month_start
from claimstar.functions.rules import any_match, first_match
from claimstar.model.star import SERVICE_MONTH, Star
from claimstar.operators.constraints import (
    flag_foreign_keys,
    not_null_rules,
    foreign_key_rules,
    max_length_rules,
)
from claimstar.operators.joins import filter_by_keys, estimated_bytes
from claimstar.operators.numbering import NumberedRows, number_stored_rows
from claimstar.plans.cleaning import VALIDITY_RULES, complete, standardize
from claimstar.schema import DATE, DIMENSIONS, FACT_CLAIMS, NO_DENIAL_CODE, Dimension
from claimstar.session import run_concurrently
from claimstar.sources.keyed import BYTES_PER_PASS, BucketedTable
from claimstar.sources.scratch import scratch_scope
from claimstar.sources.warehouse import Warehouse

FACT = FACT_CLAIMS.name

# Load state for the fact table: three tables and three metadata marks, invalidated whenever it is recreated.
MERGED_VERSIONS = "merged_versions"
INSERTED_RECORDS = "inserted_records"
CLAIM_IDS = BucketedTable("claim_ids", "claim_id")
LAST_CLAIM_KEY = "last_claim_key"
LOADED_BATCHES = "loaded_batches"
FACT_GENERATION = "fact_generation"

# Cleaning already guarantees that the other required columns are not null.
_MISSING = not_null_rules(
    ["claim_id", "patient_id", "provider_id", "payer_id", "cpt_code"]
)
_OVERLONG_IDS = max_length_rules(
    {name: FACT_CLAIMS.widths[name] for name in ("claim_id", "patient_id")}
)
_OVERLONG_CODES = max_length_rules(
    {name: FACT_CLAIMS.widths[name] for name in ("cpt_code", "denial_code")}
)
_UNKNOWN = foreign_key_rules(dimension.fact_column for dimension in DIMENSIONS)


class ConstraintError(ValueError):
    """Raised when data violates a star schema constraint. Nothing is committed."""


def dimension_keys(star: Star) -> dict[str, DataFrame]:
    """Return the valid values for each foreign key column of the fact table."""
    return {
        dim.fact_column: star.members(dim).selectExpr(f"{dim.key} AS {dim.fact_column}")
        for dim in DIMENSIONS
    }


def clean_foreign_keys(raw: DataFrame) -> DataFrame:
    """Clean only the foreign key columns, so they can be inspected without deduplicating first."""
    columns = [dimension.fact_column for dimension in DIMENSIONS]
    return standardize(raw, columns).fillna(NO_DENIAL_CODE, "denial_code")


def validate_claims(
    raw: DataFrame, star: Star, export: DataFrame | None = None
) -> DataFrame:
    """Clean each row and add a `rejection_reason`, which is null if the row can be loaded into the fact table.

    Validity rules take precedence, followed by not-null, maximum length and foreign key checks. A code that exists in
    its dimension is valid at any length; for an unmatched code, a length violation is the more informative reason.

    If `raw` was deduplicated, pass the original `export`, which is cheaper to scan for keys.
    """
    claims = complete(standardize(raw))
    foreign_keys = clean_foreign_keys(raw if export is None else export)
    flagged = flag_foreign_keys(
        claims, dimension_keys(star), foreign_keys, split_copies=export is None
    )
    is_rejected = any_match({**VALIDITY_RULES, **_MISSING, **_OVERLONG_IDS, **_UNKNOWN})
    reason = first_match(
        {**VALIDITY_RULES, **_MISSING, **_OVERLONG_IDS, **_OVERLONG_CODES, **_UNKNOWN}
    )
    validated = flagged.withColumn("rejection_reason", when(is_rejected, reason))
    return validated.selectExpr(*claims.columns, "rejection_reason")


def create_fact(warehouse: Warehouse, claims: DataFrame | None = None) -> None:
    """Recreate the fact table, partitioned by service month, either empty or from claims with surrogate keys."""
    with warehouse.transaction():
        warehouse.create(
            FACT,
            FACT_CLAIMS.schema.add(SERVICE_MONTH, DATE),
            partition_by=SERVICE_MONTH,
        )
        warehouse.drop(MERGED_VERSIONS, INSERTED_RECORDS, CLAIM_IDS.name)
        warehouse.set_mark(LOADED_BATCHES, [])
        warehouse.set_mark(FACT_GENERATION, warehouse.mark(FACT_GENERATION, 0) + 1)
        last_key = None
        if claims is not None:
            last_key = (
                write_claims(warehouse, claims).agg(F.max("claim_key")).first()[0]
            )
        warehouse.set_mark(LAST_CLAIM_KEY, last_key or 0)


def copy_dimensions(
    star: Star, warehouse: Warehouse, dimensions: Iterable[Dimension] = DIMENSIONS
) -> None:
    """Overwrite the warehouse's dimension tables with those from `star`."""
    warehouse.replace_all(
        {dim.name: star.members(dim).selectExpr(*dim.columns) for dim in dimensions}
    )


def copy_star(star: Star, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's six star schema tables with those from `star`."""
    with warehouse.transaction():
        tasks = [
            partial(create_fact, warehouse, star.claims()),
            partial(copy_dimensions, star, warehouse),
        ]
        run_concurrently(warehouse.spark, tasks)


def seed_if_missing(warehouse: Warehouse, star: Star) -> Warehouse:
    """Seed the warehouse from `star` if it has no fact table yet, and return the warehouse."""
    if FACT not in warehouse:
        copy_star(star, warehouse)
    return warehouse


def read_fact(warehouse: Warehouse) -> DataFrame:
    """Read the fact table without its partition column."""
    return warehouse.read(FACT).drop(SERVICE_MONTH)


def with_service_month(claims: DataFrame) -> DataFrame:
    """Add the fact table's partition column."""
    return claims.withColumn(SERVICE_MONTH, month_start("service_date"))


def write_claims(warehouse: Warehouse, claims: DataFrame) -> DataFrame:
    """Append claims with surrogate keys to the fact table in evenly sized files and return the written rows.

    Rows are rebalanced by month so that tasks do not write a small file to every partition. Skewed months are salted
    by key range, and Spark splits them further by size. Each file is sorted by denial status and payer, which enables
    data skipping for the many queries that filter on those columns.
    """
    salted = with_service_month(claims).withColumn(
        "salt", expr("pmod(claim_key DIV 200000, 16)")
    )
    rebalanced = salted.hint("rebalance", SERVICE_MONTH, "salt")
    return warehouse.append(
        FACT, rebalanced.sortWithinPartitions(SERVICE_MONTH, "is_denied", "payer_id")
    )


def enable_claim_id_index(warehouse: Warehouse) -> None:
    """Start maintaining a hash-bucketed index of loaded claim IDs. Worthwhile for very frequent or very large loads."""
    if CLAIM_IDS.name not in warehouse:
        CLAIM_IDS.append(warehouse, warehouse.read(FACT).select("claim_id"))


def find_existing_ids(
    warehouse: Warehouse, claims: DataFrame, bytes_per_pass: int = BYTES_PER_PASS
) -> DataFrame:
    """Return the IDs in `claims` that already exist in the fact table.

    All month partitions are searched because a resubmitted claim may have a different date. If there are too many IDs
    to use as a scan filter, they are looked up in the claim ID index, a few buckets at a time.
    """
    if estimated_bytes(claims.select("claim_id")) > bytes_per_pass:
        enable_claim_id_index(warehouse)
    if CLAIM_IDS.name in warehouse:
        return CLAIM_IDS.matching(warehouse, claims, bytes_per_pass)
    return filter_by_keys(
        warehouse.read(FACT).selectExpr("claim_id"), claims, "claim_id"
    )


def assign_surrogate_keys(
    warehouse: Warehouse, stored_claims: DataFrame
) -> NumberedRows:
    """Assign the next surrogate keys to materialized new claims. Call this in the transaction that writes them."""
    last_key = warehouse.mark(LAST_CLAIM_KEY)
    keyed = number_stored_rows(stored_claims, "claim_key", start=last_key + 1)
    warehouse.set_mark(LAST_CLAIM_KEY, last_key + keyed.size)
    if keyed.size and CLAIM_IDS.name in warehouse:
        CLAIM_IDS.append(warehouse, stored_claims.select("claim_id"))
    return keyed


def append_claims(warehouse: Warehouse, stored_claims: DataFrame) -> None:
    """Append materialized new claims to the fact table, continuing its surrogate key sequence."""
    with warehouse.transaction(), scratch_scope():
        keyed = assign_surrogate_keys(warehouse, stored_claims)
        if keyed.size:
            write_claims(warehouse, keyed.rows)
