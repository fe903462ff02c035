"""Jobs that stage the CSV files archived line by line in `claim_csv_lines` and `dim_csv_lines`.

For files in a folder, see `claimstar.plans.end_to_end`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.joins import union_all
from claimstar.plans import staging
from claimstar.schema import (
    CLAIM_CSV_LINES,
    DIM_CPT,
    DIM_CSV_LINES,
    DIM_DATE,
    DIM_DENIAL_REASON,
    DIM_PAYER,
    DIM_PROVIDER,
    RAW_CLAIMS,
    Table,
)
from claimstar.sources.csv_text import read_archived_lines
from claimstar.sources.tables import read_table
from claimstar.sources.warehouse import Warehouse


def csv_raw_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the claim files into 13 string columns, flagging malformed lines and quarantining their raw text."""
    warehouse = Warehouse(spark, output)
    staging.stage_lines(warehouse, _read_claim_lines(spark, folder))
    return staging.read_staged_lines(warehouse, RAW_CLAIMS)


def csv_typed_scan(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse the five dimension files into typed columns, flagging malformed lines and quarantining their raw text."""
    warehouse = Warehouse(spark, output)
    staging.stage_lines(warehouse, _read_dimension_lines(spark, folder))
    ordered_dimensions = (
        DIM_PAYER,
        DIM_PROVIDER,
        DIM_CPT,
        DIM_DENIAL_REASON,
        DIM_DATE,
    )  # Sets the output column order
    return union_all(
        staging.read_staged_lines(warehouse, dimension)
        for dimension in ordered_dimensions
    )


def staging_row_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all archived files into the six staging tables, and count the loaded rows and malformed lines."""
    warehouse = Warehouse(spark, output)
    staging.stage_lines(
        warehouse,
        _read_claim_lines(spark, folder) | _read_dimension_lines(spark, folder),
    )
    return staging.staging_row_counts(warehouse)


def _read_claim_lines(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return {RAW_CLAIMS: read_archived_lines(read_table(spark, folder, CLAIM_CSV_LINES))}


def _read_dimension_lines(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return staging.archived_dimension_lines(read_table(spark, folder, DIM_CSV_LINES))
