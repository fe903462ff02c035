"""Staging layer: load source files as is, quarantining only malformed lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from claimstar.operators.joins import union_all
from claimstar.schema import DIMENSIONS, RAW_CLAIMS, RAW_FIELD_WIDTH, Dimension, Table
from claimstar.session import run_concurrently
from claimstar.sources import files
from claimstar.sources.csv_text import (
    LINE_COLUMNS,
    read_archived_lines,
    parse_lines,
    read_lines,
)
from claimstar.sources.warehouse import Warehouse

# Glob pattern for each staging table's files in the input folder. A match may also be a directory of such files.
FILE_PATTERNS: Mapping[Table, str] = {
    RAW_CLAIMS: "raw_claims*.csv",
    **{dimension: f"{dimension.name}.csv" for dimension in DIMENSIONS},
}


def staging_table_name(table: Table) -> str:
    """Return the name of the table that stores a source's well-formed rows and their `file_name`."""
    return f"stg_{table.name}"


def malformed_table_name(table: Table) -> str:
    """Return the name of the table that stores the `file_name` and `line_text` of a source's malformed lines."""
    return f"stg_{table.name}_malformed"


def parse_source(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a source's lines. Dimensions are typed; claims stay as strings so bad values reach the cleaning step."""
    return parse_lines(lines, table, RAW_FIELD_WIDTH if table is RAW_CLAIMS else None)


def archived_dimension_lines(archive: DataFrame) -> dict[Dimension, DataFrame]:
    """Extract each dimension file's data lines from an archive table. Other files are ignored."""
    lines = read_archived_lines(archive)
    return {
        dimension: lines.where(col("file_name") == FILE_PATTERNS[dimension])
        for dimension in DIMENSIONS
    }


def stage_lines(warehouse: Warehouse, sources: Mapping[Table, DataFrame]) -> None:
    """Overwrite each source's staging and malformed-line tables in a single pass over its lines."""

    def stage_source(table: Table, lines: DataFrame) -> None:
        target_table = when(col("is_malformed"), malformed_table_name(table)).otherwise(
            staging_table_name(table)
        )
        columns_by_table = {
            staging_table_name(table): ["file_name", *table.columns],
            malformed_table_name(table): LINE_COLUMNS,
        }
        parsed = parse_source(lines, table).withColumn(
            "line_text", expr("if(is_malformed, line_text, NULL)")
        )
        warehouse.write_routed(parsed, target_table, replace=columns_by_table)

    with warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            [partial(stage_source, table, lines) for table, lines in sources.items()],
        )


def source_paths(spark: SparkSession, folder: str) -> dict[Table, list[str]]:
    """List each source's paths in `folder`. Raise FileNotFoundError if the folder is missing or has no source files."""
    paths = {
        table: files.matching(spark, f"{folder}/{pattern}")
        for table, pattern in FILE_PATTERNS.items()
    }
    if not any(paths.values()):
        raise FileNotFoundError(f"no source files in {folder}")
    return paths


def stage_files(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the six staging tables from the CSV files in `folder`. A source with no files gets an empty table."""
    paths_by_table = source_paths(warehouse.spark, folder)
    stage_lines(
        warehouse,
        {
            table: read_lines(warehouse.spark, paths)
            for table, paths in paths_by_table.items()
        },
    )


def read_staged_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a source's well-formed rows, with exactly the table's columns."""
    return warehouse.read(staging_table_name(table)).drop("file_name")


def read_staged_lines(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read all staged lines of a source as `file_name`, `is_malformed` and the table's columns (null if malformed)."""
    well_formed = warehouse.read(staging_table_name(table)).selectExpr(
        "file_name", "false AS is_malformed", *table.columns
    )
    return union_all(
        [
            well_formed,
            warehouse.read(malformed_table_name(table)).selectExpr(
                "file_name", "true AS is_malformed"
            ),
        ]
    )


def row_counts(
    tables: Mapping[str, DataFrame], count_column: str = "rows_loaded"
) -> DataFrame:
    """Return one row per table with its name (`tbl`) and row count."""
    return union_all(
        df.select(lit(name).alias("tbl"), count("*").alias(count_column))
        for name, df in tables.items()
    )


def staging_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the loaded rows and malformed lines for each staging table."""
    loaded = {
        staging_table_name(table): warehouse.read(staging_table_name(table))
        for table in FILE_PATTERNS
    }
    malformed = {
        staging_table_name(table): warehouse.read(malformed_table_name(table))
        for table in FILE_PATTERNS
    }
    return row_counts(loaded).join(row_counts(malformed, "lines_malformed"), "tbl")
