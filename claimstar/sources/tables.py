"""Helpers for reading Parquet tables from a directory and creating small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from claimstar.schema import Table


def table_path(base_dir: str, table: Table) -> str:
    """Return a table's path under `base_dir`. It may be a single file or a directory of files."""
    return f"{base_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(base_dir, table))


def create_arrow_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Inline a few rows of numbers and strings as one SQL expression, for plans that use only built-in functions."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )
