"""Test helpers for comparing DataFrames with DuckDB query results and expected rows."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from claimstar.operators.joins import TINY_TABLE_SETTING
from claimstar.sources import files

NO_BROADCAST_SETTINGS = {
    TINY_TABLE_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def write_table(path, table, rows):
    """Write tuples to a Parquet file using the table's schema."""
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def query(folder, sql):
    """Run SQL in DuckDB over the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a canonical order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows):
    """Sort rows with nulls last. Floats only break ties, since they may differ by rounding error."""

    def sort_key(row):
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two collections of rows match, ignoring row order and floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert (
            row == expected_row
            or all(map(_values_match, row, expected_row))
            and len(row) == len(expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    """Assert that a DataFrame has the same column names, column types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = query(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_keys_are_consecutive(df, after):
    """Assert that claim keys start at `after + 1` and have no gaps or duplicates."""
    keys = sorted(df.select("claim_key").toArrow()["claim_key"].to_pylist())
    assert keys == list(range(after + 1, after + 1 + len(keys)))


def get_physical_plan(df):
    """Return a DataFrame's physical plan without truncating metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans(spark):
    """Capture the physical plan of every Parquet write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    untruncated_paths = settings(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    with untruncated_paths, patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ):
        yield plans


def find_table_scans(table, *plans):
    """Return the FileScan lines that read the table in the given plans."""
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}" in line
    ]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(number):
    """Inject and expect a crash at the nth warehouse commit, after all writes but before publishing the manifest."""
    original_publish = files.publish
    commit_counter = count(1)

    def publish_or_crash(spark, staging_path, path):
        if "/_commits/" in path and next(commit_counter) == number:
            raise SimulatedCrash("killed before the commit")
        original_publish(spark, staging_path, path)

    with patch.object(files, "publish", publish_or_crash), pytest.raises(
        Exception, match="killed before the commit"
    ):
        yield


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def _get_column_types(table):
    utc_timestamp = pa.timestamp("us", "UTC")
    return [
        (field.name, utc_timestamp if getattr(field.type, "tz", None) else field.type)
        for field in table.schema
    ]
