"""Strict reader for UTF-8 CSV files with one record per line.

Spark's CSV reader silently repairs invalid quoting and skips whitespace-only lines, so a corrupt export would load
without errors. This module reads files as splittable text and either parses each line into the declared schema or
flags it as malformed, preserving the raw text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)

from claimstar.functions.parsing import parse_as
from claimstar.schema import TEXT, Table
from claimstar.sources.tables import create_arrow_dataframe

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

LINE_COLUMNS = ("file_name", "line_text")
FILE_NAME_PARTITION_PREFIX = "/file_name="


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the data lines of CSV files as `file_name` and `line_text`. Large files are split across tasks."""
    if not paths:
        return create_arrow_dataframe(spark, [], "file_name string, line_text string")
    raw_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    first_split_id = expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0L)"
    )
    lines_df = raw_df.select(
        _extract_file_name(col("_metadata.file_path")),
        expr("value AS line_text"),
        _is_run_start(first_split_id).alias("is_header"),
    )
    return _filter_data_lines(lines_df, col("is_header"))


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each `file_name` that `read_lines` would read, with `present` set to true for non-empty files."""
    if not paths:
        return create_arrow_dataframe(spark, [], "file_name string, present boolean")
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    urls_df = create_arrow_dataframe(
        spark, zip(files_df.inputFiles()), "url string"
    ).selectExpr("url", "false AS present")
    parts_df = urls_df.union(files_df.selectExpr("_metadata.file_path", "length > 0"))
    return parts_df.groupBy(_extract_file_name(col("url"))).agg(
        bool_or("present").alias("present")
    )


def _extract_file_name(url: Column) -> Column:
    """Extract the `file_name=<name>` partition value from a file URL, falling back to the file's base name."""

    def unescape(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    raw_partition = substring_index(
        substring_index(url, FILE_NAME_PARTITION_PREFIX, -1), "/", 1
    )
    partition_value = when(
        raw_partition.contains("%"), unescape(unescape(raw_partition))
    ).otherwise(raw_partition)
    base_name = substring_index(url, "/", -1)
    file_name = (
        when(url.contains(FILE_NAME_PARTITION_PREFIX), partition_value)
        .when(base_name.contains("%"), unescape(base_name))
        .otherwise(base_name)
    )
    return file_name.alias("file_name")


def read_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Return the data lines of files archived in a table as `file_name`, `line_no` and `line_text`."""
    return _filter_data_lines(archive_df, expr("line_no = 1"))


def _filter_data_lines(lines_df: DataFrame, is_header: Column) -> DataFrame:
    """Strip one trailing carriage return from each line, then drop headers and empty lines."""
    stripped = expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )
    return lines_df.select(
        "file_name", when(~is_header, stripped).alias("line_text")
    ).where("line_text != ''")


def _is_run_start(value: Column) -> Column:
    """Flag rows whose value is non-zero and differs from the previous row's value within the same task.

    Spark's text source has no line numbers, and a window function would shuffle every line just to find the headers.
    This UDF sends only one number per line to Python; the text stays in the JVM.
    """

    def flag_run_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.array([0], pa.int64())
        for batch in batches:
            values = pa.concat_arrays([previous, batch]).to_numpy()
            yield pa.array((values[1:] != values[:-1]) & (values[1:] != 0))
            previous = pa.array(values[-1:])

    return arrow_udf(flag_run_starts, "boolean").asNondeterministic()(value)


def parse_lines(
    lines_df: DataFrame, table: Table, max_field_width: int | None = None
) -> DataFrame:
    """Parse each line into the table's columns by position and add an `is_malformed` flag.

    A line is malformed if it has invalid quoting, the wrong number of fields, a field longer than `max_field_width`
    or a field that cannot be cast to its type. All parsed columns are null for malformed lines. Empty fields become
    null; other strings are left unchanged.
    """
    column_names = list(table.columns)
    split_df = lines_df.withColumn("fields", _split_fields(col("line_text")))
    fields_df = split_df.selectExpr(
        *lines_df.columns,
        f"coalesce(array_size(fields) = {len(column_names)}, false) AS is_complete",
        *(
            f"nullif(get(fields, {position}), '') AS `{name} text`"
            for position, name in enumerate(column_names)
        ),
    )
    typed_df = fields_df.withColumns(
        {
            name: parse_as(f"`{name} text`", data_type)
            for name, data_type in table.columns.items()
        }
    )

    error_conditions = ["NOT is_complete"]
    error_conditions += [
        f"`{name} text` IS NOT NULL AND `{name}` IS NULL"
        for name in column_names
        if table.columns[name] != TEXT
    ]
    if max_field_width is not None:
        error_conditions += [
            f"(length(`{name} text`) > {max_field_width}) IS TRUE"
            for name in column_names
        ]
    flagged_df = typed_df.withColumn(
        "is_malformed", expr(" OR ".join(error_conditions))
    )
    return flagged_df.selectExpr(
        *lines_df.columns,
        "is_malformed",
        *(f"if(is_malformed, NULL, `{name}`) AS `{name}`" for name in column_names),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields (null if quoting is invalid). Most lines have no quotes and use a fast path."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"))
    has_valid_quoting = line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, unquote)
    )
