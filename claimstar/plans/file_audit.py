"""Audit a load's source files by counting lines per outcome and reporting missing files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from claimstar.operators.joins import union_all
from claimstar.plans import dimensions, loading, staging
from claimstar.schema import DIMENSIONS, RAW_CLAIMS, Dimension, Table
from claimstar.sources.csv_text import list_files
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

FILE_AUDIT = "file_audit"
STAGING_COUNTS = "staging_row_counts"

_COUNTS = ("staged", "malformed", "quarantined", "loaded", "set_aside", "reformatted")


def write_file_audit(
    warehouse: Warehouse, folder: str, new_members: Mapping[Dimension, DataFrame]
) -> None:
    """Write the staging row counts and one audit row per claim or dimension file after a load from `folder`.

    Each data line is counted as `malformed`, `quarantined`, `loaded`, `set_aside` or `redundant` (a duplicate claim,
    or a claim or dimension member that already exists). `new_members` maps each loaded dimension to its inserted rows.
    """
    paths = staging.source_paths(warehouse.spark, folder)

    def read_audit_inputs(table: Table) -> list[DataFrame]:
        return [
            list_files(warehouse.spark, paths[table]),
            warehouse.read(staging.staging_table_name(table)).selectExpr(
                "file_name", "1L AS staged"
            ),
            warehouse.read(staging.malformed_table_name(table)).selectExpr(
                "file_name", "1L AS malformed"
            ),
        ]

    claims = union_all(
        [*read_audit_inputs(RAW_CLAIMS), warehouse.read(loading.FILE_OUTCOMES)]
    )
    entries = [claims.withColumn("kind", lit("claims"))]
    for dimension in DIMENSIONS:
        dfs = [
            create_arrow_dataframe(warehouse.spark, [(False,)], "present boolean"),
            *read_audit_inputs(dimension),
        ]
        if dimension in new_members:
            rejected = warehouse.read(dimensions.rejected_table_name(dimension))
            dfs += [
                new_members[dimension].selectExpr("1L AS loaded"),
                rejected.selectExpr("copies AS set_aside"),
            ]
        labels = {
            "kind": lit("dimension"),
            "file_name": lit(staging.FILE_PATTERNS[dimension]),
        }
        entries.append(union_all(dfs).withColumns(labels))

    sum_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNTS)
    totals = (
        union_all(entries)
        .groupBy("kind", "file_name")
        .agg(expr("bool_or(present) AS present"), *sum_exprs)
    )
    audit = totals.selectExpr(
        "kind",
        "file_name",
        "present",
        "staged + malformed AS data_lines",
        "malformed",
        "staged - quarantined - loaded - set_aside AS redundant",
        "quarantined",
        "loaded",
        "set_aside",
        "reformatted",
    )
    warehouse.replace_all(
        {FILE_AUDIT: audit, STAGING_COUNTS: staging.staging_row_counts(warehouse)}
    )
