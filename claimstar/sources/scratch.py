"""Intermediate tables in the cluster's shared folder, where they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from claimstar.session import is_local_mode
from claimstar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_INLINE_ROWS = 20_000

_owned_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_tables_in_scope: ContextVar[list[DataFrame]] = ContextVar("tables_in_scope")


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="claimstar-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(_get_process_temp_dir().name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute rows once and read them back from Parquet.

    This cuts the lineage, gives later joins a true size to plan with, and lets each reader prune columns.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, label)
    rows.write.partitionBy(*partition_by).parquet(folder)
    stored = spark.read.schema(rows.schema).parquet(folder)
    _owned_scratch_dirs[stored] = folder
    _tables_in_scope.get([]).append(stored)
    return stored


def release_materialized(*tables: DataFrame) -> None:
    """Free the space of tables that `materialize` returned and that nothing will read again.

    Only folders that this process made for those very tables can be removed; any other DataFrame is refused.
    """
    for table in tables:
        if table not in _owned_scratch_dirs:
            raise ValueError(
                "only a table from materialize can be discarded, and only once"
            )
        storage, own_folder = files.get_fs_and_path(
            table.sparkSession, _owned_scratch_dirs.pop(table)
        )
        storage.delete(own_folder, True)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Discard on leaving all that was materialised inside, but for tables taken off the yielded list."""
    tables: list[DataFrame] = []
    outer = _tables_in_scope.set(tables)
    try:
        yield tables
    finally:
        _tables_in_scope.reset(outer)
        release_materialized(
            *(table for table in tables if table in _owned_scratch_dirs)
        )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark free each query's shuffle files as it ends, rather than whenever the JVM next collects garbage.

    This suits steps whose results are materialised, as nothing reads their shuffles again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, before or "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function materialise its result and discard every table that it materialised on the way."""

    @wraps(build)
    def build_and_tidy(*arguments, **options) -> DataFrame:
        with scratch_scope() as tables:
            result = materialize(
                build(*arguments, **options), build.__name__.strip("_")
            )
            tables.remove(result)
        _tables_in_scope.get([]).append(result)
        return result

    return build_and_tidy


def materialize_summary(
    rows: DataFrame, label: str, max_inline_rows: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Like `materialize`, for sums by small dimensions, which are inlined in the plan. Not for anything that grows."""
    head = rows.limit(max_inline_rows + 1).toArrow()
    if head.num_rows > max_inline_rows:
        return materialize(rows, label)
    return rows.sparkSession.createDataFrame(head, rows.schema)
