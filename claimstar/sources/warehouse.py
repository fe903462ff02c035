"""A directory of Parquet tables with atomic multi-table commits.

Overwriting or appending to a Parquet directory in place leaves a partially written table if the job fails. Instead,
each write goes to a new directory, and each commit publishes a small manifest listing every table's directories.
A job that fails before publishing its manifest has no visible effect and is safe to retry.

Only one writer is supported at a time. Files are never deleted; `unused_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import PurePosixPath
from string import Formatter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimstar.session import run_concurrently
from claimstar.sources import files
from claimstar.sources.scratch import new_scratch_path
from claimstar.sources.tables import create_arrow_dataframe


class _ManifestEntry(NamedTuple):
    """A table's metadata in the manifest. Paths in `folders` are relative to the warehouse root."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None
    query: str | None = None


class Warehouse:
    """The tables under `root` as of the latest commit. Omit `root` to create a new warehouse in scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )
        self._tables: dict[str, _ManifestEntry] = {}
        self._marks: dict[str, Any] = {}
        self._last_read: dict[str, tuple[_ManifestEntry, DataFrame]] = {}
        self._version = 0
        self._in_transaction = False
        if manifest_path := files.find_last_matching_path(
            spark, f"{self.root}/_commits/*.json"
        ):
            manifest = json.loads(files.read_text(spark, manifest_path))
            self._tables = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }
            self._marks = manifest["marks"]
            self._version = manifest["version"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        if name not in self:
            raise LookupError(f"no table {name} in {self.root}")
        if query := self._tables[name].query:
            sources = {source for _, source, *_ in Formatter().parse(query) if source}
            return self.spark.sql(
                query, **{source: self.read(source) for source in sources}
            )
        # Reuse the DataFrame: listing a large table's files is slow, and written directories are immutable.
        cached_entry, df = self._last_read.get(name, (None, None))
        if cached_entry is not self._tables[name]:
            df = self._read(name, self._tables[name].folders)
            self._last_read[name] = self._tables[name], df
        return df

    def folders(self, name: str) -> list[str]:
        """Return a table's current Parquet directories and files, for tools that read them directly."""
        return [f"{self.root}/{path}" for path in self._tables[name].folders]

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name for use with `spark.sql`."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List orphaned write directories, which hold replaced data or uncommitted output from failed jobs."""
        referenced_dirs = {
            path.split("/")[1]
            for entry in self._tables.values()
            for path in entry.folders
        }
        write_paths = files.matching(self.spark, f"{self.root}/*/write=*")
        return [
            path for path in write_paths if files.base_name(path) not in referenced_dirs
        ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back on error.

        Reads within the transaction see uncommitted changes, which supports write-audit-publish. Nested transactions
        join the outer one. Threads may share a transaction if they write to different tables.
        """
        if self._in_transaction:
            yield
            return
        snapshot = dict(self._tables), dict(self._marks)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._marks) != snapshot:
                self._commit()
        except BaseException:
            self._tables, self._marks = snapshot
            raise
        finally:
            self._in_transaction = False

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        with self.transaction():
            self._tables[name] = _ManifestEntry(
                schema.toNullable().jsonValue(), [], partition_by
            )

    def define(self, name: str, query: str) -> None:
        """Create or replace a SQL view. The query references other warehouse tables as `{table}`."""
        with self.transaction():
            self._tables[name] = _ManifestEntry({}, [], query=query)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and return the written rows."""
        with self.transaction():
            self.create(name, df.schema)
            return self.append(name, df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently in a single commit."""
        with self.transaction():
            run_concurrently(
                self.spark,
                [partial(self.replace, name, df) for name, df in tables.items()],
            )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table, creating it if needed, and return the written rows. Existing files are not modified."""
        with self.transaction():
            if name not in self:
                self.create(name, df.schema)
            entry = self._tables[name]
            write_path = _new_write_path(name)
            schema = StructType.fromJson(entry.schema)
            if missing_columns := set(schema.names).difference(df.columns):
                raise ValueError(f"rows for {name} lack {sorted(missing_columns)}")
            df.to(schema).write.parquet(
                f"{self.root}/{write_path}", partitionBy=entry.partition_by
            )
            return self._add(name, [write_path])

    def write_routed(
        self,
        df: DataFrame,
        target_table: Column,
        replace: Mapping[str, Sequence[str]],
        append: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Route rows to multiple tables in a single pass and return the rows written to each.

        `target_table` evaluates to each row's destination table name. `replace` maps the tables to overwrite to their
        columns, and `append` lists the existing tables to append to.
        """
        write_path = _new_write_path("routed")
        with self.transaction():
            df.withColumn("table", target_table).write.partitionBy("table").parquet(
                f"{self.root}/{write_path}"
            )
            for name, columns in replace.items():
                self.create(name, StructType([df.schema[column] for column in columns]))
            return {
                name: self._add(name, self._subfolders(write_path, f"table={name}"))
                for name in (*replace, *append)
            }

    def drop(self, *names: str) -> None:
        """Drop tables from the manifest if they exist, without deleting their data files."""
        with self.transaction():
            for name in names:
                self._tables.pop(name, None)

    def take_files(self, name: str, paths: Collection[str]) -> DataFrame:
        """Detach files from a table without deleting them and return their rows. Paths are relative to `root`."""
        removed_paths = set(paths)
        ancestor_dirs = {
            parent.as_posix()
            for path in removed_paths
            for parent in PurePosixPath(path).parents
        }

        def list_remaining(path: str) -> list[str]:
            if path in ancestor_dirs:
                return [
                    p
                    for child in self._subfolders(path, "[^_.]*")
                    for p in list_remaining(child)
                ]
            return [] if path in removed_paths else [path]

        entry = self._tables[name]
        with self.transaction():
            self._tables[name] = entry._replace(
                folders=[p for path in entry.folders for p in list_remaining(path)]
            )
        return self._read(name, sorted(removed_paths))

    def compact(self, name: str, threshold_bytes: int = 1024**3) -> None:
        """Compact a table's small appends into a single write, so frequent loads do not accumulate small files."""
        entry = self._tables[name]
        small_paths = [
            path
            for path in entry.folders
            if files.size_in_bytes(self.spark, f"{self.root}/{path}") < threshold_bytes
        ]
        if len(small_paths) > 1:
            with self.transaction():
                self._tables[name] = entry._replace(
                    folders=[path for path in entry.folders if path not in small_paths]
                )
                self.append(
                    name,
                    self._read(name, small_paths).hint(
                        "rebalance", *filter(None, [entry.partition_by])
                    ),
                )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed alongside the tables, such as the last loaded batch number."""
        return self._marks.get(name, default)

    def set_mark(self, name: str, value: Any) -> None:
        """Store a JSON-serializable metadata value under `name`."""
        with self.transaction():
            self._marks[name] = value

    def _add(self, name: str, relative_paths: list[str]) -> DataFrame:
        entry = self._tables[name]
        self._tables[name] = entry._replace(folders=entry.folders + relative_paths)
        return self._read(name, relative_paths)

    def _read(self, name: str, relative_paths: Sequence[str]) -> DataFrame:
        entry = self._tables[name]
        schema = StructType.fromJson(entry.schema)
        if not relative_paths:
            return create_arrow_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [f"{self.root}/{path}" for path in relative_paths]
        if not entry.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", f"{self.root}/{name}")
            .parquet(*paths)
            .drop("write")
        )

    def _subfolders(self, parent_dir: str, pattern: str) -> list[str]:
        paths = files.matching(self.spark, f"{self.root}/{parent_dir}/{pattern}")
        return [f"{parent_dir}/{files.base_name(path)}" for path in paths]

    def _commit(self) -> None:
        """Publish the next manifest. This fails if another job has committed since this warehouse was opened."""
        version = self._version + 1
        tables = {name: entry._asdict() for name, entry in self._tables.items()}
        temp_path = f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        files.write_text(
            self.spark,
            temp_path,
            json.dumps({"version": version, "tables": tables, "marks": self._marks}),
        )
        files.publish(
            self.spark, temp_path, f"{self.root}/_commits/{version:012d}.json"
        )
        self._version = version


def _new_write_path(name: str) -> str:
    # The "w" prefix prevents Spark's partition discovery from inferring a value such as 12e345 as numeric.
    return f"{name}/write=w{uuid.uuid4().hex}"
