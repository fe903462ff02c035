"""Warehouse tables for frequent, small key lookups and upserts, whose cost scales with the number of keys involved."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit

from claimstar.operators.joins import (
    BLOOM_MAX_KEY_BYTES,
    filter_by_keys,
    estimated_bytes,
    union_all,
)
from claimstar.sources.scratch import keeps_only_result, materialize
from claimstar.sources.warehouse import Warehouse

MIN_BUCKETS = 16
BUCKET_BYTES = 128 * 1024**2
# Keep each lookup pass's key set small enough to apply as a filter during the scan.
BYTES_PER_PASS = BLOOM_MAX_KEY_BYTES // 2

# Compact the change log once it reaches this fraction of the base table's size. Only the physical layout changes.
COMPACTION_THRESHOLD_RATIO = 0.25


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table, hash-partitioned by key. The size of the first write determines the bucket count."""

    name: str
    key: str

    def append(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Append a materialized DataFrame, creating the table if it does not exist."""
        with warehouse.transaction():
            if self.name not in warehouse:
                warehouse.set_mark(
                    self._mark, max(MIN_BUCKETS, estimated_bytes(df) // BUCKET_BYTES)
                )
                warehouse.create(
                    self.name,
                    df.select("*", self._bucket(warehouse)).schema,
                    partition_by="bucket",
                )
            bucketed_df = df.select("*", self._bucket(warehouse)).hint(
                "rebalance", "bucket"
            )
            warehouse.append(
                self.name, bucketed_df.sortWithinPartitions("bucket", self.key)
            )

    def buckets_of(self, warehouse: Warehouse, lookup_df: DataFrame) -> DataFrame:
        """Read all rows in the buckets that the keys of `lookup_df` hash to, pruning all other buckets."""
        bucket_ids = lookup_df.agg(collect_set(self._bucket(warehouse))).first()[0]
        return (
            warehouse.read(self.name)
            .where(col("bucket").isin(bucket_ids))
            .drop("bucket")
        )

    def matching(
        self,
        warehouse: Warehouse,
        lookup_df: DataFrame,
        bytes_per_pass: int = BYTES_PER_PASS,
    ) -> DataFrame:
        """Return rows whose key is in `lookup_df`. Few non-matching rows are shuffled, regardless of the key count."""
        keys_df = lookup_df.select(self.key)
        num_passes = min(
            1 + estimated_bytes(keys_df) // bytes_per_pass, warehouse.mark(self._mark)
        )
        return (
            self._search(warehouse, keys_df)
            if num_passes == 1
            else self._search_in_passes(warehouse, keys_df, num_passes)
        )

    def _search(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        return filter_by_keys(self.buckets_of(warehouse, keys_df), keys_df, self.key)

    @keeps_only_result
    def _search_in_passes(
        self, warehouse: Warehouse, keys_df: DataFrame, num_passes: int
    ) -> DataFrame:
        """Look up keys in passes over disjoint sets of buckets, so the table is still scanned only once."""
        partitioned_df = materialize(
            keys_df.withColumn("turn", self._bucket(warehouse) % num_passes),
            "wanted-keys",
            ["turn"],
        )
        batches = (
            materialize(partitioned_df.where(col("turn") == i), "pass-keys")
            for i in range(num_passes)
        )
        return union_all(
            [
                materialize(self._search(warehouse, batch_df), "pass-matches")
                for batch_df in batches
            ]
        )

    @property
    def _mark(self) -> str:
        return f"{self.name}_buckets"

    def _bucket(self, warehouse: Warehouse) -> Column:
        return expr(
            f"int(pmod(xxhash64('bucket', {self.key}), {warehouse.mark(self._mark)}))"
        ).alias("bucket")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A view of the latest row per key that merges a base table with an append-only change log at read time.

    Rows that fail the SQL predicate `keep` act as tombstones and delete their key.
    """

    name: str
    key: str
    keep: str = "true"

    def update(self, warehouse: Warehouse, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, which must contain at most one row per key."""
        base_table = f"{self.name}_base"
        changes_table = f"{self.name}_changes"
        revision = warehouse.mark(changes_table, 0) + 1
        versioned_df = updates_df.withColumn("revision", lit(revision).cast("long"))
        with warehouse.transaction():
            warehouse.set_mark(changes_table, revision)
            if self.name in warehouse:
                warehouse.append(changes_table, versioned_df)
                if estimated_bytes(
                    warehouse.read(changes_table)
                ) < COMPACTION_THRESHOLD_RATIO * estimated_bytes(
                    warehouse.read(base_table)
                ):
                    return
            warehouse.replace(
                base_table,
                (
                    warehouse.read(self.name)
                    if self.name in warehouse
                    else updates_df.where(self.keep)
                ),
            )
            warehouse.create(changes_table, versioned_df.schema)
            warehouse.define(
                self.name, self._overlay(base_table, changes_table, updates_df.columns)
            )

    def _overlay(self, base_table: str, changes_table: str, columns: list[str]) -> str:
        row_struct = f"struct({', '.join(columns)})"
        latest_query = f"SELECT max_by({row_struct}, revision) AS latest FROM {{{changes_table}}} GROUP BY {self.key}"
        return f"""
            SELECT * FROM {{{base_table}}} AS old LEFT ANTI JOIN {{{changes_table}}} AS new ON old.{self.key} = new.{self.key}
            UNION ALL SELECT * FROM (SELECT latest.* FROM ({latest_query})) WHERE {self.keep}
        """
