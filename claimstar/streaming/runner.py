"""Read the feed as a stream and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimstar.schema import CLAIM_FEED
from claimstar.session import is_local_mode
from claimstar.sources.scratch import scratch_scope
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse

# Late records are never dropped, so state never expires. Use RocksDB to keep it on disk, off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet feed from a file, directory or glob pattern.

    Without `max_bytes_per_trigger`, each micro-batch reads all new files, so an export that lands atomically is never
    split across batches.
    """
    # By default the file source skips files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(CLAIM_FEED.schema).option("maxFileAge", "36500d")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # The file source rejects a single-file path, but accepts a glob that matches only that file.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


@dataclass(frozen=True)
class StreamingJob:
    """A stream of updates and the function that applies each micro-batch to a warehouse.

    The batch ID is committed in the same transaction as the batch's writes, so batches replayed after a restart are
    skipped. The checkpoint is stored inside the warehouse to keep the two in sync. Anything that `apply`
    materialises is discarded after each micro-batch.
    """

    name: str
    warehouse: Warehouse
    updates: DataFrame
    apply: Callable[[DataFrame], object]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, forwarding keyword arguments such as `processingTime="5 minutes"` to Spark's `trigger`."""
        writer = self.updates.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}"
        )
        with _apply_state_settings(self.updates.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data and stop. The output tables are created even if there has been no input."""
        self.start(availableNow=True).awaitTermination()
        if self.warehouse.mark(self._mark) is None:
            with scratch_scope(), self.warehouse.transaction():
                self.apply(
                    create_arrow_dataframe(
                        self.warehouse.spark, [], self.updates.schema
                    )
                )

    @property
    def _mark(self) -> str:
        return f"{self.name}_micro_batch"

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.warehouse.mark(self._mark, -1):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.warehouse.transaction():
            self.apply(batch_df)
            self.warehouse.set_mark(self._mark, batch_id)


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings not already set. A query retains the settings it started with."""
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
