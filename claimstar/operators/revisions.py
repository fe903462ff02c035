"""Incrementally maintain aggregates over the latest version of each row by retracting superseded versions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, pmod, struct, to_json, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_BUCKETS = 4096
_VERSIONS = pa.schema(
    {
        "key": pa.binary(),
        "time": pa.int64(),
        "number": pa.int64(),
        "content": pa.string(),
    }
)


def revisions(
    history: DataFrame, incoming: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return a changelog: each new latest version with `sign` 1, and the version it supersedes with `sign` -1.

    `history` has the columns of `incoming` and holds earlier versions of at least the incoming keys. The latest
    version has the largest `order` values, with nulls sorting first. Duplicate and stale versions produce no
    changes.
    """
    fields = [*order, *(name for name in incoming.columns if name not in (key, *order))]
    version = f"struct({', '.join(fields)}) AS version"
    versions = history.selectExpr(key, version, "true AS is_known").union(
        incoming.selectExpr(key, version, "false")
    )
    latest = versions.groupBy(key).agg(
        expr("max(if(is_known, version, NULL)) AS old"), expr("max(version) AS new")
    )
    deltas = latest.where("old IS NULL OR new > old").selectExpr(
        key, "stack(2, 1, new, -1, old) AS (sign, version)"
    )
    output_columns = (
        name if name == key else f"version.{name}" for name in incoming.columns
    )
    return deltas.where("version IS NOT NULL").selectExpr(*output_columns, "sign")


def stream_revisions(
    stream: DataFrame,
    key: str,
    time: Column,
    sequence_no: Column,
    values: Sequence[str],
    buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Compute `revisions` on a stream, emitting `values` and `sign` and keeping each key's latest version in state.

    Versions are ordered by the integers `time` and `sequence_no`. Each Arrow batch is deduplicated to the latest
    version per key before the shuffle, so a hot key sends only a few rows to the task that holds its state.

    A Python call costs far more than comparing two versions, so keys are hashed into `buckets` that each share one
    state entry and one call. A micro-batch rewrites every bucket it changes; allow about one bucket per ten thousand
    keys. The bucket count must not change for the lifetime of a checkpoint.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(["time", "number"]).drop_duplicates(
                "key", keep="last"
            )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current = _deserialize_state(state.get[0]) if state.exists else {}
        updates = {}
        for batch in batches:
            for row_key, version in _iter_versions_by_key(
                batch[column].tolist() for column in _VERSIONS.names
            ):
                if version > (updates.get(row_key) or current.get(row_key, ())):
                    updates[row_key] = version
        if updates:
            state.update((_serialize_state(current | updates),))
            superseded = [
                current[row_key][-1] if row_key in current else None
                for row_key in updates
            ]
            yield pd.DataFrame(
                {
                    "new": [version[-1] for version in updates.values()],
                    "old": superseded,
                }
            )

    schema = "key binary, time long, number long, content string"
    serialized = stream.select(
        col(key).cast("binary"), time, sequence_no, to_json(struct(*values))
    )
    deduplicated = serialized.toDF("key", "time", "number", "content").mapInPandas(
        deduplicate_batches, schema
    )
    bucketed = deduplicated.withColumn("bucket", pmod(xxhash64("key"), buckets))
    changes = bucketed.groupBy("bucket").applyInPandasWithState(
        update_state,
        "new string, old string",
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    deltas = changes.selectExpr("stack(2, 1, new, -1, old) AS (sign, content)").where(
        "content IS NOT NULL"
    )
    return deltas.withColumn(
        "row", from_json("content", stream.select(*values).schema)
    ).select("row.*", "sign")


def _iter_versions_by_key(columns: Iterable[list]) -> Iterator[tuple[bytes, tuple]]:
    keys, *fields = columns
    return zip(keys, zip(*fields))


def _serialize_state(versions: dict[bytes, tuple]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _VERSIONS, options=options) as writer:
        writer.write(
            pa.record_batch(
                [list(versions), *zip(*versions.values())], schema=_VERSIONS
            )
        )
    return sink.getvalue().to_pybytes()


def _deserialize_state(serialized: bytes) -> dict[bytes, tuple]:
    table = pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    return dict(
        _iter_versions_by_key(column.to_numpy().tolist() for column in table.columns)
    )


def apply_summary_deltas(
    summary: DataFrame, deltas: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Add deltas to a summary with the same columns, preserving its types and dropping groups whose `count` is 0."""
    sums = [
        expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
        for name, dtype in summary.dtypes
        if name not in keys
    ]
    return summary.unionByName(deltas).groupBy(*keys).agg(*sums).where(col(count) != 0)
