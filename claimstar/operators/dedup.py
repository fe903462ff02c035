"""Deduplicate rows by key.

These operators avoid window functions: each task deduplicates map-side before the shuffle, so hot keys do not cause
skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, trim

from claimstar.operators.joins import (
    BLOOM_MAX_KEY_BYTES,
    BLOOM_MIN_RATIO,
    build_bloom_filter,
    estimated_bytes,
    split_by_bloom_filter,
)
from claimstar.sources.scratch import materialize


def dedup_by_key(
    df: DataFrame,
    key: str,
    normalize: Callable[[Column], Column] = trim,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep one complete row per normalised key and `within` group, with the original row count in `copies`.

    The retained row is the first when sorted by all original column values, nulls last, so the result does not depend
    on input order or partitioning. Null keys form one group.
    """
    sort_fields = ", ".join(f"isnull(`{name}`), `{name}`" for name in df.columns)
    packed = df.select(
        normalize(col(key)).alias(key), *within, expr(f"struct({sort_fields}) AS _row")
    )
    deduplicated = packed.groupBy(key, *within).agg(
        expr("min(_row) AS _row"), expr("count(*) AS copies")
    )
    return deduplicated.selectExpr(
        *(name if name == key else f"_row.`{name}`" for name in df.columns), "copies"
    )


def split_possible_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and guaranteed unique rows by `key`, a column name or SQL expression.

    Only the keys are shuffled, and duplicate keys go into a size-bounded Bloom filter. If there are too many for that
    to be worthwhile, all rows count as possible duplicates. Null is treated as a regular key. `df` is read three times.
    """
    counts = df.groupBy(expr(key).alias("key")).count()
    duplicate_keys = materialize(
        counts.where("count > 1").select("key"), "repeated-keys"
    )
    if estimated_bytes(duplicate_keys) > min(
        BLOOM_MAX_KEY_BYTES, estimated_bytes(df) // BLOOM_MIN_RATIO
    ):
        return df, df.limit(0)
    return split_by_bloom_filter(df, build_bloom_filter(duplicate_keys, "key"), key)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest `order_by` values for each key."""
    return _extreme_per_key(df, keys, order_by, "min")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest `order_by` values for each key."""
    return _extreme_per_key(df, keys, order_by, "max")


def dedup_stream_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by integer id over its entire lifetime.

    Spark's streaming deduplication shuffles all duplicates of an id to the task that holds its state, and cannot follow
    a streaming aggregation. To limit skew, duplicates within each Arrow batch are dropped before the shuffle. Only the
    id column is sent to Python.
    """

    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), dtype=bool)
        mask[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return stream.where(is_first_udf(id_column)).dropDuplicates([id_column])


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    packed = df.selectExpr(*keys, f"struct({', '.join(fields)}) AS _row")
    deduplicated = packed.groupBy(*keys).agg(expr(f"{agg_func}(_row) AS _row"))
    return deduplicated.selectExpr(
        *(name if name in keys else f"_row.`{name}`" for name in df.columns)
    )
