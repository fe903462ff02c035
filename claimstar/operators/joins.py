"""Skew-aware joins that avoid unnecessary shuffles using broadcasting, salting and Bloom filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from claimstar.session import get_shuffle_partitions
from claimstar.sources.tables import create_inline_table

# Tables up to this size, such as the payers, are broadcast even if Spark's own threshold is lower or disabled.
TINY_TABLE_SETTING = "spark.claimstar.tinyTableBytes"
TINY_TABLE_BYTES = 16 * 1024

# Maximum Bloom filter size in 64-bit words (16 MiB). The false positive rate is 1% at ten million keys.
BLOOM_WORDS = 2**21
# Filtering is only worthwhile if the table is much larger than the key set and the keys do not saturate the filter.
BLOOM_MIN_RATIO = 16
BLOOM_MAX_KEY_BYTES = 256 * 1024**2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is the on-disk size of the selected columns."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast threshold."""
    spark = rows.sparkSession
    tiny_table_bytes = int(spark.conf.get(TINY_TABLE_SETTING, str(TINY_TABLE_BYTES)))
    return estimated_bytes(rows) <= max(
        tiny_table_bytes, spark._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    key_count: str | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Join rows to a lookup table that is unique on `keys`. `how` is inner, left, left_semi or left_anti.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: each hot key is salted in
    proportion to its share of the rows, and its lookup row is replicated for each salt value. Detecting hot keys
    scans the key columns; if `rows` is expensive to compute, pass a cheaper `key_source` with similar keys.
    If `key_source` is pre-aggregated, `key_count` names its row count column.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Exact duplicates therefore
    land in the same partition. If there can be very many, `split_copies` also salts by input partition id, at the
    cost of blocking predicate pushdown for later filters.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    salt_counts = _find_hot_keys(
        rows if key_source is None else key_source, keys, key_count
    )
    if not salt_counts:
        return rows.join(lookup, keys, how)

    hot_keys = broadcast(
        create_inline_table(
            rows.sparkSession, salt_counts.items(), "_key_hash long, _ways int"
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, xxhash64(*keys) == col("_key_hash"), "left").fillna(
            {"_ways": 1}
        )

    row_salt = pmod(
        F.hash(*rows.columns, *([spark_partition_id()] if split_copies else [])),
        col("_ways"),
    )
    salted = with_salt_count(rows).select(*rows.columns, row_salt.alias("_salt"))
    replicated = with_salt_count(lookup).select(
        *lookup.columns, expr("explode(sequence(0, _ways - 1)) AS _salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], key_count: str | None
) -> dict[int, int]:
    """Return the number of salt values for each key hash that would fill over a quarter of a shuffle partition.

    This threshold yields fewer than four hot keys per partition, regardless of table size.
    """
    num_splits = 4 * get_shuffle_partitions(rows.sparkSession)
    counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        F.sum(key_count or lit(1)).alias("count")
    )
    rows_per_split = counts.selectExpr(f"ceil(sum(count) / {num_splits})").scalar()
    salt_counts = counts.select(
        "key_hash", ceil(col("count") / rows_per_split).alias("ways")
    )
    return dict(salt_counts.where("ways > 1").collect())


def flag_matches(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    flag_column: str,
    key_source: DataFrame | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Flag rows whose key exists in `lookup`, which must be unique on `key`. The key becomes the first column."""
    flags = lookup.selectExpr(key, f"true AS {flag_column}")
    joined = lookup_join(
        rows, flags, [key], "left", key_source, split_copies=split_copies
    )
    return joined.withColumn(flag_column, expr(f"{flag_column} IS NOT NULL"))


def filter_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key occurs in `incoming`, avoiding a full shuffle of a much larger `stored`."""
    keys = incoming.selectExpr(key).distinct()
    if fits_broadcast(keys):
        return stored.join(broadcast(keys), key, "left_semi")
    return prefilter_by_keys(stored, incoming, key).join(keys, key, "left_semi")


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: str, min_ratio: int = BLOOM_MIN_RATIO
) -> DataFrame:
    """Return a superset of the `filter_by_keys` result without shuffling `stored`. Use it before an exact join.

    A bounded-size Bloom filter of the incoming keys drops most non-matching rows at the scan. If filtering is not
    worthwhile, `stored` is returned as is. Set `min_ratio` to 0 for exploded rows, whose size Spark does not estimate.
    """
    key_bytes = estimated_bytes(incoming.selectExpr(key))
    if (
        key_bytes > BLOOM_MAX_KEY_BYTES
        or estimated_bytes(stored) < min_ratio * key_bytes
    ):
        return stored
    word, mask = _bloom_word_and_mask(key)
    probed = stored.selectExpr("*", f"{word} AS _word").join(
        broadcast(build_bloom_filter(incoming, key)), "_word"
    )
    return probed.where(f"(_bits | {mask}) = _bits").drop("_word", "_bits")


def build_bloom_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the keys, including null, with at most `BLOOM_WORDS` rows. `key` may be an expression."""
    word, mask = _bloom_word_and_mask(key)
    return rows.groupBy(expr(f"{word} AS _word")).agg(expr(f"bit_or({mask}) AS _bits"))


def split_by_bloom_filter(
    rows: DataFrame, bloom: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches of a `build_bloom_filter` result, without a shuffle."""
    word, mask = _bloom_word_and_mask(key)
    may_match = expr(f"_word = {word} AND (_bits | {mask}) = _bits")
    return rows.join(broadcast(bloom), may_match, "left_semi"), rows.join(
        broadcast(bloom), may_match, "left_anti"
    )


def _bloom_word_and_mask(key: str) -> tuple[str, str]:
    """Return SQL expressions for a key's Bloom filter word index and its bit mask within that word."""
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    return f"pmod(xxhash64({key}), {BLOOM_WORDS})", mask
