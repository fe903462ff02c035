"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Rows form atomic groups, ordered by their lowest id. The minimum feasible capacity is found by binary search with a
greedy check. There are too many groups to collect to the driver, so the search runs on aggregated ranges of groups and
assumes a range can be split anywhere. This relaxation gives a lower bound on the capacity. Spark then subdivides only
the ranges containing a cut, and the search repeats. Once every cut is on a group boundary, the bound is attained and
is therefore optimal. Spare capacity is then spread across the shards instead of all being left in the last one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    struct,
)

from claimstar.llm.corpus import document_key, join_narrow, text_digest, text_or_empty
from claimstar.llm.expressions import count_at_most, long_array
from claimstar.operators.joins import lookup_join
from claimstar.operators.numbering import running_total
from claimstar.sources.scratch import release_materialized, materialize

RECORD_OVERHEAD_BYTES = 8
RANGES_PER_PASS = 2**15


class GroupRange(NamedTuple):
    """A range of consecutive groups: the first and last group positions, and the total size."""

    first: int
    last: int
    size: int

    @property
    def divisible(self) -> bool:
        return self.first < self.last


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    size: Column | None = None,
    stretches_per_pass: int = RANGES_PER_PASS,
) -> DataFrame:
    """Assign each row a 0-based `shard` and consecutive `slot`, returned with `doc_id`, `size`, `text_crc32` and `key`.

    By default, rows are grouped by identical text and a row's size is its UTF-8 byte length plus 8. Null text is
    treated as empty, and a size that is null or below 1 counts as 1. A group larger than the other shards gets its own
    shard. No shard is empty if there are enough groups. Groups with the same lowest id stay together, null ids sort
    first, and duplicate rows each get a slot. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = (
        octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
        if size is None
        else size
    )
    row_metadata = docs.select(
        document_key(),
        struct(
            (text_digest() if group_key is None else group_key).alias("value")
        ).alias("group"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    rows = materialize(row_metadata, "shard-rows")
    position = F.min(coalesce("key.doc_id", lit(-(2**63)))).alias("position")
    totals = rows.groupBy("group").agg(
        position, F.sum("size").alias("size"), count("*").alias("members")
    )
    groups = materialize(totals, "shard-groups")

    *full_range, max_group_size = groups.agg(
        F.min("position"), F.max("position"), F.sum("size"), F.max("size")
    ).first()
    subdivide = partial(_subdivide_ranges, groups, limit=stretches_per_pass)
    starts = (
        compute_shard_starts(
            GroupRange(*full_range), max_group_size, num_shards, subdivide
        )
        if max_group_size
        else []
    )
    group_shards = groups.select(
        "group", "position", count_at_most(starts, col("position")).alias("shard")
    )
    assigned = lookup_join(
        rows, group_shards, ["group"], key_source=groups, key_count="members"
    ).drop("group")
    numbered = running_total(assigned, "shard", ["position", "key"], lit(1), "number")
    release_materialized(rows, groups)
    return numbered.select(
        "key.doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("number") - 1).alias("slot"),
        "key",
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write `slot` and the full `document` to a new Parquet dataset, partitioned by shard and sorted by slot.

    `assignments` comes from `assign_shards`. Rows with the same id and text are written with the first of their slots.
    """
    slots = (
        assignments.groupBy("key")
        .agg(F.min(struct("shard", "slot")).alias("place"))
        .select("key", "place.*")
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("document"))
    sharded_docs = (
        join_narrow(keyed_docs, slots, "key")
        .drop("key")
        .repartitionByRange("shard", "slot")
    )
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def compute_shard_starts(
    full_range: GroupRange,
    max_group_size: int,
    num_shards: int,
    subdivide: Callable[[list[GroupRange]], list[GroupRange]],
) -> list[int]:
    """Return the position of the first group in each shard, excluding the first shard."""
    stretches = [full_range]
    while True:
        ends = list(accumulate(group_range.size for group_range in stretches))
        capacity = _find_min_capacity(stretches, ends, num_shards)
        cuts = _greedy_cuts(stretches, ends, capacity, num_shards)
        to_split = _ranges_split_by_cuts(stretches, ends, cuts)
        if len(stretches) < num_shards:
            to_split.update(
                group_range for group_range in stretches if group_range.divisible
            )
        if not to_split:
            max_cuts = cuts + [ends[-1]] * (min(num_shards, len(ends)) - len(cuts))
            cuts = _rebalance_cuts(
                stretches, ends, max_cuts, capacity - max_group_size, capacity
            )
            to_split = _ranges_split_by_cuts(stretches, ends, cuts)
        if not to_split:
            return [stretches[bisect_right(ends, cut)].first for cut in cuts[:-1]]
        stretches = sorted(
            [group_range for group_range in stretches if group_range not in to_split]
            + subdivide(sorted(to_split))
        )


def _ranges_split_by_cuts(
    stretches: Sequence[GroupRange], ends: Sequence[int], cuts: Sequence[int]
) -> set[GroupRange]:
    return {
        stretches[index] for cut in cuts if ends[index := bisect_left(ends, cut)] != cut
    }


def _find_min_capacity(
    stretches: Sequence[GroupRange], ends: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(stretches, ends, capacity, num_shards)[-1] == ends[-1]

    return bisect_left(range(ends[-1] + 1), True, lo=1, key=is_feasible)


def _greedy_cuts(
    stretches: Sequence[GroupRange], ends: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return shard end offsets from greedily filling each shard to capacity. An oversized group gets its own shard."""
    cuts, offset = [], 0
    while offset < ends[-1] and len(cuts) < num_shards:
        target = min(offset + capacity, ends[-1])
        index = bisect_right(ends, target)
        if index == len(ends) or stretches[index].divisible:
            offset = target
        else:
            group_start = ends[index] - stretches[index].size
            offset = group_start if group_start > offset else ends[index]
        cuts.append(offset)
    return cuts


def _rebalance_cuts(
    stretches: Sequence[GroupRange],
    ends: Sequence[int],
    max_cuts: Sequence[int],
    min_size: int,
    capacity: int,
) -> list[int]:
    """Move greedy cuts earlier, without exceeding capacity, so that trailing shards are not undersized or empty."""
    cuts = [ends[-1]]
    for shard in reversed(range(1, len(max_cuts))):
        shard_end = cuts[-1]
        low, high = max(shard_end - capacity, ends[shard - 1]), min(
            max_cuts[shard - 1], shard_end - 1
        )
        cut = target = min(max(shard_end * shard // (shard + 1), low), high)
        index = bisect_left(ends, target)
        if ends[index] != target and not stretches[index].divisible:
            boundaries = ends[index] - stretches[index].size, ends[index]
            allowed = [
                boundary for boundary in boundaries if low <= boundary <= high
            ] or boundaries[:1]
            cut = min(
                allowed,
                key=lambda boundary: (
                    shard_end - boundary < min_size,
                    abs(boundary - target),
                ),
            )
        cuts.append(cut)
    return cuts[::-1]


def _subdivide_ranges(
    groups: DataFrame, stretches: Sequence[GroupRange], limit: int
) -> list[GroupRange]:
    """Split sorted ranges into about `limit` subranges in total, at least two per range, and sum their group sizes."""
    bits = max(1, (limit // len(stretches)).bit_length() - 1)
    shifts = long_array(
        [
            max(0, (group_range.last - group_range.first).bit_length() - bits)
            for group_range in stretches
        ]
    )
    last_positions = long_array([group_range.last for group_range in stretches])
    parent = (
        count_at_most([group_range.first for group_range in stretches], col("position"))
        - 1
    )
    groups_in_range = (
        groups.withColumn("parent", parent)
        .where(col("position") <= get(last_positions, "parent"))
        .withColumn("shift", get(shifts, "parent").cast("int"))
    )
    subranges = groups_in_range.groupBy("parent", expr("shiftright(position, shift)"))
    return [
        GroupRange(*row[2:])
        for row in subranges.agg(
            F.min("position"), F.max("position"), F.sum("size")
        ).collect()
    ]
