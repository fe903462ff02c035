"""Array and text column expressions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    concat,
    element_at,
    from_json,
    get,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark may inline a column referenced directly inside a lambda and recompute it for every array element.
    """
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array<long> column of any length without a JVM call per element."""
    return from_json(lit(str(list(values))), "array<long>")


def count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    bounds_array = long_array(bounds)
    steps = long_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def cumulative_sums(values: Column) -> Column:
    """Compute the cumulative sums of an integer array, in blocks because every append copies the array."""

    def sum_in_blocks(elements: Column) -> Column:
        block_size = ceil(sqrt(size(elements))).cast("int")

        def append_block(sums: Column, block_index: Column) -> Column:
            block = F.slice(elements, block_index * block_size + 1, block_size)
            block_sums = aggregate(
                block,
                F.slice(sums, -1, 1),
                lambda acc, x: array_append(acc, element_at(acc, -1) + x),
            )
            return concat(sums, F.slice(block_sums, 2, block_size))

        return F.slice(
            aggregate(index_range(block_size), long_array([0]), append_block),
            2,
            size(elements),
        )

    return let(values, sum_in_blocks)
