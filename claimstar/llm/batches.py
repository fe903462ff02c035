"""Arrow helpers for operators that run Python code on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. This bounds memory usage regardless of partition size.
BLOCK_BYTES = 4 * 1024**2


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized blocks whose `column` data exceeds `block_bytes` by less than one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        split_points = np.linspace(
            0, byte_offsets[-1], byte_offsets[-1] // block_bytes + 1, endpoint=False
        )
        for start, stop in pairwise(
            np.unique(
                [*np.searchsorted(byte_offsets[:-1], split_points), batch.num_rows]
            )
        ):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def word_sequences(column: pa.Array) -> list[np.ndarray]:
    """Deserialize a binary column into one array of word hashes per row."""
    return [np.frombuffer(value.as_buffer(), np.uint32) for value in column]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_token_lists(offsets: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Split a flat array of token ids into lists at the given offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets, without copying their values."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
