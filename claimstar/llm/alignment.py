"""Check whether two word sequences are within a given edit distance, without computing the full alignment matrix."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from claimstar.llm.batches import lengths_to_offsets
from claimstar.llm.order_minhash import hash_with_occurrence_index, splitmix64_mix

_UNREACHED = -(2**40)
_STRIDE = 32
_BITS_PER_WORD = 8
# Approximate number of 64-bit bitmap words compared per batch.
_MAX_CELLS_PER_BATCH = 2**18


def max_edit_distance(
    max_length: int | np.ndarray, min_similarity: float
) -> int | np.ndarray:
    """Return the largest number of edits for which `1 - edits / max_length` is at least `min_similarity`."""
    return np.int64(max_length * (1 - min_similarity) + 1e-6)


def are_similar(left: np.ndarray, right: np.ndarray, min_similarity: float) -> bool:
    """Return whether the edit similarity of two sequences is at least `min_similarity`."""
    limit = int(max_edit_distance(max(len(left), len(right)), min_similarity))
    return banded_distance(left, right, limit) is not None


def banded_distance(left: np.ndarray, right: np.ndarray, limit: int) -> int | None:
    """Return the Levenshtein distance between two arrays of unsigned values, or None if it exceeds `limit`.

    Uses Ukkonen's algorithm: for each edit count, track the furthest row reached on each diagonal, within the band of
    diagonals that can still reach the final cell. Memory is linear, and time is quadratic in the distance.
    """
    num_rows, num_columns = len(left), len(right)
    target_diagonal = num_columns - num_rows
    if abs(target_diagonal) > limit:
        return None
    # Append distinct sentinels so that every run of matches stops at the end of a sequence.
    left_padded = np.append(left.astype(np.int64), -1)
    right_padded = np.append(right.astype(np.int64), -2)
    left_list = left_padded.tolist()
    right_list = right_padded.tolist()
    center = limit + 1
    diagonals = np.arange(-center, center + 1)
    last_row = np.minimum(num_rows, num_columns - diagonals)
    frontier = np.full(len(diagonals), _UNREACHED)
    frontier[center] = -1
    for edits in range(limit + 1):
        start = center + max(-edits, -num_rows, target_diagonal - (limit - edits))
        stop = center + min(edits, num_columns, target_diagonal + (limit - edits)) + 1
        next_rows = np.maximum(
            np.maximum(frontier[start:stop], frontier[start + 1 : stop + 1]) + 1,
            frontier[start - 1 : stop - 1],
        )
        frontier[start:stop] = band = np.minimum(next_rows, last_row[start:stop])
        for index in (
            (left_padded[band] == right_padded[band + diagonals[start:stop]])
            .nonzero()[0]
            .tolist()
        ):
            frontier[start + index] = _extend_diagonal(
                left_list, right_list, int(band[index]), start + index - center
            )
        if frontier[center + target_diagonal] == num_rows:
            return edits
    return None


def _extend_diagonal(left: list[int], right: list[int], row: int, diagonal: int) -> int:
    """Return the row of the first mismatch along a diagonal, starting from `row`."""
    while left[row] == right[row + diagonal]:
        row += 1
        while (
            row % _STRIDE == 0
            and left[row : row + _STRIDE]
            == right[row + diagonal : row + diagonal + _STRIDE]
        ):
            row += _STRIDE
    return row


class DistanceBounds:
    """Cheap lower bounds on pairwise edit distances, used to prefilter candidate pairs in bulk.

    Each word is hashed with its occurrence index and flips one bit of its sequence's bitmap. A substitution changes at
    most two bits and any other edit one, so the Hamming distance between bitmaps gives a lower bound on edit distance.
    """

    def __init__(self, sequences: Sequence[np.ndarray]) -> None:
        self._lengths = np.array([len(words) for words in sequences])
        min_bits = int(self._lengths.mean()) * _BITS_PER_WORD
        self._bitmaps = np.array([word_bitmap(words, min_bits) for words in sequences])

    def possibly_similar(
        self, query_index: int, candidates: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return the candidate indices that pass the lower-bound filter, sorted by ascending bound."""
        lower_bounds = _edit_distance_lower_bound(
            self._bitmaps, self._lengths, query_index, candidates
        )
        within_limit = lower_bounds <= max_edit_distance(
            np.maximum(self._lengths[candidates], self._lengths[query_index]),
            min_similarity,
        )
        return candidates[within_limit][lower_bounds[within_limit].argsort()]


def word_bitmap(words: np.ndarray, min_bits: float) -> np.ndarray:
    """Build a sequence's parity bitmap (see `DistanceBounds`), packed into 64-bit words."""
    num_bits = 64 * (1 + int(min_bits) // 64)
    flip_counts = np.bincount(
        (hash_with_occurrence_index(words) % num_bits).astype(np.intp),
        minlength=num_bits,
    )
    return np.packbits((flip_counts & 1).astype(bool)).view(np.uint64)


def group_candidates(
    bitmaps: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    window_starts: np.ndarray,
    window_stops: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Group potentially similar rows into connected components.

    Row `i` is linked to each row in `[window_starts[i], window_stops[i])` that has a different label and passes the
    lower-bound filter. Returns the linked row indices and, for each, a hash of its component's min and max labels.
    """
    pair_offsets = lengths_to_offsets(window_stops - window_starts)
    batch_starts = pair_offsets[:-1].searchsorted(
        np.arange(0, pair_offsets[-1], 1 + _MAX_CELLS_PER_BATCH // bitmaps.shape[1])
    )
    roots = np.arange(len(labels))
    for start, stop in pairwise(np.unique([*batch_starts, len(labels)])):
        left = np.repeat(
            np.arange(start, stop), window_stops[start:stop] - window_starts[start:stop]
        )
        right = (
            np.arange(pair_offsets[start], pair_offsets[stop])
            - pair_offsets[left]
            + window_starts[left]
        )
        needs_comparison = (labels[left] != labels[right]) & (
            roots[left] != roots[right]
        )
        left = left[needs_comparison]
        right = right[needs_comparison]
        max_edits = max_edit_distance(
            np.maximum(lengths[left], lengths[right]), min_similarity
        )
        within_limit = (
            _edit_distance_lower_bound(bitmaps, lengths, left, right) <= max_edits
        )
        roots = _union_groups(roots, left[within_limit], right[within_limit])
    min_labels = labels.copy()
    max_labels = labels.copy()
    np.maximum.at(max_labels, roots, labels)
    np.minimum.at(min_labels, roots, labels)
    linked_rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    return (
        linked_rows,
        (splitmix64_mix(min_labels.view(np.uint64)).view(np.int64) + max_labels)[
            roots[linked_rows]
        ],
    )


def _edit_distance_lower_bound(
    bitmaps: np.ndarray, lengths: np.ndarray, left: int | np.ndarray, right: np.ndarray
) -> np.ndarray:
    hamming_distance = np.bitwise_count(bitmaps[right] ^ bitmaps[left]).sum(
        axis=1, dtype=np.int64
    )
    length_diff = np.abs(lengths[right] - lengths[left])
    return np.maximum(length_diff, (hamming_distance + length_diff + 1) // 2)


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of the given row pairs with union-find and return each row's root (lowest row index)."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
