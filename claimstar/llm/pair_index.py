"""Apply BPE merges to a batch of words using an inverted index from each symbol pair to its positions.

The words in a batch are stored contiguously as linked lists of symbols. The lowest-ranked merge in the batch is applied
at all its positions in one vectorized operation, and only the adjacent pairs are reindexed. Cost therefore scales with
the number of symbols and of ranks in use, so one very long word is no more expensive than many short ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from claimstar.llm.batches import build_token_lists, lengths_to_offsets

_NOTHING = -1
_SKIP = -2


class MergeTable:
    """Lookup table of BPE merges (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, merge in enumerate(merges)
            for token in merge[:2]
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )
        self.merges = merges
        left, right, _ = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NOTHING)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> pa.ListArray:
    """Return the BPE tokens of each word, given flattened symbol ids and word offsets. Words must be non-empty."""
    index = _PairIndex(symbols, offsets, table)
    while index.active:
        index.apply(heapq.heappop(index.active))
    is_token = index.symbols[:-1] != _NOTHING
    return build_token_lists(
        lengths_to_offsets(is_token)[offsets], index.symbols[:-1][is_token]
    )


class _PairIndex:
    """Index from merge rank to the positions of the pair's left symbol. A shared sentinel position ends every word."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
    ) -> None:
        end = len(symbols)
        self.table = table
        self.symbols = np.append(symbols, np.int32(_NOTHING))
        self.after = np.arange(1, end + 2, dtype=np.int32)
        self.before = np.arange(-1, end, dtype=np.int32)
        self.after[offsets[1:] - 1] = self.before[offsets[:-1]] = end
        self.rank_at = np.full(end + 1, _SKIP, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._file(np.arange(end, dtype=np.int32))

    def apply(self, rank: int) -> None:
        """Merge all remaining occurrences of the pair, lazily discarding entries invalidated by earlier merges."""
        left_id, right_id, merged_id = self.table.merges[rank]
        left = np.concatenate(self.positions.pop(rank))
        left = left[self.rank_at[left] == rank]
        if not len(left):
            return
        if left_id == right_id:
            left = self._without_overlaps(np.sort(left))
        right = self.after[left]
        self.symbols[left], self.symbols[right] = merged_id, _NOTHING
        self.rank_at[left] = self.rank_at[right] = _SKIP
        self.after[left] = successors = self.after[right]
        self.before[successors] = left
        predecessors = self.before[left]
        self._file(
            np.concatenate([left, predecessors[self.rank_at[predecessors] != _SKIP]])
        )

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated symbol by keeping every other pair from the left."""
        indices = np.arange(len(left))
        overlaps_previous = np.append(False, self.after[left[:-1]] == left[1:])
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return left[(indices - run_start) % 2 == 0]

    def _file(self, positions: np.ndarray) -> None:
        self.rank_at[positions] = ranks = self.table.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(ranks)]):
            if start < stop and (rank := int(ranks[start])) != _NOTHING:
                if rank not in self.positions:
                    self.positions[rank] = []
                    heapq.heappush(self.active, rank)
                self.positions[rank].append(positions[start:stop])
