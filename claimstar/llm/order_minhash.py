"""Order MinHash: sketches whose collision probability tracks the edit similarity of two texts.

Each k-mer of words is tagged with its occurrence index, making sketches sensitive to repetition. A sketch samples the
lowest-ranked k-mers under a random permutation and lists them in text order, making it sensitive to reordering too.
See Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit on the number of permuted values held in memory at once, regardless of text length.
_MAX_CELLS = 2**22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes `sketches` independent sketches, each from `sampled` k-mers of `shingle_words` words.

    Texts whose k-mers have Jaccard similarity J and appear in the same order share a given sketch with probability
    about J ** sampled. With the defaults, the probability of sharing none is 1e-10 at J = 0.8 and 1/70 at J = 0.5.
    """

    shingle_words: int = 5
    sampled: int = 3
    sketches: int = 32
    seed: int = 0

    def sketch_all(self, documents: list[np.ndarray]) -> np.ndarray:
        """Return one row of sketch hashes per array of word hashes. Different columns never share a sketch."""
        salts = splitmix64_mix(
            np.arange(1, self.sketches + 1, dtype=np.uint64)
            + np.uint64(self.seed * self.sketches)
        )
        multipliers = salts.astype(np.uint32)[:, None] | 1
        samples = np.zeros((len(documents), self.sketches, self.sampled), np.uint64)
        for sample, words in zip(samples, documents):
            kmers = hash_with_occurrence_index(self.kmers(words))
            step = max(1, _MAX_CELLS // len(kmers))
            for start in range(0, self.sketches, step):
                min_positions = self._lowest_positions(
                    kmers.astype(np.uint32) * multipliers[start : start + step]
                )
                sample[start : start + step, : min_positions.shape[1]] = kmers[
                    min_positions
                ]
        hashes = salts
        for slot in range(self.sampled):
            hashes = splitmix64_mix(hashes + samples[:, :, slot])
        return hashes.view(np.int64)

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Hash each k-mer in order, without occurrence indices. A text shorter than k words yields one k-mer."""
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = np.full(count, width, np.uint64)
        for offset in range(width):
            hashes = hashes * _GOLDEN_RATIO + words[offset : offset + count]
        return hashes

    def _lowest_positions(self, ranks: np.ndarray) -> np.ndarray:
        """Return the indices of the smallest values in each row, sorted by index."""
        rows = np.arange(len(ranks))
        positions = np.empty((len(ranks), min(self.sampled, ranks.shape[1])), np.intp)
        for slot in range(positions.shape[1]):
            positions[:, slot] = min_positions = ranks.argmin(axis=1)
            ranks[rows, min_positions] = 0xFFFFFFFF
        positions.sort()
        return positions


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return 32-bit hashes of each text's lowercased, whitespace-delimited words. Blank text yields one empty word."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint32
    )
    return np.split(hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()[1:-1])


def hash_with_occurrence_index(values: np.ndarray) -> np.ndarray:
    """Hash each value together with its number of previous occurrences."""
    hashes = splitmix64_mix(values.astype(np.uint64))
    sorted_values = np.sort(values)
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    if is_duplicate.any():
        indices = np.arange(len(values))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, is_duplicate), 0, indices)
        )
        hashes[values.argsort(kind="stable")] += (indices - run_start).astype(np.uint64)
    return splitmix64_mix(hashes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
