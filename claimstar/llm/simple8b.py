"""Simple-8b encoding: pack as many integers as fit into each 64-bit word, whose top four bits select the layout.

See Anh and Moffat, "Index compression using 64-bit words", 2010. Selector 1 is used as an escape here: its word holds
the top four bits of the single value in the next word, so any 64-bit integer can be stored and every word remains
self-describing. Words never cross a block boundary, so each block can be decoded independently from its offset.
"""

from __future__ import annotations

import numpy as np

from claimstar.llm.batches import lengths_to_offsets

BLOCK_IDS = 1024
PAYLOAD_BITS = 60
ESCAPE, SINGLE = 1, 15

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_WIDEST_FIRST = (*range(SINGLE, ESCAPE, -1), 0)
_SLICE_IDS = 512 * BLOCK_IDS


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode an integer array. Return the packed words and the block offsets, which end with the total word count."""
    words = [np.empty(0, np.uint64)]
    words_per_block = [np.empty(0, np.int64)]
    for start in range(0, len(ids), _SLICE_IDS):
        values = ids[start : start + _SLICE_IDS].astype(np.int64).view(np.uint64)
        value_offsets, selectors = _choose_words(_densest_selectors(values))
        words.append(_encode_words(values, value_offsets, selectors))
        words_per_block.append(np.bincount(value_offsets // BLOCK_IDS))
    return np.concatenate(words), lengths_to_offsets(np.concatenate(words_per_block))


def unpack(
    words: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the ids in `[start, stop)` as 64-bit integers, decoding only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    words = words[block_offsets[first_block] : block_offsets[-(-stop // BLOCK_IDS)]]
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    value_offsets = lengths_to_offsets(np.array(COUNTS, np.uint8)[selectors])
    values = np.zeros(value_offsets[-1], np.uint64)
    for selector, word_idx in _group_by_selector(selectors):
        packed = words[word_idx]
        positions = value_offsets[word_idx]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][positions] = packed >> (slot * width) & ((1 << width) - 1)
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    values[value_offsets[escape_idx]] |= words[escape_idx] << PAYLOAD_BITS
    return values[
        start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS
    ].view(np.int64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    n_values = len(values)
    n_blocks = -(-len(values) // BLOCK_IDS)
    bit_widths = np.full(n_blocks * BLOCK_IDS, 64, np.uint8)
    bit_widths[:n_values] = np.frexp(values.astype(np.float64))[1]
    # Pad each block with widths that fit no layout, so words cannot cross the block boundary.
    bit_widths = np.pad(
        bit_widths.reshape(n_blocks, BLOCK_IDS),
        ((0, 0), (0, max(COUNTS))),
        constant_values=64,
    )
    max_widths, fit_counts = np.zeros((2, n_blocks, BLOCK_IDS), np.uint8)
    n_scanned = 0
    for selector in _WIDEST_FIRST:
        for lookahead in range(n_scanned, COUNTS[selector]):
            np.maximum(
                max_widths,
                bit_widths[:, lookahead : lookahead + BLOCK_IDS],
                out=max_widths,
            )
        n_scanned = COUNTS[selector]
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        fit_counts += fits
    return np.array([ESCAPE, *_WIDEST_FIRST], np.uint8)[fit_counts.ravel()[:n_values]]


def _choose_words(best_selectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's starting value offset and selector, scanning all blocks greedily in lockstep."""
    steps = np.maximum(COUNTS, 1)
    is_word_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_IDS)
    while len(positions):
        is_word_start[positions] = True
        positions = positions + steps[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_IDS != 0) & (positions < len(best_selectors))
        ]
    value_offsets = np.flatnonzero(is_word_start)
    selectors = best_selectors[value_offsets]
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    return np.insert(
        value_offsets, escape_idx + 1, value_offsets[escape_idx]
    ), np.insert(selectors, escape_idx + 1, SINGLE)


def _encode_words(
    values: np.ndarray, value_offsets: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    payloads = np.zeros(len(value_offsets), np.uint64)
    for selector, word_idx in _group_by_selector(selectors):
        positions = value_offsets[word_idx]
        packed = values[positions] & ((1 << PAYLOAD_BITS) - 1)
        for slot in range(1, COUNTS[selector]):
            packed |= values[slot:][positions] << (slot * WIDTHS[selector])
        payloads[word_idx] = packed
    escape_idx = np.flatnonzero(selectors == ESCAPE)
    payloads[escape_idx] = values[value_offsets[escape_idx]] >> PAYLOAD_BITS
    return selectors.astype(np.uint64) << PAYLOAD_BITS | payloads


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping unused and zero-width selectors."""
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector, width in enumerate(WIDTHS)
        if width
    )
    return [(selector, word_idx) for selector, word_idx in groups if len(word_idx)]
