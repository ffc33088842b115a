"""Approximate multi-pattern search that allows word insertions, deletions and substitutions.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one
piece unchanged. Pieces are looked up exactly, and the text around each hit is verified with the
algorithm of Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic
Programming" (1999).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackspark.llm.words import (
    GOLDEN_RATIO,
    bounded_slices,
    hash_ngrams,
    concat_ranges,
    split_terms,
)

# Longer pieces are indexed by a prefix of this many words.
MAX_KEY_WORDS = 8
CANDIDATE_BATCH_SIZE = 1 << 20
# The prefilter that rejects most windows before the binary search has 2 ** 6 slots per piece.
SPARE_BITS = 6


class PieceIndex:
    """Index of item pieces for matching with edits in up to ``error_rate`` of an item's words."""

    def __init__(self, items: pa.Array, error_rate: float):
        self.items = split_terms(items)
        self.lengths = self.items.lengths
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)
        piece_counts = np.minimum(self.budgets + 1, self.lengths)
        item_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_numbers = concat_ranges(0 * piece_counts, piece_counts)
        piece_starts = (
            piece_numbers * self.lengths[item_indices] // piece_counts[item_indices]
        )
        sizes = np.minimum(
            (piece_numbers + 1)
            * self.lengths[item_indices]
            // piece_counts[item_indices]
            - piece_starts,
            MAX_KEY_WORDS,
        )

        self.sizes = np.unique(sizes).tolist()
        keys = np.zeros(len(item_indices), np.uint64)
        starts = self.items.offsets[item_indices] + piece_starts
        for size in self.sizes:
            keys[sizes == size] = _hash_ngrams(self.items.ids, size)[
                starts[sizes == size]
            ]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.piece_items = item_indices[order]
        self.piece_starts = piece_starts[order]
        slot_bits = len(keys).bit_length() + SPARE_BITS
        self.slot_shift = np.uint64(64 - slot_bits)
        self.used_slots = np.zeros(1 << slot_bits, bool)
        self.used_slots[keys >> self.slot_shift] = True

    def search(self, texts: pa.Array) -> list[dict[int, tuple[int, int]]]:
        """Return, for each text, a map from item index to the best match's distance and end offset."""
        terms = split_terms(texts)
        vocabulary_map = (
            pc.index_in(terms.vocabulary, self.items.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = vocabulary_map[terms.ids]
        matches: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(terms))]
        for positions, piece_indices in self._hits(word_ids):
            for text_index, item_index, start, stop in self._regions(
                positions, piece_indices, terms.offsets
            ):
                distance, end = find_best_match(
                    self.items[item_index].tolist(), word_ids[start:stop].tolist()
                )
                if distance <= self.budgets[item_index]:
                    match = (distance, start + end - int(terms.offsets[text_index]))
                    matches[text_index][item_index] = min(
                        match, matches[text_index].get(item_index, match)
                    )
        return matches

    def _hits(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of positions in ``word_ids`` and the pieces that start there."""
        for size in self.sizes:
            keys = _hash_ngrams(word_ids, size)
            positions = np.flatnonzero(
                self.used_slots[(keys >> self.slot_shift).view(np.int64)]
            )
            key_starts = np.searchsorted(self.keys, keys[positions])
            counts = np.searchsorted(self.keys, keys[positions], "right") - key_starts
            for batch in bounded_slices(counts, CANDIDATE_BATCH_SIZE):
                if counts[batch].any():
                    yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                        key_starts[batch], counts[batch]
                    )

    def _regions(
        self, positions: np.ndarray, piece_indices: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        """Return regions to verify as ``[text_index, item_index, start, stop]``, merging overlaps."""
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        item_indices = self.piece_items[piece_indices]
        item_starts = positions - self.piece_starts[piece_indices]
        max_edits = self.budgets[item_indices]
        starts = np.maximum(item_starts - max_edits, offsets[text_indices])
        stops = np.minimum(
            item_starts + self.lengths[item_indices] + max_edits,
            offsets[text_indices + 1],
        )
        regions = np.stack([text_indices, item_indices, starts, stops])[
            :, np.lexsort((item_starts, item_indices, text_indices))
        ]
        is_boundary = np.diff(regions[:2]).any(axis=0) | (
            regions[2, 1:] > regions[3, :-1]
        )
        keys_and_starts = regions[:3, np.append(True, is_boundary)]
        merged_stops = regions[3, np.append(is_boundary, True)]
        return np.vstack([keys_and_starts, merged_stops]).T.tolist()


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    The bit vectors hold one bit per pattern symbol, marking the positive and negative deltas in the
    current column of the distance matrix. Python integers are unbounded, so any pattern length fits.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & high_bit:
            distance += 1
        elif horizontal_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
    return best


def _hash_ngrams(word_ids: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` word ids, where -1 denotes an out-of-vocabulary word."""
    return hash_ngrams((word_ids + 2).astype(np.uint64) * GOLDEN_RATIO, size)
