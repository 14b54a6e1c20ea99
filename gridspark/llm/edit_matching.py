"""Approximate matching of benchmark items against a batch of texts, using word-level edit distance.

If an item is split into ``k + 1`` segments, any passage within ``k`` edits contains at least one segment unchanged
(the pigeonhole principle). Exact segment matches therefore identify every candidate span, and Myers's bit-parallel
algorithm (1999) computes the edit distance for each candidate.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gridspark.llm.words import TokenizedTexts, hash_ngrams, concat_ranges


class Match(NamedTuple):
    text: int
    item: int
    distance: int
    start: int
    end: int


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _SegmentIndex:
    """Index of equal-length segments sorted by hash, with a hash prefix filter that rejects most non-matches early."""

    def __init__(self, hashes: np.ndarray, item_idx: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item_idx[order]
        self.offset = offsets[order]
        self.shift = 64 - min(len(hashes).bit_length() + 8, 24)
        self.prefixes = np.zeros(1 << 64 - self.shift, bool)
        self.prefixes[hashes >> self.shift] = True

    def hits(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching positions in ``ngram_hashes`` and the index of the segment matched at each."""
        candidates = np.flatnonzero(
            self.prefixes[(ngram_hashes >> self.shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, ngram_hashes[candidates], "left")
        counts = (
            np.searchsorted(self.hashes, ngram_hashes[candidates], "right") - starts
        )
        return np.repeat(candidates, counts), concat_ranges(starts, counts)


class ItemIndex:
    """Index of items with at least ``min_words`` words, each allowing ``floor(error_rate * word count)`` edits."""

    def __init__(self, items: TokenizedTexts, error_rate: float, min_words: int):
        self.items = items
        self.lengths = np.diff(items.bounds)
        self.budgets = np.floor(np.round(self.lengths * error_rate, 9)).astype(np.int64)

        n_segments = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(n_segments)), n_segments)
        segment_idx = concat_ranges(0, n_segments)
        offsets = self.lengths[item_idx] * segment_idx // n_segments[item_idx]
        segment_lengths = (
            self.lengths[item_idx] * (segment_idx + 1) // n_segments[item_idx] - offsets
        )
        self.pieces = {}
        for length in np.unique(segment_lengths).tolist():
            mask = segment_lengths == length
            hashes = hash_ngrams(items.hashes, length)[
                items.bounds[item_idx[mask]] + offsets[mask]
            ]
            self.pieces[length] = _SegmentIndex(hashes, item_idx[mask], offsets[mask])

    def matches(self, words: TokenizedTexts) -> list[Match]:
        """Return the best match within the maximum edit distance for each text and item. Ties go to the earliest."""
        best: dict[tuple[int, int], Match] = {}
        for text_idx, item_idx, start, end in self._stretches(words):
            pattern = self.items.hashes[
                self.items.bounds[item_idx] : self.items.bounds[item_idx + 1]
            ].tolist()
            candidate = words.hashes[start:end].tolist()
            distance, match_end = find_best_match_end(pattern, candidate)
            if distance <= self.budgets[item_idx] and (
                (text_idx, item_idx) not in best
                or distance < best[text_idx, item_idx].distance
            ):
                _, length = find_best_match_end(
                    pattern[::-1], candidate[:match_end][::-1]
                )
                best[text_idx, item_idx] = Match(
                    text_idx,
                    item_idx,
                    distance,
                    start + match_end - length,
                    start + match_end,
                )
        return list(best.values())

    def _stretches(self, words: TokenizedTexts) -> Iterator[list[int]]:
        """Yield candidate spans around segment matches as ``[text, item, start, end]``, merging any that overlap."""
        spans = []
        for length, segments in self.pieces.items():
            positions, segment_idx = segments.hits(hash_ngrams(words.hashes, length))
            text_idx = words.owners(positions)
            item_idx = segments.item[segment_idx]
            item_start = positions - segments.offset[segment_idx]
            start = np.maximum(
                item_start - self.budgets[item_idx], words.bounds[text_idx]
            )
            end = np.minimum(
                item_start + self.lengths[item_idx] + self.budgets[item_idx],
                words.bounds[text_idx + 1],
            )
            spans += np.column_stack([text_idx, item_idx, start, end]).tolist()

        current = None
        for span in sorted(spans):
            if current and current[:2] == span[:2] and span[2] <= current[3]:
                current[3] = max(current[3], span[3])
                continue
            if current:
                yield current
            current = span
        if current:
            yield current
