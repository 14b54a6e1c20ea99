"""Vectorized tokenization of Arrow strings into word hashes, without allocating a Python object per word.

Words and n-grams are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Masks selecting the lowest 0 to 8 bytes of a uint64.
BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened token hashes for a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> list[np.ndarray]:
        return [
            self.hashes[start:end]
            for start, end in zip(self.bounds[:-1], self.bounds[1:])
        ]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``max_bytes`` of ``text``, so memory use does not scale with row length."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every full sliding window of ``n`` tokens."""
    width = 1
    while width < n:
        step = min(width, n - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes


def find_token_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of tokens delimited by ASCII whitespace."""
    return _find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def tokenize_whitespace(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Split on ASCII whitespace and hash the tokens. ``lower`` lowercases ASCII letters only."""
    data, offsets = to_utf8_buffers(texts)
    if lower:
        data = data + _in_char_range(data, "A", "Z").view(np.uint8) * 0x20
    starts, ends = find_token_spans(data, offsets)
    return TokenizedTexts(
        _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )


class NormalizedText:
    """Texts tokenized into lowercase alphanumeric words, ignoring case, whitespace and punctuation.

    Chinese and Japanese are not space-delimited, so each of their characters is a separate token.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = to_utf8_buffers(pc.utf8_lower(texts))
        cjk_starts = np.flatnonzero((self._data >= 0xE3) & (self._data <= 0xE9))
        boundaries = np.concatenate([self._offsets, cjk_starts, cjk_starts + 3])
        self._starts, self._ends = _find_runs(_word_byte_mask(self._data), boundaries)
        self._folded = np.frombuffer(
            self._data.tobytes().replace("ß".encode(), b"ss"), np.uint8
        )
        token_offsets = np.searchsorted(self._starts, self._offsets)
        self.words = TokenizedTexts(
            _hash_spans(self._folded, self._starts, self._ends), token_offsets
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian uint64."""
        return (
            _uint64_windows(self._folded)[self._starts]
            & BYTE_MASKS[np.minimum(self._ends - self._starts, 8)]
        )

    def span(self, text_index: int, start_word: int, end_word: int) -> tuple[int, int]:
        """Convert a range of ``words`` to start and end code point offsets in the original text."""
        is_lead_byte = (
            self._data[self._offsets[text_index] : self._ends[end_word - 1]] & 0xC0
            != 0x80
        )
        return np.count_nonzero(
            is_lead_byte[: self._starts[start_word] - self._offsets[text_index]]
        ), np.count_nonzero(is_lead_byte)


def _in_char_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag word bytes: a-z, 0-9 and all non-ASCII except the punctuation blocks U+0080-00BF, U+2000-207F and U+3000-303F."""
    mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    lead_positions = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    first_byte = data[lead_positions]
    second_byte = data[lead_positions + 1]
    mask[lead_positions[first_byte == 0xC2, None] + np.arange(2)] = False
    is_three_byte_punct = ((first_byte == 0xE2) & (second_byte <= 0x81)) | (
        (first_byte == 0xE3) & (second_byte == 0x80)
    )
    mask[lead_positions[is_three_byte_punct, None] + np.arange(3)] = False
    return mask


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. Most words fit in the first chunk."""
    windows = _uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[span_indices] + chunk_offsets]
        & BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes, span_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
    )
    return hashes
