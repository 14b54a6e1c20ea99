"""Executor-side steps of the sparse suffix array: selecting suffixes and finding matches from their sort order.

A *window* is a sequence of ``min_words`` words. Its *anchor* is its n-gram of ``anchor_words`` words with the lowest
hash, taking the leftmost on a tie. Equal windows have anchors at the same offset, so suffixes that start at anchors
are sufficient to find every repeated window. Suffixes that start with the same anchor form a *bucket*.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    hash_ngrams,
    concat_ranges,
)

WORD_BYTES = 4


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's hash, its position, and the starts of the first and last window that use it."""

    bucket: np.ndarray
    position: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray

    def among(self, buckets: np.ndarray) -> "Anchors":
        mask = np.isin(self.bucket, buckets)
        return Anchors(*(values[mask] for values in self))


def find_anchors(words: TokenizedTexts, min_words: int, anchor_words: int) -> Anchors:
    ngrams = hash_ngrams(words.hashes, anchor_words)
    rolling_min = ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    positions = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
    first = np.flatnonzero(np.diff(positions, prepend=-1))
    last = np.flatnonzero(np.diff(positions, append=-1))
    return Anchors(
        ngrams[positions[first]].view(np.int64),
        positions[first],
        window_starts[first],
        window_starts[last],
    )


def extract_contexts(
    words: TokenizedTexts, anchors: Anchors, min_words: int, anchor_words: int
) -> tuple[pa.Array, pa.Array]:
    """Return the words before (reversed) and after each anchor within its windows, as ``WORD_BYTES`` bytes per word."""
    symbols = (words.hashes >> 32).astype(np.uint32)

    def pack_symbols(positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(WORD_BYTES * counts_to_offsets(counts)),
            pa.py_buffer(symbols[positions]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
            pa.binary()
        )

    anchor_ends = anchors.position + anchor_words
    num_before = anchors.position - anchors.first_window
    num_after = anchors.last_window + min_words - anchor_ends
    return pack_symbols(
        -concat_ranges(1 - anchors.position, num_before), num_before
    ), pack_symbols(concat_ranges(anchor_ends, num_after), num_after)


def align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


class Matches(NamedTuple):
    """Parallel arrays of each match's source suffix, its word span, and the lowest document id sharing part of it."""

    suffix: np.ndarray
    start_word: np.ndarray
    end_word: np.ndarray
    is_first: np.ndarray
    first_doc_id: np.ndarray


def extend_matches(
    suffixes: pa.RecordBatch, min_words: int, within_documents: bool
) -> Matches:
    """Extend anchors to the repeated windows around them. Requires complete buckets sorted by ``bucket`` and ``after``.

    Suffixes that share ``n`` words to the right are consecutive, so comparing adjacent suffixes finds those groups.
    Sorting by ``before`` does the same for the left context. A window repeats when two suffixes share both groups.
    """
    doc_id, position, bucket, context_words = (
        suffixes[name].to_numpy() for name in ("doc_id", "position", "bucket", "room")
    )
    max_context_words = int(context_words.max())
    num_suffixes = len(suffixes)
    left_order = pc.sort_indices(
        suffixes, [("bucket", "ascending"), ("before", "ascending")]
    ).to_numpy()
    right_lcp = _compute_lcp(bucket, suffixes["after"], max_context_words)
    left_lcp = _compute_lcp(
        bucket[left_order], suffixes["before"].take(left_order), max_context_words
    )
    left_rank = np.argsort(left_order)
    occurrence_order = np.lexsort((position, doc_id))
    source_id = (
        np.unique([doc_id, position], axis=1, return_inverse=True)[1]
        if within_documents
        else doc_id
    )

    # Row 0 tracks later occurrences of a window; row 1 tracks first occurrences.
    max_left = np.full((2, num_suffixes), -1)
    min_left = np.full((2, num_suffixes), max_context_words)
    first_doc_id = np.tile(doc_id, (2, 1))
    for left in range(max_context_words + 1):
        group_ids = (
            np.cumsum(right_lcp < context_words - left) * (num_suffixes + 1)
            + np.cumsum(left_lcp < left)[left_rank]
        )
        order = occurrence_order[np.argsort(group_ids[occurrence_order], kind="stable")]
        group_starts = np.flatnonzero(np.diff(group_ids[order], prepend=-1))
        sizes = np.diff(group_starts, append=num_suffixes)
        first = np.repeat(order[group_starts], sizes)
        last = np.repeat(order[group_starts + sizes - 1], sizes)
        is_repeated = source_id[first] != source_id[last]
        indices = (source_id[order] == source_id[first])[is_repeated].astype(
            int
        ), order[is_repeated]
        max_left[indices], min_left[indices] = left, np.minimum(min_left[indices], left)
        first_doc_id[indices] = np.minimum(
            first_doc_id[indices], doc_id[first[is_repeated]]
        )

    is_first, suffix = indices = np.nonzero(max_left >= 0)
    start = position[suffix] - max_left[indices]
    end = position[suffix] - min_left[indices] + min_words
    return Matches(suffix, start, end, is_first.astype(bool), first_doc_id[indices])


def _compute_lcp(
    bucket: np.ndarray, context: pa.Array, max_context_words: int
) -> np.ndarray:
    """Return each context's longest common prefix (LCP) with the previous one, in words; -1 at a bucket's start."""
    _, offsets, data = (context := context.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(context) + 1, 8 * context.offset)
    lengths = np.diff(offsets) // WORD_BYTES
    symbols = np.zeros((len(context), max_context_words + 1), np.uint32)
    is_valid = np.arange(max_context_words + 1) < lengths[:, None]
    symbols[is_valid] = np.frombuffer(data or b"", np.uint32, lengths.sum(), offsets[0])
    lcp = np.argmin(
        (symbols[1:] == symbols[:-1]) & is_valid[1:] & is_valid[:-1], axis=1
    )
    return np.concatenate([[-1], np.where(bucket[1:] == bucket[:-1], lcp, -1)])
