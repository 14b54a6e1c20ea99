"""Build shingle sets and fast similarity sketches for a batch of texts.

See Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches agree in a coordinate with
probability equal to the sets' Jaccard similarity, with the same concentration bounds as independent MinHashes. A sketch
of size t costs about t log t + n hashes rather than t * n, and has no empty coordinates even for small sets.
"""

import numpy as np
import pyarrow as pa

from gridspark.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    counts_to_offsets,
    mix64,
    hash_ngrams,
    concat_ranges,
    tokenize_whitespace,
)

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> TokenizedTexts:
    """Return each text's sorted, distinct shingles. A text shorter than a shingle has one, or none if it has no words."""
    words = tokenize_whitespace(texts, lower=True)
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    ngrams = np.resize(hash_ngrams(words.hashes, shingle_words), len(words.hashes))
    for i in np.flatnonzero((lengths > 0) & (lengths < shingle_words)):
        ngrams[starts[i]] = (
            hash_ngrams(words.hashes[starts[i] :][: lengths[i]], lengths[i])[0]
            ^ GOLDEN_RATIO_64
        )

    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    shingles = TokenizedTexts(
        ngrams[concat_ranges(starts, counts)], counts_to_offsets(counts)
    )
    for text_shingles in shingles.per_text():
        text_shingles.sort()
    is_distinct = np.ones(len(shingles.hashes) + 1, bool)
    is_distinct[1:-1] = shingles.hashes[1:] != shingles.hashes[:-1]
    is_distinct[shingles.bounds] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return TokenizedTexts(
        shingles.hashes[distinct_indices],
        np.searchsorted(distinct_indices, shingles.bounds),
    )


def hash_sets(sets: TokenizedTexts) -> np.ndarray:
    """Return one hash per set. Equal sets have equal hashes."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(sets.hashes))]
    )
    return np.diff(prefix_sums[sets.bounds])


def compute_sketches(sets: TokenizedTexts, size: int, seed: int) -> np.ndarray:
    """Compute one sketch of ``size`` coordinates per set.

    Each round hashes every element to a bin and a value, and each bin keeps the minimum value from the earliest round
    that hit it. From round ``size`` onwards, all elements go to each bin in turn, which guarantees that every bin is
    filled. A set is finished once its bins are full. Rounds run in batches, and extra rounds do not affect the result.
    """
    bins = np.full((len(sets.bounds) - 1, size), _EMPTY_BIN)
    lengths = np.diff(sets.bounds)
    unfilled, next_round = np.flatnonzero(lengths), 0
    while len(unfilled):
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * size), dtype=np.uint64
        )[:, None]
        elements = sets.hashes[concat_ranges(sets.bounds[unfilled], lengths[unfilled])]
        hashes = mix64(elements ^ mix64(rounds * GOLDEN_RATIO_64 + np.uint64(seed)))
        bin_indices = np.where(
            rounds < size, (hashes & 0xFFFFFF) * size >> 24, rounds - size
        ).view(np.int64)
        bin_indices += np.repeat(unfilled * size, lengths[unfilled])
        np.minimum.at(
            bins.reshape(-1),
            bin_indices.ravel(),
            (rounds << 64 - _ROUND_BITS | hashes >> _ROUND_BITS).ravel(),
        )
        unfilled = unfilled[(bins[unfilled] == _EMPTY_BIN).any(1)]
        next_round = next_round + len(rounds)
    return bins


def hash_bands(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per sketch and LSH band, seeded with the band index to distinguish bands."""
    hashes = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(sketches), num_bands)
    )
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + coordinates)
    return hashes


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return len(right) and np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
