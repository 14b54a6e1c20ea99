"""Compute exact token counts without holding all tokens of a long text in memory.

Tokens do not cross the whitespace after a word, so a text can be split there and the counts summed. Splitting at
every such boundary produces mostly duplicate segments, and each task encodes a distinct segment once. Long segments
without whitespace, such as minified code or Chinese prose, are split again where punctuation follows a letter or digit.
"""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridspark.llm.documents import text_or_empty
from gridspark.llm.words import (
    slice_by_size,
    counts_to_offsets,
    split_batches_by_bytes,
    to_utf8_buffers,
)

Encoder = Callable[[list[str]], list[int]]

# Tokenizer libraries use about 100 bytes of memory per input byte in a single encode call.
_CALL_BYTES = 32 << 10
_REMEMBERED_PIECES = 600_000
_REMEMBERED_LENGTH = 32

# Probe text to check that splitting preserves token counts: common phrases, symbols, numbers and irregular spacing.
_PROBE = " One of the best, as well as in the end:  it's 12 345.6 (a + b) \n\tde la Straße über 日本 語 <|endoftext|> - x "
_PROBE += "line\nline.\n\nend\tof\r\nit"
_UNSPACED_PROBE = 'http://www.example.com/a.html?b=1,000.5;f(x){return"it\'s"}e.g.,Zm9v+/9w==<|endoftext|>日本。語、です，'

# Excludes punctuation used in special tokens and contractions, where splitting is unsafe.
_BEFORE_PUNCTUATION = re.compile(
    r'(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])(?=[.,;:!?"(){}=+/、。，！？])'
)

# Non-ASCII whitespace, plus the symbol that sentencepiece treats as a space.
_WIDE_BLANKS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
_WIDE_BLANK = re.compile("|".join(map(chr, _WIDE_BLANKS)).encode())


class _SplitStrategy(NamedTuple):
    """Rules for splitting text before ``separators``. If ``implied``, they are dropped as the tokenizer adds its own.

    With ``at_punctuation``, segments too long for one encode call are split further at punctuation.
    """

    separators: bytes
    implied: bool = False
    at_punctuation: bool = False


_CUTTINGS = (
    _SplitStrategy(b" \t\r\n"),
    _SplitStrategy(b" "),
    _SplitStrategy(b" ", implied=True),
    _SplitStrategy(b""),
)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    folder: str | None = None,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each text, keeping all rows and columns.

    ``vocabulary`` is a ``.json`` file for tokenizers or a ``.model`` file for sentencepiece. Relative paths resolve
    against ``folder`` (default ``$TOKENIZER_DIR``); the file is only needed on the driver. No special tokens are added,
    and nothing is truncated or padded. Each task processes ``batch_bytes`` of text at a time. A split strategy is used
    only if it preserves the token count of a probe text. A segment with no safe split point is encoded in a single
    call, regardless of its length.

    Each row is counted independently of its id. Null and empty texts have zero bytes and zero tokens.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), vocabulary)
    content, suffix = path.read_bytes(), path.suffix
    strategy = _choose_split_strategy(_load_encoder(content, suffix))

    @arrow_udf("long")
    def count_tokens_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(_load_encoder(content, suffix), strategy)
        for texts in text_arrays:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], batch_bytes
            )
            yield pa.array(
                np.concatenate([counter.count(batch["text"]) for batch in batches])
            )

    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty()).cast("long"),
            "n_tokens": count_tokens_udf(text_or_empty()),
        }
    )


def _load_encoder(content: bytes, suffix: str) -> Encoder:
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    if suffix == ".json":
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )
    raise ValueError(f"a vocabulary is a .json or .model file, not {suffix!r}")


def _choose_split_strategy(encode: Encoder) -> _SplitStrategy:
    """Return the most granular split strategy that preserves the probe text's token count."""
    (expected_count,), probe = encode([_PROBE]), pa.array([_PROBE])
    strategy = next(
        candidate
        for candidate in _CUTTINGS
        if _TokenCounter(encode, candidate).count(probe)[0] == expected_count
    )
    unspaced_count, *segment_counts = encode(
        [_UNSPACED_PROBE, *_BEFORE_PUNCTUATION.split(_UNSPACED_PROBE)]
    )
    return strategy._replace(at_punctuation=unspaced_count == sum(segment_counts))


def _stretches(segment: str) -> Iterator[str]:
    """Split a segment before punctuation into chunks sized for roughly one encode call."""
    start = 0
    while boundary := _BEFORE_PUNCTUATION.search(segment, start + _CALL_BYTES // 4):
        yield segment[start : boundary.start()]
        start = boundary.start()
    yield segment[start:]


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the byte offsets of separators that follow a visible character, except at the end of a text."""
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (data[:-1] > 0x20) & np.isin(
        data[1:], list(separators), kind="sort"
    )
    is_split_point[offsets] = is_split_point[offsets - 1] = False
    is_split_point[[match.end() for match in _WIDE_BLANK.finditer(data.data)]] = False
    return np.flatnonzero(is_split_point)


class _TokenCounter:
    """Counts tokens in batches of texts, keeping a bounded cache of counts for short segments across batches."""

    def __init__(self, encode: Encoder, strategy: _SplitStrategy):
        self.encode, self.cutting = encode, strategy
        self.known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffers(texts)
        split_points = _find_safe_split_points(data, offsets, self.cutting.separators)
        splits_before = np.searchsorted(split_points, offsets)
        bounds = np.insert(split_points, splits_before, offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        )
        is_first = np.zeros(len(segments), bool)
        is_first[splits_before[:-1] + np.arange(len(texts))] = True

        remaining = segments.filter(~is_first).dictionary_encode()
        counts = self._remembered(remaining.dictionary.to_pylist())[
            remaining.indices.to_numpy()
        ]
        return self._lengths(segments.filter(is_first).to_pylist()) + np.diff(
            counts_to_offsets(counts)[splits_before]
        )

    def _remembered(self, segments: list[str]) -> np.ndarray:
        counts = np.array(
            [self.known.get(segment, -1) for segment in segments], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        uncached = [segments[i] for i in cache_misses.tolist()]
        counts[cache_misses] = self._lengths(
            [segment[1:] for segment in uncached] if self.cutting.implied else uncached
        )
        if len(self.known) >= _REMEMBERED_PIECES:
            self.known.clear()
        self.known.update(
            entry
            for entry in zip(uncached, counts[cache_misses].tolist())
            if len(entry[0]) <= _REMEMBERED_LENGTH
        )
        return counts

    def _lengths(self, segments: list[str]) -> np.ndarray:
        counts = np.empty(len(segments), np.int64)
        sizes = np.array([len(segment.encode()) + 1 for segment in segments], np.int64)
        for batch_slice in slice_by_size(sizes, _CALL_BYTES):
            if self.cutting.at_punctuation and sizes[batch_slice.start] > _CALL_BYTES:
                counts[batch_slice] = sum(
                    self.encode([chunk])[0]
                    for chunk in _stretches(segments[batch_slice.start])
                )
            else:
                counts[batch_slice] = self.encode(segments[batch_slice])
        return counts
