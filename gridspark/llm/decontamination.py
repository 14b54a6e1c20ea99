"""Benchmark decontamination: find documents that contain exact or approximate matches of test items.

Benchmark items are sent to the executors in blocks of bounded size, so the corpus is scanned but never shuffled.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from gridspark.llm.documents import select_keyed_texts, text_or_empty
from gridspark.llm.edit_matching import ItemIndex
from gridspark.llm.words import NormalizedText, split_batches_by_bytes
from gridspark.operators.ordering import with_running_totals
from gridspark.operators.reshape import union_all
from gridspark.storage.scratch import materialize_as_parquet

log = logging.getLogger(__name__)

_MATCH_COLUMNS = ("item_words", "distance", "start", "end")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it approximately contains.

    Matching ignores case and punctuation. An edit inserts, deletes or replaces one word, and the maximum edit distance
    is ``error_rate`` times the item's word count, rounded down. There are no false negatives within that distance.
    The output has ``doc_id``, the row key, ``item_id``, ``item_words``, and the ``distance``, ``start`` and ``end``
    (0-based code point offsets, end exclusive) of the best match. Ties go to the earliest match.

    Items shorter than ``min_words`` words, including null and empty ones, are skipped and counted in a warning, as
    short items can match by chance. The corpus is scanned once per ``block_bytes`` of items.

    Null and empty texts never match. Each row of ``docs`` is processed independently of its ID, so duplicate rows
    produce duplicate results. Benchmark items are deduplicated.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must lie in [0, 1), and min_words must be positive"
        )
    texts = select_keyed_texts(docs)
    items = benchmark.select("item_id", text_or_empty()).distinct()
    item_bytes = octet_length("text") + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return _search_benchmark_items(texts, items, error_rate, min_words)

    cumulative_df = materialize_as_parquet(
        with_running_totals(items, [], ["item_id", "text"], {"reached": item_bytes})
    )
    blocks = (
        cumulative_df.filter(col("reached").between(offset + 1, offset + block_bytes))
        for offset in range(0, total_bytes, block_bytes)
    )
    return union_all(
        [
            materialize_as_parquet(
                _search_benchmark_items(texts, block, error_rate, min_words)
            )
            for block in blocks
        ]
    )


def _search_benchmark_items(
    texts: DataFrame, items: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    block = items.toArrow()
    item_ids = block["item_id"].combine_chunks()
    index = ItemIndex(
        NormalizedText(block["text"].combine_chunks()).words, error_rate, min_words
    )
    if n_skipped := np.count_nonzero(index.lengths < min_words):
        log.warning(
            "%d benchmark items have fewer than %d words and are not searched for",
            n_skipped,
            min_words,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            normalized = NormalizedText(batch["text"])
            matches = [
                (
                    text_idx,
                    item_idx,
                    index.lengths[item_idx],
                    distance,
                    *normalized.span(text_idx, start, end),
                )
                for text_idx, item_idx, distance, start, end in index.matches(
                    normalized.words
                )
            ]
            if matches:
                text_idx, item_idx, *match_values = np.array(matches, np.int64).T
                matched_rows = batch.drop_columns("text").take(text_idx)
                columns = dict(zip(matched_rows.schema.names, matched_rows.columns))
                yield pa.record_batch(
                    columns
                    | {"item_id": item_ids.take(item_idx)}
                    | dict(zip(_MATCH_COLUMNS, match_values))
                )

    schema = texts.drop("text").schema.add("item_id", items.schema["item_id"].dataType)
    for name in _MATCH_COLUMNS:
        schema.add(name, "long")
    return texts.mapInArrow(search_partition, schema)
