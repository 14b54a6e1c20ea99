"""Find and remove exact duplicate passages using a sparse suffix array.

Only suffixes at minimiser positions are retained, about one word in 18. The first pass shuffles only their hashes
to identify duplicates. The second pass adds the surrounding words to those suffixes and sorts them in Spark. Each
task then compares adjacent suffixes and extends matches in both directions. See ``suffix_array`` for terminology.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from gridspark.llm.documents import (
    ROW_KEY,
    left_join_results,
    select_keyed_texts,
    row_key,
)
from gridspark.llm.suffix_array import (
    WORD_BYTES,
    extract_contexts,
    extend_matches,
    find_anchors,
    align_batches_to_buckets,
)
from gridspark.llm.words import (
    split_batches_by_bytes,
    tokenize_whitespace,
    find_token_spans,
)
from gridspark.operators.joins import join_lookup
from gridspark.operators.reshape import union_all
from gridspark.storage.scratch import materialize_as_parquet

_DOC_KEY = ["doc_id", *ROW_KEY]
_DOC_KEY_SCHEMA = ", ".join(f"{name} long" for name in _DOC_KEY)
_CONTEXT_COLUMNS = ("before", "after")
_FAN_OUT = 4


def find_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 16,
    within_documents: bool = False,
    max_bucket: int = 2_000,
) -> DataFrame:
    """Return the spans covered by sequences of at least ``min_words`` words that also occur in another document.

    Words are split on ASCII whitespace and compared exactly. With ``within_documents``, repeats within the same
    document also count. Each output row has ``doc_id``, the row key, ``start_word`` and ``end_word`` (zero-based, end
    exclusive), ``is_first`` and ``first_doc_id``, the lowest id of any document containing part of the span.
    Occurrences are ordered by id, then position. First and later occurrences are merged separately and may overlap.

    ``anchor_words`` and ``max_bucket`` affect only the execution plan, not the result. Buckets with more than
    ``max_bucket`` suffixes are split before sorting to avoid task skew, without losing any matches.

    Null, empty and short texts produce no spans, nor do rows with a null id. Rows that share an id are treated as one
    document, so duplicate rows do not match each other and their spans are returned once.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    shared_buckets = materialize_as_parquet(
        _find_shared_buckets(
            texts, min_words, anchor_words, within_documents, max_bucket
        )
    )
    regular, skewed = (
        _extract_suffixes(
            join_lookup(
                texts, shared_buckets.filter(predicate).drop("crowded"), ROW_KEY
            ),
            min_words,
            anchor_words,
        )
        for predicate in ("NOT crowded", "crowded")
    )
    suffixes = union_all(
        [regular, *_split_skewed_buckets(skewed, min_words - anchor_words, max_bucket)]
    )
    return _merge_overlapping_matches(
        _find_matches(suffixes, min_words, within_documents)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans from ``find_repeated_passages`` that are not first occurrences, keeping all rows and columns.

    Each span is removed with its trailing whitespace; all other bytes are preserved. Null texts stay null.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), starts.to_pylist(), ends.to_pylist()),
            pa.string(),
        )

    spans = sort_array(collect_list(struct("start_word", "end_word"))).alias("spans")
    duplicate_spans = passages.filter("NOT is_first").groupBy(*ROW_KEY).agg(spans)
    rows = left_join_results(
        docs,
        duplicate_spans.select(*ROW_KEY, "spans.start_word", "spans.end_word"),
        row_key(),
    )
    rows = rows.select(
        "row", remove_spans_udf("row.text", "start_word", "end_word").alias("text")
    )
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _remove_spans(
    text: str | None, starts: list[int] | None, ends: list[int] | None
) -> str | None:
    if not starts:
        return text
    data = text.encode()
    offsets, _ = find_token_spans(np.frombuffer(data, np.uint8), np.array([0]))
    offsets = np.append(offsets, len(data))
    return b"".join(
        data[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(data)])
    ).decode()


def _find_shared_buckets(
    texts: DataFrame,
    min_words: int,
    anchor_words: int,
    within_documents: bool,
    max_bucket: int,
) -> DataFrame:
    """Return each text's ``buckets`` that have candidate matches, with skewed (``crowded``) ones in a separate row."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = tokenize_whitespace(batch["text"])
            anchors = find_anchors(words, min_words, anchor_words)
            bounds = np.searchsorted(anchors.position, words.bounds).astype(np.int32)
            yield batch.select(_DOC_KEY).append_column(
                "buckets", pa.ListArray.from_arrays(bounds, anchors.bucket)
            )

    anchors = materialize_as_parquet(
        texts.mapInArrow(compute_buckets, f"{_DOC_KEY_SCHEMA}, buckets array<long>")
    )
    anchors = anchors.select(*_DOC_KEY, explode("buckets").alias("bucket"))
    sizes = anchors.groupBy("bucket").agg(
        expr("count(*) AS size"), expr("min(doc_id) < max(doc_id) AS across")
    )
    shared_buckets = sizes.filter("size > 1" if within_documents else "across")
    shared_buckets = shared_buckets.select(
        "bucket", (col("size") > max_bucket).alias("crowded")
    )
    shared_anchors = join_lookup(anchors, shared_buckets, ["bucket"])
    return shared_anchors.groupBy(*ROW_KEY, "crowded").agg(
        collect_set("bucket").alias("buckets")
    )


def _extract_suffixes(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Extract the suffixes in each text's ``buckets``, with the words ``before`` and ``after`` the anchor.

    The ``room`` column is the number of context words per window.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = tokenize_whitespace(batch["text"])
            anchors = find_anchors(words, min_words, anchor_words).among(
                batch["buckets"].flatten().to_numpy()
            )
            row_indices = words.owners(anchors.position)
            columns = {name: batch[name].take(row_indices) for name in _DOC_KEY}
            columns |= {
                "position": anchors.position - words.bounds[row_indices],
                "bucket": anchors.bucket,
            }
            yield pa.record_batch(
                columns
                | dict(
                    zip(
                        _CONTEXT_COLUMNS,
                        extract_contexts(words, anchors, min_words, anchor_words),
                    )
                )
            )

    suffixes = texts.mapInArrow(
        extract_partition,
        f"{_DOC_KEY_SCHEMA}, position long, bucket long, before binary, after binary",
    )
    return suffixes.withColumn("room", lit(min_words - anchor_words))


def _split_skewed_buckets(
    suffixes: DataFrame, context_words: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Split skewed buckets into smaller ones that produce the same matches.

    Buckets with many distinct contexts are split by extending their anchors. Buckets with few are salted, and the
    first and last suffix of every context are replicated to each salted bucket for comparison.
    """
    columns = suffixes.columns
    occurrence = struct("doc_id", "position", *ROW_KEY)
    first_and_last = array_distinct(array(F.min(occurrence), F.max(occurrence))).alias(
        "ends"
    )
    num_salts = when(count("*") <= max_bucket, ceil(F.sum("size") / max_bucket)).alias(
        "slices"
    )

    suffixes = materialize_as_parquet(suffixes.distinct())
    while not suffixes.isEmpty():
        contexts = materialize_as_parquet(
            suffixes.groupBy("bucket", *_CONTEXT_COLUMNS, "room").agg(
                count("*").alias("size"), first_and_last
            )
        )
        bucket_stats = (
            contexts.groupBy("bucket")
            .agg(num_salts, F.sum("size").alias("crowd"))
            .filter("crowd > 1")
        )
        representatives = contexts.select("*", inline("ends")).select(
            *columns, lit(True).alias("witness")
        )
        with_stats = join_lookup(
            union_all([suffixes, representatives]), bucket_stats, ["bucket"]
        )

        salted = with_stats.filter("slices IS NOT NULL").withColumn(
            "slice", pmod(xxhash64(occurrence), "slices")
        )
        other_salts = explode(expr("array_remove(sequence(0L, slices - 1), slice)"))
        for rows in (
            salted.filter("witness IS NULL"),
            salted.filter("witness").withColumn("slice", other_salts),
        ):
            yield rows.withColumn("bucket", xxhash64("bucket", "slice")).select(
                *columns
            )

        high_cardinality = with_stats.filter("slices IS NULL AND witness IS NULL")
        suffixes = materialize_as_parquet(
            _extend_anchors(
                high_cardinality, context_words, context_words // _FAN_OUT
            ).select(*columns)
        )
        context_words //= _FAN_OUT


def _extend_anchors(
    suffixes: DataFrame, context_words: int, new_context_words: int
) -> DataFrame:
    """Extend each anchor by several left/right offsets so that every window contains an extended anchor."""
    extra_words = context_words - new_context_words
    left_offsets = sorted(
        {
            min(left, extra_words)
            for left in range(0, context_words + 1, new_context_words + 1)
        }
    )
    words_before, words_after = (
        octet_length(side) / WORD_BYTES for side in _CONTEXT_COLUMNS
    )
    valid_offsets = F.filter(
        lit(left_offsets),
        lambda left: (left <= words_before) & (extra_words - left <= words_after),
    )
    extra_bytes = dict(
        zip(
            _CONTEXT_COLUMNS,
            (WORD_BYTES * col("left"), WORD_BYTES * (extra_words - col("left"))),
        )
    )
    return suffixes.withColumn("left", explode(valid_offsets)).withColumns(
        {
            "bucket": xxhash64(
                "bucket",
                "left",
                *(substring(side, 1, size) for side, size in extra_bytes.items()),
            ),
            "position": expr("position - left"),
            "room": lit(new_context_words),
            **{
                side: substring(side, size + 1, WORD_BYTES * new_context_words)
                for side, size in extra_bytes.items()
            },
        }
    )


def _find_matches(
    suffixes: DataFrame, min_words: int, within_documents: bool
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_buckets(batches):
            matches = extend_matches(batch, min_words, within_documents)._asdict()
            row_indices = matches.pop("suffix")
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in _DOC_KEY} | matches
            )

    suffix_array = suffixes.repartition("bucket").sortWithinPartitions(
        "bucket", "after"
    )
    match_schema = "start_word long, end_word long, is_first boolean, first_doc_id long"
    return suffix_array.mapInArrow(
        match_partition, f"{_DOC_KEY_SCHEMA}, {match_schema}"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each text."""
    window = Window.partitionBy(*_DOC_KEY, "is_first").orderBy("start_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = matches.withColumn("opens", col("start_word") > prev_max_end)
    numbered = numbered.withColumn("span", count_if("opens").over(window))
    spans = numbered.groupBy(*_DOC_KEY, "is_first", "span").agg(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.min("first_doc_id").alias("first_doc_id"),
    )
    return spans.select(*_DOC_KEY, "start_word", "end_word", "is_first", "first_doc_id")
