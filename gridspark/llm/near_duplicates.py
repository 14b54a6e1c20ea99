"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Split each representative's sketch into bands. Documents that match in a band share a bucket.
3. Verify each document against the most central document in any of its buckets. This connects a cluster of
   near-duplicates with one comparison per member.
4. Resolve buckets that still span multiple groups exactly. A prefix filter selects the cross-group pairs that could
   meet the threshold, and those are verified too.

No bucket is capped, collected to the driver or expanded into all its pairs, and only texts that share a bucket are
compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    every,
    explode,
    expr,
    min_by,
    size,
    struct,
    to_json,
    xxhash64,
)

from gridspark.llm.documents import (
    ROW_KEY,
    left_join_results,
    select_keyed_texts,
    row_key,
)
from gridspark.llm.sketches import (
    hash_bands,
    overlap,
    hash_sets,
    build_shingle_sets,
    compute_sketches,
)
from gridspark.llm.words import split_batches_by_bytes
from gridspark.operators.components import connected_components
from gridspark.operators.joins import join_lookup
from gridspark.storage.scratch import materialize_as_parquet

_SHINGLE_SET_KEY = ["n_shingles", "set_hash", "first_band"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, threshold and LSH settings for near-duplicate detection.

    Texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    The sketch has ``bands`` bands of ``rows`` coordinates. A pair with similarity s shares no bucket with probability
    at most (1 - s ** rows) ** bands: five in a million at the default threshold, and far less above it.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be positive, and percent between 1 and 100")


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, the row key, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Texts are split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the lowest ID in the connected
    component, and that document is marked ``kept``. The similarity threshold is inclusive.

    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts never match. Neither do
    rows with a null ID, which are kept and have no component. Rows that share an ID, whether or not they are
    identical, are treated as one document with the matches of all its texts, and each row gets a result.
    """
    texts = select_keyed_texts(docs)
    sketched = materialize_as_parquet(_sketch_texts(texts, config))
    eligible = sketched.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_groups = eligible.groupBy(*_SHINGLE_SET_KEY).agg(
        F.min("doc_id").alias("root"), count("*").alias("count")
    )
    with_roots = join_lookup(
        eligible,
        exact_groups.filter("count > 1").drop("count"),
        _SHINGLE_SET_KEY,
        "left",
    )
    exact_edges = with_roots.filter("doc_id != root").select(
        col("doc_id").alias("node"), "root"
    )
    bucket_members = materialize_as_parquet(
        _find_shared_buckets(with_roots.filter("root IS NULL OR doc_id = root"))
    )

    candidates = bucket_members.select("doc_id").distinct()
    candidates = materialize_as_parquet(
        join_lookup(
            texts.select("doc_id", "content_hash", "text"), candidates, ["doc_id"]
        )
    )
    groups = connected_components(
        _verify_pairs(_pair_with_centres(bucket_members), candidates, config)
    )
    unresolved = join_lookup(
        candidates, _find_unresolved_documents(bucket_members, groups), ["doc_id"]
    )
    cross_group_edges = _verify_pairs(
        _find_pairs_by_prefix_filter(unresolved, config), candidates, config
    )
    groups = connected_components(groups.union(cross_group_edges).union(exact_edges))

    labelled = join_lookup(
        sketched, groups.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    component = coalesce("root", "doc_id").alias("component_id")
    return labelled.select(
        "doc_id", *ROW_KEY, "n_shingles", component, col("root").isNull().alias("kept")
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` by ``near_duplicates``, deduplicated by ID and text."""
    keep_flags = groups.groupBy(*ROW_KEY).agg(
        every("kept").alias("kept"), count("*").alias("count")
    )
    joined = left_join_results(
        docs, keep_flags.filter("NOT kept OR count > 1").drop("count"), row_key()
    )
    deduped = (
        joined.filter("kept")
        .groupBy(*ROW_KEY)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return (
        joined.filter("kept IS NULL")
        .select("row")
        .union(deduped.select("row"))
        .select("row.*")
    )


def _sketch_texts(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            sketches = compute_sketches(sets, config.bands * config.rows, config.seed)
            bands = hash_bands(sketches, config.bands).view(np.int64)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * config.bands
            columns = {name: batch[name] for name in ("doc_id", *ROW_KEY)}
            columns |= dict(
                zip(
                    _SHINGLE_SET_KEY,
                    (np.diff(sets.bounds), hash_sets(sets).view(np.int64), bands[:, 0]),
                )
            )
            yield pa.record_batch(
                columns | {"buckets": pa.ListArray.from_arrays(offsets, bands.ravel())}
            )

    key_fields_ddl = ", ".join(
        f"{name} long" for name in ("doc_id", *ROW_KEY, *_SHINGLE_SET_KEY)
    )
    return texts.mapInArrow(sketch_batches, f"{key_fields_ddl}, buckets array<long>")


def _find_shared_buckets(sketched: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and the bucket size (``crowd``) for buckets with more than one document."""
    bucket_members = sketched.select("doc_id", explode("buckets").alias("bucket"))
    bucket_sizes = (
        bucket_members.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    return join_lookup(bucket_members, bucket_sizes, ["bucket"])


def _pair_with_centres(bucket_members: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its buckets, excluding self-pairs.

    Centrality (``company``) is the total size of a document's buckets. Returns at most one pair per document.
    """
    scores = bucket_members.groupBy("doc_id").agg(
        F.sum("crowd").alias("company"), collect_set("bucket").alias("buckets")
    )
    scores = scores.select("doc_id", "company", explode("buckets").alias("bucket"))
    centres = scores.groupBy("bucket").agg(
        F.max(struct("company", col("doc_id").alias("other"))).alias("centre")
    )
    candidate_pairs = join_lookup(
        bucket_members, centres.select("bucket", "centre.*"), ["bucket"]
    )
    best_pairs = candidate_pairs.groupBy("doc_id").agg(
        F.max(struct("company", "other")).other.alias("other")
    )
    return best_pairs.filter("doc_id != other")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``doc_id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            left, right = (
                build_shingle_sets(batch[name], config.shingle_words)
                for name in ("text", "other_text")
            )
            intersection = np.fromiter(
                map(overlap, left.per_text(), right.per_text()), np.int64, len(batch)
            )
            union = np.diff(left.bounds) + np.diff(right.bounds) - intersection
            yield batch.select(["doc_id", "other"]).filter(
                (intersection > 0) & (100 * intersection >= config.percent * union)
            )

    other_texts = texts.selectExpr("doc_id AS other", "text AS other_text")
    text_pairs = pairs.join(texts.select("doc_id", "text"), "doc_id").join(
        other_texts, "other"
    )
    return text_pairs.mapInArrow(verify_batches, "doc_id long, other long")


def _find_unresolved_documents(
    bucket_members: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents that share a bucket with another group."""
    labelled = join_lookup(
        bucket_members, groups.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled = labelled.select(
        "doc_id", "bucket", coalesce("root", "doc_id").alias("group")
    )
    cross_group_buckets = (
        labelled.groupBy("bucket")
        .agg(expr("min(group) < max(group) AS mixed"))
        .filter("mixed")
    )
    return (
        join_lookup(labelled, cross_group_buckets, ["bucket"])
        .select("doc_id", "group")
        .distinct()
    )


def _find_pairs_by_prefix_filter(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return every cross-group pair that could meet the threshold, using prefix filtering (Xiao et al., 2008).

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of either suffix
    starting at their first common shingle. This gives each shingle in a set a ``reach``: the maximum size of a
    matching set for which it could be the first common shingle. Boilerplate sorts last and is pruned. Sets are joined
    to group-level bounds before individual members, so a cluster of near-duplicates is never joined with itself.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], config.shingle_words)
            shingles = pa.ListArray.from_arrays(
                sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
            )
            yield batch.select(["doc_id", "content_hash", "group"]).append_column(
                "shingles", shingles
            )

    sets = texts.mapInArrow(
        extract_shingles,
        "doc_id long, content_hash long, group long, shingles array<long>",
    )
    sets = sets.withColumn("size", size("shingles").cast("long"))
    postings = sets.select(
        "doc_id", "content_hash", "group", "size", explode("shingles").alias("shingle")
    )
    counts = postings.groupBy("shingle").agg(
        expr("count(*) AS count"), expr("min(group) < max(group) AS mixed")
    )
    postings = postings.join(
        counts.filter("mixed").drop("mixed").hint("rebalance"), "shingle"
    )

    suffix_length = dense_rank().over(
        Window.partitionBy("doc_id", "content_hash").orderBy(desc("count"), "shingle")
    )
    postings = postings.withColumn("following", suffix_length.cast("long"))
    max_match_size = expr(
        f"following * {100 + config.percent} DIV {config.percent} - size"
    )
    prefixes = postings.filter(f"100 * following >= {config.percent} * size")
    prefixes = materialize_as_parquet(
        prefixes.select(
            "shingle", "doc_id", "group", "size", max_match_size.alias("reach")
        )
    )

    # The smaller set in a pair must be able to match a set of at least its own size.
    smaller = prefixes.filter("reach >= size").toDF(
        "shingle", "other", "other_group", "other_size", "other_reach"
    )
    group_bounds = smaller.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    can_match = expr(
        "group != other_group AND other_size <= least(size, reach) AND size <= other_reach"
    )
    group_matches = (
        prefixes.join(group_bounds.hint("rebalance"), "shingle")
        .filter(can_match)
        .drop("other_size", "other_reach")
    )
    pairs = group_matches.join(smaller, ["shingle", "other_group"]).filter(can_match)
    return pairs.selectExpr(
        "greatest(doc_id, other) AS doc_id", "least(doc_id, other) AS other"
    ).distinct()
