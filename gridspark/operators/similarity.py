"""Similarity join that finds all string pairs within edit distance 2, without a cross join.

Each reference string is split into three segments. Two edits leave one segment intact, with no more edits before it than
there are segments before it, and likewise after it. A query string therefore needs only five substring lookups per
possible reference length (Li et al., "Pass-Join", 2011). Only strings that share such a bucket are compared.

Names with a long common substring (``PARQUE SOLAR ...``) produce oversized buckets. Matching strings are still within
two edits once the shared segment is removed, so a bucket that is oversized on either side is split recursively until it
is small enough. No match is lost, and distances are computed on full strings rather than prefixes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, levenshtein

from gridspark.operators.joins import join_lookup
from gridspark.operators.reshape import union_all
from gridspark.storage.scratch import materialize, materialize_as_parquet

MAX_EDITS = 2
BUCKET_SIZE = 32

_NUM_SEGMENTS = MAX_EDITS + 1


def find_fuzzy_matches(
    queries: DataFrame, reference: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Fuzzy-match the distinct values of two single-column DataFrames, returning both columns and the edit ``distance``.

    A bucket is split if it would produce more than ``bucket_size**2`` candidate pairs.
    """
    (left,), (right,) = queries.columns, reference.columns
    sizes = f"explode(sequence(greatest(length(text) - {MAX_EDITS}, 0), length(text) + {MAX_EDITS}))"
    queries = (
        queries.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "true AS sought", f"{sizes} AS size")
    )
    reference = (
        reference.toDF("text")
        .dropna()
        .distinct()
        .selectExpr("text", "false AS sought", "length(text) AS size")
    )
    pending = materialize(
        queries.union(reference).selectExpr("*", "0L AS bucket", "text AS rest")
    )

    levels = []
    while not levels or not pending.isEmpty():
        bucketed = _assign_buckets(pending)
        pair_counts = bucketed.groupBy("bucket").agg(
            expr("count_if(sought) * count_if(NOT sought) AS pairs")
        )
        bucketed = materialize_as_parquet(
            join_lookup(bucketed, pair_counts.filter("pairs > 0"), ["bucket"])
        )
        # Two-character remainders cannot be split; such strings are all within two edits of one another.
        needs_split = (col("pairs") > bucket_size**2) & (col("size") > MAX_EDITS)
        levels.append(bucketed.filter(~needs_split))
        pending = bucketed.filter(needs_split).drop("pairs").distinct()

    candidates = union_all(levels)
    left_df = candidates.filter("sought").select("bucket", col("text").alias(left))
    right_df = candidates.filter("NOT sought").select(
        "bucket", col("text").alias(right)
    )
    pairs = left_df.join(right_df, "bucket").select(
        left, right, levenshtein(left, right, MAX_EDITS).alias("distance")
    )
    return pairs.filter("distance >= 0").distinct()


def _assign_buckets(df: DataFrame) -> DataFrame:
    """Return one row per string and segment position, with its ``bucket`` hash and the remaining text as ``rest``.

    On both sides, ``size`` is the length of the reference string's ``rest``.
    """
    positions = [
        f"struct({segment}, {shift})"
        for segment in range(_NUM_SEGMENTS)
        for shift in range(-segment, segment + 1)
    ]
    return (
        df.selectExpr("*", f"inline(array({', '.join(positions)})) AS (segment, shift)")
        .filter(
            f"if(sought, abs(length(rest) - size - shift) <= {MAX_EDITS} - segment, shift = 0)"
        )
        .selectExpr(
            "*",
            f"int(segment * size DIV {_NUM_SEGMENTS}) + shift AS start",
            f"int((segment + 1) * size DIV {_NUM_SEGMENTS}) + shift AS end",
        )
        .filter("start >= 0 AND end <= length(rest)")
        .selectExpr(
            "text",
            "sought",
            "size - (end - start) AS size",
            "xxhash64(bucket, size, segment, substr(rest, start + 1, end - start)) AS bucket",
            "left(rest, start) || substr(rest, end + 1) AS rest",
        )
    )
