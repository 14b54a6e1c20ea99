"""Gaps-and-islands detection for integer series, such as day or hour numbers.

A series has at most one row per position. It is partitioned into blocks that are scanned independently.
Only the rows at block boundaries, at most two per block, are then merged per series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    when,
)

BLOCK_SIZE = 4096


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    measures: Mapping[str, Callable[[str], Column]],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``first``, ``last``, ``length`` and the measures for each maximal run of consecutive positions.

    ``measures`` maps each column to an aggregate that can be reapplied to its partial results: sum, min or max.
    """
    measure_aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    length = col("last") - col("first") + 1
    blocks, block_window = _partition_into_blocks(df, keys, position, block_size)
    partial_runs = (
        blocks.withColumn("_run", col("_position") - row_number().over(block_window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("_position").alias("first"),
            F.max("_position").alias("last"),
            *measure_aggs
        )
    )

    at_boundary = (pmod("first", lit(block_size)) == 0) | (
        pmod("last", lit(block_size)) == block_size - 1
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    return (
        partial_runs.withColumn("_lane", when(~at_boundary, col("_block")))
        .withColumn("_run", col("last") - F.sum(length).over(merge_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *measure_aggs)
        .select(*keys, "first", "last", length.alias("length"), *measures)
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], position: Column, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``first``, ``last`` and ``length`` for each maximal run of missing positions within a series."""
    blocks, block_window = _partition_into_blocks(df, keys, position, block_size)
    is_interior = isnotnull("_next") & isnotnull(lag("_position").over(block_window))
    candidates = (
        blocks.withColumn("_next", lead("_position").over(block_window))
        .withColumn("_lane", when(is_interior, col("_block")))
        .filter("_lane IS NULL OR _next > _position + 1")
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("_position")
    return (
        candidates.withColumn(
            "_next", coalesce("_next", lead("_position").over(merge_window))
        )
        .filter("_next > _position + 1")
        .selectExpr(
            *keys,
            "_position + 1 AS first",
            "_next - 1 AS last",
            "_next - _position - 1 AS length"
        )
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], position: Column, block_size: int
) -> tuple[DataFrame, WindowSpec]:
    blocks = df.withColumns(
        {"_position": position, "_block": floor(position / block_size)}
    )
    return blocks, Window.partitionBy(*keys, "_block").orderBy("_position")
