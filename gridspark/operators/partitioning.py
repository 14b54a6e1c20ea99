"""Repartitioning based on input size.

Spark sizes a shuffle by a fixed partition count or by compressed bytes. Fact rows take ten times their compressed size
in a sort, so the task count here is derived from the size of the source files.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridspark.operators.ordering import sort_columns

# About one million fact rows in Parquet.
BYTES_PER_TASK = 8 << 20


@dataclass(frozen=True)
class RangePartitioned:
    """A range-partitioned DataFrame, which can be written in its sort order without a shuffle.

    ``places`` maps each partition id to its position in the sort order, if the two differ.
    """

    rows: DataFrame
    places: Mapping[int, int] | None = None


def as_dataframe(rows: DataFrame | RangePartitioned) -> DataFrame:
    return rows.rows if isinstance(rows, RangePartitioned) else rows


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_by``. Grouping by those columns, or a superset, then needs no shuffle."""
    num_tasks = estimate_task_count(df)
    order = sort_columns(order_by)
    return (
        df.repartitionByRange(num_tasks, *order)
        if num_tasks
        else df.repartitionByRange(*order)
    )


def partition_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition a large ``df`` for joins, aggregates and windows on ``keys``. Small inputs are unchanged."""
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from Parquet input size without triggering a job; None if one per core is enough."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    scans = (
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    num_tasks = math.ceil(
        sum(scan.sizeInBytes() for scan in scans if scan.toString() == "parquet")
        / BYTES_PER_TASK
    )
    return (
        num_tasks
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else None
    )
