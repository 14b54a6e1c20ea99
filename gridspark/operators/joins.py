"""Joins that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from gridspark.operators.partitioning import RangePartitioned, partition_by_range
from gridspark.storage.scratch import materialize

# A broadcast hash table takes four to five times the size of its rows.
BROADCAST_BYTES = 16 << 20
ROWS_PER_TASK = 4_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast ``df``, based on its source file sizes. Does not trigger a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a derived table to be the smaller side of a join.

    Adaptive query execution cannot measure the result of a join or aggregate, or apply skew join handling
    to it, unless it ends in a shuffle. A rebalance is added if the table is too large to auto-broadcast.
    """
    return df if fits_broadcast(df) else df.hint("rebalance")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner or left join raw rows to a derived lookup table that has one row per key.

    Spark does not know the size of a derived table until it has started shuffling the other side,
    which here is an entire feed, so the lookup is measured first. A small lookup is broadcast to
    avoid shuffling ``rows``. Otherwise both sides are shuffled, and each key with more than
    ``rows_per_task`` rows is salted across as many tasks as it needs.
    """
    keys, lookup = list(keys), materialize(lookup)
    if _bytes_of(lookup) <= broadcast_bytes:
        return rows.join(broadcast(lookup), keys, how)

    salts_per_key = ceil(count("*") / rows_per_task).alias("_salts")
    hot_keys = materialize(rows.groupBy(*keys).agg(salts_per_key).filter("_salts > 1"))
    if _bytes_of(hot_keys) <= broadcast_bytes:
        hot_keys = broadcast(hot_keys)
    num_salts = coalesce("_salts", lit(1))
    # Salt by input partition rather than row content, so that exact duplicates are also distributed.
    salted = rows.withColumn("_salt", spark_partition_id()).join(hot_keys, keys, "left")
    salted = salted.withColumn("_salt", col("_salt") % num_salts).drop("_salts")
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("_salts"), [*keys, "_salt"], how).drop("_salt")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into ``target``, replacing matched rows and inserting new ones. Keys must be non-null."""
    return target.join(updates, list(keys), "left_anti").unionByName(
        updates.select(*target.columns)
    )


def upsert_range_partitioned(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> RangePartitioned:
    """Upsert with a single shuffle, leaving the result range-partitioned by the first key."""
    flagged_updates = updates.select(*target.columns, lit(True).alias("_fresh"))
    combined = partition_by_range(
        target.withColumn("_fresh", lit(False)).union(flagged_updates), keys[:1]
    )
    # The first key has low cardinality within a partition, so sorting is faster with it last.
    combined = combined.withColumn(
        "_changed", F.max("_fresh").over(Window.partitionBy(*reversed(keys)))
    )
    return RangePartitioned(
        combined.filter("_fresh = _changed").select(*target.columns)
    )


def fits_in_bytes(max_bytes: int, *tables: DataFrame) -> bool:
    """Return whether the combined measured size of ``tables`` is at most ``max_bytes``."""
    return sum(map(_bytes_of, tables)) <= max_bytes


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition stored rows that are expensive to decode or expand across all cores. Large inputs skip the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def _bytes_of(df: DataFrame) -> int:
    """Estimate the size in bytes of a table with scalar and numeric array columns."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif dtype.startswith("array"):
            size_exprs.append(f"8 * coalesce(array_size(`{name}`), 0)")
    return df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
