"""Sorting and ranking.

``order_by`` is a list of column names, with a leading ``-`` for descending. Nulls sort last in both
directions. End the list with a unique key to break ties deterministically.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    spark_partition_id,
)

from gridspark.functions import ColumnOrName
from gridspark.storage.scratch import materialize


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.orderBy(*sort_columns(order_by))


def first_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. Each task keeps its local top ``n``, avoiding a global sort."""
    return sort(df, order_by).limit(n)


def last_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, sorted in that order."""
    reverse = [
        asc_nulls_first(name[1:]) if name.startswith("-") else desc_nulls_first(name)
        for name in order_by
    ]
    return sort(df.orderBy(*reverse).limit(n), order_by)


def top_k(
    df: DataFrame, order_by: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per ``by`` group, or overall, with a 1-based ``rank`` column.

    In both cases each task emits at most ``k`` rows per group, so large groups add no shuffle cost.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*sort_columns(order_by)))
    if by:
        return df.withColumn("rank", rank).filter(col("rank") <= k)
    return first_rows(df, order_by, k).withColumn("rank", rank)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add running sums of non-null values within each ``by`` group, and each group's sum as ``<name>_overall``.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned, and each
    partition is summed independently and offset by the preceding subtotals (at most one per shuffle
    partition). Range boundaries are sampled, so the partitioned data is materialized to keep them stable.
    """
    order = sort_columns(order_by)
    keys = [*by, "_slice"]
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", spark_partition_id())
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    overall_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = subtotals.select(
        *(col(key).alias(f"{key}_again") for key in keys),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in totals
        ),
        *(F.sum(name).over(overall_window).alias(f"{name}_overall") for name in totals),
    )
    return local_sums.join(
        offsets, [expr(f"{key} <=> {key}_again") for key in keys]
    ).selectExpr(
        *df.columns,
        *(f"coalesce({name}_before, 0) + {name} AS {name}" for name in totals),
        *(f"{name}_overall" for name in totals),
    )


def with_rank(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number as ``rank``, without moving all rows to a single partition."""
    ranked = with_running_totals(df, [], order_by, {"rank": lit(1)})
    return ranked.select(*df.columns, col("rank").cast("int"))
