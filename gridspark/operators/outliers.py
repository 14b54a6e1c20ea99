"""Interquartile range (IQR) outlier detection: an outlier is more than ``k`` IQRs outside its group's quartiles.

These operators process each group in one task, so they are meant for groups of bounded size, such as one row
per day. For larger groups, join the output of ``operators.quantiles`` to the rows and use ``within_iqr_bounds``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    element_at,
    get,
    lit,
    percentile,
    sort_array,
    struct,
    transform,
    when,
)

from gridspark.functions import ColumnOrName, as_column
from gridspark.functions.numbers import sorted_quantile

IQR_MULTIPLIER = 1.5


def iqr_bounds(
    p25: ColumnOrName = "p25", p75: ColumnOrName = "p75", k: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    q1, q3 = as_column(p25), as_column(p75)
    margin = (q3 - q1) * k
    return q1 - margin, q3 + margin


def within_iqr_bounds(value: ColumnOrName, k: float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` is within the inclusive IQR bounds given by its row's ``p25`` and ``p75``."""
    return as_column(value).between(*iqr_bounds(k=k))


def with_group_quartiles(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Add the group's exact ``p25`` and ``p75`` to every row."""
    quartiles = percentile(value, [0.25, 0.75]).over(Window.partitionBy(*keys))
    quartile_columns = {"p25": get("_quartiles", 0), "p75": get("_quartiles", 1)}
    return (
        df.withColumn("_quartiles", quartiles)
        .withColumns(quartile_columns)
        .drop("_quartiles")
    )


def remove_outliers_iqr(
    df: DataFrame, value: str, keys: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Apply the IQR filter once. Rows with a null value or key are dropped; single-row and constant groups are kept."""
    non_null_df = df.dropna(subset=[value, *keys])
    return (
        with_group_quartiles(non_null_df, value, keys)
        .filter(within_iqr_bounds(value, k))
        .select(*df.columns)
    )


def trim_until_stable(
    df: DataFrame, value: str, keys: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Apply the IQR filter iteratively until no outliers remain.

    Returns one row per group with the input count (``values``), the number of ``passes`` that removed
    outliers, and the sorted remaining values (``core``). The loop runs on each group's array, so it needs
    one shuffle regardless of the number of passes, which is bounded by the number of values.
    """

    def build_state(values: Column, passes: Column) -> Column:
        low, high = iqr_bounds(
            sorted_quantile(values, 0.25), sorted_quantile(values, 0.75), k
        )
        return struct(
            values.alias("core"),
            passes.alias("passes"),
            low.alias("low"),
            high.alias("high"),
        )

    def trim_once(state: Column, _: Column) -> Column:
        values = state["core"]
        low = state["low"]
        high = state["high"]
        converged = (element_at(values, 1) >= low) & (element_at(values, -1) <= high)
        trimmed = array(F.filter(values, lambda x: x.between(low, high)))
        next_state = transform(
            trimmed, lambda inliers: build_state(inliers, state["passes"] + 1)
        )[0]
        return when(converged, state).otherwise(next_state)

    groups = (
        df.dropna(subset=[value, *keys])
        .groupBy(*keys)
        .agg(sort_array(collect_list(value)).alias("_all"))
    )
    final_state = aggregate("_all", build_state(col("_all"), lit(0)), trim_once)
    return groups.select(
        *keys, array_size("_all").alias("values"), final_state.alias("_end")
    ).select(*keys, "values", "_end.passes", "_end.core")
