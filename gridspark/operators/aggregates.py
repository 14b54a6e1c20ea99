"""Grouped aggregations for reports.

Reports have no "unknown" category, so rows with a null key are excluded. Null values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, percentile

from gridspark.functions.numbers import clamped_mean, total
from gridspark.storage.scratch import materialize


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys) or "true"
    ).groupBy(*keys)


def mean_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Average ``value`` per key, keeping the column name. An all-null group is kept with a null mean."""
    return _group_by_non_null_keys(df, keys).agg(clamped_mean(value).alias(value))


def sum_by(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum ``values`` per key, keeping the column names. An all-null group sums to 0."""
    return _group_by_non_null_keys(df, keys).agg(
        *(total(value).alias(value) for value in values)
    )


def aggregate_at_grains(
    df: DataFrame, grains: Sequence[Sequence[str]], *aggregates: Column
) -> list[DataFrame]:
    """Compute the same aggregates for each grouping set in one pass over ``df``. Null keys are kept."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    cube = materialize(
        df.groupingSets(grains, *keys).agg(
            F.grouping_id().alias("_rolled_up"), *aggregates
        )
    )

    def select_grain(grain: Sequence[str]) -> DataFrame:
        grouping_id = int("".join("0" if key in grain else "1" for key in keys), 2)
        return cube.filter(col("_rolled_up") == grouping_id).drop(
            "_rolled_up", *set(keys).difference(grain)
        )

    return [select_grain(grain) for grain in grains]


def band(
    df: DataFrame, keys: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``avg_<value>``, ``min_<value>`` and ``max_<value>`` per key, followed by ``extra_aggs``."""
    return _group_by_non_null_keys(df, keys).agg(
        clamped_mean(value).alias(f"avg_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        *extra_aggs,
    )


def box_plot_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute box plot statistics per key, with exact interpolated quartiles.

    Each group's values are collected in one task, which suits groups whose size is bounded by the
    date range. For larger groups, see ``operators.quantiles``.
    """
    stats = band(
        df, keys, value, percentile(value, [0.25, 0.5, 0.75]).alias("_quartiles")
    )
    p25, median, p75 = (get("_quartiles", index) for index in range(3))
    return stats.select(
        *keys,
        f"min_{value}",
        p25.alias("p25"),
        median.alias(f"median_{value}"),
        f"avg_{value}",
        p75.alias("p75"),
        f"max_{value}",
    )
