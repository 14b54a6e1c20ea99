"""Quantiles of groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    get,
    isnotnull,
    percentile_approx,
    when,
)

from gridspark.functions.numbers import interpolate
from gridspark.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p75": 0.75}


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with the exact, linearly interpolated quantile for each named probability.

    ``percentile`` holds all of a group's distinct values in one task's memory. Instead, this counts
    each distinct value, computes cumulative counts across range partitions, and aggregates only the
    values adjacent to each target rank.
    """
    counts = (
        df.filter(isnotnull(value))
        .groupBy(*keys, value)
        .agg(count("*").alias("_copies"))
    )
    cumulative_counts = with_running_totals(
        counts, keys, [value], {"_reached": "_copies"}
    )
    max_rank = col("_reached_overall") - 1

    def value_at(rank: Column) -> Column:
        return F.min(when(col("_reached") > rank, col(value)))

    def quantile(probability: float) -> Column:
        position = max_rank * probability
        return interpolate(
            value_at(floor(position)), value_at(ceil(position)), F.max(position)
        )

    return cumulative_counts.groupBy(*keys).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    *extra_aggs: Column,
    rank_error: float = 0.002,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass with bounded memory. Each estimate is a value from the group
    whose relative rank is within ``rank_error`` of the probability. ``extra_aggs`` are computed exactly.
    """
    sketch = percentile_approx(
        value, list(probabilities.values()), round(1 / rank_error)
    )
    estimates = df.groupBy(*keys).agg(*extra_aggs, sketch.alias("_estimates"))
    quantile_columns = {
        name: get("_estimates", index) for index, name in enumerate(probabilities)
    }
    return estimates.withColumns(quantile_columns).drop("_estimates")
