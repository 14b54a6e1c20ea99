"""Reports over hourly spot prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from gridspark.conventions import SPOT_LOOKBACK_DAYS
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import format_price
from gridspark.operators.aggregates import band, box_plot_stats, mean_by
from gridspark.operators.filters import filter_trailing_days
from gridspark.operators.reshape import pivot_hours


def summary(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute summary statistics and their display labels, weighting each hour equally."""
    stats = band(
        prices,
        by,
        "price",
        count_distinct("date").alias("days"),
        F.max("date").alias("last_date"),
    )
    labels = (
        format_price(f"{stat}_price").alias(f"{stat}_label")
        for stat in ("avg", "max", "min")
    )
    return stats.select(
        *by, "avg_price", "max_price", "min_price", "days", "last_date", *labels
    )


def daily_band(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, minimum and maximum price for each date."""
    return band(prices, [*by, "date"], "price")


def hour_heatmap(
    prices: DataFrame, end: date | None = None, days: int = SPOT_LOOKBACK_DAYS
) -> DataFrame:
    """Pivot prices into a date-by-hour matrix for the lookback window ending on ``end`` (default: the latest date)."""
    return pivot_hours(filter_trailing_days(prices, days, end), ["date"], "price")


def monthly_distribution(prices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute monthly box plot statistics over daily means, so that each date is weighted equally."""
    daily_means = mean_by(prices, [*by, "date"], "price")
    return box_plot_stats(
        daily_means.withColumn("month", month_of()), [*by, "month"], "price"
    )
