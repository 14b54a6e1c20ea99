"""Analyses of the spot price and its relationship to offers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    expr,
    hour,
    stddev_samp,
    unix_date,
)

from gridspark.conventions import SPOT_LOOKBACK_DAYS
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import round_price, clamped_mean
from gridspark.operators.joins import join_lookup
from gridspark.plans.plants import Directory
from gridspark.plans.spot import HOUR_KEY
from gridspark.storage.scratch import materialize

MIN_PAIRS = 3


def compute_rolling_stats(
    series_prices: DataFrame, days: int = SPOT_LOOKBACK_DAYS
) -> DataFrame:
    """Compute each series' daily mean, day-over-day change, and rolling mean and standard deviation.

    Prices are aggregated to one row per series and date before windowing, regardless of the number of deliveries.
    """
    daily_prices = series_prices.groupBy("variable", "date").agg(
        clamped_mean("price").alias("avg_price")
    )
    series_window = Window.partitionBy("variable").orderBy(unix_date("date"))
    lookback = series_window.rangeBetween(-days, 0)
    previous_day = series_window.rangeBetween(-1, -1)
    return daily_prices.withColumns(
        {
            "day_change": col("avg_price") - F.max("avg_price").over(previous_day),
            "days": count("*").over(lookback).cast("int"),
            "rolling_avg": avg("avg_price").over(lookback),
            "rolling_stddev": stddev_samp("avg_price").over(lookback),
        }
    )


def compute_offer_spread(
    offers: DataFrame, spot_price: DataFrame, directory: Directory
) -> DataFrame:
    """Summarize the spread between individual offers and the settled hourly price, per month and operator."""
    hourly_prices = spot_price.withColumnRenamed("price", "spot")
    offers_with_spot = join_lookup(
        offers.withColumn("hour", hour("offer_time")), hourly_prices, HOUR_KEY
    )
    plant_months = offers_with_spot.groupBy(month_of(), "plant_code").agg(
        count("*").alias("offers"),
        expr("count_if(price <= spot) AS in_merit"),
        expr("sum(price - spot) AS spread"),
    )
    agg_exprs = (
        "sum(offers) AS offers",
        "sum(in_merit) AS in_merit",
        "sum(spread) / sum(offers) AS avg_spread",
    )
    return (
        directory.enrich(plant_months)
        .groupBy("month", "operator")
        .agg(*map(expr, agg_exprs))
    )


def find_marginal_offers(spot_price: DataFrame, offer_days: DataFrame) -> DataFrame:
    """For each hour, count the plants with a daily offer at or below the spot price and return the highest such offer.

    A day has at most 24 prices. Each offer is bucketed under the lowest price at or above it, and the buckets
    are aggregated cumulatively, which avoids sorting a day's offers or joining them to every hour.
    """
    hourly_prices = materialize(spot_price.withColumn("step", round_price("price")))
    daily_steps = hourly_prices.groupBy("date").agg(collect_set("step").alias("steps"))
    bids = offer_days.filter("offer_price IS NOT NULL").withColumn(
        "level", round_price("offer_price")
    )
    bucketed_bids = join_lookup(bids, daily_steps, ["date"]).selectExpr(
        "date",
        "array_min(filter(steps, step -> step >= level)) AS step",
        "struct(-level AS cheapness, plant_code, offer_price) AS bid",
    )
    step_stats = bucketed_bids.groupBy("date", "step").agg(
        count("*").alias("plants"), F.min("bid").alias("bid")
    )

    cumulative_window = Window.partitionBy("date").orderBy(asc_nulls_last("step"))
    cumulative_stats = hourly_prices.unionByName(
        step_stats, allowMissingColumns=True
    ).withColumns(
        {
            "plants": F.sum("plants").over(cumulative_window),
            "bid": F.min("bid").over(cumulative_window),
        }
    )
    return cumulative_stats.filter("hour IS NOT NULL").selectExpr(
        *HOUR_KEY,
        "price",
        "coalesce(plants, 0) AS plants_in_merit",
        "bid.plant_code",
        "bid.offer_price",
    )


def compute_offer_sensitivity(
    offer_days: DataFrame, daily_prices: DataFrame
) -> DataFrame:
    """Regress each plant's daily offer on the daily ``avg_price``, returning the OLS slope, intercept and R-squared."""
    pairs = join_lookup(
        offer_days.filter("offer_price IS NOT NULL"),
        daily_prices.select("date", "avg_price"),
        ["date"],
    )
    moments = (
        "count(*) AS days",
        "avg(avg_price) AS spot_mean",
        "var_pop(avg_price) AS spot_variance",
        "min(avg_price) < max(avg_price) AS spot_moves",
        "var_pop(offer_price) AS offer_variance",
        "min(offer_price) < max(offer_price) AS offer_moves",
        "covar_pop(offer_price, avg_price) AS covariance",
    )
    stats = pairs.groupBy("plant_code").agg(
        *map(expr, moments), clamped_mean("offer_price").alias("offer_mean")
    )
    return (
        stats.filter(f"days >= {MIN_PAIRS} AND spot_moves")
        .withColumn(
            "slope", expr("if(offer_moves, try_divide(covariance, spot_variance), 0)")
        )
        .selectExpr(
            "plant_code",
            "days",
            "slope",
            "offer_mean - slope * spot_mean AS intercept",
            "if(offer_moves, try_divide(slope * covariance, offer_variance), NULL) AS r2",
        )
    )
