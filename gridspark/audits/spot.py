"""Audits of spot price sources, revisions and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, min_by, when

from gridspark.conventions import VERSION_ORDER
from gridspark.functions.dates import hour_number, hour_start, month_of
from gridspark.operators.runs import find_gaps
from gridspark.plans import spot

SHEET_PRECISION = 0.01
BACKTEST_LAGS = (2, 7, 30)


def reconcile_sources(
    feed_prices: DataFrame, sheet_prices: DataFrame, tolerance: float = SHEET_PRECISION
) -> DataFrame:
    """Full outer join both sources, labeling each hour ``agree``, ``differ``, ``feed_only`` or ``sheet_only``."""
    joined = feed_prices.withColumnRenamed("price", "feed_price").join(
        sheet_prices.withColumnRenamed("price", "sheet_price"),
        list(spot.HOUR_KEY),
        "full",
    )
    status = f"""CASE WHEN sheet_price IS NULL THEN 'feed_only' WHEN feed_price IS NULL THEN 'sheet_only'
                      WHEN round(abs(feed_price - sheet_price), 9) <= {tolerance} THEN 'agree' ELSE 'differ' END"""
    return joined.selectExpr(
        "*", "feed_price - sheet_price AS difference", f"{status} AS status"
    )


def compute_revision_impact(feed: DataFrame) -> DataFrame:
    """Summarize the absolute change from the first published price to the latest revision, per series and month."""
    first_published = min_by(
        "price", when(col("tx_version") == VERSION_ORDER[0], col("seq"))
    )
    latest = spot.keep_latest_revision(
        spot.deliveries(feed),
        spot.SERIES_HOUR_KEY,
        first_published.alias("first_price"),
    )
    changes = latest.withColumn("change", expr("abs(price - first_price)")).filter(
        "change IS NOT NULL"
    )
    return changes.groupBy("variable", month_of()).agg(
        count("*").alias("hours"),
        expr("count_if(change > 0) AS revised_hours"),
        avg("change").alias("mean_abs_change"),
        F.max("change").alias("max_abs_change"),
    )


def get_price_as_of(feed: DataFrame, lags: Sequence[int] = BACKTEST_LAGS) -> DataFrame:
    """Return the national price as of ``lag_days`` after each date, for backtesting without look-ahead bias."""
    deliveries = spot.deliveries(spot.filter_national(feed), ["seq", "received_at"])
    lagged = deliveries.withColumn("lag_days", explode(lit(list(lags))))
    available = lagged.filter("datediff(date(received_at), date) < lag_days")
    latest = spot.keep_latest_revision(
        available.drop("variable", "received_at"), [*spot.HOUR_KEY, "lag_days"]
    )
    return latest.filter("price IS NOT NULL").select(
        *spot.HOUR_KEY, "lag_days", "price", "tx_version"
    )


def find_missing_hours(series_prices: DataFrame) -> DataFrame:
    """Find the ranges of consecutive missing hours between each series' first and last priced hour."""
    return find_gaps(series_prices, ["variable"], hour_number()).select(
        "variable",
        hour_start("first").alias("gap_start"),
        hour_start("last").alias("gap_end"),
        expr("bigint(length) AS hours"),
    )
