"""Analyses of offers.

Individual offers form the largest table, and it is skewed: one plant may account for a third of the rows.
No analysis of that table collects all of a plant's offers into a single task.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    count,
    element_at,
    expr,
    lit,
)

from gridspark.conventions import PLANT_DAY
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import clamp, round_price
from gridspark.operators.joins import join_lookup
from gridspark.operators.ordering import with_running_totals
from gridspark.operators.outliers import trim_until_stable, within_iqr_bounds
from gridspark.operators.quantiles import QUARTILES, approx_quantiles, exact_quantiles
from gridspark.storage.scratch import materialize

log = logging.getLogger(__name__)


def find_outlier_offers(offers: DataFrame) -> DataFrame:
    """Return individual offers outside their plant's IQR bounds, using exact quartiles over all its offers."""
    quartiles = exact_quantiles(offers, ["plant_code"], "price", QUARTILES)
    outliers = join_lookup(offers, quartiles, ["plant_code"]).filter(
        ~within_iqr_bounds("price")
    )
    side = expr("if(price < p25, 'low', 'high') AS side")
    return outliers.select("plant_code", "offer_time", "price", "p25", "p75", side)


def filter_outliers_approx(offers: DataFrame, output_path: str) -> DataFrame:
    """Write offers within their plant's approximate IQR bounds to a new directory and return a per-plant summary."""
    # Approximate quantiles depend on task completion order, so materialize them before filtering.
    stats = materialize(
        approx_quantiles(
            offers, ["plant_code"], "price", QUARTILES, count("*").alias("offers")
        )
    )
    inliers = join_lookup(offers, stats, ["plant_code"]).filter(
        within_iqr_bounds("price")
    )
    inliers.select("plant_code", "offer_time", "price").write.parquet(output_path)
    log.info("the offers kept are in %s", output_path)
    saved_inliers = offers.sparkSession.read.parquet(output_path)
    inlier_stats = saved_inliers.groupBy("plant_code").agg(
        count("*").alias("kept"), avg("price").alias("kept_avg")
    )
    return stats.join(inlier_stats, "plant_code", "left").fillna(0, "kept")


def estimate_offer_distribution(offers: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute offer box-plot statistics per month and type. Count, min and max are exact; quartiles are approximate."""
    offers_with_type = join_lookup(
        offers, plants.select("plant_code", "gen_type"), ["plant_code"], "left"
    )
    stats = approx_quantiles(
        offers_with_type.withColumn("month", month_of()),
        ["month", "gen_type"],
        "price",
        {"p25": 0.25, "median_price": 0.5, "p75": 0.75},
        count("*").alias("offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return stats.select(
        "month",
        "gen_type",
        "offers",
        "min_price",
        "p25",
        "median_price",
        "p75",
        "max_price",
    )


def compute_trimmed_offer_levels(daily_offers: DataFrame) -> DataFrame:
    """Summarize each plant's daily offers after iteratively removing IQR outliers until none remain."""
    min_price = element_at("core", 1)
    max_price = element_at("core", -1)
    mean_price = aggregate(
        "core", lit(0.0), lambda acc, price: acc + price
    ) / array_size("core")
    return trim_until_stable(daily_offers, "offer_price", ["plant_code"]).select(
        "plant_code",
        expr("passes AS rounds"),
        expr("bigint(array_size(core)) AS kept"),
        expr("bigint(`values` - array_size(core)) AS removed"),
        min_price.alias("min_price"),
        clamp(mean_price, min_price, max_price).alias("avg_price"),
        max_price.alias("max_price"),
    )


def build_merit_order(offer_days: DataFrame, generation_days: DataFrame) -> DataFrame:
    """Build each date's supply curve: plants ranked by ascending offer price, with cumulative scheduled energy."""
    bids = offer_days.filter("offer_price IS NOT NULL").join(
        generation_days, list(PLANT_DAY)
    )
    curve = with_running_totals(
        bids.select(
            *PLANT_DAY,
            "offer_price",
            "gen_scheduled",
            round_price("offer_price").alias("level")
        ),
        by=["date"],
        order_by=["level", "plant_code"],
        totals={"rank": lit(1), "cumulative_scheduled": "gen_scheduled"},
    )
    return curve.selectExpr(
        *PLANT_DAY,
        "int(rank) AS rank",
        "offer_price",
        "gen_scheduled",
        "cumulative_scheduled"
    )
