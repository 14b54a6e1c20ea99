"""Query entry points that run each analysis on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.analytics import generation, offers, prices
from gridspark.analytics.parallel_bidding import find_parallel_bidders
from gridspark.plans.market import Market
from gridspark.plans.plants import join_plant_details
from gridspark.reports.queries import offer_daily, offer_daily_without_outliers
from gridspark.reports.spot import daily_band
from gridspark.storage.scratch import scratch_folder


def generation_mix_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly generation by technology and operator, with subtotals for drill-down."""
    market = Market(spark, folder)
    return generation.rollup_generation_mix(
        market.directory.attribute(market.generation_months)
    )


def generation_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly generation by registry department and plant status."""
    market = Market(spark, folder)
    return generation.aggregate_by_department(
        market.generation_readings, market.directory
    )


def redispatch_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare schedule and redispatch errors against actual output, per month and technology."""
    market = Market(spark, folder)
    return generation.redispatch_accuracy(
        join_plant_details(market.generation_days, market.plants)
    )


def plant_idle_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's runs of consecutive days without output."""
    return generation.find_idle_periods(Market(spark, folder).generation_days)


def operator_market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly concentration of generation among operators."""
    market = Market(spark, folder)
    return generation.compute_market_concentration(
        market.directory.attribute(market.generation_months)
    )


def generation_spot_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value each operator's monthly output and deviations at the daily spot price."""
    market = Market(spark, folder)
    return generation.spot_value(market.generation, daily_band(market.spot_price))


def approx_active_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of generating plants per technology, daily and over the 30-day lookback."""
    market = Market(spark, folder)
    return generation.estimate_active_plants(market.generation_readings, market.plants)


def offer_outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return individual offers outside their plant's IQR bounds."""
    return offers.find_outlier_offers(Market(spark, folder).single_offers)


def approx_offer_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Write individual offers within approximate IQR bounds to scratch storage and return a per-plant summary."""
    return offers.filter_outliers_approx(
        Market(spark, folder).single_offers, scratch_folder(spark, "kept-offers")
    )


def approx_offer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate box-plot statistics of individual offers per month and technology."""
    market = Market(spark, folder)
    return offers.estimate_offer_distribution(market.single_offers, market.plants)


def offer_outliers_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each plant's daily offers over the last 181 dates after iterative outlier removal."""
    return offers.compute_trimmed_offer_levels(offer_daily(spark, folder))


def offer_parallel_bidders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's same-technology competitors with the most highly correlated daily offers."""
    return find_parallel_bidders(offer_daily_without_outliers(spark, folder))


def offer_merit_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supply curve for each date."""
    market = Market(spark, folder)
    return offers.build_merit_order(market.offer_days, market.generation_days)


def spot_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day-over-day change, rolling mean and volatility of every price series."""
    return prices.compute_rolling_stats(Market(spark, folder).series_prices)


def offer_spot_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spread between offers and the spot price, per month and operator."""
    market = Market(spark, folder)
    return prices.compute_offer_spread(
        market.single_offers, market.spot_price, market.directory
    )


def marginal_offer_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plant with the highest daily offer at or below the spot price for each hour."""
    market = Market(spark, folder)
    return prices.find_marginal_offers(market.spot_price, market.offer_days)


def offer_spot_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensitivity of each plant's daily offer to the daily spot price."""
    market = Market(spark, folder)
    return prices.compute_offer_sensitivity(
        market.offer_days, daily_band(market.spot_price)
    )
