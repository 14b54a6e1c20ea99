"""Query entry points that run the streaming jobs over a folder of raw tables.

Each replays its feed in several micro-batches into a scratch warehouse, and returns the final table.
"""

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas
from gridspark.plans.market import Market
from gridspark.storage.warehouse import Warehouse
from gridspark.streaming import generation, offers, replies, spot
from gridspark.streaming.jobs import replay


def stream_spot_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the settled national price per hour."""
    return spot.spot_price(
        replay(Market(spark, folder), "spot_feed"), Warehouse.scratch(spark)
    ).catch_up()


def stream_spot_daily_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily mean, minimum and maximum settled price for each series."""
    return spot.daily_band(
        replay(Market(spark, folder), "spot_feed"), Warehouse.scratch(spark)
    ).catch_up()


def stream_spot_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which the national price stayed at or above the alert threshold."""
    return spot.price_alerts(
        replay(Market(spark, folder), "spot_feed"), Warehouse.scratch(spark)
    ).catch_up()


def stream_offer_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's daily mean offer price, enriched with plant attributes and operator."""
    market = Market(spark, folder)
    job = offers.offer_price(
        replay(market, "offer_feed"), market.directory, Warehouse.scratch(spark)
    )
    return job.catch_up().select(*schemas.OFFER_PRICE.names)


def stream_offers_against_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of all offers and of those at or below the settled price."""
    market = Market(spark, folder)
    feeds = replay(market, "offer_feed"), replay(market, "spot_feed")
    return offers.offers_against_spot(*feeds, Warehouse.scratch(spark)).catch_up()


def stream_operator_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each operator's daily actual generation, scheduled generation and deviation."""
    market = Market(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return generation.operator_deviation(
        replay(market, "generation_feed"), market.directory, warehouse
    ).catch_up()


def stream_generation_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated generation readings."""
    feed = replay(Market(spark, folder), "generation_feed")
    return generation.distinct_readings(feed, Warehouse.scratch(spark)).catch_up()


def stream_unmatched_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plant codes that report generation but have no operator."""
    market = Market(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return generation.unmatched_plants(
        replay(market, "generation_feed"), market.directory, warehouse
    ).catch_up()


def stream_reply_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of requests, responses, failures and stored records per dataset and month."""
    job = replies.ingest_replies(
        replay(Market(spark, folder), "feed_replies"), Warehouse.scratch(spark)
    )
    return replies.ingest_summary(job.catch_up())
