"""Intermediate steps of the clean tables, exposed as queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.plans import plants, spot
from gridspark.plans.market import Market


def unit_name_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every unit name in the master with its registry lookup key."""
    return plants.unit_names(Market(spark, raw_dir).raw("plant_master")).drop(
        "plant_code"
    )


def plant_operator_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every plant code in the master and feeds with its attributes, operator and match rule."""
    market = Market(spark, raw_dir)
    return plants.resolve_codes(
        market.directory, market.raw("offer_feed"), market.raw("generation_feed")
    )


def spot_latest_all_variables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the latest revision for each hour of each price series."""
    return spot.latest_by_series(Market(spark, raw_dir).raw("spot_feed"))
