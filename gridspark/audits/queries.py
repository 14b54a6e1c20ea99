"""Audit queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.audits import feeds, matching, reconciliation, spot
from gridspark.operators.ordering import sort
from gridspark.plans.market import Market
from gridspark.plans.spot import spot_from_sheets
from gridspark.problems import report_problems
from gridspark.sources.replies import (
    TIME_SERIES_DATASETS,
    validate_replies,
    request_outcomes,
    settle_requests,
)
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import Warehouse


def unmatched_offer_plants(spark: SparkSession, folder: str) -> DataFrame:
    """List plants with offers but no operator, sorted by name. These are excluded from every offer report."""
    return sort(
        matching.unmatched_plants(Market(spark, folder).offer_price),
        matching.NAME_SORT_COLUMNS,
    )


def name_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find registry name keys that map to multiple operators, so plants may be attributed to the wrong one."""
    market = Market(spark, folder)
    return matching.find_key_collisions(
        market.raw("plant_registry"), market.plants, market.raw("name_aliases")
    )


def matching_rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plants that each manual alias and override applies to, and those whose operator it changes."""
    market = Market(spark, folder)
    return matching.count_rule_usage(
        market.directory, market.raw("offer_feed"), market.raw("generation_feed")
    )


def plant_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed codes that differ from a master code only in case or surrounding whitespace, with row counts."""
    market = Market(spark, folder)
    return matching.find_code_variants(
        market.plants,
        {name: market.raw(f"{name}_feed") for name in ("offer", "generation")},
    )


def unmatched_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest fuzzy matches among registry names for each plant with no operator."""
    return matching.suggest_name_matches(Market(spark, folder).directory)


def plant_site_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each plant code to a site or river chain based on shared unit names."""
    return matching.group_plants_by_site(Market(spark, folder).raw("plant_master"))


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the volume, data quality and delivery delay of the three raw feeds by month."""
    market = Market(spark, folder)
    return feeds.profile_feed_quality(
        {name: market.raw(f"{name}_feed") for name in TIME_SERIES_DATASETS}
    )


def feed_report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize feed row outcomes by month, and report totals that do not match the stored tables."""
    market = Market(spark, folder)
    outcomes = materialize(
        reconciliation.summarize_row_outcomes(
            *(market.raw(f"{name}_feed") for name in TIME_SERIES_DATASETS),
            market.directory,
        )
    )
    warehouse = Warehouse.of_market(market, "spot_price", "generation")
    stored_dfs = (warehouse.table(name).read() for name in ("spot_price", "generation"))
    report_problems(
        "unexplained total",
        reconciliation.find_total_mismatches(outcomes, *stored_dfs),
        warehouse.folder,
    )
    return outcomes


def malformed_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the three feeds that cannot be loaded because of a malformed date or timestamp."""
    market = Market(spark, folder)
    return feeds.malformed_times(
        {name: market.raw(f"{name}_feed") for name in TIME_SERIES_DATASETS}
    )


def plant_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of consecutive days on which a plant has no generation readings."""
    return feeds.find_reporting_gaps(Market(spark, folder).generation_readings)


def generation_before_commissioning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's first output date, commissioning date and output reported before commissioning."""
    market = Market(spark, folder)
    return feeds.find_output_before_commissioning(
        market.generation_readings, market.plants
    )


def repeated_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate readings inflate each plant's monthly generation."""
    return feeds.count_duplicate_readings(Market(spark, folder).generation_readings)


def fetch_month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetch status of each dataset by month, up to the latest requested date."""
    replies = Market(spark, folder).raw("feed_replies")
    outcomes = request_outcomes(settle_requests(validate_replies(replies)))
    return feeds.compute_month_coverage(
        outcomes, replies.agg(F.max("end_date")).first()[0]
    )


def spot_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare feed and spreadsheet prices for every hour present in either source."""
    market = Market(spark, folder)
    return spot.reconcile_sources(
        market.spot_price, spot_from_sheets(market.raw("spot_sheets"))
    )


def spot_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much revisions change the first published prices, per series and month."""
    return spot.compute_revision_impact(Market(spark, folder).raw("spot_feed"))


def spot_price_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the national price as of 2, 7 and 30 days after each date."""
    return spot.get_price_as_of(Market(spark, folder).raw("spot_feed"))


def spot_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each hourly price series."""
    return spot.find_missing_hours(Market(spark, folder).series_prices)
