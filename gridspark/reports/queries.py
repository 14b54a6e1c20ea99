"""Report queries over a directory of raw tables, using each page's default selection or all saved filters."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gridspark.conventions import OFFER_LOOKBACK_DAYS, SPOT_LOOKBACK_DAYS
from gridspark.plans.market import Market
from gridspark.plans.offers import parse_offers
from gridspark.plans.plants import join_plant_details
from gridspark.problems import report_problems
from gridspark.reports import generation, offers, saved_filters, saved_pages, spot
from gridspark.storage.scratch import materialize, scratch_folder
from gridspark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def spot_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum hourly price over all history, and the days covered."""
    return spot.summary(Market(spark, raw_dir).spot_price)


def spot_daily_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum settled price per date."""
    return spot.daily_band(Market(spark, raw_dir).spot_price)


def spot_hour_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return settled prices for the last 31 days, pivoted to one column per hour."""
    return spot.hour_heatmap(
        materialize(Market(spark, raw_dir).spot_price), days=SPOT_LOOKBACK_DAYS
    )


def spot_monthly_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return monthly box-plot statistics of the daily mean price."""
    return spot.monthly_distribution(Market(spark, raw_dir).spot_price)


def offer_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the last 181 days of daily offers for plants with a known operator, type and name."""
    return offers.plant_days(
        Market(spark, raw_dir).recent_offer_price(OFFER_LOOKBACK_DAYS)
    )


def offer_daily_without_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ``offer_daily`` with each plant's outliers removed."""
    return offers.plant_days(
        Market(spark, raw_dir).recent_offer_price(OFFER_LOOKBACK_DAYS),
        drop_outliers=True,
    )


def offer_top_operators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten operators by mean offer price."""
    return offers.top_operators(offer_daily(spark, raw_dir))


def offer_plant_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each plant's daily offer series, sorted by generation type."""
    return offers.plant_series(offer_daily(spark, raw_dir))


def generation_daily_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return total generation per date across all plants."""
    return generation.daily_total(Market(spark, raw_dir).generation_readings)


def generation_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return daily generation for the four main generation types, in chart stacking order."""
    market = Market(spark, raw_dir)
    enriched_df = join_plant_details(
        market.generation_to_join(market.plants), market.plants
    )
    return generation.by_type(enriched_df).orderBy("date", "type_order")


def generation_top_operator_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return daily generation for the top ten operators by total generation."""
    market = Market(spark, raw_dir)
    enriched_df = market.directory.attribute(
        market.generation_to_join(market.plants, market.operator_map)
    )
    return generation.top_operator_series(enriched_df).orderBy("date", "rank")


def deviation_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the net deviation from schedule per date across all plants."""
    return generation.daily_deviation(Market(spark, raw_dir).generation_readings)


def deviation_top_operators(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten operators by the absolute value of their mean deviation from schedule."""
    market = Market(spark, raw_dir)
    return generation.top_deviating_operators(
        market.directory.attribute(market.generation_months)
    )


def deviation_top_plants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the top ten plants by the absolute value of their mean deviation from schedule."""
    market = Market(spark, raw_dir)
    return generation.top_deviating_plants(
        join_plant_details(market.generation_months, market.plants)
    )


def report_filter_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each saved filter's resolved dates and row and day counts. Log rejected filters with their reason."""
    market = Market(spark, raw_dir)
    spot_calendar = saved_filters.build_calendar(market.spot_price, ["hour"])
    calendars, date_spans = saved_filters.union_calendars(
        {"spot": spot_calendar, **_plant_calendars(market)}
    )
    resolved_filters = saved_filters.resolve_filters(
        market.raw("report_filters"), date_spans
    )
    report_problems("rejected filter", saved_filters.rejected(resolved_filters))
    return saved_filters.selection_sizes(calendars, resolved_filters)


def filter_options(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the available values of the three facets for each saved offer or generation filter."""
    market = Market(spark, raw_dir)
    calendars, date_spans = saved_filters.union_calendars(_plant_calendars(market))
    resolved_filters = saved_filters.resolve_filters(
        market.raw("report_filters"), date_spans
    )
    return saved_filters.choices(
        saved_filters.days_in_range(calendars, resolved_filters), by=("filter_id",)
    )


def spot_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute all four spot reports for every saved spot filter from the warehouse table."""
    market = Market(spark, raw_dir)
    table = Warehouse.scratch(spark, spot_price=market.spot_price).table("spot_price")
    return saved_pages.spot_page(table, market.raw("report_filters"))


def offer_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the offer matrices and ranking for every saved offer filter from the warehouse table."""
    market = Market(spark, raw_dir)
    table = Warehouse.of_market(market, "offer_price").table("offer_price")
    return saved_pages.offer_page(table, market.raw("report_filters"))


def generation_page(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute all six generation reports for every saved generation filter from the warehouse table."""
    market = Market(spark, raw_dir)
    table = Warehouse.of_market(market, "generation").table("generation")
    return saved_pages.generation_page(table, market.raw("report_filters"))


def _plant_calendars(market: Market) -> dict[str, DataFrame]:
    """Build the offer and generation calendars directly from the feeds."""
    offer_calendar = saved_filters.build_calendar(
        parse_offers(market.raw("offer_feed")), ["plant_code"]
    )
    generation_calendar = saved_filters.build_calendar(
        market.generation_readings, ["plant_code"]
    )
    return {
        "offer": market.directory.enrich(offer_calendar),
        "generation": market.directory.attribute(generation_calendar),
    }
