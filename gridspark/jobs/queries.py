"""Batch jobs exposed as queries over a folder of raw tables.

Each query runs its job end to end in a scratch warehouse and returns the job's output.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gridspark import schemas
from gridspark.jobs import fetches, loads, merges
from gridspark.jobs.checks import FEED_TIME_COLUMNS
from gridspark.jobs.updates import FACT_TABLES, refetch_range, update_market
from gridspark.operators.reshape import union_all
from gridspark.plans.market import Market
from gridspark.plans.spot import latest_national
from gridspark.reports.saved_pages import build_overview
from gridspark.sources.remote import landed_answers
from gridspark.storage.warehouse import Warehouse

# Arrival-time boundaries that split the archived feeds into batches for incremental merges.
BATCH_STARTS = ("2024-08-20", "2024-09-05")
OFFER_INCREMENT_STARTS = ("2024-09-01",)
# Date range to refetch from the landed responses.
REFETCHED_RANGE = (date(2024, 6, 15), date(2024, 8, 31))


def spot_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest revision of each hour's national price from the spot feed."""
    feed = Market(spark, folder).as_delivered("spot_feed")
    return loads.load_spot_price(feed, Warehouse.scratch(spark)).table.read()


def spot_sheet_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one national price per hour from overlapping spreadsheets that have one column per hour."""
    sheets_df = Market(spark, folder).as_delivered("spot_sheets")
    return loads.load_spot_sheets(sheets_df, Warehouse.scratch(spark)).table.read()


def plant_master_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per plant code from the unit-level plant master."""
    master_df = Market(spark, folder).as_delivered("plant_master")
    return loads.load_plants(master_df, Warehouse.scratch(spark)).table.read()


def operator_map_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mapping of name keys to operators from the plant registry."""
    registry_df = Market(spark, folder).as_delivered("plant_registry")
    return loads.load_operator_map(registry_df, Warehouse.scratch(spark)).table.read()


def offer_price_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mean offer price per plant-day, with plant attributes and operator."""
    market = Market(spark, folder)
    report = loads.load_offer_price(
        market.as_delivered("offer_feed"), market.directory, Warehouse.scratch(spark)
    )
    return report.table.read()


def generation_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load actual, scheduled and redispatched energy per plant-day, with plant attributes and operator."""
    market = Market(spark, folder)
    report = loads.load_generation(
        market.as_delivered("generation_feed"),
        market.directory,
        Warehouse.scratch(spark),
    )
    return report.table.read()


def spot_price_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the spot table from landed JSON responses."""
    return fetches.load_spot_price(
        Market(spark, folder).raw("feed_replies"), Warehouse.scratch(spark)
    ).table.read()


def offer_price_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the offer table from landed JSON responses."""
    market = Market(spark, folder)
    return fetches.load_offer_price(
        market.raw("feed_replies"), market.directory, Warehouse.scratch(spark)
    ).table.read()


def generation_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the generation table from landed JSON responses."""
    market = Market(spark, folder)
    return fetches.load_generation(
        market.raw("feed_replies"), market.directory, Warehouse.scratch(spark)
    ).table.read()


def plant_snapshot_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the plant table from landed snapshot responses."""
    return fetches.load_plants(
        Market(spark, folder).raw("feed_replies"), Warehouse.scratch(spark)
    ).table.read()


def spot_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the spot feed batch by batch and return the latest record for each hour."""
    warehouse = Warehouse.scratch(spark)
    for batch_id, batch_df in enumerate(
        split_by_arrival(Market(spark, folder).raw("spot_feed"), BATCH_STARTS), 1
    ):
        table = merges.upsert_spot(batch_df, batch_id, warehouse)
    return table.stored().drop("source")


def market_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run three incremental updates of the clean tables and return each saved filter's overview after every run."""
    market = Market(spark, folder)
    warehouse = Warehouse.scratch(spark)
    overviews = []
    directory = market.directory.pinned()
    tables = {page: warehouse.table(name) for page, name in FACT_TABLES.items()}
    for run_id, feed_batches in enumerate(
        zip(
            *(
                split_by_arrival(market.raw(name), BATCH_STARTS)
                for name in FEED_TIME_COLUMNS
            )
        ),
        1,
    ):
        update_market(
            dict(zip(FEED_TIME_COLUMNS, feed_batches)), run_id, directory, warehouse
        )
        overviews.append(
            build_overview(tables, market.raw("report_filters")).select(
                lit(run_id).alias("run"), "*"
            )
        )
    return union_all(overviews)


def market_range_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the landed responses for a range of months and return the fact tables with refetched rows flagged."""
    market = Market(spark, folder)
    hourly_df = latest_national(market.raw("spot_feed"))
    warehouse = Warehouse.of_market(
        market, "offer_price", "generation", spot_price=hourly_df
    )
    service = partial(landed_answers, market.raw("feed_replies"))
    refetch_range(
        service,
        list(FACT_TABLES),
        *REFETCHED_RANGE,
        market.directory,
        warehouse,
        on_error="skip",
    )
    merged_dfs = (
        warehouse.table(name).stored().withColumn("dataset", lit(dataset))
        for dataset, name in FACT_TABLES.items()
    )
    return (
        union_all(merged_dfs)
        .filter("dataset != 'spot' OR price IS NOT NULL")
        .selectExpr(
            *("dataset", "date", "hour", "plant_code", "operator"),
            "coalesce(price, offer_price, gen_actual) AS value",
            *("gen_scheduled", "gen_redispatch"),
            f"source <=> '{merges.FETCHED}' AS refetched",
        )
    )


def offer_price_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new and late-arriving offers into an initial load and return the table with each row's merge action."""
    market = Market(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for increment_id, increment_df in enumerate(
        split_by_arrival(market.raw("offer_feed"), OFFER_INCREMENT_STARTS)
    ):
        result_df = merges.merge_offer_increment(
            increment_df, increment_id, market.directory, warehouse
        )
    return result_df


def generation_restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert refetched plant-days into the generation table and return the result."""
    market = Market(spark, folder)
    fetched = fetches.FeedResponses(
        market.raw("feed_replies"), allow_empty=True
    ).generation(market.directory)
    return merges.restate_generation(
        fetched.rows, Warehouse.of_market(market, "generation")
    )


def plant_master_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fetched snapshot into the plant table and return it with change-tracking columns."""
    market = Market(spark, folder)
    snapshot = fetches.FeedResponses(
        market.raw("feed_replies"), allow_empty=True
    ).plants()
    return merges.merge_plants(
        snapshot.rows, Warehouse.scratch(spark, plants=market.plants)
    ).read()


def generation_operator_reassignment(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the fetched snapshot and return the plants whose operator changed, with the energy reassigned."""
    market = Market(spark, folder)
    snapshot = fetches.FeedResponses(
        market.raw("feed_replies"), allow_empty=True
    ).plants()
    plants_df = merges.compare_plants(market.plants, snapshot.rows).select(
        *market.plants.columns
    )
    warehouse = Warehouse.of_market(market, "generation")
    return merges.reassign_operators(
        replace(market.directory, plants=plants_df), warehouse
    )


def spot_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's spot table with missing hours backfilled from the spreadsheets."""
    market = Market(spark, folder)
    return merges.backfill_spot(
        market.raw("spot_sheets"),
        Warehouse.scratch(spark, spot_price=market.spot_price),
    )


def split_by_arrival(feed: DataFrame, boundaries: tuple[str, ...]) -> list[DataFrame]:
    """Split a feed by ``received_at``: one batch before the ascending ``boundaries``, then one starting at each."""
    start_conditions = [
        lit(True),
        *(expr(f"received_at >= TIMESTAMP_NTZ '{start}'") for start in boundaries),
        lit(False),
    ]
    return [
        feed.filter(condition & ~next_condition)
        for condition, next_condition in zip(start_conditions, start_conditions[1:])
    ]
