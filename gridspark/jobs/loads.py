"""Full loads of the clean tables from raw tables.

Loads are atomic: a failure at any point leaves the stored table unchanged. Rows with a malformed timestamp
are reported and dropped, or fail the load in ``strict`` mode. Each feed is scanned once.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from gridspark.conventions import NATIONAL_SERIES, PLANT_DAY, VERSION_ORDER
from gridspark.functions.numbers import total
from gridspark.functions.parsing import parse_number
from gridspark.jobs.checks import (
    LoadReport,
    validate_timestamps,
    checked,
    publish,
    with_parsed_timestamp,
)
from gridspark.operators.dedup import version_rank
from gridspark.operators.ordering import first_rows, last_rows
from gridspark.operators.partitioning import partition_by_range
from gridspark.plans import spot
from gridspark.plans.generation import measure_columns
from gridspark.plans.offers import incremental_aggregates
from gridspark.plans.plants import Directory, build_operator_map, build_plants
from gridspark.problems import ProblemReport
from gridspark.schemas import RAW, check_schema
from gridspark.storage.tables import SourceOffset
from gridspark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def load_plants(
    master_df: DataFrame, warehouse: Warehouse, offset: SourceOffset | None = None
) -> LoadReport:
    check_schema(master_df, RAW["plant_master"], "plant_master")
    return publish(build_plants(master_df), warehouse.table("plants"), mark=offset)


def load_operator_map(
    registry_df: DataFrame, warehouse: Warehouse, offset: SourceOffset | None = None
) -> LoadReport:
    check_schema(registry_df, RAW["plant_registry"], "plant_registry")
    return publish(
        build_operator_map(registry_df), warehouse.table("operator_map"), mark=offset
    )


def load_spot_price(
    feed: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    offset: SourceOffset | None = None,
) -> LoadReport:
    national_ts = when(col("codigo_variable") == NATIONAL_SERIES, col("moment"))
    group_keys = national_ts.cast("date").alias("date"), F.hour(national_ts).alias(
        "hour"
    )
    ranked_record = struct(
        version_rank("tx_version", VERSION_ORDER), "seq", "tx_version", "valor"
    )
    latest_record = F.max(when(national_ts.isNotNull(), ranked_record)).alias("winner")
    hourly_df = (
        with_parsed_timestamp(feed, "spot_feed")
        .groupBy(*group_keys, "untimed")
        .agg(latest_record, count("*").alias("raw_rows"))
    )
    with checked(hourly_df, "spot_feed", strict, warehouse.folder) as source_counts:
        latest_df = hourly_df.select(*spot.HOUR_KEY, "winner.*").withColumn(
            "price", parse_number("valor")
        )
        return publish(
            latest_df.dropna(subset=spot.HOUR_KEY),
            warehouse.table("spot_price"),
            source_counts,
            offset,
        )


def load_spot_sheets(
    sheets_df: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    **problems: ProblemReport,
) -> LoadReport:
    """Overwrite the spot table with the spreadsheet history. Use ``merges.backfill_spot`` to add to it instead."""
    check_schema(sheets_df, RAW["spot_sheets"], "spot_sheets")
    source_counts = validate_timestamps(
        sheets_df, "fecha", "spot_sheets", strict, warehouse.folder
    )
    report = publish(
        spot.spot_from_sheets(sheets_df),
        warehouse.table("spot_price"),
        source_counts,
        **problems,
    )
    stored_df = report.table.read()
    for label, select_rows in (("first", first_rows), ("last", last_rows)):
        rows = select_rows(stored_df, spot.HOUR_KEY, PREVIEW_ROWS).collect()
        log.info(
            "%s rows: %s",
            label,
            "; ".join(f"{day} {hour:02d}h {price}" for day, hour, price in rows),
        )
    return report


def load_offer_price(
    feed: DataFrame,
    directory: Directory,
    warehouse: Warehouse,
    strict: bool = False,
    offset: SourceOffset | None = None,
) -> LoadReport:
    parsed_df = with_parsed_timestamp(feed, "offer_feed").withColumn(
        "price", parse_number("valor")
    )
    table = warehouse.table("offer_price")
    daily_df = partition_by_range(
        _aggregate_by_plant_day(parsed_df, incremental_aggregates()),
        table.layout.order_by,
    )
    with checked(daily_df, "offer_feed", strict, warehouse.folder) as source_counts:
        return publish(
            directory.enrich_ranges(daily_df.dropna(subset=PLANT_DAY)),
            table,
            source_counts,
            offset,
        )


def load_generation(
    feed: DataFrame,
    directory: Directory,
    warehouse: Warehouse,
    strict: bool = False,
    offset: SourceOffset | None = None,
) -> LoadReport:
    sums = [total(value).alias(name) for name, value in measure_columns().items()]
    table = warehouse.table("generation")
    daily_df = partition_by_range(
        _aggregate_by_plant_day(with_parsed_timestamp(feed, "generation_feed"), sums),
        table.layout.order_by,
    )
    with checked(
        daily_df, "generation_feed", strict, warehouse.folder
    ) as source_counts:
        return publish(
            directory.attribute_ranges(daily_df.dropna(subset=PLANT_DAY)),
            table,
            source_counts,
            offset,
        )


def _aggregate_by_plant_day(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    grouped = df.groupBy(
        expr("date(moment) AS date"), expr("codigo_planta AS plant_code"), "untimed"
    )
    return grouped.agg(*agg_exprs, count("*").alias("raw_rows"))
