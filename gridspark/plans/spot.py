"""Build settled hourly spot prices from the revision feed or archived price sheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from gridspark.conventions import NATIONAL_SERIES, VERSION_ORDER
from gridspark.functions.parsing import parse_date, parse_number
from gridspark.operators.dedup import keep_first, keep_latest_version
from gridspark.operators.filters import filter_valid_numbers, filter_valid_timestamps
from gridspark.operators.reshape import unpivot_hours

HOUR_KEY = ("date", "hour")
SERIES_HOUR_KEY = ("variable", *HOUR_KEY)
SHEET_ORDER = ("source_file", "row_no")


def filter_national(feed: DataFrame) -> DataFrame:
    return feed.filter(col("codigo_variable") == NATIONAL_SERIES)


def deliveries(
    feed: DataFrame, passthrough_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Parse feed rows that have a series code and a valid timestamp. ``price`` is null if missing or non-numeric."""
    return filter_valid_timestamps(
        feed.filter("codigo_variable IS NOT NULL"), "fecha_hora"
    ).select(
        expr("codigo_variable AS variable"),
        expr("date(fecha_hora) AS date"),
        expr("hour(fecha_hora) AS hour"),
        parse_number("valor").alias("price"),
        "tx_version",
        *passthrough_cols,
    )


def keep_latest_revision(
    df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    arrival: Sequence[str | Column] = ("seq",),
    version_order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Deduplicate by key, keeping the highest revision and breaking ties by latest arrival."""
    return keep_latest_version(
        df, keys, "tx_version", version_order, arrival, *extra_aggs
    )


def latest_by_series(
    feed: DataFrame, version_order: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest revision and ``deliveries`` count per series and hour, including null prices."""
    # Spark uses a sort-based aggregate here, and the sort is fastest with a high-cardinality leading key.
    keys = [*HOUR_KEY, "variable"]
    return keep_latest_revision(
        deliveries(feed),
        keys,
        count("*").alias("deliveries"),
        version_order=version_order,
    )


def priced(settled: DataFrame, keys: Sequence[str] = HOUR_KEY) -> DataFrame:
    return settled.select(*keys, "price").filter("price IS NOT NULL")


def latest_national(feed: DataFrame, arrival: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the latest revision of the national series per date and hour, including null prices."""
    return keep_latest_revision(
        deliveries(filter_national(feed), arrival).drop("variable"),
        HOUR_KEY,
        arrival=arrival,
    )


def spot_from_feed(feed: DataFrame, arrival: Sequence[str] = ("seq",)) -> DataFrame:
    """Return the national price per date and hour.

    Deduplication runs before null prices are filtered, so an hour is dropped if its latest revision has no price.
    """
    return priced(latest_national(feed, arrival))


def spot_from_sheets(sheets: DataFrame) -> DataFrame:
    """Return the national price per date and hour from sheets with one column per hour.

    Sheets have no revisions. Blank cells are dropped before keeping the first price per hour, so
    later files fill gaps in earlier ones but never overwrite a price.
    """
    dated_df = sheets.withColumn("date", parse_date("fecha")).filter("date IS NOT NULL")
    hourly_prices = filter_valid_numbers(
        unpivot_hours(dated_df, ["date", *SHEET_ORDER], "price"), "price"
    )
    return keep_first(hourly_prices, HOUR_KEY, SHEET_ORDER).select(*HOUR_KEY, "price")
