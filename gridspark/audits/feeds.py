"""Audits of the raw feeds and their fetch requests."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    trunc,
    unix_date,
)

from gridspark.conventions import PLANT_DAY
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import total
from gridspark.functions.parsing import is_malformed_time, parse_date, parse_number
from gridspark.operators.reshape import union_all
from gridspark.operators.runs import find_gaps
from gridspark.plans.generation import daily_sums
from gridspark.plans.plants import join_plant_details
from gridspark.sources.remote import HISTORY_START_DATES, explode_month_windows

# The key, timestamp and main value columns of each feed.
_FEED_COLUMNS = {
    "spot": ("codigo_variable", "fecha_hora", "valor"),
    "offer": ("codigo_planta", "fecha_hora", "valor"),
    "generation": ("codigo_planta", "fecha", "generacion_real_estimada"),
}


def profile_feed_quality(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile volume, date range, nulls, invalid numbers and delay per feed and month (null for unparseable times)."""

    def normalize_feed(name: str) -> DataFrame:
        key_col, time_col, value_col = _FEED_COLUMNS[name]
        return feeds[name].select(
            lit(name).alias("feed"),
            col(key_col).alias("key"),
            parse_date(time_col).alias("date"),
            isnull(value_col).alias("absent"),
            isnull(parse_number(value_col)).alias("missing"),
            "received_at",
        )

    df = union_all(map(normalize_feed, feeds))
    agg_exprs = (
        "count(*) AS row_count",
        "count_if(key IS NULL) AS null_keys",
        "count_if(absent) AS null_values",
        "count_if(missing AND NOT absent) AS junk_values",
        "count(DISTINCT key) AS distinct_keys",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "max(datediff(date(received_at), date)) AS max_delay_days",
    )
    return df.groupBy("feed", month_of()).agg(*map(expr, agg_exprs))


def malformed_times(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every feed row that the loads leave out for a malformed time, as it was delivered."""

    def select_malformed(name: str) -> DataFrame:
        df = feeds[name].select(lit(name), *_FEED_COLUMNS[name], "received_at")
        renamed = df.toDF("feed", "series", "time_text", "value_text", "received_at")
        return renamed.filter(is_malformed_time("time_text"))

    return union_all(map(select_malformed, feeds))


def find_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find each plant's runs of days with no generation reading, between its first and last reported dates.

    Daily totals omit these plants on these days, and no report flags the omission.
    """
    gaps = find_gaps(
        readings.select(*PLANT_DAY).distinct(), ["plant_code"], unix_date("date")
    )
    return gaps.selectExpr(
        "plant_code",
        "date_from_unix_date(first) AS start_date",
        "date_from_unix_date(last) AS end_date",
        "length AS days",
    )


def find_output_before_commissioning(
    readings: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return each generating plant's first output date, and its days and energy of output before commissioning.

    Plants with no commissioning date are excluded. Early output indicates a trial run or a wrong master data date.
    """
    active_days = join_plant_details(
        daily_sums(readings.filter("gen_actual > 0")), plants
    ).filter("commissioned_on IS NOT NULL")
    agg_exprs = (
        "min(date) AS first_output",
        "count_if(date < commissioned_on) AS early_days",
        "sum(if(date < commissioned_on, gen_actual, 0)) AS early_output",
    )
    return active_days.groupBy("plant_code", "unit_name", "commissioned_on").agg(
        *map(expr, agg_exprs)
    )


def count_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Count duplicate generation readings and sum the excess energy they add, for each affected plant and month."""
    reading_counts = readings.groupBy(*readings.columns).count()
    duplicate_count = col("count") - 1
    plant_months = reading_counts.groupBy("plant_code", month_of()).agg(
        F.sum("count").alias("row_count"),
        F.sum(duplicate_count).alias("surplus_rows"),
        total(duplicate_count * col("gen_actual")).alias("surplus_actual"),
    )
    return plant_months.filter("surplus_rows > 0")


def compute_month_coverage(
    outcomes: DataFrame,
    end: date | None,
    starts: Mapping[str, date] = HISTORY_START_DATES,
) -> DataFrame:
    """Label each dataset's request months up to ``end`` as ``complete``, ``partial``, ``failed`` or ``missing``."""
    start_map = create_map(*(lit(item) for pair in starts.items() for item in pair))
    datasets = outcomes.sparkSession.range(1, numPartitions=1).select(
        explode(start_map).alias("dataset", "first")
    )
    windows = explode_month_windows(datasets, "first", lit(end).cast("date"))
    request_counts = (
        outcomes.filter(col("start_date") <= lit(end))
        .groupBy("dataset", trunc("start_date", "month").alias("window_start"))
        .agg(
            count("*").alias("requests"), expr("count_if(outcome = 'failed') AS failed")
        )
    )
    status = """CASE WHEN requests = 0 THEN 'missing' WHEN failed = 0 THEN 'complete'
                     WHEN failed = requests THEN 'failed' ELSE 'partial' END AS status"""
    coverage = windows.join(request_counts, ["dataset", "window_start"], "left").fillna(
        0
    )
    return coverage.selectExpr(
        "dataset", "window_start", "window_end", "requests", "failed", status
    )
