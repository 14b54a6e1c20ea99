"""Daily actual, scheduled and redispatched energy per plant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, expr

from gridspark import schemas
from gridspark.conventions import GENERATION_MEASURES, PLANT_DAY
from gridspark.functions.dates import day_bitmap, month_of
from gridspark.functions.numbers import total
from gridspark.functions.parsing import parse_number
from gridspark.operators.filters import filter_valid_timestamps
from gridspark.plans.plants import Directory


def measure_columns() -> dict[str, Column]:
    """Return the feed's three parsed measure columns, keyed by their names in the clean table."""
    raw_columns = (
        "generacion_real_estimada",
        "generacion_programada_despacho",
        "generacion_programada_redespacho",
    )
    return dict(zip(GENERATION_MEASURES, map(parse_number, raw_columns)))


def readings(feed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the feed rows that have a plant code and a valid date. Missing or non-numeric measures become null."""
    return filter_valid_timestamps(
        feed.filter("codigo_planta IS NOT NULL"), "fecha"
    ).select(
        expr("codigo_planta AS plant_code"),
        expr("date(fecha) AS date"),
        *(value.alias(name) for name, value in measure_columns().items()),
        *passthrough_columns,
    )


def daily_sums(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the measures per plant and date. The feed has no revisions, so every row counts; all-null groups sum to 0."""
    return df.groupBy(*PLANT_DAY).agg(
        *(total(name).alias(name) for name in GENERATION_MEASURES), *extra_aggs
    )


def monthly_sums(df: DataFrame) -> DataFrame:
    """Sum the measures per plant and month, with the month's first day as ``date`` and a ``plant_days`` count."""
    by_month = df.withColumns({"day": col("date"), "date": month_of()})
    return daily_sums(by_month, bit_count(day_bitmap("day")).alias("plant_days"))


def enrich_generation(daily_df: DataFrame, directory: Directory) -> DataFrame:
    """Add plant attributes and operator to the daily sums."""
    return directory.attribute(daily_df).select(*schemas.GENERATION.names)


def build_generation(feed: DataFrame, directory: Directory) -> DataFrame:
    return enrich_generation(daily_sums(readings(feed)), directory)


def with_deviation(df: DataFrame) -> DataFrame:
    """Add the signed ``deviation`` (actual minus scheduled). If nothing was scheduled, it equals the actual output."""
    return df.withColumn("deviation", expr("gen_actual - gen_scheduled"))
