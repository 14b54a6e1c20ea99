"""Individual offers and daily mean offer prices per plant."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from gridspark import schemas
from gridspark.conventions import PLANT_DAY
from gridspark.functions.numbers import clamp, clamped_mean
from gridspark.functions.parsing import parse_date, parse_number
from gridspark.operators.filters import filter_valid_numbers, filter_valid_timestamps
from gridspark.plans.plants import Directory


def _filter_valid_offers(feed: DataFrame) -> DataFrame:
    return filter_valid_timestamps(
        feed.filter("codigo_planta IS NOT NULL"), "fecha_hora"
    ).selectExpr(
        "* EXCEPT (codigo_planta, fecha_hora, valor)",
        "codigo_planta AS plant_code",
        "fecha_hora AS offer_time",
        "date(fecha_hora) AS date",
        "valor AS price",
    )


def parse_offers(feed: DataFrame) -> DataFrame:
    """Parse the feed rows that have a plant code and a valid timestamp. A non-numeric ``price`` becomes null."""
    return _filter_valid_offers(feed).withColumn("price", parse_number("price"))


def single_offers(feed: DataFrame) -> DataFrame:
    """Return the rows of ``parse_offers`` that have a non-null price."""
    return filter_valid_numbers(_filter_valid_offers(feed), "price")


def daily_means(df: DataFrame, value: str = "price") -> DataFrame:
    """Compute the mean ``offer_price`` per plant and date, including duplicates. Days without a price get null."""
    return df.groupBy(*PLANT_DAY).agg(clamped_mean(value).alias("offer_price"))


def incremental_aggregates(value: str = "price") -> list[Column]:
    """Return aggregate expressions for the mean ``offer_price`` and the totals needed to update it incrementally."""
    agg_funcs = {
        "readings": count,
        "price_sum": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    return [
        clamped_mean(value).alias("offer_price"),
        *(func(value).alias(name) for name, func in agg_funcs.items()),
    ]


def daily_totals(df: DataFrame, increment: int) -> DataFrame:
    """Compute ``incremental_aggregates`` per plant and date for a numbered increment of ``parse_offers`` output."""
    increment_id = lit(increment).cast("long")
    totals = df.groupBy(*PLANT_DAY).agg(*incremental_aggregates())
    return totals.withColumns(
        {"first_increment": increment_id, "last_increment": increment_id}
    )


def merge_totals(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial ``daily_totals`` per plant and date. A mean stored without totals counts as one offer."""
    agg_exprs = (
        "sum(coalesce(readings, bigint(offer_price IS NOT NULL))) AS readings",
        "sum(coalesce(price_sum, offer_price)) AS price_sum",
        "min(coalesce(lowest, offer_price)) AS lowest",
        "max(coalesce(highest, offer_price)) AS highest",
        "if(every(first_increment IS NOT NULL), min(first_increment), NULL) AS first_increment",
        "max(last_increment) AS last_increment",
        "if(count(*) = 1, max(source), NULL) AS source",
    )
    # Spark uses a sort-based aggregate here, which is fastest with a high-cardinality leading key.
    merged = parts.groupBy("plant_code", "date").agg(*map(expr, agg_exprs), *extra_aggs)
    merged = merged.select(*PLANT_DAY, *merged.columns[len(PLANT_DAY) :])
    return merged.withColumn(
        "offer_price", clamp(try_divide("price_sum", "readings"), "lowest", "highest")
    )


def fold_labelled(parts: DataFrame) -> DataFrame:
    """Apply ``merge_totals`` to enriched rows, keeping the plant attributes and operator of the latest increment."""
    labels_expr = "max_by(struct(operator, unit_name, gen_type, commissioned_on), struct(last_increment)) AS labels"
    return merge_totals(parts, expr(labels_expr)).selectExpr(
        "* EXCEPT (labels)", "labels.*"
    )


def enrich_offers(daily_df: DataFrame, directory: Directory) -> DataFrame:
    """Add plant attributes and operator to the daily means. Unknown values are left null."""
    return directory.enrich(daily_df).select(*schemas.OFFER_PRICE.names)


def build_offer_price(feed: DataFrame, directory: Directory) -> DataFrame:
    return enrich_offers(daily_means(parse_offers(feed)), directory)


def latest_date(feed: DataFrame) -> date | None:
    """Return the latest date the offer table would contain, without reading the price column."""
    timestamp_counts = (
        feed.filter("codigo_planta IS NOT NULL").groupBy("fecha_hora").count()
    )
    return timestamp_counts.agg(
        F.max(when(col("count") > 0, parse_date("fecha_hora")))
    ).first()[0]


def filter_since(feed: DataFrame, start_date: date) -> DataFrame:
    """Keep rows that may be dated ``start_date`` or later. Valid timestamps sort as strings, allowing pushdown."""
    return feed.filter(col("fecha_hora") >= start_date.isoformat())
