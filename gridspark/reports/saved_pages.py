"""Batch report pages for all saved filters. Each page is a long-format table with a ``report`` column."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, lit

from gridspark.conventions import SPOT_LOOKBACK_DAYS
from gridspark.functions.dates import hour_label
from gridspark.functions.numbers import clamped_mean
from gridspark.operators.aggregates import aggregate_at_grains
from gridspark.operators.reshape import union_all
from gridspark.problems import report_problems
from gridspark.reports import generation, offers, saved_filters, spot
from gridspark.storage.scratch import materialize
from gridspark.storage.tables import StoredTable
from gridspark.storage.warehouse import date_span

_FILTER_KEY = ("filter_id",)
_OVERVIEW_AGGREGATES = {
    "spot": "avg(price)",
    "offer": "avg(offer_price)",
    "generation": "sum(gen_actual)",
}
_SPOT_REPORT_COLUMNS = ("report", "date", "measure", "value")


def spot_page(table: StoredTable, filters: DataFrame) -> DataFrame:
    """Build the spot page, with one row per filter, report, date and ``measure``."""
    prices = materialize(
        _apply_page_filters(table, filters, "spot").select(
            *_FILTER_KEY, "end_date", "date", "hour", "price"
        )
    )

    def unpivot_measures(report: str, metrics: DataFrame) -> DataFrame:
        value_columns = [
            col(name).cast("double").alias(name)
            for name in metrics.columns
            if name not in (*_FILTER_KEY, "date")
        ]
        return metrics.withColumn("report", lit(report)).unpivot(
            [*_FILTER_KEY, "report", "date"], value_columns, "measure", "value"
        )

    summary = spot.summary(prices, _FILTER_KEY).select(
        *_FILTER_KEY, "avg_price", "max_price", "min_price", "days"
    )
    heatmap = prices.filter(col("date") >= date_sub("end_date", SPOT_LOOKBACK_DAYS))
    return union_all(
        [
            unpivot_measures(
                "summary", summary.withColumn("date", lit(None).cast("date"))
            ),
            unpivot_measures("band", spot.daily_band(prices, _FILTER_KEY)),
            unpivot_measures(
                "monthly",
                spot.monthly_distribution(prices, _FILTER_KEY).withColumnRenamed(
                    "month", "date"
                ),
            ),
            heatmap.select(
                *_FILTER_KEY, lit("heatmap"), "date", hour_label("hour"), "price"
            ).toDF(*_FILTER_KEY, *_SPOT_REPORT_COLUMNS),
        ]
    )


def offer_page(table: StoredTable, filters: DataFrame) -> DataFrame:
    """Build the offer page, with one row per filter, report, ``label`` and date. ``value`` is the rounded mean offer."""
    priced_offers = _apply_page_filters(table, filters, "offer").filter(
        "offer_price IS NOT NULL"
    )
    with_outliers = offers.plant_days(
        priced_offers.filter("NOT drop_outliers"), by=_FILTER_KEY
    )
    without_outliers = offers.plant_days(
        priced_offers.filter("drop_outliers"), drop_outliers=True, by=_FILTER_KEY
    )
    daily = materialize(with_outliers.union(without_outliers))

    grains = [
        [*_FILTER_KEY, "operator", "date"],
        [*_FILTER_KEY, "gen_type", "date"],
        [*_FILTER_KEY, "plant_code"],
        [*_FILTER_KEY, "operator"],
    ]
    mean_price = clamped_mean("offer_price").alias("offer_price")
    daily_by_operator, daily_by_type, plant_means, operator_means = aggregate_at_grains(
        daily, grains, mean_price
    )
    return union_all(
        [
            _to_report_rows(
                "operator",
                offers.round_offer_prices(daily_by_operator),
                "offer_price",
                label="operator",
            ),
            _to_report_rows(
                "type",
                offers.round_offer_prices(daily_by_type),
                "offer_price",
                label="gen_type",
            ),
            _to_report_rows(
                "plant",
                offers.round_offer_prices(daily),
                "offer_price",
                label="plant_code",
            ),
            _to_report_rows(
                "plant_period",
                offers.round_offer_prices(plant_means),
                "offer_price",
                label="plant_code",
            ),
            _to_report_rows(
                "top_operator",
                offers.top_operators(operator_means, by=_FILTER_KEY),
                "offer_price",
                "operator",
                "rank",
            ),
        ]
    )


def generation_page(table: StoredTable, filters: DataFrame) -> DataFrame:
    """Build the generation page, with one row per filter, report, ``label`` and date. ``value`` is energy or deviation."""
    grains = [
        [*_FILTER_KEY, "date", "gen_type"],
        [*_FILTER_KEY, "date", "operator"],
        [*_FILTER_KEY, "operator", "plant_code", "unit_name"],
    ]
    aggregates = [
        *(F.sum(name).alias(name) for name in ("gen_actual", "gen_scheduled")),
        count("*").alias("plant_days"),
    ]
    daily_by_type, daily_by_operator, plant_totals = aggregate_at_grains(
        _apply_page_filters(table, filters, "generation"), grains, *aggregates
    )

    generation_mix = generation.by_type(daily_by_type, by=_FILTER_KEY)
    top_operator_series = generation.top_operator_series(
        daily_by_operator, by=_FILTER_KEY
    )
    top_deviating_operators = generation.top_deviating_operators(
        plant_totals, by=_FILTER_KEY
    )
    top_deviating_plants = generation.top_deviating_plants(plant_totals, by=_FILTER_KEY)
    return union_all(
        [
            _to_report_rows(
                "generation_daily_total",
                generation.daily_total(daily_by_type, _FILTER_KEY),
                "gen_actual",
            ),
            _to_report_rows(
                "generation_by_type",
                generation_mix,
                "gen_actual",
                label="gen_type",
                rank="type_order",
            ),
            _to_report_rows(
                "generation_top_operator_series",
                top_operator_series,
                "gen_actual",
                label="operator",
                rank="rank",
            ),
            _to_report_rows(
                "deviation_daily",
                generation.daily_deviation(daily_by_type, _FILTER_KEY),
                "deviation",
            ),
            _to_report_rows(
                "deviation_top_operators",
                top_deviating_operators,
                "deviation",
                label="operator",
                rank="rank",
            ),
            _to_report_rows(
                "deviation_top_plants",
                top_deviating_plants,
                "deviation",
                label="plant_code",
                rank="rank",
            ),
        ]
    )


def build_overview(tables: Mapping[str, StoredTable], filters: DataFrame) -> DataFrame:
    """Summarize the rows each filter currently selects: date range, row count, and mean price or total generation."""
    resolved_filters = saved_filters.resolve_filters(
        filters, {page: date_span(table) for page, table in tables.items()}
    )
    metrics = union_all(
        _apply_resolved_filters(
            table, resolved_filters.filter(col("report_page") == page)
        )
        .groupBy(*_FILTER_KEY)
        .agg(
            count("*").alias("row_count"),
            expr(_OVERVIEW_AGGREGATES[page]).alias("value"),
        )
        for page, table in tables.items()
    )
    return resolved_filters.join(metrics, list(_FILTER_KEY), "left").selectExpr(
        *(*_FILTER_KEY, "report_page", "start_date", "end_date"),
        "problem IS NULL AS valid",
        "coalesce(row_count, 0) AS row_count",
        "value",
        "last_date AS last_available_date",
    )


def _apply_page_filters(table: StoredTable, filters: DataFrame, page: str) -> DataFrame:
    resolved_filters = saved_filters.resolve_filters(
        filters.filter(col("report_page") == page), {page: date_span(table)}
    )
    report_problems("rejected filter", saved_filters.rejected(resolved_filters))
    return _apply_resolved_filters(table, resolved_filters)


def _apply_resolved_filters(
    table: StoredTable, resolved_filters: DataFrame
) -> DataFrame:
    """Apply the filters to ``table``, reading only the monthly partitions they cover."""
    return saved_filters.select(
        table.read(
            table.partitions_of(saved_filters.selected_months(resolved_filters))
        ),
        resolved_filters,
    )


def _to_report_rows(
    report: str, df: DataFrame, value: str, label: str = "NULL", rank: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        *_FILTER_KEY,
        f"'{report}' AS report",
        f"string({label}) AS label",
        "date" if "date" in df.columns else "date(NULL) AS date",
        f"{value} AS value",
        f"int({rank}) AS rank",
    )
