"""Build all of a page's report tables for one selection, keyed by name and in display order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridspark.conventions import OFFER_LOOKBACK_DAYS
from gridspark.reports import generation, offers, spot
from gridspark.reports.saved_filters import choices
from gridspark.reports.selection import FACETS, Selection, Table
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import last_date


def spot_reports(
    table: Table, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    prices = selection.in_range(table)
    max_date = (
        table.agg(F.max("date")).first()[0]
        if isinstance(table, DataFrame)
        else last_date(table)
    )
    return {
        "summary": spot.summary(prices).withColumn(
            "last_available_date", lit(max_date).cast("date")
        ),
        "daily_band": spot.daily_band(prices).orderBy("date"),
        "hour_heatmap": spot.hour_heatmap(prices, selection.end).orderBy("date"),
        "monthly_distribution": spot.monthly_distribution(prices).orderBy("month"),
    }


def offer_reports(
    table: Table, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    in_range_df = selection.in_range(table, OFFER_LOOKBACK_DAYS)
    daily_offers = materialize(
        offers.plant_days(selection.picked(in_range_df), selection.drop_outliers)
    )
    return {
        "choices": _filter_options(in_range_df, selection),
        "operator_matrix": offers.pivot_matrix(offers.operator_matrix(daily_offers)),
        "type_matrix": offers.pivot_matrix(offers.type_matrix(daily_offers)),
        "plant_matrix": offers.pivot_matrix(offers.plant_matrix(daily_offers)),
        "top_operators": offers.top_operators(daily_offers),
        "plant_series": offers.plant_series(daily_offers),
    }


def generation_reports(
    table: Table, selection: Selection = Selection()
) -> dict[str, DataFrame]:
    filtered_df = selection.apply(table)
    return {
        "choices": _filter_options(selection.in_range(table), selection),
        "daily_total": generation.daily_total(filtered_df).orderBy("date"),
        "by_type": generation.by_type(filtered_df).orderBy("date", "type_order"),
        "top_operator_series": generation.top_operator_series(filtered_df).orderBy(
            "date", "rank"
        ),
        "daily_deviation": generation.daily_deviation(filtered_df).orderBy("date"),
        "top_deviating_operators": generation.top_deviating_operators(filtered_df),
        "top_deviating_plants": generation.top_deviating_plants(filtered_df),
    }


def _filter_options(df: DataFrame, selection: Selection) -> DataFrame:
    allowlist_cols = {
        name: lit(list(getattr(selection, name))).cast("array<string>")
        for name in FACETS.values()
    }
    return choices(df.withColumns(allowlist_cols))
