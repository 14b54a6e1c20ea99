"""Reports over daily offers. Each report takes the output of ``plant_days``.

Matrices are computed in long format and pivoted by ``pivot_matrix``. Ranks use unrounded means.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridspark.conventions import RANKING_LENGTH
from gridspark.functions.numbers import round_to_int
from gridspark.operators.aggregates import mean_by
from gridspark.operators.ordering import sort, top_k, with_rank
from gridspark.operators.outliers import remove_outliers_iqr
from gridspark.operators.reshape import pivot_dates
from gridspark.storage.scratch import materialize

PLANT_LABELS = ("operator", "gen_type", "plant_code", "unit_name")


def plant_days(
    offers: DataFrame, drop_outliers: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return daily offers for plants with a non-null operator, type, code and name.

    Outlier bounds are computed per plant from the input rows, so filter by date first.
    """
    valid_df = offers.select(*by, *PLANT_LABELS, "date", "offer_price").dropna(
        subset=PLANT_LABELS
    )
    return (
        remove_outliers_iqr(valid_df, "offer_price", [*by, "plant_code"])
        if drop_outliers
        else valid_df
    )


def round_offer_prices(df: DataFrame) -> DataFrame:
    return df.withColumn("offer_price", round_to_int("offer_price"))


def operator_matrix(daily_offers: DataFrame) -> DataFrame:
    """Return the mean offer per operator and date, ranking operators by the mean of their daily means, descending."""
    daily_means = materialize(
        mean_by(daily_offers, ["operator", "date"], "offer_price")
    )
    ranks = with_rank(
        mean_by(daily_means, ["operator"], "offer_price"), ["-offer_price", "operator"]
    )
    return round_offer_prices(daily_means).join(ranks.drop("offer_price"), "operator")


def type_matrix(daily_offers: DataFrame) -> DataFrame:
    """Return the mean offer per generation type and date, excluding null prices."""
    return round_offer_prices(
        mean_by(
            daily_offers.filter("offer_price IS NOT NULL"),
            ["gen_type", "date"],
            "offer_price",
        )
    )


def plant_matrix(daily_offers: DataFrame) -> DataFrame:
    """Return each plant's daily offers with its ``period_avg`` and its ``rank`` by that mean, descending."""
    materialized_df = materialize(daily_offers)
    means = mean_by(materialized_df, PLANT_LABELS, "offer_price")
    ranks = with_rank(means, ["-offer_price", "operator", "gen_type", "plant_code"])
    plant_stats = ranks.select(
        "plant_code", round_to_int("offer_price").alias("period_avg"), "rank"
    )
    return (
        round_offer_prices(materialized_df)
        .join(plant_stats, "plant_code")
        .select(*daily_offers.columns, "period_avg", "rank")
    )


def pivot_matrix(long_df: DataFrame, dates: Sequence[date] | None = None) -> DataFrame:
    """Pivot a matrix to one column per date, sorted by ``rank`` if present and otherwise by its label columns."""
    label_cols = [
        name for name in long_df.columns if name not in ("date", "offer_price")
    ]
    return pivot_dates(
        long_df,
        label_cols,
        "offer_price",
        dates,
        order_by=["rank"] if "rank" in label_cols else [],
    ).drop("rank")


def top_operators(
    daily_offers: DataFrame, k: int = RANKING_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` operators by mean offer over plant-days. Ranks can differ from ``operator_matrix``."""
    means = mean_by(daily_offers, [*by, "operator"], "offer_price")
    return round_offer_prices(top_k(means, ["-offer_price", "operator"], k, by)).select(
        *by, "rank", "operator", "offer_price"
    )


def plant_series(daily_offers: DataFrame) -> DataFrame:
    """Return unrounded daily offers sorted by generation type, plant and date."""
    sorted_df = sort(daily_offers, ["gen_type", "unit_name", "plant_code", "date"])
    return sorted_df.select("gen_type", "unit_name", "date", "offer_price")
