"""Reports over daily generation.

The four additive reports accept rows at any grain. The two deviation rankings average over plant-days,
so they need one row per plant and date, or pre-aggregated rows with a ``plant_days`` count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from gridspark.conventions import MAIN_TYPES, RANKING_LENGTH
from gridspark.functions.lookups import position_in
from gridspark.operators.aggregates import sum_by
from gridspark.operators.ordering import top_k
from gridspark.plans.generation import with_deviation


def daily_total(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return sum_by(df, [*by, "date"], ["gen_actual"])


def by_type(
    df: DataFrame, gen_types: Sequence[str] = MAIN_TYPES, by: Sequence[str] = ()
) -> DataFrame:
    """Sum daily generation for the listed types only. ``type_order`` is each type's position in the list."""
    with_order_df = df.withColumn("type_order", position_in("gen_type", gen_types))
    return sum_by(
        with_order_df, [*by, "date", "gen_type", "type_order"], ["gen_actual"]
    )


def top_operator_series(
    df: DataFrame, k: int = RANKING_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return daily generation and ``rank`` for the top ``k`` operators by total generation."""
    daily_totals = sum_by(df, [*by, "date", "operator"], ["gen_actual"])
    top_operators = top_k(
        sum_by(daily_totals, [*by, "operator"], ["gen_actual"]),
        ["-gen_actual", "operator"],
        k,
        by,
    )
    series = daily_totals.join(top_operators.drop("gen_actual"), [*by, "operator"])
    return series.select(*by, "date", "operator", "rank", "gen_actual")


def daily_deviation(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the net deviation from schedule per date. Surpluses and shortfalls cancel out."""
    totals = sum_by(df, [*by, "date"], ["gen_actual", "gen_scheduled"])
    return with_deviation(totals).select(*by, "date", "deviation")


def top_deviating_operators(
    df: DataFrame, k: int = RANKING_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    return _top_k_by_deviation(df, ["operator"], k, by).drop("abs_deviation")


def top_deviating_plants(
    df: DataFrame, k: int = RANKING_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` plants by absolute mean deviation, excluding null names (e.g. codes not in the master)."""
    return _top_k_by_deviation(df, ["plant_code", "unit_name"], k, by)


def _top_k_by_deviation(
    df: DataFrame, keys: Sequence[str], k: int, by: Sequence[str]
) -> DataFrame:
    """Rank by the absolute value of the signed mean, which measures systematic bias: +10 and -10 average to 0."""
    if "plant_days" not in df.columns:
        df = df.withColumn("plant_days", lit(1))
    mean_deviation = expr("deviation / plant_days")
    totals = sum_by(with_deviation(df), [*by, *keys], ["deviation", "plant_days"])
    means = totals.withColumns(
        {"deviation": mean_deviation, "abs_deviation": F.abs(mean_deviation)}
    )
    ranked_df = top_k(means, ["-abs_deviation", *keys], k, by)
    return ranked_df.select(*by, "rank", *keys, "deviation", "abs_deviation")
