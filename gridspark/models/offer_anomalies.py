"""Score plant-days for anomalous bidding.

The interquartile range rule only considers a plant's own prices, so it flags entire dry seasons and
misses jumps within a wide range. This model estimates each offer from the plant's recent price level,
adjusted for its sensitivity to changes in the spot price, peer offers and its own output. The residual
is then scaled by the plant's median absolute residual.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    try_divide,
)

from gridspark.conventions import PLANT_DAY
from gridspark.functions.numbers import clamp, trailing_median
from gridspark.operators.joins import join_lookup
from gridspark.plans.plants import join_plant_details
from gridspark.storage.scratch import materialize

RECENT_DAYS = 7
ANOMALY_SCORE = 6.0

# Changes are log differences. They are clipped to this magnitude during fitting, so that an
# anomaly cannot mask itself by distorting the fit.
_MAX_NORMAL_CHANGE = 0.5
# Shrinks a plant's coefficient towards 0 when the predictor has too little variation.
_RIDGE_PENALTY = 0.1
# Without this floor, a plant with a constant price would be flagged for a negligible change.
_MIN_SCALE = 0.03
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826


def score_anomalies(
    offer_days: DataFrame,
    generation_days: DataFrame,
    daily_prices: DataFrame,
    plants: DataFrame,
    threshold: float = ANOMALY_SCORE,
) -> DataFrame:
    """Return each priced plant-day with its ``expected_price``, its ``score`` in robust standard deviations,
    and ``is_anomaly`` for scores at or above ``threshold``. A plant's first offer has no history and scores 0.

    All windows are partitioned by plant.
    """
    changes = materialize(
        _compute_changes(offer_days, generation_days, daily_prices, plants)
    )
    peer_totals = changes.groupBy("date", "peer_group").agg(
        F.sum(_clip_change("move")).alias("all_moves"), count("*").alias("n")
    )
    leave_one_out_mean = try_divide(
        col("all_moves") - _clip_change("move"), col("n") - 1
    )
    residuals = join_lookup(changes, peer_totals, ["date", "peer_group"]).withColumns(
        {"peer_move": coalesce(leave_one_out_mean, lit(0.0)), "surprise": col("move")}
    )

    plant_window = Window.partitionBy("plant_code")
    for predictor in map(col, ("spot_move", "peer_move", "output_move")):
        coef = F.sum(predictor * _clip_change("surprise")).over(plant_window) / (
            F.sum(predictor * predictor).over(plant_window) + _RIDGE_PENALTY
        )
        residuals = residuals.withColumn("surprise", col("surprise") - coef * predictor)

    scale = greatest(
        _MAD_TO_SIGMA * percentile(F.abs("surprise"), 0.5).over(plant_window),
        lit(_MIN_SCALE),
    )
    scored = residuals.select(
        *PLANT_DAY,
        "gen_type",
        "offer_price",
        expr("sinh(asinh(offer_price) - surprise) AS expected_price"),
        (F.abs("surprise") / scale).alias("score"),
    )
    return scored.withColumn("is_anomaly", col("score") >= threshold)


def _compute_changes(
    offer_days: DataFrame,
    generation_days: DataFrame,
    daily_prices: DataFrame,
    plants: DataFrame,
) -> DataFrame:
    """Compute each day's change in offer, spot price and output relative to their trailing levels, or 0 if unknown.

    Uses ``asinh`` instead of a logarithm because it is also defined for zero and negative values.
    """
    plant_days = offer_days.filter("offer_price IS NOT NULL").join(
        generation_days, list(PLANT_DAY), "left"
    )
    plant_days = join_plant_details(
        join_lookup(
            plant_days, daily_prices.select("date", "avg_price"), ["date"], "left"
        ),
        plants,
    )
    plant_window = Window.partitionBy("plant_code").orderBy("date")
    trailing_window = plant_window.rowsBetween(-RECENT_DAYS, -1)
    transformed = plant_days.selectExpr(
        "*",
        "asinh(offer_price) AS bid",
        "asinh(avg_price) AS spot",
        "asinh(gen_actual) AS output",
    )
    changes = transformed.select(
        *PLANT_DAY,
        "gen_type",
        "offer_price",
        expr("coalesce(gen_type, '') AS peer_group"),
        (col("bid") - trailing_median("bid", plant_window, RECENT_DAYS)).alias("move"),
        *(
            (col(name) - avg(name).over(trailing_window)).alias(f"{name}_move")
            for name in ("spot", "output")
        ),
    )
    return changes.fillna(0.0).withColumn("output_move", _clip_change("output_move"))


def _clip_change(change_col: str) -> Column:
    return clamp(change_col, lit(-_MAX_NORMAL_CHANGE), lit(_MAX_NORMAL_CHANGE))
