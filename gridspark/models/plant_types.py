"""Infer a plant's technology from its generation profile.

Wind output is volatile, solar is low and stable, hydro has seasonal and weekly patterns, and thermal
plants cycle on and off. A Gaussian naive Bayes model over these features trains in one pass and
ignores missing values, such as the schedule error of a plant with no schedule.
"""

import logging
from math import log as ln

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, encode, lag, when

from gridspark.conventions import MAIN_TYPES
from gridspark.models.support import load_parameters, reproducible, save_parameters
from gridspark.plans.plants import join_plant_details
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "plant_types"

# Aggregates over a plant's log-transformed daily measures, which are null on days with no energy.
FEATURES = {
    "size": "avg(output)",
    "spread": "ln(stddev(output))",
    "jitter": "ln(avg(abs(output - previous)))",
    "memory": "ln(try_divide(avg(abs(output - previous)), stddev(output)))",
    "weekend_dip": "avg(output) FILTER (WHERE weekday(date) < 5) - avg(output) FILTER (WHERE weekday(date) >= 5)",
    "idleness": "sqrt(avg(int(output IS NULL)))",
    "schedule_error": "ln(stddev(output - scheduled))",
    "redispatch_error": "ln(stddev(output - redispatched))",
}

# Pseudo-count that shrinks each type's statistics towards the global ones, stabilizing rare types.
_PRIOR_PLANTS = 1
_MIN_VARIANCE = 1e-6


def build_plant_features(plant_days: DataFrame) -> DataFrame:
    """Compute one row of ``FEATURES`` per plant, using only its dates and generation measures."""
    log_measures = plant_days.selectExpr(
        "plant_code",
        "date",
        "ln(gen_actual) AS output",
        "ln(gen_scheduled) AS scheduled",
        "ln(gen_redispatch) AS redispatched",
    ).withColumn(
        "previous", lag("output").over(Window.partitionBy("plant_code").orderBy("date"))
    )
    return log_measures.groupBy("plant_code").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items())
    )


def split() -> Column:
    """Split plants of a main type 80/20 into ``train`` and ``test`` by hash, and mark the rest ``unlabelled``."""
    is_holdout = crc32(encode("plant_code", "UTF-8")) % 5 == 0
    is_labelled = col("gen_type").isin(*MAIN_TYPES)
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def train(train_df: DataFrame, warehouse: Warehouse) -> None:
    """Save each type's plant count and the smoothed mean and variance of each feature."""
    moment_exprs = (
        f"struct(count({name}), avg({name}), var_pop({name})) AS {name}"
        for name in FEATURES
    )
    stats_df = train_df.rollup("gen_type").agg(
        F.count("*").alias("plants"), *map(F.expr, moment_exprs)
    )
    stats_by_type = {row.gen_type: row for row in stats_df.collect()}
    global_stats = stats_by_type.pop(None, None)

    def smooth_moments(type_moments: tuple, global_moments: tuple) -> list[float]:
        (count, *estimates), (_, *priors) = type_moments, global_moments
        weight = count / (count + _PRIOR_PLANTS)
        mean, variance = (
            weight * (estimate or 0) + (1 - weight) * prior
            for estimate, prior in zip(estimates, priors)
        )
        return [reproducible(mean), reproducible(max(variance, _MIN_VARIANCE))]

    params = {
        gen_type: {
            "plants": row.plants,
            "traits": {
                name: smooth_moments(row[name], global_stats[name])
                for name in FEATURES
                if global_stats[name][0]
            },
        }
        for gen_type, row in stats_by_type.items()
    }
    save_parameters(warehouse, MODEL_NAME, params)


def predict(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the most likely type as ``predicted_type``. Defaults to the first main type if the saved model is empty."""

    def build_score_sql(gen_type: str, params: dict) -> str:
        log_likelihood_terms = (
            f" - coalesce(pow({feature} - ({mean}D), 2) / {variance}D + ({ln(variance)}D), 0) / 2"
            for feature, (mean, variance) in params["traits"].items()
        )
        return f"struct({ln(params['plants'])}D{''.join(log_likelihood_terms)} AS score, '{gen_type}' AS name)"

    model = load_parameters(warehouse, MODEL_NAME) or {
        MAIN_TYPES[0]: {"plants": 1, "traits": {}}
    }
    scores_sql = ", ".join(
        build_score_sql(gen_type, params) for gen_type, params in model.items()
    )
    return features.withColumn(
        "predicted_type", F.expr(f"array_max(array({scores_sql})).name")
    )


def infer_types(
    plant_days: DataFrame, plants: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train on the ``train`` split, report accuracy on the ``test`` split, and predict a type for every plant."""
    enriched = join_plant_details(
        build_plant_features(plant_days), plants.select("plant_code", "gen_type")
    )
    features = materialize(enriched.withColumn("split", split()))
    train(features.filter("split = 'train'"), warehouse)
    predictions = predict(features, warehouse).select(
        "plant_code", "gen_type", "split", "predicted_type"
    )
    accuracy = (
        predictions.filter("split = 'test'")
        .groupBy("gen_type")
        .agg(F.expr("avg(int(predicted_type = gen_type))"))
    )
    log.info("plant types, test accuracy: %s", dict(accuracy.collect()))
    return predictions
