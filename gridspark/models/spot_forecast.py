"""Forecast day-ahead hourly prices for every series.

The forecast adjusts the last known price for each hour towards four baseline estimates using
learned weights. The weights are shared across series, so a new series can be forecast from its second day.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lag, unix_date

from gridspark.models.support import (
    first_test_date,
    load_parameters,
    reproducible,
    save_parameters,
)
from gridspark.plans.spot import SERIES_HOUR_KEY
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "spot_forecast"
BASELINE_FEATURES = ("week_mean", "month_mean", "usual_shape", "weekday_shape")

# The baselines are collinear, so each weight is penalized by this fraction of its feature's sum of squares.
_RIDGE_PENALTY = 0.01


def with_history_features(prices: DataFrame) -> DataFrame:
    """Add lag and rolling features from earlier dates. Windows are partitioned by series and either date or hour."""
    hour_window = Window.partitionBy("variable", "hour").orderBy(unix_date("date"))
    prev_daily_mean = lag("level").over(hour_window)
    hourly_offset = col("price") - col("level")
    return prices.withColumn(
        "level", avg("price").over(Window.partitionBy("variable", "date"))
    ).select(
        *prices.columns,
        lag("price").over(hour_window).alias("last_price"),
        F.max("price").over(hour_window.rangeBetween(-1, -1)).alias("yesterday"),
        avg("price").over(hour_window.rangeBetween(-7, -1)).alias("week_mean"),
        avg("price").over(hour_window.rangeBetween(-28, -1)).alias("month_mean"),
        (
            prev_daily_mean + avg(hourly_offset).over(hour_window.rangeBetween(-28, -1))
        ).alias("usual_shape"),
        (
            prev_daily_mean
            + F.max(hourly_offset).over(hour_window.rangeBetween(-7, -7))
        ).alias("weekday_shape"),
    )


def train(features: DataFrame, warehouse: Warehouse) -> None:
    """Fit ridge regression on the output of ``with_history_features`` in one aggregation pass and save the weights."""
    terms = [_diff_from_last_price(name) for name in (*BASELINE_FEATURES, "price")]
    products_sql = ", ".join(
        f"coalesce(sum({left} * {right}), 0)" for left in terms[:-1] for right in terms
    )
    sums, mean_price = features.selectExpr(
        f"array({products_sql})", "coalesce(avg(price), 0)"
    ).first()
    moments = np.reshape(sums, (len(BASELINE_FEATURES), -1))
    xtx, xty = moments[:, :-1], moments[:, -1]
    weights = np.linalg.lstsq(xtx + _RIDGE_PENALTY * np.diag(np.diag(xtx)), xty)[0]
    params = {
        "weights": dict(zip(BASELINE_FEATURES, map(reproducible, weights))),
        "without_history": reproducible(mean_price),
    }
    save_parameters(warehouse, MODEL_NAME, params)


def predict(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted`` to the output of ``with_history_features`` using the saved model."""
    model = load_parameters(warehouse, MODEL_NAME)
    adjustment_sql = " + ".join(
        f"{weight}D * {_diff_from_last_price(name)}"
        for name, weight in model["weights"].items()
    )
    return features.withColumn(
        "predicted",
        expr(f"coalesce(last_price + {adjustment_sql}, {model['without_history']}D)"),
    )


def evaluate(predictions: DataFrame, train_df: DataFrame) -> Row:
    """Return the RMSE of the model and two naive baselines: the previous day's price and each series' training mean."""
    series_means = train_df.groupBy("variable").agg(avg("price").alias("training_mean"))
    rmse_exprs = (
        f"sqrt(avg(pow({name} - price, 2))) AS {name}"
        for name in ("predicted", "yesterday", "training_mean")
    )
    return predictions.join(series_means, "variable").selectExpr(*rmse_exprs).first()


def backtest(
    prices: DataFrame, warehouse: Warehouse, test_start: date | None = None
) -> DataFrame:
    """Train on dates before ``test_start`` and forecast the rest. The test period defaults to the last two weeks."""
    features = materialize(with_history_features(prices))
    is_test = col("date") >= (test_start or first_test_date(features))
    train(features.filter(~is_test), warehouse)
    predictions = predict(features.filter(is_test), warehouse)
    log.info(
        "spot forecast, test RMSE: %s",
        evaluate(predictions, features.filter(~is_test)).asDict(),
    )
    return predictions.select(*SERIES_HOUR_KEY, "price", "predicted")


def _diff_from_last_price(price_col: str) -> str:
    return f"coalesce({price_col} - last_price, 0)"
