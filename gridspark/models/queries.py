"""Model queries over a folder of raw tables. Trained models are saved to a scratch warehouse and loaded for scoring."""

from pyspark.sql import DataFrame, SparkSession

from gridspark.models import (
    day_shapes,
    offer_anomalies,
    operator_matching,
    plant_types,
    spot_forecast,
)
from gridspark.models.generation_forecast import backtest, build_plant_histories
from gridspark.plans.market import Market
from gridspark.reports.spot import daily_band
from gridspark.storage.warehouse import Warehouse


def spot_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return day-ahead forecasts and actual hourly prices for each series over the last two weeks."""
    return spot_forecast.backtest(
        Market(spark, folder).series_prices, Warehouse.scratch(spark)
    )


def generation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast, actual, scheduled and redispatched output for each plant over the last two weeks."""
    market = Market(spark, folder)
    return backtest(
        build_plant_histories(market.generation_readings, market.plants),
        Warehouse.scratch(spark),
    )


def plant_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each plant's technology from its generation, including plants missing from the master data."""
    market = Market(spark, folder)
    return plant_types.infer_types(
        market.generation_days, market.plants, Warehouse.scratch(spark)
    )


def spot_day_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each complete day of each series to one of four hourly price profile clusters."""
    return day_shapes.cluster_days(
        Market(spark, folder).series_prices, Warehouse.scratch(spark)
    )


def offer_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each daily offer from the plant's history, peers and output, and the spot price."""
    market = Market(spark, folder)
    daily_prices = daily_band(market.spot_price)
    return offer_anomalies.score_anomalies(
        market.offer_days, market.generation_days, daily_prices, market.plants
    )


def learned_operator_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Propose an operator, with a confidence score, for plants not matched by name, alias or override."""
    return operator_matching.propose_operators(
        Market(spark, folder).directory, Warehouse.scratch(spark)
    )
