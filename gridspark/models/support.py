"""Shared model utilities: parameter persistence and date-based train/test splitting."""

from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.storage import files
from gridspark.storage.warehouse import Warehouse

TEST_DAYS = 14


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit. Its parameters are not saved."""


def check_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"{model_name} did not converge in {max_iterations} iterations; allow more"
        )


def save_parameters(warehouse: Warehouse, model_name: str, parameters: Any) -> None:
    """Save a fixed-size model's parameters as the next versioned JSON file in its folder."""
    spark = warehouse.spark
    folder = warehouse.path(f"models/{model_name}")
    files.publish_json(
        spark,
        files.numbered_path(folder, files.last_file_number(spark, folder) + 1),
        parameters,
    )


def load_parameters(warehouse: Warehouse, model_name: str) -> Any:
    spark = warehouse.spark
    folder = warehouse.path(f"models/{model_name}")
    if not (version := files.last_file_number(spark, folder)):
        raise FileNotFoundError(f"no model has been stored in {folder}")
    return files.read_json(spark, files.numbered_path(folder, version))


def first_test_date(df: DataFrame, days: int = TEST_DAYS) -> date:
    """Return the start of the test period, which covers the last ``days`` calendar days of ``df``."""
    return (df.agg(F.max("date")).first()[0] or date.max) - timedelta(days - 1)


def reproducible(value: float) -> float:
    """Round a fitted value to 8 significant digits; later digits depend on the summation order across tasks."""
    return float(f"{value:.8g}")
