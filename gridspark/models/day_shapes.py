"""Cluster days by their 24-hour price profile, normalized by the daily mean."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gridspark.models.support import (
    check_converged,
    load_parameters,
    reproducible,
    save_parameters,
)
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import Warehouse

MODEL_NAME = "day_shapes"
NUM_CLUSTERS = 4

_NUM_STARTS = 3
_KEYS = ("variable", "date")


def day_shapes(series_prices: DataFrame) -> DataFrame:
    """Return ``avg_price`` and the mean-normalized prices (``shape``) for each complete day with a positive mean."""
    daily_prices = series_prices.groupBy(*_KEYS).agg(
        expr("sort_array(collect_list(struct(hour, price))).price AS prices")
    )
    return (
        daily_prices.filter("array_size(prices) = 24")
        .withColumn(
            "avg_price",
            expr("aggregate(prices, 0D, (so_far, price) -> so_far + price) / 24"),
        )
        .filter("avg_price > 0")
        .selectExpr(
            *_KEYS,
            "avg_price",
            "transform(prices, price -> price / avg_price) AS shape",
        )
    )


def train(
    shapes: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = NUM_CLUSTERS,
    num_partitions: int = 4,
    iterations: int = 1000,
) -> None:
    """Run k-means with several seeds and save the best run's centroids, at most one per distinct shape.

    K-means initialization depends on row order, so the input is hash-partitioned into a fixed ``num_partitions`` and
    sorted by key. Raises ``ConvergenceError`` if the best run does not converge within ``iterations``.
    """
    centroids = []
    if not shapes.isEmpty():
        partitioned = shapes.repartition(num_partitions, *_KEYS).sortWithinPartitions(
            *_KEYS
        )
        features = materialize(
            partitioned.select(array_to_vector(col("shape")).alias("features"))
        )
        # The default solver fails when there are fewer distinct shapes than clusters.
        models = (
            KMeans(k=num_clusters, seed=seed, maxIter=iterations, solver="row").fit(
                features
            )
            for seed in range(_NUM_STARTS)
        )
        best_model = min(
            models, key=lambda model: reproducible(model.summary.trainingCost)
        )
        check_converged(MODEL_NAME, best_model.summary.numIter, iterations)
        centroids = sorted(
            [reproducible(value) for value in centroid]
            for centroid in best_model.clusterCenters()
        )
    save_parameters(warehouse, MODEL_NAME, centroids)


def assign(shapes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``shape`` with the index of the nearest saved centroid (``cluster``) and the ``distance`` to it."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in c)})"
        for c in load_parameters(warehouse, MODEL_NAME)
    )
    nearest_sql = f"""array_min(transform(CAST(array({centroids_sql}) AS ARRAY<ARRAY<DOUBLE>>), (centre, number) -> struct(
        sqrt(aggregate(zip_with(shape, centre, (a, b) -> a - b), 0D, (so_far, gap) -> so_far + gap * gap)) AS distance,
        number AS cluster)))"""
    passthrough_columns = [name for name in shapes.columns if name != "shape"]
    return shapes.withColumn("nearest", expr(nearest_sql)).select(
        *passthrough_columns, "nearest.cluster", "nearest.distance"
    )


def cluster_days(
    series_prices: DataFrame, warehouse: Warehouse, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    shapes = materialize(day_shapes(series_prices))
    train(shapes, warehouse, num_clusters)
    return assign(shapes, warehouse)
