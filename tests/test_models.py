"""Models are evaluated on held-out data, and their results must not depend on input partitioning."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from gridspark import schemas
from gridspark.conventions import MAIN_TYPES
from gridspark.models import (
    day_shapes,
    generation_forecast,
    offer_anomalies,
    operator_matching,
    plant_types,
    queries,
    spot_forecast,
)
from gridspark.models.operator_matching import propose_operators
from gridspark.models.support import ConvergenceError, load_parameters
from gridspark.plans.plants import join_plant_details
from tests.support import assert_same_rows, day, create_dataframe


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def test_spot_forecast(sample, warehouse):
    prices = table(sample.series_prices)
    forecast = spot_forecast.backtest(sample.series_prices, warehouse)
    result = table(forecast)
    test_start = result.date.min()
    test_end = result.date.max()
    assert (test_end - test_start).days == 13 and len(result) == (
        prices.date >= test_start
    ).sum()

    train_means = prices[prices.date < test_start].groupby("variable").price.mean()
    assert rmse(result.predicted - result.price) < rmse(
        result.variable.map(train_means) - result.price
    )
    lagged = prices.assign(date=prices.date + pd.Timedelta(days=1)).rename(
        columns={"price": "yesterday"}
    )
    joined = result.merge(lagged)
    assert rmse(joined.predicted - joined.price) < rmse(joined.yesterday - joined.price)

    cutoff = test_start + pd.Timedelta(days=5)
    masked_df = sample.series_prices.withColumn(
        "price", expr(f"if(date < '{cutoff}', price, 1)")
    )
    masked_forecast = spot_forecast.backtest(masked_df.repartition(5), warehouse)
    assert_same_rows(
        *(
            df.where(col("date") <= cutoff).drop("price")
            for df in (masked_forecast, forecast)
        )
    )


def test_generation_forecast(sample, warehouse):
    plant_days = join_plant_details(sample.generation_days, sample.plants)
    forecast = generation_forecast.backtest(plant_days, warehouse)
    result = table(forecast)
    mae = (
        result[["predicted", "gen_scheduled", "gen_redispatch"]]
        .sub(result.gen_actual, axis=0)
        .abs()
        .mean()
    )
    assert result.date.nunique() == 14
    assert mae.predicted < 0.9 * min(mae.gen_scheduled, mae.gen_redispatch)

    cutoff = result.date.min() + pd.Timedelta(days=5)
    masked_df = plant_days.withColumn(
        "gen_actual", expr(f"if(date < '{cutoff}', gen_actual, 1)")
    )
    masked_forecast = generation_forecast.backtest(masked_df.repartition(5), warehouse)
    assert_same_rows(
        *(
            df.where(col("date") <= cutoff).drop("gen_actual")
            for df in (masked_forecast, forecast)
        )
    )


def test_plant_types(sample, warehouse):
    predictions = plant_types.infer_types(
        sample.generation_days, sample.plants, warehouse
    )
    held_out = table(predictions).query("split == 'test'")
    assert len(held_out) >= 20
    assert (held_out.predicted_type == held_out.gen_type).mean() >= 0.85

    train_labels = when(plant_types.split() == "train", col("gen_type"))
    masked_plants = sample.plants.withColumn("gen_type", train_labels)
    masked_predictions = plant_types.infer_types(
        sample.generation_days.repartition(5), masked_plants, warehouse
    )
    assert_same_rows(
        *(
            df.select("plant_code", "predicted_type")
            for df in (masked_predictions, predictions)
        )
    )


def test_day_shapes(sample, warehouse):
    days = (
        table(sample.series_prices)
        .pivot(index=["variable", "date"], columns="hour", values="price")
        .dropna()
    )
    days = days[days.mean(axis=1) > 0]
    shapes = days.div(days.mean(axis=1), axis=0).to_numpy()
    clustered = day_shapes.cluster_days(sample.series_prices, warehouse)
    result = table(clustered).set_index(["variable", "date"]).sort_index()
    assert list(result.index) == list(days.index)

    centroids = np.array(
        [shapes[result.cluster == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert np.allclose(
        load_parameters(warehouse, day_shapes.MODEL_NAME), centroids, atol=0.001
    )
    assert np.allclose(result.distance, distances.min(axis=1), atol=0.01)
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99
    assert (result.distance**2).sum() <= 0.6 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        day_shapes.cluster_days(sample.series_prices.repartition(5), warehouse),
        clustered,
    )


@pytest.mark.parametrize("shapes", [1, 3])
def test_fewer_shapes_than_clusters(spark, warehouse, shapes):
    prices = [
        ("A", day(n), hour, 1.0 + (hour == n % shapes))
        for n in range(6)
        for hour in range(24)
    ]
    df = create_dataframe(
        spark, "variable string, date date, hour int, price double", prices
    )
    result = table(day_shapes.cluster_days(df, warehouse))
    assert result.cluster.nunique() == shapes and result.distance.max() < 1e-6


def test_flags_single_plant_anomalies_but_not_market_wide_moves(spark):
    # Synthetic data: twelve plants track a volatile spot price with an upward trend.
    rng = random.Random(1)
    spot = {
        n: 200 * 1.01**n * rng.uniform(0.8, 1.25) * (2.5 if n == 70 else 1)
        for n in range(1, 121)
    }
    injected_anomalies = {
        (day(30), "P3"): 1.6,
        (day(70), "P5"): 0.4,
        (day(100), "P8"): 0.6,
    }
    offers = [
        (
            day(n),
            code,
            price * rng.uniform(0.98, 1.02) * injected_anomalies.get((day(n), code), 1),
        )
        for code in (f"P{i}" for i in range(12))
        for n, price in spot.items()
    ]
    scores = offer_anomalies.score_anomalies(
        create_dataframe(
            spark, "date date, plant_code string, offer_price double", offers
        ),
        create_dataframe(
            spark,
            "date date, plant_code string, gen_actual double",
            [(*row[:2], rng.uniform(9, 11)) for row in offers],
        ),
        create_dataframe(
            spark,
            "date date, avg_price double",
            [(day(n), price) for n, price in spot.items()],
        ),
        create_dataframe(
            spark, schemas.PLANTS, [(f"P{i}", None, "Termica") for i in range(9)]
        ),
    )
    assert scores.count() == len(offers)
    assert_same_rows(
        scores.where("is_anomaly").select("date", "plant_code"), injected_anomalies
    )


def test_proposes_operators_for_name_variants_but_not_unregistered_plants(
    market_of, warehouse
):
    # Synthetic data: 400 plants, of which 60 are named differently in the master and 60 are not registered.
    rng = random.Random(2)

    def random_word() -> str:
        return "".join(
            rng.choice("BCDFLMNPRSTV") + rng.choice("AEIOU") for _ in range(3)
        )

    plants = [
        (rng.choice(("CENTRAL", "CAMPO", "SALTO")), random_word(), random_word())
        for _ in range(400)
    ]
    operators = [f"Company {rng.randrange(40)}" for _ in plants]
    variant_templates = (
        "{0} {1} {2} 1 CALDERA",
        "PLANTA {2} DE {1}",
        "{1}-{2} (NUEVA)",
        "TERMO{1} {2}",
    )
    names = [
        (variant_templates[i % 4] if i < 60 else "{0} {1} {2}").format(*plant)
        for i, plant in enumerate(plants)
    ]
    market = market_of(
        plant_master=[(i, str(i), name) for i, name in enumerate(names)],
        plant_registry=[(i, " ".join(plants[i]), operators[i]) for i in range(340)],
    )
    results = propose_operators(market.directory, warehouse).collect()
    assert sorted(int(row.plant_code) for row in results) == [
        *range(60),
        *range(340, 400),
    ]
    proposals = [row for row in results if row.confidence >= 0.5]
    correct = [
        row
        for row in proposals
        if int(row.plant_code) < 60 and row.operator == operators[int(row.plant_code)]
    ]
    assert len(correct) >= 0.9 * 60
    assert len(correct) >= 0.95 * len(proposals)

    registry = market.operator_map.select("name_key", "operator")
    with pytest.raises(ConvergenceError):
        operator_matching.train(
            registry.toDF("match_key", "operator"), registry, warehouse, iterations=1
        )


def test_extracts_features_from_every_name_token(spark):
    features = operator_matching.clues(
        create_dataframe(spark, "name string", [("EL ABCDEFG 12B",)]), "name"
    )
    stems = [("stem", stem) for stem in ("ABCDE", "BCDEF", "CDEFG")]
    tags = [("tag", tag) for tag in ("EL", "12", "B")]
    assert_same_rows(
        features.select("kind", "clue"), [("word", "ABCDEFG"), *stems, *tags]
    )


def test_unconverged_clusters_are_not_saved(sample, warehouse):
    with pytest.raises(ConvergenceError):
        day_shapes.train(
            day_shapes.day_shapes(sample.series_prices), warehouse, iterations=1
        )
    with pytest.raises(FileNotFoundError):
        load_parameters(warehouse, day_shapes.MODEL_NAME)


@pytest.mark.parametrize(
    ("query", "key", "valid"),
    [
        (queries.spot_price_forecast, "variable, date, hour", "abs(predicted) < 1e6"),
        (queries.generation_forecast, "plant_code, date", "abs(predicted) < 1e6"),
        (queries.plant_type_inference, "plant_code", f"predicted_type IN {MAIN_TYPES}"),
        (
            queries.spot_day_shape_clusters,
            "variable, date",
            "cluster BETWEEN 0 AND 3 AND distance < 1",
        ),
        (queries.offer_anomaly_scores, "plant_code, date", "score BETWEEN 0 AND 1e6"),
        (queries.learned_operator_matching, "plant_code", "confidence BETWEEN 0 AND 1"),
    ],
)
class TestAwkwardInput:
    def test_edge_cases_return_one_valid_row_per_key(
        self, spark, odd, query, key, valid
    ):
        counts = (
            query(spark, odd.folder)
            .selectExpr("count(*)", f"count(DISTINCT {key})", f"count_if({valid})")
            .first()
        )
        assert counts[0] == counts[1] == counts[2] > 0

    def test_empty_input_returns_no_rows(self, spark, market_of, query, key, valid):
        assert query(spark, market_of().folder).collect() == []
