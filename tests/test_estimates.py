"""Tests that approximate analyses keep estimates within their error bounds and return exact values otherwise."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gridspark import schemas
from gridspark.analytics import generation, offers, queries
from gridspark.plans import sql
from tests.support import assert_same_rows, connect_duckdb, create_dataframe


@pytest.fixture(params=["sample", "odd"])
def market(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    estimate: float, values: list[float], probability: float
) -> None:
    rank_error = 0.01 + 1 / len(values)
    lower, upper = np.quantile(
        values, np.clip([probability - rank_error, probability + rank_error], 0, 1)
    )
    assert lower <= estimate <= upper


def test_approx_monthly_offer_distribution_is_within_tolerance(spark, market):
    reference_sql = f"""SELECT {sql.MONTH}, gen_type, list(price)
                FROM ({sql.SINGLE_OFFERS}) LEFT JOIN ({sql.PLANTS}) USING (plant_code) GROUP BY ALL"""
    prices_by_group = {
        (month, gen_type): prices
        for month, gen_type, prices in connect_duckdb(market.folder)
        .execute(reference_sql)
        .fetchall()
    }
    for row in queries.approx_offer_distribution(spark, market.folder).collect():
        prices = prices_by_group.pop((row.month, row.gen_type))
        assert (row.offers, row.min_price, row.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert row.p25 <= row.median_price <= row.p75
        for estimate, probability in (
            (row.p25, 0.25),
            (row.median_price, 0.5),
            (row.p75, 0.75),
        ):
            assert_near_quantile(estimate, prices, probability)
    assert not prices_by_group


def test_outlier_filter_uses_reported_quartiles(market, warehouse):
    reference_sql = (
        f"SELECT plant_code, list(price) FROM ({sql.SINGLE_OFFERS}) GROUP BY ALL"
    )
    prices_by_plant = dict(
        connect_duckdb(market.folder).execute(reference_sql).fetchall()
    )
    expected = []
    for row in offers.filter_outliers_approx(
        market.single_offers, warehouse.path("kept")
    ).collect():
        prices, iqr_margin = prices_by_plant.pop(row.plant_code), 1.5 * (
            row.p75 - row.p25
        )
        assert_near_quantile(row.p25, prices, 0.25)
        assert_near_quantile(row.p75, prices, 0.75)
        inliers = [
            price
            for price in prices
            if row.p25 - iqr_margin <= price <= row.p75 + iqr_margin
        ]
        assert (row.offers, row.kept, row.kept_avg) == (
            len(prices),
            len(inliers),
            pytest.approx(np.mean(inliers), rel=1e-9),
        )
        expected += [(row.plant_code, price) for price in inliers]
    assert not prices_by_plant
    assert_same_rows(
        market.spark.read.parquet(warehouse.path("kept")).select("plant_code", "price"),
        expected,
    )


def test_active_plant_estimates_are_within_tolerance(spark, market):
    reference_sql = f"""SELECT date, gen_type, list(plant_code) FROM ({sql.GENERATION_READINGS})
                LEFT JOIN ({sql.PLANTS}) USING (plant_code) WHERE gen_actual > 0 GROUP BY ALL"""
    active_codes = defaultdict(
        list,
        {
            (*key,): codes
            for *key, codes in connect_duckdb(market.folder)
            .execute(reference_sql)
            .fetchall()
        },
    )
    rows = queries.approx_active_plants(spark, market.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(codes)) for key, codes in active_codes.items()],
    )
    for row in rows:
        lookback_codes = {
            code
            for days_ago in range(31)
            for code in active_codes[row.date - timedelta(days_ago), row.gen_type]
        }
        assert row.plants_day == pytest.approx(
            len(set(active_codes[row.date, row.gen_type])), rel=0.05
        )
        assert row.plants_lookback == pytest.approx(len(lookback_codes), rel=0.05)


def test_active_plant_estimates_at_high_cardinality(spark):
    readings_df = spark.range(200_000).selectExpr(
        "string(id % 150000) AS plant_code",
        "date_add(DATE '2024-01-01', int(id DIV 50000)) AS date",
        "1D AS gen_actual",
    )
    plants_df = create_dataframe(spark, schemas.PLANTS, [])
    estimates = (
        generation.estimate_active_plants(readings_df, plants_df)
        .drop("readings")
        .orderBy("date")
        .collect()
    )
    assert [row.plants_day for row in estimates] == pytest.approx(
        [50_000] * 4, rel=0.05
    )
    assert [row.plants_lookback for row in estimates] == pytest.approx(
        [50_000, 100_000, 150_000, 150_000], rel=0.05
    )
    estimates_with_duplicates_df = generation.estimate_active_plants(
        readings_df.union(readings_df).coalesce(1), plants_df
    )
    assert_same_rows(estimates_with_duplicates_df.drop("readings"), estimates)
