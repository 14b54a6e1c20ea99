import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from gridspark.analytics.parallel_bidding import find_parallel_bidders
from gridspark.reports.queries import offer_daily_without_outliers
from tests.support import assert_same_rows, day, create_dataframe

DAILY_OFFERS_SCHEMA = (
    "plant_code string, operator string, gen_type string, date date, offer_price double"
)


def compute_recall(daily_df, **options) -> float:
    """Return top-3 recall against an all-pairs baseline, asserting that every returned correlation matches it."""
    exact = {}
    for _, group in daily_df.toArrow().to_pandas().groupby("gen_type"):
        offers = group.pivot(index="date", columns="plant_code", values="offer_price")
        operators, correlations = group.groupby(
            "plant_code"
        ).operator.first(), offers.corr(min_periods=30)
        exact |= {
            code: correlations[code][operators != operators[code]].loc[
                lambda r: r >= 0.8
            ]
            for code in offers
        }
    actual = {
        (row.plant_code, row.rank): row
        for row in find_parallel_bidders(daily_df, **options).collect()
    }
    assert all(
        row.correlation == pytest.approx(exact[code][row.peer_code])
        for (code, _), row in actual.items()
    )
    expected = [
        ((code, rank), corr)
        for code, peers in exact.items()
        for rank, corr in enumerate(peers.nlargest(3), 1)
    ]
    return np.mean(
        [
            key in actual and actual[key].correlation >= corr - 0.02
            for key, corr in expected
        ]
    )


def test_recall_on_sample_data(spark, sample):
    assert compute_recall(offer_daily_without_outliers(spark, sample.folder)) >= 0.9


def test_recall_with_small_blocks(spark, as_on_a_cluster):
    # Synthetic data: 1,500 plants follow one of 300 patterns, each over its own date range.
    rng, rows = np.random.default_rng(0), []
    patterns = rng.normal(size=(300, 180))
    for plant in range(1500):
        days = np.arange(rng.integers(60), 180 - rng.integers(60))
        prices = 300 + 20 * patterns[plant % 300, days] + rng.normal(0, 5, len(days))
        rows += [
            (f"P{plant}", f"O{plant % 7}", "Solar", day(int(d)), price)
            for d, price in zip(days, prices)
        ]
    assert (
        compute_recall(create_dataframe(spark, DAILY_OFFERS_SCHEMA, rows), block=64)
        >= 0.9
    )


def test_finds_exact_top_peers_among_highly_correlated_plants(spark, as_on_a_cluster):
    # Synthetic data: 600 plants follow one pattern, so per-plant noise alone determines the ranking.
    rng = np.random.default_rng(0)
    plants = np.arange(600)
    offers = 300 + 20 * rng.normal(size=40) + rng.normal(0, 5, (600, 40))
    rows = [
        (f"P{n}", f"O{n % 7}", "Solar", day(d), price)
        for (n, d), price in np.ndenumerate(offers)
    ]
    exact = np.where(plants[:, None] % 7 != plants % 7, np.corrcoef(offers), -1)
    top_peers = np.ndenumerate(np.argsort(-exact)[:, :3])
    assert_same_rows(
        find_parallel_bidders(
            create_dataframe(spark, DAILY_OFFERS_SCHEMA, rows), block=16
        ).select("plant_code", "rank", "peer_code", "correlation"),
        [
            (f"P{n}", rank + 1, f"P{peer}", float(exact[n, peer]))
            for (n, rank), peer in top_peers
        ],
    )


def test_identical_offers_from_one_operator_do_not_mask_competitor(spark):
    operators = {f"P{n}": "Big" for n in range(100)} | {"Z": "Small"}
    rows = [
        (code, operator, "Solar", day(d), float(d))
        for code, operator in operators.items()
        for d in range(30)
    ]
    result = find_parallel_bidders(
        create_dataframe(spark, DAILY_OFFERS_SCHEMA, rows), block=4
    ).where("operator = 'Big'")
    assert_same_rows(
        result.select("plant_code", "peer_code"), [(f"P{n}", "Z") for n in range(100)]
    )


def test_correlation_is_numerically_stable_for_small_changes_far_from_mean(spark):
    rows = [
        ("A", "One", "Solar", day(d), 1e6 + d / 2**20 if d < 30 else 1.0)
        for d in range(90)
    ]
    rows += [("B", "Two", "Solar", day(d), float(d)) for d in range(30)]
    result = find_parallel_bidders(create_dataframe(spark, DAILY_OFFERS_SCHEMA, rows))
    assert_same_rows(
        result.select("plant_code", "peer_code", "correlation"),
        [("A", "B", 1), ("B", "A", 1)],
    )


def test_full_tile_has_bounded_peak_memory(spark):
    with patch.object(
        GroupedData, "applyInArrow", autospec=True, side_effect=GroupedData.applyInArrow
    ) as apply_spy:
        find_parallel_bidders(create_dataframe(spark, DAILY_OFFERS_SCHEMA, []))
    # Synthetic data: 4,096 plants follow one pattern for 180 days.
    rng, size = np.random.default_rng(0), 4096
    offers = 20 * rng.normal(size=180) + rng.normal(0, 5, (size, 180))
    codes = [f"P{n}" for n in range(size)]
    constant_columns = {
        "gen_type": "Solar",
        "days": np.arange(180),
        "group": 0,
        "low": 0,
        "high": 0,
    }
    columns = {"plant_code": codes, "operator": codes, "prices": list(offers)}
    tile = pa.table(
        columns | {name: [value] * size for name, value in constant_columns.items()}
    )
    tracemalloc.start()
    try:
        assert len(apply_spy.call_args.args[1](tile)) == 3 * size
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_excludes_ineligible_peers(spark):
    def make_offers(
        code: str, operator: str, price_fn, days=range(30), gen_type="Solar"
    ) -> list[tuple]:
        return [(code, operator, gen_type, day(d), price_fn(d)) for d in days]

    rows = (
        make_offers("A", "One", float)
        + make_offers("B", "Two", lambda d: 2.0 * d)
        + make_offers("OWN", "One", lambda d: -1.0 * d)
    )
    rows += make_offers("OWN2", "One", lambda d: -2.0 * d) + make_offers(
        "WIND", "Three", float, gen_type="Eolica"
    )
    rows += make_offers("SHORT", "Four", lambda d: d or None, range(60))
    rows += make_offers("FLAT", "Five", lambda d: max(d, 30.1), range(90))
    result = find_parallel_bidders(
        create_dataframe(spark, DAILY_OFFERS_SCHEMA, rows)
    ).where("plant_code NOT IN ('SHORT', 'FLAT')")
    assert_same_rows(
        result,
        [
            ("A", "One", "Solar", 1, "B", "Two", 30, 1),
            ("B", "Two", "Solar", 1, "A", "One", 30, 1),
        ],
    )
    assert find_parallel_bidders(
        create_dataframe(spark, DAILY_OFFERS_SCHEMA, [])
    ).isEmpty()
