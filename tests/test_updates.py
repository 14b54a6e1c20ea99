"""Test that incremental loads, refetches and streams update the fact tables used by reports."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from gridspark import cli, schemas
from gridspark.errors import FetchFailed, MalformedTimes
from gridspark.jobs import loads, merges
from gridspark.jobs.checks import FEED_TIME_COLUMNS
from gridspark.jobs.queries import split_by_arrival
from gridspark.jobs.updates import FACT_TABLES, refetch_range, update_market
from gridspark.sources.remote import landed_answers
from gridspark.sources.replies import FIELD_MAPPINGS
from gridspark.storage import files
from gridspark.streaming import offers
from gridspark.streaming.jobs import read_landing
from tests.support import assert_same_rows, day, create_dataframe

JANUARY = "2024-01-01"
INITIAL_TABLES = {
    "spot_feed": [
        (1, "PB_Nal", "2023-12-31", "TX1", "1"),
        (2, "PB_Nal", "2024-02-01", "TXF", "2"),
        (3, "PB_Nal", "2024-02-02", "TXR", None),
        (4, "PB_Nal", "2024-02-03", "TX2", "4"),
        (5, "PB_Nal", "2024-02-04", "TX2", "5"),
    ],
    "offer_feed": [
        ("A", "2024-01-01", "1"),
        *[("A", "2024-02-01", "10")] * 2,
        ("A", "2024-03-01", "3"),
    ],
    "generation_feed": [("A", "2024-01-01", "1"), ("A", "2024-02-01", "2")],
    "plant_master": [(1, "A", "UNO", "Solar")],
    "plant_registry": [(1, "UNO", "One")],
}


@pytest.fixture
def directory(market_of, warehouse):
    """Load the three fact tables and return the market's plant directory."""
    market = market_of(**INITIAL_TABLES)
    loads.load_spot_price(market.raw("spot_feed"), warehouse)
    loads.load_offer_price(market.raw("offer_feed"), market.directory, warehouse)
    loads.load_generation(market.raw("generation_feed"), market.directory, warehouse)
    return market.directory


def versions(warehouse) -> list[int]:
    return [warehouse.table(name).version() for name in FACT_TABLES.values()]


def values(warehouse, table_name: str, value_column: str) -> dict:
    return dict(
        warehouse.table(table_name).read().select("date", value_column).collect()
    )


def test_incremental_load_matches_full_load(odd, warehouse, tmp_path, capsys):
    for name in schemas.RAW:
        batches = (
            split_by_arrival(odd.raw(name), ("2024-08-25",))
            if name in FEED_TIME_COLUMNS
            else [odd.raw(name)]
        )
        for folder, batch_df in zip(("early", "late"), batches):
            batch_df.write.parquet(str(tmp_path / folder / f"{name}.parquet"))
    assert cli.main(["refresh", str(tmp_path / "early"), warehouse.folder]) == 0
    assert (
        cli.main(
            [
                "merge",
                str(tmp_path / "late"),
                warehouse.folder,
                "--number",
                "1",
                "--rules",
                odd.folder,
            ]
        )
        == 0
    )
    for name in FACT_TABLES.values():
        assert_same_rows(warehouse.table(name).read(), getattr(odd, name))

    def run_report(name: str, folder: str) -> str:
        capsys.readouterr()
        assert cli.main(["report", name, folder, "--start", "2024-09-01"]) == 0
        return capsys.readouterr().out

    assert cli.main(["refresh", odd.folder, str(tmp_path / "whole")]) == 0
    assert all(
        run_report(name, warehouse.folder) == run_report(name, str(tmp_path / "whole"))
        for name in ("spot", "offer")
    )


def test_interrupted_update_resumes_and_replayed_or_empty_update_is_noop(
    spark, directory, warehouse
):
    new_rows = {
        "spot_feed": [
            (6, "PB_Nal", "2024-02-02", "TX1", "9"),
            (7, "PB_Nal", "2024-02-03", "TX3", "n/a"),
        ],
        "offer_feed": [("A", "2024-02-01", "40"), ("A", "soon", "1")],
        "generation_feed": [("A", "2024-02-01", "5")],
    }
    feeds = {
        name: create_dataframe(spark, name, rows) for name, rows in new_rows.items()
    }
    before = warehouse.table("offer_price").folders()
    with pytest.raises(MalformedTimes):
        update_market(feeds, 1, directory, warehouse, strict=True)
    with patch.object(
        merges, "add_generation", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        update_market(feeds, 1, directory, warehouse)
    assert versions(warehouse) == [2, 2, 1]

    for batch_id, batch in (
        (1, feeds),
        (1, feeds),
        (2, {name: create_dataframe(spark, name, []) for name in FEED_TIME_COLUMNS}),
    ):
        update_market(batch, batch_id, directory, warehouse)
        assert versions(warehouse) == [2, 2, 2]
    assert values(warehouse, "spot_price", "price") == {
        day(0): 1,
        day(32): 2,
        day(35): 5,
    }
    assert values(warehouse, "offer_price", "offer_price") == {
        day(1): 1,
        day(32): 20,
        day(61): 3,
    }
    assert values(warehouse, "generation", "gen_actual") == {day(1): 1, day(32): 7}
    assert warehouse.table("offer_price").folders()[JANUARY] == before[JANUARY]


def test_stream_merges_new_rows_into_loaded_table(
    spark, directory, warehouse, tmp_path
):
    create_dataframe(spark, "offer_feed", [("A", "2024-02-01", "40")]).write.parquet(
        str(tmp_path / "landing")
    )
    job = offers.offer_price(
        read_landing(spark, str(tmp_path / "landing"), "offer_feed", 9),
        directory,
        warehouse,
    )
    replace(job, only_new_rows=True).catch_up()
    assert values(warehouse, "offer_price", "offer_price") == {
        day(1): 1,
        day(32): 20,
        day(61): 3,
    }


def test_upsert_replaces_existing_price_with_no_revision(spark, warehouse):
    warehouse.table("spot_price").overwrite(
        create_dataframe(spark, schemas.SPOT_PRICE, [(day(1), 0, 5)])
    )
    merges.upsert_spot(
        create_dataframe(spark, "spot_feed", [(-1, "PB_Nal", JANUARY, "TX1", "6")]),
        1,
        warehouse,
    )
    assert values(warehouse, "spot_price", "price") == {day(1): 6}


class TestRefetch:
    @pytest.fixture
    def refetch(self, spark, directory, warehouse):
        """Bind refetch_range to a stub service: data for February, HTTP 503 for March offers, no other responses."""
        revisions = [
            ("01", "TX3", 20),
            ("02", "TXF", 30),
            ("03", "TX2", 40),
            ("04", "TX3", None),
            ("31", "", 0),
        ]
        bodies = {
            "spot": [
                dict(zip(FIELD_MAPPINGS["spot"], ("PB_Nal", f"2024-02-{dd}", *rest)))
                for dd, *rest in revisions
            ],
            "offer": [
                {"CodigoPlanta": "A", "FechaHora": timestamp}
                for timestamp in ("2024-02-01", JANUARY)
            ],
            "generation": [
                {
                    "CodigoPlanta": "A",
                    "Fecha": "2024-02-02",
                    "GeneracionRealEstimada": 8,
                }
            ],
        }
        ok_rows = [
            (i, i, name, day(32), day(60), 1, 200, json.dumps(bodies[name]))
            for i, name in enumerate(bodies)
        ]
        responses_df = create_dataframe(
            spark,
            "feed_replies",
            [*ok_rows, (9, 9, "offer", day(61), day(91), 1, 503, None)],
        )
        service = partial(landed_answers, responses_df)
        return partial(
            refetch_range, service, list(bodies), day(45), day(91), directory, warehouse
        )

    def test_updates_only_rows_fetched_within_range(self, refetch, warehouse, caplog):
        before = warehouse.table("offer_price").folders()
        with patch.object(
            files, "publish_json", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            refetch(on_error="skip")
        for _ in range(2):
            refetch(on_error="skip")
            assert values(warehouse, "spot_price", "price") == {
                day(0): 1,
                day(32): 2,
                day(34): 40,
            }
            assert values(warehouse, "offer_price", "offer_price") == {
                day(1): 1,
                day(32): None,
                day(61): 3,
            }
            assert values(warehouse, "generation", "gen_actual") == {
                day(1): 1,
                day(32): 2,
                day(33): 8,
            }
        assert [
            month
            for month, after in warehouse.table("offer_price").folders().items()
            if after != before[month]
        ] == ["2024-02-01"]
        assert "unanswered month: 2 in all" in caplog.text and "HTTP 503" in caplog.text

    def test_fetch_and_strict_validation_errors_abort_before_writing(
        self, refetch, warehouse
    ):
        with pytest.raises(FetchFailed, match="3 requests"):
            refetch()
        with pytest.raises(MalformedTimes):
            refetch(on_error="skip", strict=True)
        assert (
            versions(warehouse) == [1, 1, 1]
            and Path(warehouse.path("problems")).is_dir()
        )
