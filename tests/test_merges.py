"""Tests that merges are idempotent and safe to retry after an interruption."""

from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pytest

from gridspark import schemas
from gridspark.errors import DuplicateKeys
from gridspark.jobs import merges
from gridspark.storage import files
from tests.support import assert_same_rows, day, create_dataframe

JANUARY = "2024-01-01"


@contextmanager
def stopped_before_the_commit():
    with patch.object(
        files, "publish_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        yield


@pytest.fixture
def market(market_of):
    return market_of(
        generation_feed=[
            ("A", "2024-01-01", "1"),
            ("A", "2024-02-01", "2"),
            ("B", "2024-02-01", "3"),
            ("B", "2024-02-02", "4"),
        ],
        plant_master=[(1, "A", "UNO", "Solar"), (2, "B", "DOS"), (3, None, "TRES")],
        plant_registry=[(1, "UNO", "One"), (2, "DOS", "Two")],
    )


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_spot_upsert_is_idempotent_and_order_independent(spark, warehouse, order):
    batches = {
        1: [
            (1, "PB_Nal", "2024-01-01", "TXR", None),
            (2, "PB_Nal", "2023-12-31", "TX1", "1"),
        ],
        2: [
            (3, "PB_Nal", "2024-01-01", "TX2", "5"),
            (4, "PB_Nal", "2023-12-31", "TX1", "2"),
        ],
    }
    for batch_id in order:
        table = merges.upsert_spot(
            create_dataframe(spark, "spot_feed", batches[batch_id]), batch_id, warehouse
        )
    assert_same_rows(
        table.stored().drop("source"),
        [(day(1), 0, None, "TXR", 1, 1), (day(0), 0, 2, "TX1", 4, 2)],
    )
    assert_same_rows(warehouse.table("spot_price").read(), [(day(0), 0, 2)])


def test_incremental_merge_is_idempotent_and_skips_unaffected_partitions(
    spark, market, warehouse
):
    initial_rows = [
        ("A", "2024-01-01", "1"),
        ("A", "2024-02-01", "10"),
        ("A", "2024-02-01", "10"),
    ]
    late_df = create_dataframe(
        spark, "offer_feed", [("A", "2024-02-01", "40"), ("B", "2024-02-01", None)]
    )
    table = warehouse.table("offer_price")
    merges.merge_offer_increment(
        create_dataframe(spark, "offer_feed", initial_rows),
        0,
        market.directory,
        warehouse,
    )
    partitions_before = table.folders()

    with stopped_before_the_commit():
        merges.merge_offer_increment(late_df, 1, market.directory, warehouse)
    assert table.folders() == partitions_before

    for _ in range(2):
        result_df = merges.merge_offer_increment(
            late_df, 1, market.directory, warehouse
        )
        assert_same_rows(
            result_df.select(
                "date", "operator", "offer_price", "readings", "merge_action"
            ),
            [
                (day(1), "One", 1, 1, "kept"),
                (day(32), "One", 20, 3, "updated"),
                (day(32), "Two", None, 0, "inserted"),
            ],
        )
    assert table.folders()[JANUARY] == partitions_before[JANUARY]


def test_restatement_upserts_refetched_days(spark, market, warehouse):
    table = warehouse.table("generation")
    table.overwrite(market.generation)
    partitions_before = table.folders()
    fetched_df = create_dataframe(
        spark,
        schemas.GENERATION,
        [(day(n), "Two", "B", None, None, 0, 0, 0) for n in (33, 34)],
    )

    with stopped_before_the_commit():
        merges.restate_generation(fetched_df, warehouse)
    assert_same_rows(table.read(), market.generation)

    unchanged_rows = [
        (day(1), "UNO", 1, "kept"),
        (day(32), "UNO", 2, "kept"),
        (day(32), "DOS", 3, "kept"),
    ]
    for new_row_action in ("inserted", "replaced"):
        result_df = merges.restate_generation(fetched_df, warehouse).select(
            "date", "unit_name", "gen_actual", "merge_action"
        )
        assert_same_rows(
            result_df,
            [
                *unchanged_rows,
                (day(33), None, 0, "replaced"),
                (day(34), None, 0, new_row_action),
            ],
        )
    assert table.folders()[JANUARY] == partitions_before[JANUARY]
    assert table.read().count() == 5


class TestPlantMerge:
    def test_records_merge_action_per_plant(self, spark, market, warehouse):
        warehouse.table("plants").overwrite(market.plants)
        snapshot_df = create_dataframe(
            spark, schemas.PLANTS, [("A", "UNO"), ("C",), (None, "X")]
        )
        merged_df = merges.merge_plants(snapshot_df, warehouse).read()
        assert_same_rows(
            merged_df.select("plant_code", "gen_type", "merge_action", "old_gen_type"),
            [
                ("A", None, "changed", "Solar"),
                ("B", None, "absent", None),
                ("C", None, "added", None),
            ],
        )
        rerun_df = merges.merge_plants(snapshot_df, warehouse).read()
        assert_same_rows(
            rerun_df.select("plant_code", "merge_action"),
            zip("ABC", ("unchanged", "absent", "unchanged")),
        )

    def test_rejects_duplicate_plant_codes_without_committing(
        self, spark, market, warehouse
    ):
        warehouse.table("plants").overwrite(market.plants)
        with pytest.raises(DuplicateKeys):
            merges.merge_plants(
                create_dataframe(spark, schemas.PLANTS, [("A", "X"), ("A", "Y")]),
                warehouse,
            )
        assert_same_rows(warehouse.table("plants").read(), market.plants)


def test_operator_reassignment_updates_historical_rows(spark, market, warehouse):
    table = warehouse.table("generation")
    table.overwrite(market.generation)
    partitions_before = table.folders()
    plants_df = create_dataframe(
        spark, schemas.PLANTS, [("A", "UNO", "Solar"), ("B", "UNO 2", "Eolica")]
    )
    updated_directory = replace(market.directory, plants=plants_df)

    with stopped_before_the_commit():
        merges.reassign_operators(updated_directory, warehouse)
    assert_same_rows(
        merges.reassign_operators(updated_directory, warehouse),
        [("B", "Two", "One", 2, 7)],
    )
    reassigned_rows = [
        (day(n), "One", "B", "UNO 2", "Eolica", energy, 0, 0)
        for n, energy in ((32, 3), (33, 4))
    ]
    assert_same_rows(
        table.read(),
        [*market.generation.filter("plant_code = 'A'").collect(), *reassigned_rows],
    )
    assert table.folders()[JANUARY] == partitions_before[JANUARY]
    assert merges.reassign_operators(updated_directory, warehouse).isEmpty()


def test_spot_backfill_fills_gaps_without_overwriting(spark, warehouse):
    warehouse.table("spot_price").overwrite(
        create_dataframe(spark, schemas.SPOT_PRICE, [(day(1), 0, 5)])
    )
    sheets_df = create_dataframe(
        spark,
        "spot_sheets",
        [("a", 1, "2024-01-01", "9", "8"), ("a", 2, "2023-12-31", "7")],
    )
    with stopped_before_the_commit():
        merges.backfill_spot(sheets_df, warehouse)
    for _ in range(2):
        expected = [
            (day(1), 0, 5, "feed"),
            (day(1), 1, 8, "sheet"),
            (day(0), 0, 7, "sheet"),
        ]
        assert_same_rows(merges.backfill_spot(sheets_df, warehouse), expected)
