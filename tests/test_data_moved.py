"""Tests that large jobs minimize shuffles, bound task size and still write fact rows in sorted order."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridspark import schemas
from gridspark.jobs import loads, merges, queries
from gridspark.jobs.updates import update_market
from gridspark.models.queries import generation_forecast
from gridspark.operators import partitioning
from gridspark.plans import plants
from gridspark.storage.warehouse import Warehouse
from tests.support import assert_same_rows, day, create_dataframe

FACT_ROWS = [
    (day(number), f"P{plant:02d}", float(number * plant % 97))
    for plant in range(50)
    for number in range(1, 61)
]


def sort_facts(facts) -> list[tuple]:
    return sorted(facts, key=lambda fact: (fact[0], -fact[2], fact[1]))


def read_facts_in_file_order(table, value_col: str = "gen_actual") -> list[tuple]:
    """Return the table's (date, plant code, value) tuples in the order they are stored on disk."""
    part_files = (
        file
        for _, (folder,) in sorted(table.folders().items())
        for file in sorted(Path(folder).glob("part-*"))
    )
    rows = (
        row for file in part_files for row in pq.ParquetFile(file).read().to_pylist()
    )
    return [(row["date"], row["plant_code"], row[value_col]) for row in rows]


def get_max_task_shuffle_records(events: list[dict]) -> int:
    """Return the maximum number of shuffle records read by a single task."""
    task_metrics = filter(None, (event.get("Task Metrics") for event in events))
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


@pytest.fixture
def market(market_of, as_on_a_cluster):
    feed = [(code, str(date), str(value)) for date, code, value in FACT_ROWS]
    master = [(1, "P01", "UNO", "Solar"), (2, "P02", "DOS", "Solar")]
    registry = [(1, "UNO", "One"), (2, "DOS", "Two")]
    spot = [(1, "PB_Nal", "2024-01-01", "TX1", "5")]
    return market_of(
        generation_feed=feed,
        offer_feed=feed,
        spot_feed=spot,
        plant_master=master,
        plant_registry=registry,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size so that a few kilobytes of input require many tasks."""
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", 128)


@pytest.mark.parametrize("limit", [plants.DIRECTORY_BROADCAST_BYTES, 0])
def test_fact_enrichment_is_independent_of_broadcast_threshold(odd, monkeypatch, limit):
    monkeypatch.setattr(plants, "DIRECTORY_BROADCAST_BYTES", limit)
    warehouse = Warehouse.of_market(replace(odd), "offer_price", "generation")
    assert_same_rows(warehouse.table("offer_price").read(), odd.offer_price)
    assert_same_rows(warehouse.table("generation").read(), odd.generation)


def test_restatement_shuffles_stored_rows_and_keys_once_each(spark, market, rows_moved):
    warehouse = Warehouse.of_market(market, "generation")
    fetched_df = create_dataframe(
        spark,
        schemas.GENERATION,
        [(day(number), "One", "P01", None, None, 50.5) for number in (1, 40)],
    )
    assert rows_moved(
        lambda: merges.restate_generation(fetched_df, warehouse).collect()
    )["shuffled"] < 2.1 * len(FACT_ROWS)
    restated_rows = [
        (*key, 50.5 if key in ([day(1), "P01"], [day(40), "P01"]) else value)
        for *key, value in FACT_ROWS
    ]
    assert read_facts_in_file_order(warehouse.table("generation")) == sort_facts(
        restated_rows
    )


def test_update_shuffles_stored_rows_once(spark, market, rows_moved):
    warehouse = Warehouse.of_market(market, "offer_price", "generation")
    late_rows = [(day(n), "Q", 7.5) for n in (1, 40)]
    feed_rows = [(code, str(date), str(value)) for date, code, value in late_rows]
    feeds = {
        name: create_dataframe(spark, name, feed_rows)
        for name in ("offer_feed", "generation_feed")
    }
    assert rows_moved(lambda: update_market(feeds, 1, market.directory, warehouse))[
        "shuffled"
    ] < 2.1 * len(FACT_ROWS)
    assert read_facts_in_file_order(warehouse.table("generation")) == sort_facts(
        FACT_ROWS + late_rows
    )
    assert read_facts_in_file_order(
        warehouse.table("offer_price"), "offer_price"
    ) == sort_facts(FACT_ROWS + late_rows)


def test_forecast_task_count_scales_with_input_size(
    spark, market, settings, small_tasks, events_of
):
    settings({"spark.sql.shuffle.partitions": "2"})
    assert (
        get_max_task_shuffle_records(
            events_of(lambda: generation_forecast(spark, market.folder).collect())
        )
        < len(FACT_ROWS) / 4
    )


@pytest.mark.parametrize("appended", [[], [(day(9), "Q", 7.5)]])
def test_operator_reassignment_writes_sorted_rows(spark, market, rows_moved, appended):
    warehouse = Warehouse.of_market(market, "generation")
    table = warehouse.table("generation")
    table.append(
        create_dataframe(
            spark, "date date, plant_code string, gen_actual double", appended
        )
    )
    updated_directory = replace(
        market.directory,
        plants=create_dataframe(
            spark, schemas.PLANTS, [("P01", "DOS"), ("P02", "DOS")]
        ),
    )
    row_counts = rows_moved(
        lambda: merges.reassign_operators(updated_directory, warehouse)
    )
    assert row_counts["shuffled"] < 100 + len(FACT_ROWS) * len(appended)
    assert read_facts_in_file_order(table) == sort_facts(FACT_ROWS + appended)
    assert table.read().filter("operator = 'Two'").count() == 120


def test_load_task_count_scales_with_input_size(
    market, warehouse, settings, small_tasks, events_of
):
    settings({"spark.sql.shuffle.partitions": "2"})
    events = events_of(
        lambda: loads.load_generation(
            market.raw("generation_feed"), market.directory, warehouse
        )
    )
    task_metrics = list(filter(None, (event.get("Task Metrics") for event in events)))
    assert (
        max(metrics["Output Metrics"]["Records Written"] for metrics in task_metrics)
        < len(FACT_ROWS) / 8
    )
    assert sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    ) < 2.1 * len(FACT_ROWS)
    assert read_facts_in_file_order(warehouse.table("generation")) == sort_facts(
        FACT_ROWS
    )
