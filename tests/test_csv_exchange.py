"""Tests for CSV export and import of the clean tables."""

import json
import random

import pytest

from gridspark import cli
from tests.support import assert_same_rows, day


def test_import_splits_large_file_across_tasks(
    warehouse, tmp_path, settings, events_of
):
    rows = [
        (day(day_number), hour, day_number)
        for day_number in range(1, 101)
        for hour in range(24)
    ]
    csv_lines = [
        f"{date},{hour},{price}\n"
        for date, hour, price in rows + [(*row[:2], -1) for row in rows]
    ]
    (tmp_path / "spot.csv").write_text("fecha,hora,precio\n" + "".join(csv_lines))
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.sources.binaryFile.maxLength": "16384",
        }
    )
    events = events_of(
        lambda: cli.main(
            ["import", "spot_price", str(tmp_path / "spot.csv"), warehouse.folder]
        )
    )
    assert_same_rows(warehouse.table("spot_price").read(), rows)
    task_metrics = filter(None, (event.get("Task Metrics") for event in events))
    assert max(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    ) < len(csv_lines)
