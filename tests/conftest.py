import json
import os
from collections import Counter
from pathlib import Path

import pytest

from gridspark.plans.market import Market
from gridspark.session import build_local_session
from gridspark.storage.warehouse import Warehouse
from tests.odd_market import generate_edge_case_tables
from tests.support import write_raw_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a time zone with daylight saving time, which must not affect wall-clock results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_local_session(os.cpu_count(), settings)
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins, so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def events_of(spark, tmp_path_factory):
    """Run a callable with Spark event logging enabled and return the events."""

    def capture_events(action) -> list[dict]:
        log_dir = tmp_path_factory.mktemp("events")
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return list(map(json.loads, (log_dir / "log").read_bytes().splitlines()))

    return capture_events


@pytest.fixture
def plans_run(events_of):
    """Run a callable and return all physical plans it executed, including those for checkpoints and scratch tables."""
    return lambda action: "".join(
        event.get("physicalPlanDescription", "") for event in events_of(action)
    )


@pytest.fixture
def rows_moved(events_of):
    """Run a callable and count the rows ``read``, ``shuffled`` and ``written`` by its tasks."""

    def count_rows(action) -> Counter:
        row_counts = Counter()
        for metrics in filter(
            None, (event.get("Task Metrics") for event in events_of(action))
        ):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]
        return row_counts

    return count_rows


@pytest.fixture(scope="session")
def sample(spark) -> Market:
    return Market(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Market:
    return Market(
        spark,
        write_raw_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
    )


@pytest.fixture
def market_of(spark, tmp_path_factory):
    """Build a market from rows given per raw table; the other tables are empty."""
    return lambda **tables: Market(
        spark, write_raw_tables(tmp_path_factory.mktemp("raw"), tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
