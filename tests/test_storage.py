import csv
from dataclasses import replace
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridspark.operators.joins import fits_broadcast
from gridspark.schemas import DATE, DOUBLE, TEXT, struct
from gridspark.session import by_default
from gridspark.storage import files, scratch, tables
from gridspark.storage.tables import BY_MONTH, Layout, SourceOffset
from tests.support import assert_same_rows, day, create_dataframe, in_order

MONTHLY_LAYOUT = Layout(struct(date=DATE, value=DOUBLE), BY_MONTH, ("date", "-value"))
JANUARY = (day(5), 1.0)
FEBRUARY = (day(40), 2.0)
MARCH = (day(70), 3.0)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, MONTHLY_LAYOUT.schema, values)


@pytest.fixture
def table(warehouse, rows):
    values_table = warehouse.table("values", MONTHLY_LAYOUT)
    values_table.overwrite(rows(JANUARY, FEBRUARY))
    return values_table


def test_unwritten_table_is_empty(warehouse):
    table = warehouse.table("values", MONTHLY_LAYOUT)
    assert (table.version(), table.read().schema, table.read().count()) == (
        0,
        MONTHLY_LAYOUT.schema,
        0,
    )


def test_overwrite_preserves_snapshot_for_existing_readers(table, rows):
    snapshot_df = table.read()
    folders = table.folders()
    table.overwrite(rows(MARCH))
    assert_same_rows(table.read(), [MARCH])
    assert_same_rows(snapshot_df, [JANUARY, FEBRUARY])
    assert table.superseded_folders() == folders["2024-01-01"] + folders["2024-02-01"]


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "current_date() AS date", "1 / (7 - id) AS value"
    )
    with pytest.raises(SPARK_ERRORS):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), [JANUARY, FEBRUARY])


def test_merge_rewrites_only_affected_partitions(table, rows):
    before = table.folders()
    affected_partitions = table.merge(
        rows((day(41), 9.0), MARCH), lambda target, source: target.union(source)
    )
    assert affected_partitions == ["2024-02-01", "2024-03-01"]
    assert [
        month
        for month, folders in table.folders().items()
        if before.get(month) == folders
    ] == ["2024-01-01"]
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, (day(41), 9.0), MARCH])


def test_merge_can_empty_a_partition(table, rows):
    table.merge(rows(FEBRUARY), lambda target, source: target.subtract(source))
    assert_same_rows(table.read(), [JANUARY])


def test_writes_are_idempotent_per_source_offset(table, rows):
    for offset in (0, 0, 1, 0):
        table.append(rows(MARCH), SourceOffset("feed", offset))
    table.merge(
        rows(MARCH),
        lambda target, source: target.union(source),
        SourceOffset("feed", 1),
    )
    assert_same_rows(table.read(), [JANUARY, FEBRUARY, MARCH, MARCH])


def test_append_compacts_partition_over_folder_limit(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 2)
    for _ in range(2):
        table.append(rows(JANUARY))
    assert len(table.folders()["2024-01-01"]) == 1
    assert_same_rows(table.read(), [JANUARY, JANUARY, JANUARY, FEBRUARY])


def test_appends_are_aggregated_on_read_and_on_compaction(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 3)
    sum_layout = replace(
        MONTHLY_LAYOUT,
        fold=lambda df: df.groupBy("date").agg(F.sum("value").alias("value")),
    )
    table = warehouse.table("values", sum_layout)
    for append_count in range(1, 5):
        table.append(rows(JANUARY))
        assert_same_rows(table.read(), [(day(5), float(append_count))])
    assert warehouse.table("values", MONTHLY_LAYOUT).read().count() == 1


def test_materialize_as_parquet_gives_accurate_size_estimate(spark):
    joined_df = spark.range(10_000).join(spark.range(10_000), "id")
    assert not fits_broadcast(scratch.materialize(joined_df))
    assert fits_broadcast(scratch.materialize_as_parquet(joined_df))


def test_last_file_number_returns_latest_in_sequence(spark, tmp_path):
    for number in range(20):
        assert files.last_file_number(spark, str(tmp_path)) == number
        files.publish_json(spark, files.numbered_path(str(tmp_path), number + 1), None)


def test_concurrent_overwrite_rejects_second_commit(table, rows):
    with pytest.raises(FileExistsError):
        table.overwrite(rows(JANUARY), check=lambda _: table.overwrite(rows(MARCH)))
    assert_same_rows(table.read(), [MARCH])


def test_read_dates_prunes_monthly_partitions(table, rows):
    table.append(rows(MARCH))
    assert_same_rows(table.read_dates(day(45), day(50)), [FEBRUARY])
    assert_same_rows(table.read_dates(None, day(32)), [JANUARY, FEBRUARY])
    assert_same_rows(table.read_dates(day(61), None), [MARCH])


def test_rows_are_sorted_across_files(table, rows, as_on_a_cluster):
    expected = [
        (day(number), value) for number in range(1, 61) for value in (3.0, 1.0, None)
    ]
    table.overwrite(rows(*expected[::-1]))
    part_files = sorted(
        file
        for (folder,) in table.folders().values()
        for file in Path(folder).glob("part-*")
    )
    assert len(part_files) > 2
    assert [
        tuple(row.values())
        for file in part_files
        for row in pq.ParquetFile(file).read().to_pylist()
    ] == expected


def test_config_defaults_are_temporary_and_do_not_override_session_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with by_default(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


class TestSharedFolder:
    def session(self, master: str, checkpoint_dir: str | None) -> MagicMock:
        mock_config = {
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
        return MagicMock(**mock_config, **{"sparkContext.master": master})

    def test_uses_configured_checkpoint_dir(self):
        assert scratch.scratch_folder(
            self.session("yarn", "hdfs:///shared/"), "x"
        ).startswith("hdfs:///shared/x-")

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(self.session(master, None))

    def test_local_session_does_not_require_checkpoint_dir(self):
        assert Path(scratch.shared_folder(self.session("local[2]", None))).is_dir()
