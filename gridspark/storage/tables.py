"""Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, so an interrupted job leaves a partial table.
Here every write goes to a new folder, and a small numbered commit file then lists the folders that
make up the table::

    <table>/data/<write>/part=2024-01-01/part-00000.parquet
    <table>/commits/0000000002.json

Readers see the previous snapshot until the commit is published. Nothing is ever deleted; a retention
policy can find unreferenced data with ``superseded_folders``. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, StructType

from gridspark.operators.ordering import sort_columns
from gridspark.operators.partitioning import (
    RangePartitioned,
    partition_by_range,
    as_dataframe,
)
from gridspark.schemas import conform_to_schema, struct
from gridspark.session import clone_session
from gridspark.storage import files
from gridspark.storage.scratch import cached

BY_MONTH = "trunc(date, 'month')"
BY_YEAR = "trunc(date, 'year')"

MOST_FOLDERS = 64

_UNPARTITIONED = ""
_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}


@dataclass(frozen=True)
class Layout:
    """The schema and physical layout of a table.

    ``partition`` is a non-null, low-cardinality SQL expression, such as ``BY_MONTH``.
    ``order_by`` sorts rows across files; see ``operators.ordering``. ``fold`` merges rows from
    multiple appends into one row per key. ``view`` transforms the stored rows for readers.
    """

    schema: StructType
    partition: str | None = None
    order_by: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    view: Callable[[DataFrame], DataFrame] | None = None

    def with_columns(self, **columns: DataType) -> "Layout":
        """Return a layout with additional columns, which read as null from files written without them."""
        return replace(self, schema=StructType([*self.schema, *struct(**columns)]))


class SourceOffset(NamedTuple):
    """Identifies an input batch. It is committed with the rows it produced, so a replay can be detected."""

    source: str
    position: int = 0


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def covers(self, mark: SourceOffset | None) -> bool:
        return mark is not None and self.marks.get(mark.source, -1) >= mark.position


@dataclass(frozen=True)
class StoredTable:
    spark: SparkSession = field(repr=False)
    path: str
    layout: Layout = field(repr=False)

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table has never been written."""
        return files.last_file_number(self.spark, f"{self.path}/commits")

    def has_applied(self, mark: SourceOffset) -> bool:
        return self._latest().covers(mark)

    def folders(self) -> dict[str, list[str]]:
        """Return the data folders of the current snapshot, keyed by partition."""
        return {
            partition: [f"{self.path}/{name}" for name in names]
            for partition, names in self._latest().folders.items()
        }

    def superseded_folders(self) -> list[str]:
        """Return folders from earlier commits that the latest commit no longer references."""
        all_folders, current_folders = set(), set()
        for version in range(1, self.version() + 1):
            current_folders = set().union(*self._commit_of(version).folders.values())
            all_folders |= current_folders
        return sorted(f"{self.path}/{name}" for name in all_folders - current_folders)

    def stored(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot without the layout's view, optionally limited to ``partitions``.

        The result includes internal merge state and is unaffected by later writes.
        """
        return self._read(self._latest().folders, partitions)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the ``stored`` rows with the layout's view applied, if it has one."""
        df = self.stored(partitions)
        return self.layout.view(df) if self.layout.view else df

    def in_order(self, partitions: Iterable[str] | None = None) -> RangePartitioned:
        """Return the ``stored`` rows in the layout's sort order.

        Partition order must be consistent with the sort order, e.g. monthly partitions sorted by date.
        Files from a single write are already sorted, so each is read by its own task. A sort is needed only if
        appends have fragmented a partition.
        """
        layout, folders = self.layout, self._latest().folders
        if partitions is not None:
            folders = {
                partition: folders[partition]
                for partition in folders.keys() & set(partitions)
            }
        if folders and all(len(names) == 1 for names in folders.values()):
            df = replace(self, spark=clone_session(self.spark, _TASK_PER_FILE))._read(
                folders
            )
            split_exprs = (
                f"{layout.partition or 'NULL'} AS part",
                "_metadata.file_name",
                "_metadata.file_block_start",
            )
            splits = (
                df.selectExpr(*split_exprs, "spark_partition_id() AS task")
                .distinct()
                .collect()
            )
            task_ranks = {
                split.task: rank
                for rank, split in enumerate(
                    sorted(splits, key=lambda row: (row.part is None, row))
                )
            }
            if len(task_ranks) == len(splits):
                return RangePartitioned(df, task_ranks)
        sort_cols = sort_columns(layout.order_by)
        return RangePartitioned(
            partition_by_range(
                self._read(folders), layout.order_by
            ).sortWithinPartitions(*sort_cols)
        )

    def read_dates(self, start: date | None, end: date | None) -> DataFrame:
        """Prune to the month or year partitions that may overlap a date range. The caller must still filter rows."""
        partitions = sorted(self._latest().folders)
        lower_bound = max(
            (
                partition
                for partition in partitions
                if start and partition <= start.isoformat()
            ),
            default="",
        )
        return self.read(
            partition
            for partition in partitions
            if lower_bound <= partition <= (end or date.max).isoformat()
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        if self.layout.partition is None:
            return [_UNPARTITIONED]
        partitions_df = (
            rows.selectExpr(f"{self.layout.partition} AS part")
            .distinct()
            .selectExpr("string(part)")
        )
        return sorted(partition for (partition,) in partitions_df.collect())

    def overwrite(
        self,
        rows: DataFrame | RangePartitioned,
        mark: SourceOffset | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the whole table. ``check`` validates the written rows and can raise to abort the commit."""
        base = _Commit(self.version())
        new_folders = self._write(rows)
        if check:
            check(self._read(new_folders))
        self._commit(base, new_folders, mark)

    def append(self, rows: DataFrame, mark: SourceOffset | None = None) -> None:
        """Append rows, unless the offset ``mark`` has already been applied."""
        self.replace_partitions(rows, [], mark)

    def replace_partitions(
        self,
        rows: DataFrame | RangePartitioned,
        partitions: Iterable[str],
        mark: SourceOffset | None = None,
    ) -> None:
        """Drop ``partitions`` and append ``rows`` in one commit, unless the offset ``mark`` has already been applied.

        Partitions fragmented across ``MOST_FOLDERS`` or more folders are compacted in the same commit.
        """
        base, dropped = self._latest(), set(partitions)
        if base.covers(mark):
            return
        fragmented = {
            partition
            for partition, names in base.folders.items()
            if len(names) >= MOST_FOLDERS
        } - dropped
        if fragmented:
            rows = self._read(base.folders, fragmented).union(
                conform_to_schema(as_dataframe(rows), self.layout.schema)
            )
            rows = self.layout.fold(rows) if self.layout.fold else rows
        self._commit(base, self._write(rows), mark, dropped | fragmented)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame | RangePartitioned],
        mark: SourceOffset | None = None,
    ) -> list[str]:
        """Rewrite the affected partitions as ``merge_fn(existing_df, updates_df)`` and return their partition values.

        Other partitions are neither read nor written. A no-op if there are no updates or ``mark`` was already applied.
        """
        base = self._latest()
        if base.covers(mark):
            return []
        with cached(updates_df):
            if affected := self.partitions_of(updates_df):
                self._commit(
                    base,
                    self._write(
                        merge_fn(self._read(base.folders, affected), updates_df)
                    ),
                    mark,
                    affected,
                )
        return affected

    def _commit_of(self, version: int) -> _Commit:
        return _Commit(
            **files.read_json(
                self.spark, files.numbered_path(f"{self.path}/commits", version)
            )
        )

    def _latest(self) -> _Commit:
        return self._commit_of(version) if (version := self.version()) else _Commit()

    def _read(
        self, folders: dict[str, list[str]], partitions: Iterable[str] | None = None
    ) -> DataFrame:
        direct_folders, merge_folders = [], []
        for partition in sorted(
            folders.keys() & set(folders if partitions is None else partitions)
        ):
            (
                merge_folders
                if self.layout.fold and len(folders[partition]) > 1
                else direct_folders
            ).extend(folders[partition])
        df = self._scan(direct_folders)
        return (
            df.unionByName(self.layout.fold(self._scan(merge_folders)))
            if merge_folders
            else df
        )

    def _scan(self, names: list[str]) -> DataFrame:
        if not names:
            return conform_to_schema(
                self.spark.range(0).select(), self.layout.schema
            ).limit(0)
        return self.spark.read.schema(self.layout.schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _write(self, rows: DataFrame | RangePartitioned) -> dict[str, list[str]]:
        layout = self.layout
        folder = f"data/{uuid.uuid4().hex}"
        range_partitioned = rows if isinstance(rows, RangePartitioned) else None
        rows = conform_to_schema(as_dataframe(rows), layout.schema)
        partition_cols = ["part"] if layout.partition else []
        if partition_cols:
            rows = rows.withColumn("part", expr(layout.partition))
        # Both shuffles split a large partition over many tasks and keep a small one in one file.
        if layout.order_by:
            sort_keys = [*partition_cols, *layout.order_by]
            rows = (
                rows if range_partitioned else partition_by_range(rows, sort_keys)
            ).sortWithinPartitions(*sort_columns(sort_keys))
        elif partition_cols:
            rows = rows.hint("rebalance", *partition_cols)
        rows.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_cols, compression="zstd"
        )
        new_folders = {_UNPARTITIONED: [folder]}
        if partition_cols:
            names = files.list_names(self.spark, f"{self.path}/{folder}")
            new_folders = {
                unquote(name.removeprefix("part=")): [f"{folder}/{name}"]
                for name in names
            }
        if range_partitioned and range_partitioned.places:
            for (name,) in new_folders.values():
                files.rename_parts_in_order(
                    self.spark, f"{self.path}/{name}", range_partitioned.places
                )
        return new_folders

    def _commit(
        self,
        base: _Commit,
        new_folders: dict[str, list[str]],
        mark: SourceOffset | None,
        dropped: Iterable[str] = (),
    ) -> None:
        folders = {
            partition: base.folders[partition]
            for partition in base.folders.keys() - set(dropped)
        }
        for partition, names in new_folders.items():
            folders[partition] = [*folders.get(partition, []), *names]
        commit = _Commit(
            base.version + 1, folders, base.marks | dict([mark] if mark else [])
        )
        files.publish_json(
            self.spark,
            files.numbered_path(f"{self.path}/commits", commit.version),
            asdict(commit),
        )
