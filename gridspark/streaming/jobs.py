"""Run streaming jobs and create their sources from a landing folder or an archived table."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridspark.plans.market import Market
from gridspark.schemas import RAW
from gridspark.session import by_default, is_local
from gridspark.storage import files
from gridspark.storage.scratch import scratch_folder
from gridspark.storage.tables import SourceOffset, StoredTable

REPLAY_BATCHES = 3

_MIN_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to ``table``.

    The checkpoint is stored with the table, so a rebuilt and restarted job resumes where it
    stopped. The job refuses to start on a table populated by another writer, since the stream may
    duplicate its rows, unless ``only_new_rows`` is set.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, SourceOffset], None]
    table: StoredTable
    only_new_rows: bool = False

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with ``DataStreamWriter.trigger`` arguments, e.g. ``processingTime="1 minute"``."""
        spark = self.table.spark
        checkpoint_dir = f"{self.table.path}/progress"
        if (
            not self.only_new_rows
            and self.table.version()
            and not files.list_names(spark, checkpoint_dir)
        ):
            raise FileExistsError(
                f"{self.table.path} is loaded already; use another warehouse, or land only new rows"
            )
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply_batch(
                    batch_df, SourceOffset("stream", batch_id)
                )
            )
        )
        # State store partitions are never coalesced, and one machine takes seconds to commit Spark's default of 200.
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with by_default(spark, local_conf if is_local(spark) else {}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()


def read_landing(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files of the raw table ``name`` from a landing folder, oldest first."""
    return (
        spark.readStream.schema(RAW[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(market: Market, name: str, max_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Stream an archived raw table in up to ``max_batches`` micro-batches to backfill a new job.

    A file source cannot split a file across batches. A table with enough files is streamed in place;
    otherwise it is first copied into smaller files.
    """
    spark = market.spark
    archive_df = market.raw(name)
    folder = market.path(name)
    num_files = len(archive_df.inputFiles())
    if num_files < 2 * max_batches:
        folder = scratch_folder(spark, "landing")
        rows_per_batch = archive_df.count() / max_batches
        num_tasks = min(
            rows_per_batch // _MIN_ROWS_PER_TASK + 1,
            spark.sparkContext.defaultParallelism,
        )
        archive_df.write.option(
            "maxRecordsPerFile", ceil(rows_per_batch / num_tasks)
        ).parquet(folder)
        num_files = len(files.list_names(spark, folder))
    return read_landing(spark, folder, name, ceil(num_files / max_batches))
