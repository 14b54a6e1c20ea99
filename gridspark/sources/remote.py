"""Fetch from the market data service on the executors, with one request per month or one per snapshot.

Every attempt produces a row with the ``feed_replies`` schema, so newly fetched and previously
landed replies share the same decoding logic.
"""

from collections.abc import Iterator, Mapping
from datetime import date

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, last_day, least, lit
from pyspark.sql.pandas.types import to_arrow_schema

from gridspark.errors import FetchFailed
from gridspark.functions import ColumnOrName
from gridspark.functions.dates import month_of, months_spanned
from gridspark.operators.joins import prepare_lookup
from gridspark.problems import report_problems
from gridspark.schemas import RAW
from gridspark.sources import http
from gridspark.sources.http import Retries, Transport
from gridspark.sources.replies import (
    DATASETS,
    SNAPSHOT_DATASET,
    extract_raw_records,
    resolve_replies,
    unusable_replies,
)
from gridspark.storage.scratch import materialize

# Pickle the HTTP client by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(http)

# Earliest date available from the service for each time series.
HISTORY_START_DATES = {
    "spot": date(2020, 1, 1),
    "offer": date(2024, 1, 1),
    "generation": date(2020, 1, 1),
}


def explode_month_windows(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Explode each row's date range into one row per calendar month, with ``window_start`` and ``window_end``.

    The first window starts on day 1 of its month and the last is capped at ``end``. A reversed range yields no rows.
    """
    months = df.withColumn("window_start", explode(months_spanned(start, end)))
    return months.withColumn("window_end", least(last_day("window_start"), end))


def plan_requests(
    spark: SparkSession,
    dataset: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the requests for a dataset, by default covering its full history up to today.

    ``request_id`` is the dataset number followed by ``yyyymm``, so replies for all datasets can share one table.
    """
    base_request_id = f"{DATASETS.index(dataset) + 1}000000L"
    dataset_df = spark.range(1, numPartitions=1).select(lit(dataset).alias("dataset"))
    if dataset == SNAPSHOT_DATASET:
        null_dates = ("date(NULL) AS start_date", "date(NULL) AS end_date")
        return dataset_df.selectExpr(
            f"{base_request_id} AS request_id", "dataset", *null_dates
        )
    windows = explode_month_windows(
        dataset_df, lit(start or HISTORY_START_DATES[dataset]), lit(end or date.today())
    )
    return windows.selectExpr(
        f"{base_request_id} + 100 * year(window_start) + month(window_start) AS request_id",
        "dataset",
        "window_start AS start_date",
        "window_end AS end_date",
    )


def fetch_replies(
    requests: DataFrame,
    transport: Transport,
    retries: Retries = Retries(),
    connections: int | None = None,
) -> DataFrame:
    """Send the requests from at most ``connections`` tasks, and return one reply per attempt.

    The replies are materialized, so later actions or executor loss do not resend the requests.
    """
    schema = to_arrow_schema(RAW["feed_replies"])

    def send_request(request_row: Mapping) -> pa.RecordBatch:
        base_reply_id = request_row["request_id"] * retries.attempts
        rows = [
            {
                **request_row,
                "reply_id": base_reply_id + attempt,
                "attempt": attempt,
                "http_status": status,
                "body": body,
            }
            for attempt, status, body in retries.replies(
                transport, request_row, request_row["dataset"] != SNAPSHOT_DATASET
            )
        ]
        return pa.RecordBatch.from_pylist(rows, schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(send_request, batch.to_pylist())

    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        requests.repartition(num_partitions, "request_id").mapInArrow(
            fetch_partition, RAW["feed_replies"]
        )
    )


def landed_answers(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Return all ``landed`` replies whose request matches a dataset and month in ``requests``, without fetching."""
    matched = _with_month(landed).join(
        _with_month(requests), ["dataset", "month"], "left_semi"
    )
    return landed.join(
        prepare_lookup(matched.select("request_id").distinct()),
        "request_id",
        "left_semi",
    )


def unanswered(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the monthly requests that have no matching reply, whether successful or failed."""
    return (
        _with_month(requests)
        .join(_with_month(replies), ["dataset", "month"], "left_anti")
        .select(*requests.columns)
    )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_of("start_date"))


def check_error_policy(on_error: str) -> None:
    if on_error not in ("fail", "skip"):
        raise ValueError(f"on_error is 'fail' or 'skip', not {on_error!r}")


def resolve_fetched_replies(
    replies: DataFrame, datasets: list[str], on_error: str = "fail"
) -> DataFrame:
    """Select one reply per request. A request with no valid reply raises ``FetchFailed``, or leaves a data gap with ``skip``."""
    check_error_policy(on_error)
    resolved = materialize(resolve_replies(replies, datasets))
    failures = report_problems("failed request", unusable_replies(resolved))
    if failures.count and on_error == "fail":
        first_failure = "{dataset} {start_date} {problem}".format(
            **failures.logged[0].asDict()
        )
        raise FetchFailed(
            f"{failures.count} requests failed, among them {first_failure}; all are listed in {failures.full_list}"
        )
    return resolved


def read_feed(
    spark: SparkSession,
    transport: Transport,
    dataset: str,
    start: date | None = None,
    end: date | None = None,
    retries: Retries = Retries(),
    on_error: str = "fail",
    connections: int | None = None,
) -> DataFrame:
    """Fetch a remote dataset using its raw table's column names, plus ``reply_id`` and ``record_no`` for ordering."""
    replies = fetch_replies(
        plan_requests(spark, dataset, start, end), transport, retries, connections
    )
    return extract_raw_records(
        resolve_fetched_replies(replies, [dataset], on_error), [dataset]
    )
