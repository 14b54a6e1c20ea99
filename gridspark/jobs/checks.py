"""Pre-write validation and post-write reporting shared by all load jobs."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from gridspark.audits.matching import lacks_operator
from gridspark.errors import EmptyInput, MalformedTimes
from gridspark.functions.parsing import is_malformed_time, parse_timestamp
from gridspark.problems import ProblemReport, save_problems
from gridspark.schemas import RAW, check_schema
from gridspark.storage.scratch import cached
from gridspark.storage.tables import SourceOffset, StoredTable

log = logging.getLogger(__name__)

# Timestamp column of each feed.
FEED_TIME_COLUMNS = {
    "spot_feed": "fecha_hora",
    "offer_feed": "fecha_hora",
    "generation_feed": "fecha",
}


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: ``stored`` holds the ``profile_table`` metrics, ``source`` the ``validate_timestamps`` counts."""

    table: StoredTable
    stored: Row
    source: Row | None = None
    problems: Mapping[str, ProblemReport] = field(default_factory=dict)


def validate_timestamps(
    raw_df: DataFrame, time_col: str, name: str, strict: bool, output: str | None = None
) -> Row:
    """Validate a timestamp column and return the ``raw_rows``, ``missing_times`` and ``malformed_times`` counts.

    Rows with a malformed timestamp are saved as problems under ``output`` and raise ``MalformedTimes`` in strict mode.
    Empty input raises ``EmptyInput``. Counting scans only the timestamp column and parses each distinct value once.
    """
    value_counts_df = raw_df.groupBy(col(time_col).alias("text")).agg(
        count("*").alias("raw_rows")
    )
    value_counts_df = value_counts_df.withColumns(
        {
            "missing": isnull("text"),
            "malformed": when(is_malformed_time("text"), value_counts_df.text),
        }
    )
    return _report_timestamp_errors(
        value_counts_df,
        raw_df.filter(is_malformed_time(time_col)),
        name,
        strict,
        output,
    )


def with_parsed_timestamp(feed: DataFrame, name: str) -> DataFrame:
    """Parse a feed's timestamp into ``moment``. Rows without a valid one are also serialized as JSON into ``untimed``.

    Adding ``untimed`` to the grouping keys preserves those rows through aggregation, so ``checked`` needs no extra scan.
    """
    check_schema(feed, RAW[name], name)
    parsed_df = feed.select(
        *RAW[name].names, parse_timestamp(FEED_TIME_COLUMNS[name]).alias("moment")
    )
    return parsed_df.withColumn(
        "untimed", when(isnull("moment"), to_json(struct(*RAW[name].names)))
    )


@contextmanager
def checked(groups: DataFrame, name: str, strict: bool, output: str) -> Iterator[Row]:
    """Run the ``validate_timestamps`` checks on an aggregate of ``with_parsed_timestamp`` rows and yield the counts.

    ``groups`` must include a ``raw_rows`` count. It stays cached for reuse inside the ``with`` block.
    """
    time_col = f"row.{FEED_TIME_COLUMNS[name]}"
    with cached(groups):
        decoded_df = groups.select(
            from_json("untimed", RAW[name]).alias("row"), "raw_rows"
        )
        value_counts_df = decoded_df.selectExpr(
            "raw_rows",
            f"row IS NOT NULL AND {time_col} IS NULL AS missing",
            f"{time_col} AS malformed",
        )
        malformed_df = decoded_df.filter(f"{time_col} IS NOT NULL").selectExpr(
            "row.*", "raw_rows AS copies"
        )
        yield _report_timestamp_errors(
            value_counts_df, malformed_df, name, strict, output
        )


def _report_timestamp_errors(
    value_counts_df: DataFrame,
    malformed_df: DataFrame,
    name: str,
    strict: bool,
    output: str | None,
) -> Row:
    counts = (
        value_counts_df.withColumnRenamed("raw_rows", "count")
        .selectExpr(
            "coalesce(sum(count), 0) AS raw_rows",
            "coalesce(sum(count) FILTER (WHERE missing), 0) AS missing_times",
            "coalesce(sum(count) FILTER (WHERE malformed IS NOT NULL), 0) AS malformed_times",
            "max_by(malformed, count) FILTER (WHERE malformed IS NOT NULL) AS example",
        )
        .first()
    )
    if not counts.raw_rows:
        raise EmptyInput(f"{name} has no rows")
    if counts.malformed_times:
        folder = save_problems(f"malformed times in {name}", malformed_df, output)
        message = f"{name}: {counts.malformed_times} rows have a malformed time, such as {counts.example!r}"
        if strict:
            raise MalformedTimes(f"{message}; they are listed in {folder}")
        log.warning("%s; they are left out, and listed in %s", message, folder)
    return counts


def profile_table(rows: DataFrame) -> DataFrame:
    """Return a one-row profile of a clean table: row count and, where applicable, date range and missing operators."""
    date_col = col("date") if "date" in rows.columns else lit(None).cast("date")
    unmatched_count = (
        count_if(lacks_operator(rows))
        if "operator" in rows.columns
        else lit(None).cast("long")
    )
    return rows.agg(
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        unmatched_count.alias("missing_operators"),
    )


def publish(
    rows: DataFrame,
    table: StoredTable,
    source: Row | None = None,
    mark: SourceOffset | None = None,
    **problems: ProblemReport,
) -> LoadReport:
    """Overwrite ``table``, then profile the written data and return a load report."""
    table.overwrite(rows, mark)
    report = LoadReport(table, profile_table(table.read()).first(), source, problems)
    metrics = {**(source.asDict() if source else {}), **report.stored.asDict()}
    log.info(
        "stored %s: %s",
        table.path,
        ", ".join(f"{k}={v}" for k, v in metrics.items() if v is not None),
    )
    return report
