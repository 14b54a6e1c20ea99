"""Row filters. Arguments become literals, which allows predicate pushdown to the table scan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, isnotnull, lit

from gridspark.functions.parsing import parse_number, parse_timestamp


def filter_dates(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows whose ``date`` is between ``start`` and ``end``, inclusive. Either bound may be omitted."""
    if start and end and start > end:
        raise ValueError(f"the range starts on {start}, after it ends on {end}")
    if start:
        df = df.filter(col("date") >= start)
    return df.filter(col("date") <= end) if end else df


def filter_trailing_days(
    df: DataFrame, days: int, as_of: date | None = None
) -> DataFrame:
    """Keep rows dated from ``as_of - days`` to ``as_of``, inclusive. ``as_of`` defaults to the latest date."""
    if as_of:
        return df.filter(col("date").between(date_sub(lit(as_of), days), as_of))
    return df.filter(col("date") >= df.agg(date_sub(F.max("date"), days)).scalar())


def filter_in(df: DataFrame, column: str, values: Collection | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``values``. If ``values`` is empty or None, no filter is applied."""
    return df.filter(col(column).isin(list(values))) if values else df


def filter_valid_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose string ``column`` is a valid timestamp, and cast the column.

    Filtering on a parsed column would run the validation twice, since Spark inlines an expression
    into each filter it pushes down. Here the validation runs only in the filter.
    """
    valid_df = df.filter(isnotnull(parse_timestamp(column)))
    return valid_df.withColumn(column, col(column).try_cast("timestamp_ntz"))


def filter_valid_numbers(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose string ``column`` is a valid number, and cast the column. See ``filter_valid_timestamps``."""
    return df.filter(isnotnull(parse_number(column))).withColumn(
        column, col(column).try_cast("double")
    )
