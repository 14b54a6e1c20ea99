"""Reshaping between long and wide formats. Compute in long format and pivot last; empty cells are null, never 0."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    map_from_entries,
    posexplode,
    struct,
)

from gridspark.conventions import HOUR_COLUMNS
from gridspark.operators.ordering import sort


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_hours(df: DataFrame, ids: Sequence[str], value: str) -> DataFrame:
    """Unpivot the columns ``h00`` to ``h23`` into 24 rows of ``hour`` and ``value``, keeping nulls."""
    return df.select(*ids, posexplode(array(*HOUR_COLUMNS)).alias("hour", value))


def pivot_hours(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Pivot to one row per key with the mean for each ``hour`` in ``h00`` to ``h23``. All 24 columns always exist."""
    return (
        df.groupBy(*keys)
        .pivot("hour", list(range(24)))
        .avg(value)
        .toDF(*keys, *HOUR_COLUMNS)
    )


def pivot_dates(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    dates: Sequence[date] | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Pivot a table with one row per key and ``date`` to one ``yyyy-MM-dd`` column per date, in ascending order.

    If ``dates`` is omitted, the distinct dates are collected, which triggers a job. Rows are sorted
    by ``order_by``, which defaults to ``keys``.
    """
    df = df.filter("date IS NOT NULL")
    if dates is None:
        dates = [row.date for row in df.select("date").distinct().collect()]
    # One map column is much cheaper to shuffle and sort than hundreds of columns.
    grouped = df.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("date", value))).alias("_cells")
    )
    columns = (
        f"try_element_at(_cells, DATE '{day}') AS `{day}`" for day in sorted(dates)
    )
    return sort(grouped, order_by or keys).selectExpr(*keys, *columns)
