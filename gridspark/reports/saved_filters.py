"""Evaluate saved filters in bulk by joining the ``report_filters`` table to the facts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from gridspark.conventions import OFFER_LOOKBACK_DAYS
from gridspark.functions.dates import day_bitmap, month_of, months_spanned
from gridspark.functions.lookups import matches_allowlist
from gridspark.operators.ordering import sort
from gridspark.operators.reshape import union_all
from gridspark.reports.selection import FACETS
from gridspark.storage.scratch import materialize

PAGES = ("spot", "offer", "generation")

# The first and last date of each page's table.
DateSpans = Mapping[str, tuple[date | None, date | None]]


def build_calendar(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key and ``month``, with a ``days`` bitmap of the dates that have data.

    This is enough to count or list a filter's matches using about 1/30 of the rows.
    """
    bitmap = day_bitmap().alias("days")
    return df.groupBy(*keys, month_of()).agg(
        bitmap, F.min("date").alias("first_day"), F.max("date").alias("last_day")
    )


def union_calendars(calendars: Mapping[str, DataFrame]) -> tuple[DataFrame, DateSpans]:
    """Return the union of the calendars, tagged with ``report_page``, and each page's date span."""
    tagged_dfs = (
        df.withColumn("report_page", lit(page)) for page, df in calendars.items()
    )
    union_df = materialize(
        union_all(tagged_dfs).select(
            "report_page", *FACETS, "month", "days", "first_day", "last_day"
        )
    )
    spans_df = union_df.groupBy("report_page").agg(
        F.min("first_day"), F.max("last_day")
    )
    return union_df, {
        page: (min_date, max_date) for page, min_date, max_date in spans_df.collect()
    }


def resolve_filters(filters: DataFrame, date_spans: DateSpans) -> DataFrame:
    """Fill in each filter's default dates and set ``problem`` if the filter is invalid.

    The end defaults to the table's last date. The start defaults to its first date, or on the
    offer page to the last date minus the lookback. The spot page has no facet filters.
    """

    def get_date_bound(index: int) -> Column:
        page_bounds = (
            when(col("report_page") == page, lit(span[index]))
            for page, span in date_spans.items()
        )
        return coalesce(*page_bounds, lit(None).cast("date"))

    with_bounds_df = filters.withColumns(
        {"first_date": get_date_bound(0), "last_date": get_date_bound(1)}
    )
    default_start = f"if(report_page = 'offer', date_sub(last_date, {OFFER_LOOKBACK_DAYS}), first_date)"
    with_defaults_df = with_bounds_df.selectExpr(
        "filter_id",
        "report_page",
        f"coalesce(start_date, {default_start}) AS start_date",
        "coalesce(end_date, last_date) AS end_date",
        *(
            f"if(report_page = 'spot', NULL, {allowlist_col}) AS {allowlist_col}"
            for allowlist_col in FACETS.values()
        ),
        "drop_outliers IS TRUE AS drop_outliers",
        "first_date",
        "last_date",
    )
    problem_expr = f"""CASE WHEN report_page NOT IN {PAGES} THEN 'unknown page'
                       WHEN start_date IS NULL OR end_date IS NULL THEN 'no data to take a default date from'
                       WHEN start_date > end_date THEN 'the range starts after it ends' END"""
    return with_defaults_df.withColumn("problem", expr(problem_expr))


def rejected(resolved_filters: DataFrame) -> DataFrame:
    return resolved_filters.filter("problem IS NOT NULL").select(
        "filter_id", "report_page", "problem"
    )


def select(table: DataFrame, resolved_filters: DataFrame) -> DataFrame:
    """Join a page's table to that page's filters, returning each row once per matching filter."""
    joined_df = table.withColumn("month", month_of()).join(
        _explode_by_month(resolved_filters), "month"
    )
    return _apply_facet_filters(
        joined_df.filter("date BETWEEN start_date AND end_date")
    )


def selected_months(resolved_filters: DataFrame) -> DataFrame:
    """Return the start ``date`` of each month that a filter needs to scan."""
    return _explode_by_month(resolved_filters).select(col("month").alias("date"))


def days_in_range(calendars: DataFrame, resolved_filters: DataFrame) -> DataFrame:
    """Join the unioned calendars to their page's filters and mask ``days`` to each filter's date range."""
    start_bit = "greatest(datediff(start_date, month), 0)"
    end_bit = "least(datediff(end_date, month), 30)"
    joined_df = calendars.join(
        _explode_by_month(resolved_filters), ["report_page", "month"]
    )
    masked_days = expr(
        f"days & (shiftleft(2L, {end_bit}) - shiftleft(1L, {start_bit}))"
    )
    return joined_df.withColumn("days", masked_days).filter("days > 0")


def selection_sizes(calendars: DataFrame, resolved_filters: DataFrame) -> DataFrame:
    """Return every filter with its resolved dates, a ``valid`` flag, and counts of matching rows and dates."""
    counts = (
        _apply_facet_filters(days_in_range(calendars, resolved_filters))
        .groupBy("filter_id", "month")
        .agg(expr("sum(bit_count(days)) AS n"), expr("bit_count(bit_or(days)) AS d"))
        .groupBy("filter_id")
        .agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
    )
    return resolved_filters.join(counts, "filter_id", "left").selectExpr(
        "filter_id",
        "report_page",
        "start_date",
        "end_date",
        "problem IS NULL AS valid",
        "coalesce(n, 0) AS row_count",
        "coalesce(d, 0) AS days",
    )


def choices(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Return the available filter options as ``facet`` and ``value`` rows in ascending order.

    ``df`` must be filtered by date and include the allowlist columns. Facets cascade: operators
    depend only on the dates, types also on the selected operators, and units also on the selected types.
    """
    operator_matches = matches_allowlist("operator", "operators")
    type_matches = matches_allowlist("gen_type", "gen_types")
    options_df = df.select(
        *by,
        "operator",
        when(operator_matches, col("gen_type")).alias("gen_type"),
        when(operator_matches & type_matches, col("unit_name")).alias("unit_name"),
    )
    facet_values = (
        options_df.unpivot(list(by), list(FACETS), "facet", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    return sort(facet_values, [*by, "facet", "value"])


def _explode_by_month(resolved_filters: DataFrame) -> DataFrame:
    """Explode each valid filter into one row per month that overlaps its table's date span.

    This enables an equi-join on month, so each fact row is compared only with that month's filters.
    """
    months = months_spanned(
        greatest("start_date", "first_date"), least("end_date", "last_date")
    )
    return resolved_filters.filter(
        "problem IS NULL AND last_date IS NOT NULL"
    ).withColumn("month", explode(months))


def _apply_facet_filters(joined_df: DataFrame) -> DataFrame:
    for facet_col, allowlist_col in FACETS.items():
        if facet_col in joined_df.columns:
            joined_df = joined_df.filter(matches_allowlist(facet_col, allowlist_col))
    return joined_df
