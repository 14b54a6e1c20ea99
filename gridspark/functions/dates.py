"""Date and time arithmetic on wall-clock values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    concat,
    dayofmonth,
    expr,
    lit,
    lpad,
    sequence,
    timestamp_add,
    trunc,
    unix_date,
    when,
)

from gridspark.functions import ColumnOrName, as_column


def month_of(date: ColumnOrName = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return trunc(date, "month").alias("month")


def months_spanned(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the first day of each month that overlaps a date range, or null if it is reversed or open-ended."""
    months = sequence(trunc(start, "month"), end, expr("INTERVAL 1 MONTH"))
    return when(as_column(start) <= as_column(end), months)


def day_bitmap(date: ColumnOrName = "date") -> Column:
    """Aggregate one month's rows into a bitmap of the days present, with day 1 as the least significant bit.

    This allows counting distinct days without grouping by day, which makes the shuffle about 30 times smaller.
    """
    return bit_or(call_function("shiftleft", lit(1).cast("long"), dayofmonth(date) - 1))


def hour_number(date: ColumnOrName = "date", hour: ColumnOrName = "hour") -> Column:
    """Return hours since the Unix epoch, so consecutive hours differ by one even across midnight."""
    return unix_date(date) * 24 + as_column(hour)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an ``hour_number`` value to the timestamp at the start of that hour."""
    return timestamp_add(
        "HOUR", epoch_hour, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as ``h00`` to ``h23``, preserving nulls."""
    return concat(lit("h"), lpad(as_column(hour).cast("string"), 2, "0"))
