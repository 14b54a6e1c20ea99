"""Column expressions for rounding, formatting and summary statistics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    avg,
    ceil,
    coalesce,
    floor,
    format_number,
    get,
    greatest,
    lag,
    least,
    lit,
    rint,
    shiftright,
    sort_array,
    when,
)

from gridspark.functions import ColumnOrName, as_column


def round_to_int(value: ColumnOrName) -> Column:
    """Round half to even: 2.5 becomes 2 and 3.5 becomes 4."""
    return rint(value).try_cast("long")


def round_price(value: ColumnOrName) -> Column:
    """Round to six decimals so that means differing only in summation order compare equal."""
    return F.round(value, 6)


def format_price(value: ColumnOrName) -> Column:
    """Format a price as ``1,234.50``, regardless of locale."""
    return format_number(value, 2)


def total(value: ColumnOrName) -> Column:
    """Return the group sum, or 0 if the group has no non-null values."""
    return coalesce(F.sum(value), lit(0.0))


def clamp(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    return least(greatest(value, low), high)


def clamped_mean(value: ColumnOrName) -> Column:
    """Return the group mean, clamped to the group's minimum and maximum.

    Plants bid the same price for months. Floating-point error would make those daily means differ
    in the last digit, and an outlier filter with zero spread would then drop some of them.
    """
    return clamp(avg(value), F.min(value), F.max(value))


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate between two adjacent values at a fractional position, matching ``percentile``."""
    fraction = position - floor(position)
    return when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def sorted_quantile(values: ColumnOrName, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of a sorted array."""
    position = (array_size(values) - 1) * quantile
    lower, upper = (
        get(as_column(values), round_fn(position).cast("int"))
        for round_fn in (floor, ceil)
    )
    return interpolate(lower, upper, position)


def trailing_median(value: ColumnOrName, window: WindowSpec, num_rows: int) -> Column:
    """Return the lower median over the preceding ``num_rows`` rows of an ordered window, or null if none has a value."""
    lagged_values = array_compact(
        array(*(lag(value, i + 1).over(window) for i in range(num_rows)))
    )
    return get(sort_array(lagged_values), shiftright(array_size(lagged_values) - 1, 1))
