"""Parse numbers and timestamps from raw strings.

Spark's casts are too lenient for these feeds: they accept ``1d`` and ``NaN`` as numbers and
``2024-1`` as a date. Each cast is therefore guarded by a format check, and invalid values become null.

Parsing runs on every raw row, and a regex match costs three times as much as the cast itself. A fast
path uses a few comparisons to identify strings that are safe to cast and skips the regex for them.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    isnotnull,
    isnull,
    lit,
    nanvl,
    octet_length,
    rint,
    substring,
    when,
)

from gridspark.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d)?+\z"


def parse_number(column: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding whitespace; null (never NaN) if invalid."""
    text = as_column(column)
    # Any invalid value that the cast would accept can be detected from its first or last character.
    is_safe_to_cast = (text >= "1") & _ends_in_digit(text)
    value = when(is_safe_to_cast | text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    # Modulo infinity preserves finite values and turns an overflow into NaN. Unlike a comparison, it
    # references the value only once, so a filter on the result does not parse the string repeatedly.
    return nanvl(value % math.inf, lit(None))


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, with optional ``HH:mm:ss`` after ``T`` or a space, as ``timestamp_ntz``; null if invalid."""
    text = as_column(column)
    is_on_the_hour = (octet_length(text) == 19) & text.endswith(":00:00")
    is_date_only = (
        (octet_length(text) == 10)
        & (substring(text, 8, 1) == "-")
        & _ends_in_digit(text)
    )
    # Given a four-digit year, these lengths guarantee that all remaining fields are full width.
    is_safe_to_cast = (
        (is_on_the_hour | is_date_only) & (text >= "1") & (substring(text, 5, 1) == "-")
    )
    return when(
        is_safe_to_cast | text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_date(column: ColumnOrName) -> Column:
    return parse_timestamp(column).cast("date")


def is_malformed_time(column: ColumnOrName) -> Column:
    """Return true for strings that cannot be parsed as a timestamp. Nulls count as missing, not malformed."""
    return isnotnull(column) & isnull(parse_timestamp(column))


def parse_hour(column: ColumnOrName) -> Column:
    """Parse an hour of the day in any numeric format (``7``, ``07``, ``7.0``); null if invalid."""
    number = parse_number(column)
    return when(
        number.between(0, 23) & (number == rint(number)), number.try_cast("int")
    )


def _ends_in_digit(text: Column) -> Column:
    return contains(lit(string.digits), substring(text, -1, 1))
