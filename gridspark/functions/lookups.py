"""Column expressions for lookups in short lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    create_map,
    lit,
    try_element_at,
)

from gridspark.functions import ColumnOrName, as_column


def position_in(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Return the 1-based position of a value in a fixed list, or null if it is not listed."""
    positions = create_map(
        *(
            lit(item)
            for position, name in enumerate(order, 1)
            for item in (name, position)
        )
    )
    return try_element_at(positions, value)


def matches_allowlist(value: ColumnOrName, allowlist: ColumnOrName) -> Column:
    """Check whether a value is in an array column. A null or empty array matches every value, including null."""
    is_unrestricted = coalesce(array_size(allowlist), lit(0)) == 0
    return is_unrestricted | array_contains(allowlist, as_column(value)).eqNullSafe(
        True
    )
