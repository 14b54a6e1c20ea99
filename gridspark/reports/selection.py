"""User-selected filters for a report page."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from gridspark.operators.filters import filter_dates, filter_in, filter_trailing_days
from gridspark.storage.tables import StoredTable
from gridspark.storage.warehouse import last_date

# A clean table. For a StoredTable, only the selected monthly partitions are listed and read.
Table = DataFrame | StoredTable

# Cascading facet filters of the offer and generation pages: each narrows the options of those after it.
FACETS = {"operator": "operators", "gen_type": "gen_types", "unit_name": "unit_names"}


@dataclass(frozen=True)
class Selection:
    """An inclusive date range and facet filters. A facet with no selected values matches all rows."""

    start: date | None = None
    end: date | None = None
    operators: Sequence[str] = ()
    gen_types: Sequence[str] = ()
    unit_names: Sequence[str] = ()
    drop_outliers: bool = False

    def in_range(self, table: Table, lookback_days: int | None = None) -> DataFrame:
        """Filter to the date range. If ``start`` is unset, the range begins ``lookback_days`` before the
        table's latest date, or has no lower bound if both are unset. A reversed range raises ``ValueError``.
        """
        use_lookback = self.start is None and lookback_days is not None
        if isinstance(table, StoredTable):
            start = self.start
            if use_lookback and (latest_date := last_date(table)):
                start = date.fromordinal(
                    max(latest_date.toordinal() - lookback_days, 1)
                )
            table = filter_dates(table.read_dates(start, self.end), start)
        elif use_lookback:
            table = filter_trailing_days(table, lookback_days)
        return filter_dates(table, self.start, self.end)

    def apply(self, table: Table, lookback_days: int | None = None) -> DataFrame:
        """Apply the date range and all three facet filters."""
        return self.picked(self.in_range(table, lookback_days))

    def picked(self, df: DataFrame) -> DataFrame:
        """Apply all three facet filters."""
        for column, field_name in FACETS.items():
            df = filter_in(df, column, getattr(self, field_name))
        return df
