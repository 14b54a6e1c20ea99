"""The five curated tables, stored under one output folder.

Load, merge, fetch and streaming jobs all write to these tables. In addition to the reporting columns, each fact
table therefore stores the state needed for incremental merges: the latest revision, or a mean's partial aggregates.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark import schemas
from gridspark.operators.partitioning import RangePartitioned, partition_by_range
from gridspark.plans import offers, spot
from gridspark.plans.market import Market
from gridspark.schemas import DOUBLE, INT, LONG, TEXT
from gridspark.storage.scratch import scratch_folder
from gridspark.storage.tables import BY_MONTH, BY_YEAR, Layout, StoredTable

# In the fact tables, ``source`` records the origin of rows that did not come from the feed.
LAYOUTS = {
    "plants": Layout(schemas.PLANTS),
    "operator_map": Layout(schemas.OPERATOR_MAP),
    # Hours whose latest revision has no price are kept as tombstones, so older revisions cannot reappear.
    "spot_price": Layout(
        schemas.SPOT_PRICE, BY_YEAR, ("date", "hour"), view=spot.priced
    ).with_columns(tx_version=TEXT, seq=LONG, batch=INT, source=TEXT),
    "offer_price": Layout(
        schemas.OFFER_PRICE,
        BY_MONTH,
        ("date", "-offer_price", "plant_code"),
        fold=offers.fold_labelled,
        view=lambda df: df.select(*schemas.OFFER_PRICE.names),
    ).with_columns(
        readings=LONG,
        price_sum=DOUBLE,
        lowest=DOUBLE,
        highest=DOUBLE,
        first_increment=LONG,
        last_increment=LONG,
        source=TEXT,
    ),
    "generation": Layout(
        schemas.GENERATION,
        BY_MONTH,
        ("date", "-gen_actual", "plant_code"),
        view=lambda df: df.select(*schemas.GENERATION.names),
    ).with_columns(source=TEXT),
}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    @classmethod
    def scratch(
        cls, spark: SparkSession, **tables: DataFrame | RangePartitioned
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch folder, populated with any curated ``tables`` given."""
        warehouse = cls(spark, scratch_folder(spark, "warehouse"))
        for name, rows in tables.items():
            warehouse.table(name).overwrite(rows)
        return warehouse

    @classmethod
    def of_market(cls, market: Market, *names: str, **tables: DataFrame) -> "Warehouse":
        """Create a ``scratch`` warehouse from a market's named tables. Facts are enriched after range partitioning."""

        def build_table(name: str) -> DataFrame | RangePartitioned:
            if name == "offer_price":
                return market.directory.enrich_ranges(
                    partition_by_range(market.offer_days, LAYOUTS[name].order_by)
                )
            if name == "generation":
                return market.directory.attribute_ranges(
                    partition_by_range(market.generation_days, LAYOUTS[name].order_by)
                )
            return getattr(market, name)

        return cls.scratch(
            market.spark, **{name: build_table(name) for name in names}, **tables
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        """Return one of the curated tables, or any other table if its ``layout`` is given."""
        return StoredTable(self.spark, self.path(name), layout or LAYOUTS[name])


def date_span(table: StoredTable) -> tuple[date | None, date | None]:
    """Return a fact table's minimum and maximum date, scanning only its first and last non-empty partitions."""
    return _boundary_date(table, last=False), last_date(table)


def last_date(table: StoredTable) -> date | None:
    return _boundary_date(table, last=True)


def _boundary_date(table: StoredTable, last: bool) -> date | None:
    agg_expr = F.max("date") if last else F.min("date")
    dates = (
        table.read([partition]).agg(agg_expr).first()[0]
        for partition in sorted(table.folders(), reverse=last)
    )
    return next(filter(None, dates), None)


def read_matching_dates(table: StoredTable, df: DataFrame) -> DataFrame:
    """Read a table's rows for the dates in ``df``. If the table is sorted by date, the scan skips other dates."""
    date_literals = [
        f"DATE '{day}'" for (day,) in df.select("date").distinct().collect()
    ]
    return table.read(table.partitions_of(df)).filter(
        f"date IN ({', '.join(date_literals) or 'NULL'})"
    )
