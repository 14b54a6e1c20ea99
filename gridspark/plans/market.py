"""Access to a folder of raw tables and the clean tables derived from them."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridspark import schemas
from gridspark.operators.joins import fits_broadcast
from gridspark.plans import offers, spot
from gridspark.plans.generation import (
    daily_sums,
    enrich_generation,
    monthly_sums,
    readings,
)
from gridspark.plans.plants import Directory, build_operator_map, build_plants


@dataclass(frozen=True)
class Market:
    """Lazy DataFrames over ``<folder>/<table>.parquet``; ``schemas.RAW`` lists the tables.

    No data is persisted or cached, so each action rereads the raw tables. If many reports use
    the same tables, run ``jobs.refresh`` once and read from the ``Warehouse`` instead.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(schemas.RAW[name]).parquet(self.path(name))

    def as_delivered(self, name: str) -> DataFrame:
        """Read a raw table with the schema inferred from its files, for validation against the declared schema."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def plants(self) -> DataFrame:
        return build_plants(self.raw("plant_master"))

    @cached_property
    def operator_map(self) -> DataFrame:
        return build_operator_map(self.raw("plant_registry"))

    @cached_property
    def directory(self) -> Directory:
        return Directory(
            self.plants,
            self.operator_map,
            self.raw("name_aliases"),
            self.raw("operator_overrides"),
        )

    @cached_property
    def spot_price(self) -> DataFrame:
        return spot.spot_from_feed(self.raw("spot_feed"))

    @cached_property
    def series_prices(self) -> DataFrame:
        """Settled hourly prices of every series, not only the national one."""
        return spot.priced(
            spot.latest_by_series(self.raw("spot_feed")), spot.SERIES_HOUR_KEY
        )

    @cached_property
    def single_offers(self) -> DataFrame:
        return offers.single_offers(self.raw("offer_feed"))

    @cached_property
    def offer_days(self) -> DataFrame:
        """``offer_price`` without plant attributes, for queries that do not need them."""
        return offers.daily_means(offers.parse_offers(self.raw("offer_feed")))

    @cached_property
    def offer_price(self) -> DataFrame:
        return offers.enrich_offers(self.offer_days, self.directory)

    def recent_offer_price(self, days: int) -> DataFrame:
        """Return ``offer_price`` from ``days`` before its latest date onward. Older offers are not parsed."""
        feed = self.raw("offer_feed")
        end_date = offers.latest_date(feed) or date.max
        start_date = date.fromordinal(max(end_date.toordinal() - days, 1))
        return offers.build_offer_price(
            offers.filter_since(feed, start_date), self.directory
        )

    @cached_property
    def generation_readings(self) -> DataFrame:
        return readings(self.raw("generation_feed"))

    @cached_property
    def generation_days(self) -> DataFrame:
        """``generation`` without plant attributes, for queries that do not need them."""
        return daily_sums(self.generation_readings)

    @cached_property
    def generation_months(self) -> DataFrame:
        """``generation_days`` aggregated by month, for queries that do not need daily granularity."""
        return monthly_sums(self.generation_readings)

    def generation_to_join(self, *tables: DataFrame) -> DataFrame:
        """Return generation data for queries that join it to plant ``tables`` and then only sum it.

        If all the tables can be broadcast, the readings are joined without a shuffle. Otherwise they
        are pre-aggregated by plant and date to avoid join skew.
        """
        return (
            self.generation_readings
            if all(map(fits_broadcast, tables))
            else self.generation_days
        )

    @cached_property
    def generation(self) -> DataFrame:
        return enrich_generation(self.generation_days, self.directory)
