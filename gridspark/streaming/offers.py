"""Streaming jobs over the offer feed."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from gridspark.errors import EmptyInput
from gridspark.jobs.checks import validate_timestamps
from gridspark.plans import offers, spot
from gridspark.plans.plants import Directory
from gridspark.schemas import LONG, SPOT_PRICE, TEXT
from gridspark.storage.scratch import cached
from gridspark.storage.tables import BY_MONTH, BY_YEAR, Layout, SourceOffset
from gridspark.storage.warehouse import LAYOUTS, Warehouse, read_matching_dates
from gridspark.streaming.jobs import StreamJob

# Offer counts per hour and price level.
OFFER_LEVELS_LAYOUT = Layout(SPOT_PRICE, BY_MONTH, spot.HOUR_KEY).with_columns(
    offers=LONG
)
LATEST_SPOT_LAYOUT = Layout(SPOT_PRICE, BY_YEAR).with_columns(tx_version=TEXT, seq=LONG)
COVERED_OFFERS_LAYOUT = Layout(SPOT_PRICE, BY_MONTH).with_columns(
    offers=LONG, in_merit=LONG
)


def offer_price(
    feed: DataFrame, directory: Directory, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains the offer table. Rows with malformed timestamps are reported and dropped.

    Each batch appends its partial aggregates per plant-day without reading the table. They are merged with earlier
    ones on read, and compacted once a monthly partition has accumulated many appends.
    """
    table = warehouse.table("offer_price", replace(LAYOUTS["offer_price"], order_by=()))
    directory = directory.pinned()

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        with suppress(EmptyInput):
            validate_timestamps(
                batch_df,
                "fecha_hora",
                f"offer batch {offset.position}",
                strict=False,
                output=warehouse.folder,
            )
        table.append(
            directory.enrich(
                offers.daily_totals(offers.parse_offers(batch_df), offset.position)
            ),
            offset,
        )

    return StreamJob(feed.drop("received_at"), apply_batch, table)


def offers_against_spot(
    offer_feed: DataFrame, spot_feed: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains hourly counts of all offers and of those at or below the settled price.

    A stream-stream join cannot retract emitted rows, but a price revision requires re-evaluating earlier
    offers. Both sides are therefore stored, and every hour affected by either one is recomputed.
    """
    hour_key = list(spot.HOUR_KEY)
    levels_table = warehouse.table("offer_levels", OFFER_LEVELS_LAYOUT)
    prices_table = warehouse.table("standing_spot", LATEST_SPOT_LAYOUT)
    table = warehouse.table("offers_against_spot", COVERED_OFFERS_LAYOUT)

    offers_df = offers.single_offers(offer_feed).selectExpr(
        "date", "hour(offer_time) AS hour", "price", "true AS is_offer"
    )
    spot_df = (
        spot.deliveries(spot.filter_national(spot_feed))
        .drop("variable")
        .withColumn("is_offer", lit(False))
    )

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        with cached(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("offers"))
        ) as incoming_df:
            levels_table.append(incoming_df.filter("is_offer"), offset)
            revisions_df = incoming_df.filter("NOT is_offer").select(
                *LATEST_SPOT_LAYOUT.schema.names
            )
            prices_table.merge(
                revisions_df,
                lambda existing_df, updates_df: spot.keep_latest_revision(
                    existing_df.union(updates_df), hour_key
                ),
                offset,
            )

            affected_hours_df = incoming_df.select(*hour_key).distinct()
            months = levels_table.folders().keys() & set(
                table.partitions_of(incoming_df)
            )
            settled_df = spot.priced(
                prices_table.read(prices_table.partitions_of(incoming_df))
            ).join(affected_hours_df, hour_key, "left_semi")
            joined_df = (
                read_matching_dates(levels_table, incoming_df)
                .withColumnRenamed("price", "offered_at")
                .join(settled_df, hour_key)
            )
            counts_df = joined_df.groupBy(*hour_key, "price").agg(
                F.sum("offers").alias("offers"),
                expr("sum(if(offered_at <= price, offers, 0)) AS in_merit"),
            )
            table.replace_partitions(
                table.read(months)
                .join(affected_hours_df, hour_key, "left_anti")
                .union(counts_df),
                months,
            )

    return StreamJob(
        offers_df.unionByName(spot_df, allowMissingColumns=True), apply_batch, table
    )
