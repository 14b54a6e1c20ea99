"""Streaming jobs over the spot feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, expr

from gridspark.conventions import VERSION_ORDER
from gridspark.functions.dates import hour_number, hour_start
from gridspark.jobs.merges import upsert_spot
from gridspark.operators.dedup import version_rank
from gridspark.operators.joins import upsert
from gridspark.operators.runs import find_consecutive_runs
from gridspark.plans import spot
from gridspark.schemas import DATE, DOUBLE, INT, SPOT_PRICE, TEXT, TIMESTAMP, struct
from gridspark.storage.tables import BY_YEAR, Layout, SourceOffset
from gridspark.storage.warehouse import Warehouse
from gridspark.streaming.jobs import StreamJob

ALERT_PRICE_THRESHOLD = 400.0

HOURLY_PRICES_LAYOUT = Layout(SPOT_PRICE, BY_YEAR)
DAILY_BANDS_LAYOUT = Layout(
    struct(
        variable=TEXT,
        date=DATE,
        hours=INT,
        avg_price=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
    ),
    BY_YEAR,
)
EPISODES_LAYOUT = Layout(
    struct(alert_start=TIMESTAMP, alert_end=TIMESTAMP, hours=INT, peak_price=DOUBLE)
)


def _latest_price_updates(feed: DataFrame) -> DataFrame:
    """Emit an hour's current national price, if any, whenever a delivery for that hour arrives."""
    return spot.keep_latest_revision(
        spot.deliveries(spot.filter_national(feed)).drop("variable"), spot.HOUR_KEY
    )


def spot_price(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Upsert the feed into the spot table. An hour is deleted if its latest revision has no numeric price."""

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        upsert_spot(batch_df, offset.position, warehouse)

    return StreamJob(
        spot.filter_national(feed), apply_batch, warehouse.table("spot_price")
    )


def daily_band(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Maintain the daily mean, minimum and maximum price of each series.

    A superseded price cannot be retracted from a minimum, so each day's state holds
    the latest revision of each of its 24 hours, and the band is recomputed from those.
    """
    table = warehouse.table("spot_daily_band", DAILY_BANDS_LAYOUT)
    keys = ["variable", "date"]
    revision = F.struct(version_rank("tx_version", VERSION_ORDER), "seq", "price")
    latest_prices_sql = ", ".join(
        f"max(if(hour = {hour}, claim, NULL)).price" for hour in range(24)
    )
    daily_df = (
        spot.deliveries(feed)
        .withColumn("claim", revision)
        .groupBy(*keys)
        .agg(expr(f"array({latest_prices_sql}) AS prices"))
    )
    bands_df = daily_df.withColumn("prices", array_compact("prices")).selectExpr(
        *keys,
        "array_size(prices) AS hours",
        "try_divide(aggregate(prices, 0D, (so_far, price) -> so_far + price), array_size(prices)) AS avg_price",
        "array_min(prices) AS min_price",
        "array_max(prices) AS max_price",
    )

    def apply_batch(updates_df: DataFrame, _: SourceOffset) -> None:
        table.merge(
            updates_df,
            lambda target, source: upsert(target, source, keys).filter("hours > 0"),
        )

    return StreamJob(bands_df, apply_batch, table)


def find_alert_episodes(high_hours: DataFrame) -> DataFrame:
    """Group ``high_hours`` into runs of consecutive hours, each with its peak price."""
    return find_consecutive_runs(
        high_hours, [], hour_number(), {"price": F.max}
    ).select(
        hour_start("first").alias("alert_start"),
        hour_start("last").alias("alert_end"),
        expr("length AS hours"),
        expr("price AS peak_price"),
    )


def price_alerts(
    feed: DataFrame, warehouse: Warehouse, level: float = ALERT_PRICE_THRESHOLD
) -> StreamJob:
    """Maintain the episodes in which the national price stays at or above ``level``.

    One revision can create, extend, merge, split or cancel an episode. The ``high_hours`` table has at most
    one row per calendar hour, so the episodes are simply recomputed from it on every batch.
    """
    high_hours_table = warehouse.table("high_hours", HOURLY_PRICES_LAYOUT)
    alerts_table = warehouse.table("price_alerts", EPISODES_LAYOUT)

    def apply_batch(updates_df: DataFrame, _: SourceOffset) -> None:
        high_hours_table.merge(
            updates_df,
            lambda target, source: upsert(target, source, spot.HOUR_KEY).filter(
                col("price") >= level
            ),
        )
        alerts_table.overwrite(find_alert_episodes(high_hours_table.read()))

    return StreamJob(_latest_price_updates(feed), apply_batch, alerts_table)
