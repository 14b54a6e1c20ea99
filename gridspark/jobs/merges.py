"""Incremental merges that update stored tables without a full reload.

Each merge reads only the new input and the affected partitions, and writes a single commit. Merges are
atomic and idempotent: an interrupted run leaves either the old table or the new one, and is safe to retry.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gridspark import schemas
from gridspark.conventions import PLANT_DAY, VERSION_ORDER
from gridspark.operators.dedup import check_unique, keep_first, version_rank
from gridspark.operators.joins import fits_in_bytes, upsert, upsert_range_partitioned
from gridspark.operators.partitioning import (
    RangePartitioned,
    partition_by_key,
    partition_by_range,
)
from gridspark.operators.reshape import union_all
from gridspark.plans import generation, offers, spot
from gridspark.plans.plants import DIRECTORY_BROADCAST_BYTES, Directory
from gridspark.schemas import DATE, TEXT
from gridspark.storage.scratch import cached, materialize
from gridspark.storage.tables import SourceOffset, StoredTable
from gridspark.storage.warehouse import LAYOUTS, Warehouse

log = logging.getLogger(__name__)

FETCHED = "fetch"

MERGED_PLANTS = LAYOUTS["plants"].with_columns(
    merge_action=TEXT, old_unit_name=TEXT, old_gen_type=TEXT, old_commissioned_on=DATE
)

_DETAILS = ("unit_name", "gen_type", "commissioned_on")
_LABELS = ("operator", "unit_name", "gen_type")


def upsert_spot(
    feed: DataFrame, batch: int, warehouse: Warehouse, mark: SourceOffset | None = None
) -> StoredTable:
    """Upsert a batch of spot feed rows into the spot table. Batches may be replayed or arrive out of order."""

    def merge_latest(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return keep_first(
            union_all([stored_df, updates_df]),
            spot.HOUR_KEY,
            [-_revision_rank(), bitwise_not("seq"), "batch"],
        )

    table = warehouse.table("spot_price")
    table.merge(
        spot.latest_national(feed).withColumn("batch", lit(batch)), merge_latest, mark
    )
    return table


def restate_spot(fetched_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert each fetched spot record by hour, unless the stored record has a higher revision.

    The fetched record inherits the stored ``seq``, so within its revision only later records can replace it.
    """

    def merge_latest(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        combined_df = union_all(
            [
                stored_df,
                updates_df.withColumns({"source": lit(FETCHED), "fresh": lit(True)}),
            ]
        )
        latest_df = keep_first(
            combined_df,
            spot.HOUR_KEY,
            [-_revision_rank(), isnull("fresh")],
            F.max("seq").alias("latest"),
        )
        return latest_df.withColumn("seq", col("latest"))

    warehouse.table("spot_price").merge(fetched_df, merge_latest)


def _revision_rank() -> Column:
    """Rank records by revision. Unversioned prices from spreadsheets or CSV files have no ``seq`` and rank lowest."""
    return when(isnotnull("seq"), version_rank("tx_version", VERSION_ORDER)).otherwise(
        0
    )


def merge_offer_increment(
    feed: DataFrame, increment_id: int, directory: Directory, warehouse: Warehouse
) -> DataFrame:
    """Merge an offer feed increment into the offer table. Each ``increment_id`` is applied only once.

    Returns the table with a ``merge_action`` column showing how the increment affected each row.
    """
    table = warehouse.table("offer_price")
    table.merge(
        offers.daily_totals(offers.parse_offers(feed), increment_id),
        lambda stored_df, updates_df: directory.enrich_ranges(
            offers.merge_totals(_union_and_partition_by_date(stored_df, updates_df))
        ),
        increment_mark(increment_id),
    )
    action_sql = f"CASE {increment_id} WHEN first_increment THEN 'inserted' WHEN last_increment THEN 'updated' ELSE 'kept' END"
    return table.stored().selectExpr(
        *schemas.OFFER_PRICE.names, "readings", f"{action_sql} AS merge_action"
    )


def add_generation(
    feed: DataFrame, increment_id: int, directory: Directory, warehouse: Warehouse
) -> None:
    """Add a generation feed increment to the stored daily totals. Each ``increment_id`` is applied only once."""
    warehouse.table("generation").merge(
        generation.daily_sums(generation.readings(feed)),
        lambda stored_df, updates_df: directory.attribute_ranges(
            generation.daily_sums(_union_and_partition_by_date(stored_df, updates_df))
        ),
        increment_mark(increment_id),
    )


def _union_and_partition_by_date(
    stored_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Union and range-partition by date, so the plant-day aggregation and the sorted write share one shuffle."""
    return partition_by_range(union_all([stored_df, updates_df]), ["date"])


def increment_mark(increment_id: int) -> SourceOffset:
    return SourceOffset(f"increment {increment_id}")


def upsert_plant_days(fetched_df: DataFrame, table: StoredTable) -> None:
    """Upsert refetched plant-days into an offer or generation table. No rows are deleted."""
    conformed_df = schemas.conform_to_schema(
        fetched_df.withColumn("source", lit(FETCHED)), table.layout.schema
    )
    table.merge(
        conformed_df,
        lambda stored_df, updates_df: upsert_range_partitioned(
            stored_df, updates_df, PLANT_DAY
        ),
    )


def restate_generation(fetched_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run ``upsert_plant_days`` on the generation table and return it with this merge's ``merge_action`` per row."""
    table = warehouse.table("generation")
    join_keys = ["plant_code", "date"]
    fetched_df = materialize(fetched_df)
    existing_keys_df = partition_by_key(
        table.read(table.partitions_of(fetched_df)).select(*join_keys), join_keys
    )
    upsert_plant_days(fetched_df, table)
    actions_df = fetched_df.select(*join_keys).join(
        existing_keys_df.withColumn("merge_action", lit("replaced")), join_keys, "left"
    )
    actions_df = materialize(actions_df.fillna("inserted", "merge_action"))
    # Only rows whose source is a fetch can belong to this merge, so the rest skip the join.
    stored_df = table.stored()
    is_fetched = col("source").eqNullSafe(FETCHED)
    result_df = union_all(
        [
            stored_df.filter(~is_fetched),
            stored_df.filter(is_fetched).join(actions_df, join_keys, "left"),
        ]
    )
    result_df = result_df.fillna("kept", "merge_action")
    log.info(
        "restated %s: %s",
        table.path,
        dict(result_df.groupBy("merge_action").count().collect()),
    )
    return result_df.select(*schemas.GENERATION.names, "merge_action")


def compare_plants(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Diff stored plants against a snapshot, returning every plant code with its latest attributes and what changed.

    Plants missing from the snapshot are retained as ``absent`` because historical fact rows still reference them.
    """
    old_df, new_df = (
        df.filter("plant_code IS NOT NULL").select(
            "plant_code", struct(*_DETAILS).alias(name)
        )
        for df, name in ((stored_df, "old"), (snapshot_df, "new"))
    )
    action_sql = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'absent'
                     WHEN old = new THEN 'unchanged' ELSE 'changed' END"""
    return old_df.join(new_df, "plant_code", "full").selectExpr(
        "plant_code",
        *(f"coalesce(new, old).{name} AS {name}" for name in _DETAILS),
        f"{action_sql} AS merge_action",
        *(f"if(old != new, old.{name}, NULL) AS old_{name}" for name in _DETAILS),
    )


def merge_plants(snapshot_df: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Merge a snapshot into the plant table. Duplicate plant codes abort the commit, as they would fan out fact joins."""
    table = warehouse.table("plants", MERGED_PLANTS)
    table.overwrite(
        compare_plants(table.read(), snapshot_df),
        check=lambda df: check_unique(df, ["plant_code"]),
    )
    return table


def reassign_operators(directory: Directory, warehouse: Warehouse) -> DataFrame:
    """Re-resolve the generation table's plant codes and rewrite the monthly partitions whose plant attributes changed.

    Returns the plants whose operator changed, with the number of plant-days and the total energy reassigned.
    """
    table = warehouse.table("generation")
    changed_df = materialize(_find_relabelled_months(table, directory))
    months = table.partitions_of(changed_df)
    attributes_df = changed_df.select("plant_code", "new").distinct()

    def update_attributes(stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        joined_df = stored_df.join(lookup_df, "plant_code", "left")
        return joined_df.withColumns(
            {name: expr(f"if(new IS NULL, {name}, new.{name})") for name in _LABELS}
        )

    # The attributes are not part of the table's sort key, so a broadcast join preserves partitioning and order.
    if fits_in_bytes(DIRECTORY_BROADCAST_BYTES, attributes_df):
        partitioned = table.in_order(months)
        table.replace_partitions(
            RangePartitioned(
                update_attributes(partitioned.rows, broadcast(attributes_df)),
                partitioned.places,
            ),
            months,
        )
    else:
        table.replace_partitions(
            update_attributes(table.stored(months), attributes_df), months
        )

    return (
        changed_df.filter("old.operator != new.operator")
        .groupBy(
            "plant_code",
            expr("old.operator AS old_operator"),
            expr("new.operator AS new_operator"),
        )
        .agg(
            F.sum("plant_days").alias("plant_days"),
            F.sum("gen_actual").alias("gen_actual"),
        )
    )


def _find_relabelled_months(table: StoredTable, directory: Directory) -> DataFrame:
    """Sum days and energy per plant and month where stored attributes (``old``) differ from the directory's (``new``)."""

    def sum_measures(df: DataFrame) -> DataFrame:
        measure_cols = ("plant_days", "gen_actual")
        return df.groupBy(*df.drop(*measure_cols).columns).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    old_attributes = struct(*_LABELS).alias("old")
    month = expr(table.layout.partition).alias("date")
    daily_df = table.read().select(
        "plant_code", old_attributes, month, lit(1).alias("plant_days"), "gen_actual"
    )
    # With a broadcast join, only the changed rows are shuffled.
    resolved_df = (
        directory.broadcast.attribute(daily_df)
        if directory.broadcast
        else directory.attribute(sum_measures(daily_df))
    )
    return sum_measures(
        resolved_df.select(*daily_df.columns, struct(*_LABELS).alias("new")).filter(
            "old != new"
        )
    )


def backfill_spot(sheets_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill missing hours in the spot table from spreadsheets. Returns the table with each price's ``source``."""
    table = warehouse.table("spot_price")
    missing_df = spot.spot_from_sheets(sheets_df).join(
        table.read(), list(spot.HOUR_KEY), "left_anti"
    )
    with cached(missing_df.withColumn("source", lit("sheet"))) as backfill_df:
        counts_by_year = dict(
            backfill_df.groupBy(expr(table.layout.partition).cast("string"))
            .count()
            .collect()
        )
        # An hour whose price was withdrawn keeps its revision, so older revisions still cannot overwrite it.
        updates_df = backfill_df.join(
            table.stored(counts_by_year).drop("price", "source"),
            list(spot.HOUR_KEY),
            "left",
        )
        table.replace_partitions(
            upsert(table.stored(counts_by_year), updates_df, spot.HOUR_KEY),
            counts_by_year,
        )
    log.info(
        "hours added to %s by year: %s",
        table.path,
        dict(sorted(counts_by_year.items())),
    )
    return (
        table.stored()
        .filter("price IS NOT NULL")
        .select(*schemas.SPOT_PRICE.names, "source")
        .fillna("feed")
    )
