"""Streaming jobs over the generation feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridspark.audits.matching import lacks_operator
from gridspark.conventions import GENERATION_MEASURES, PLANT_DAY
from gridspark.functions.numbers import total
from gridspark.operators.dedup import keep_first
from gridspark.plans.generation import daily_sums, readings, with_deviation
from gridspark.plans.plants import Directory
from gridspark.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, struct
from gridspark.storage.scratch import cached
from gridspark.storage.tables import BY_MONTH, Layout, SourceOffset
from gridspark.storage.warehouse import Warehouse, read_matching_dates
from gridspark.streaming.jobs import StreamJob

OPERATOR_DAYS_LAYOUT = Layout(
    struct(
        date=DATE,
        operator=TEXT,
        readings=LONG,
        gen_actual=DOUBLE,
        gen_scheduled=DOUBLE,
        deviation=DOUBLE,
    ),
    BY_MONTH,
)
READINGS_LAYOUT = Layout(
    struct(plant_code=TEXT, date=DATE, **dict.fromkeys(GENERATION_MEASURES, DOUBLE)),
    BY_MONTH,
    PLANT_DAY,
)
UNMATCHED_PLANTS_LAYOUT = Layout(
    struct(
        plant_code=TEXT,
        unit_name=TEXT,
        gen_type=TEXT,
        first_seen=TIMESTAMP,
        last_date=DATE,
        readings=LONG,
        gen_actual=DOUBLE,
    ),
    fold=lambda df: keep_first(df, ["plant_code"], [-col("readings")]),
)


def operator_deviation(
    feed: DataFrame, directory: Directory, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains each operator's daily actual generation, scheduled generation and deviation."""
    table, directory = (
        warehouse.table("operator_deviation", OPERATOR_DAYS_LAYOUT),
        directory.pinned(),
    )

    def sum_by_operator(df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("readings", "gen_actual", "gen_scheduled")
        )
        return with_deviation(df.groupBy("date", "operator").agg(*sums))

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        plant_days_df = directory.attribute(
            daily_sums(batch_df, count("*").alias("readings"))
        )
        table.merge(
            sum_by_operator(plant_days_df),
            lambda existing_df, updates_df: sum_by_operator(
                existing_df.union(updates_df)
            ),
            offset,
        )

    return StreamJob(readings(feed), apply_batch, table)


def distinct_readings(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that appends deduplicated readings, regardless of how often or how late they are redelivered.

    Each batch is anti-joined against the stored rows for its dates. Streaming ``dropDuplicates`` would keep a
    second copy of the full history in the state store, and shuffle every duplicate of a reading to the same task.
    """
    table = warehouse.table("generation_readings", READINGS_LAYOUT)

    def apply_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = read_matching_dates(table, incoming_df)
            join_conditions = [
                incoming_df[name].eqNullSafe(existing_df[name])
                for name in existing_df.columns
            ]
            table.append(
                incoming_df.join(existing_df, join_conditions, "left_anti"), offset
            )

    return StreamJob(readings(feed), apply_batch, table)


def unmatched_plants(
    feed: DataFrame, directory: Directory, warehouse: Warehouse
) -> StreamJob:
    """Build a job that tracks the plant codes that report generation but have no operator.

    Each batch resolves and appends only the codes it updates. All stored codes are resolved again when the job is
    built, so restarting with updated rules removes the plants that now match.
    """
    table, directory = (
        warehouse.table("unmatched_plants", UNMATCHED_PLANTS_LAYOUT),
        directory.pinned(),
    )
    plant_stats_df = (
        readings(feed, "received_at")
        .groupBy("plant_code")
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("date").alias("last_date"),
            count("*").alias("readings"),
            total("gen_actual").alias("gen_actual"),
        )
    )

    def find_unmatched(df: DataFrame) -> DataFrame:
        enriched_df = directory.enrich(df.select(*plant_stats_df.columns))
        return enriched_df.filter(lacks_operator(enriched_df)).hint("rebalance")

    if table.version():
        table.replace_partitions(find_unmatched(table.read()), table.folders())
    return StreamJob(
        plant_stats_df,
        lambda batch_df, _: table.append(find_unmatched(batch_df)),
        table,
    )
