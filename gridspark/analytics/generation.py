"""Analyses of daily generation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    min_by,
    unix_date,
    when,
    xxhash64,
)

from gridspark.conventions import NO_OPERATOR, PLANT_DAY, SPOT_LOOKBACK_DAYS
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import total
from gridspark.operators.joins import prepare_lookup
from gridspark.operators.ordering import top_k
from gridspark.operators.runs import find_consecutive_runs
from gridspark.plans.plants import Directory, join_plant_details, with_match_key
from gridspark.storage.scratch import materialize

# 8,192 registers: 8 kB per sketch, for a standard error of about 1.2%.
SKETCH_BITS = 13


def rollup_generation_mix(generation: DataFrame) -> DataFrame:
    """Roll up energy and plant counts by month, type and operator. ``grain`` identifies the subtotal level."""
    sum_exprs = [F.sum(name).alias(name) for name in ("gen_actual", "gen_scheduled")]
    # Pre-aggregate to plant-months because a rollup replicates its input once per grain.
    plant_months = generation.groupBy(
        month_of(), "gen_type", "operator", "plant_code"
    ).agg(*sum_exprs)
    grain = "CASE grouping_id() WHEN 0 THEN 'operator' WHEN 1 THEN 'type' WHEN 3 THEN 'month' ELSE 'total' END"
    rolled_up = plant_months.rollup("month", "gen_type", "operator").agg(
        expr(grain).alias("grain"),
        count_distinct("plant_code").alias("plants"),
        *sum_exprs,
    )
    return rolled_up.select(
        "grain",
        "month",
        "gen_type",
        "operator",
        "plants",
        "gen_actual",
        "gen_scheduled",
    )


def aggregate_by_department(readings: DataFrame, directory: Directory) -> DataFrame:
    """Sum monthly output by registry department and status, joined on plant name. Both are null if unmatched."""
    registry = directory.operator_map.selectExpr(
        "name_key AS match_key", "department", "status"
    )
    matched_plants = with_match_key(directory.plants, directory.aliases).join(
        prepare_lookup(registry), "match_key"
    )
    plant_months = readings.groupBy(month_of(), "plant_code").agg(
        total("gen_actual").alias("gen_actual")
    )
    by_department = join_plant_details(plant_months, matched_plants).groupBy(
        "month", "department", "status"
    )
    return by_department.agg(
        count("*").alias("plants"), F.sum("gen_actual").alias("gen_actual")
    )


def redispatch_accuracy(generation: DataFrame) -> DataFrame:
    """Compute both schedules' mean absolute error and the upward and downward redispatch, per month and type."""
    agg_exprs = (
        "count(*) AS plant_days",
        "avg(abs(gen_actual - gen_scheduled)) AS scheduled_error",
        "avg(abs(gen_actual - gen_redispatch)) AS redispatch_error",
        "sum(greatest(gen_redispatch - gen_scheduled, 0)) AS moved_up",
        "sum(greatest(gen_scheduled - gen_redispatch, 0)) AS moved_down",
    )
    return generation.groupBy(month_of(), "gen_type").agg(*map(expr, agg_exprs))


def find_idle_periods(plant_days: DataFrame) -> DataFrame:
    """Find each plant's runs of consecutive days without output, with the total energy scheduled per run."""
    idle_days = plant_days.filter("gen_actual <= 0")
    return find_consecutive_runs(
        idle_days, ["plant_code"], unix_date("date"), {"gen_scheduled": F.sum}
    ).selectExpr(
        "plant_code",
        "date_from_unix_date(first) AS start_date",
        "date_from_unix_date(last) AS end_date",
        "length AS days",
        "gen_scheduled",
    )


def compute_market_concentration(generation: DataFrame) -> DataFrame:
    """Compute the monthly Herfindahl-Hirschman index and top-three share among operators with positive output.

    Energy with no operator is excluded from market shares and reported as ``unattributed``.
    """
    monthly = materialize(
        generation.groupBy(month_of(), "operator").agg(
            F.sum("gen_actual").alias("energy")
        )
    )
    is_unattributed = col("operator") == NO_OPERATOR
    output = when(~is_unattributed & (col("energy") > 0), col("energy"))
    totals = monthly.groupBy("month").agg(
        count(output).alias("operators"),
        F.sum(output).alias("market"),
        F.sum(output * output).alias("squares"),
        F.sum(when(is_unattributed, col("energy")).otherwise(0.0)).alias(
            "unattributed"
        ),
    )
    top3 = top_k(
        monthly.filter(output.isNotNull()), ["-energy", "operator"], 3, by=["month"]
    )
    top3_stats = top3.groupBy("month").agg(
        F.sum("energy").alias("top3"), min_by("operator", "rank").alias("leader")
    )
    return totals.join(top3_stats, "month").selectExpr(
        "month",
        "operators",
        "10000 * squares / market / market AS hhi",
        "top3 / market AS top3_share",
        "leader",
        "unattributed",
    )


def spot_value(generation: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Value each operator's monthly output and deviation at the daily ``avg_price``. Unpriced days add no value."""
    operator_days = generation.groupBy("date", "operator").agg(
        count("*").alias("plants"),
        F.sum("gen_actual").alias("output"),
        expr("sum(gen_actual - gen_scheduled) AS deviation"),
    )
    agg_exprs = (
        "sum(plants) AS plant_days",
        "sum(if(avg_price IS NULL, 0, plants)) AS priced_days",
        "sum(output * avg_price) AS spot_value",
        "sum(deviation * avg_price) AS deviation_value",
    )
    return (
        operator_days.join(daily_prices, "date", "left")
        .groupBy(month_of(), "operator")
        .agg(*map(expr, agg_exprs))
    )


def estimate_active_plants(
    readings: DataFrame, plants: DataFrame, days: int = SPOT_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct generating plants per type, for each date and for that date plus the preceding ``days``.

    Each day's plants are stored as a HyperLogLog sketch, so the lookback merges 31 sketches instead of
    counting every plant 31 times.
    """
    active_days = readings.filter("gen_actual > 0").groupBy(*PLANT_DAY).count()
    sketches = (
        join_plant_details(active_days, plants)
        .groupBy("date", "gen_type")
        .agg(
            F.sum("count").alias("readings"),
            hll_sketch_agg(xxhash64("plant_code"), SKETCH_BITS).alias("day"),
        )
    )
    lookback = (
        Window.partitionBy("gen_type").orderBy(unix_date("date")).rangeBetween(-days, 0)
    )
    # An unmerged sketch's estimate depends on update order; union it with itself to remove that dependency.
    estimates = (
        f"hll_sketch_estimate(hll_union({span}, {span})) AS plants_{span}"
        for span in ("day", "lookback")
    )
    merged = sketches.withColumn("lookback", hll_union_agg("day").over(lookback))
    return merged.selectExpr("date", "gen_type", "readings", *estimates)
