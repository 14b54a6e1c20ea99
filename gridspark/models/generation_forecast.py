"""Forecast each plant's actual output from its schedules and generation history.

A plant's ratio of actual to planned output is usually stable. The forecast multiplies the best
available baseline for the day (redispatch, then schedule, then recent output) by the plant's
output ratio for that kind of baseline. Ratios are medians, which makes them robust to outages.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import bool_or, col, count, expr

from gridspark.conventions import GENERATION_MEASURES, PLANT_DAY
from gridspark.functions.numbers import trailing_median
from gridspark.models.support import first_test_date
from gridspark.operators.joins import join_lookup
from gridspark.operators.partitioning import partition_by_key
from gridspark.plans.generation import daily_sums
from gridspark.plans.plants import join_plant_details
from gridspark.schemas import DOUBLE, LONG, TEXT, struct
from gridspark.storage.scratch import materialize
from gridspark.storage.tables import Layout
from gridspark.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TABLE = "models/generation_shares"
SHARES_LAYOUT = Layout(
    struct(plant_code=TEXT, gen_type=TEXT, guide_kind=TEXT, share=DOUBLE, days=LONG)
)

RECENT_DAYS = 7

# Weight of the plant-type prior, expressed in days of a plant's own history.
_TYPE_PRIOR_DAYS = 1
# Higher ratios indicate bad data and are capped when averaging by plant type.
_MAX_TYPICAL_SHARE = 2


def build_plant_histories(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Return daily generation with plant details, in size-bounded partitions keyed by plant for ``with_baseline``.

    Readings are aggregated by plant and day first, so plants with many readings do not cause skew.
    """
    return join_plant_details(
        partition_by_key(
            daily_sums(partition_by_key(readings, PLANT_DAY)), ["plant_code"]
        ),
        plants,
    )


def with_baseline(generation: DataFrame) -> DataFrame:
    """Add each plant-day's baseline (``guide``) and ``guide_kind``, without using same-day or future output.

    Days without a schedule fall into two kinds that behave differently: ``rested`` if the plant has
    been scheduled before, and ``unscheduled`` if it has not.
    """
    plant_window = Window.partitionBy("plant_code").orderBy("date")
    is_scheduled = expr("gen_redispatch > 0 OR gen_scheduled > 0")
    enriched = generation.fillna("", "gen_type").withColumns(
        {
            "recent": trailing_median("gen_actual", plant_window, RECENT_DAYS),
            "ever_scheduled": bool_or(is_scheduled).over(plant_window),
        }
    )
    return enriched.selectExpr(
        *PLANT_DAY,
        *GENERATION_MEASURES,
        "gen_type",
        """CASE WHEN gen_redispatch > 0 THEN 'redispatch' WHEN gen_scheduled > 0 THEN 'schedule'
                WHEN ever_scheduled THEN 'rested' ELSE 'unscheduled' END AS guide_kind""",
        """CASE WHEN gen_redispatch > 0 THEN gen_redispatch WHEN gen_scheduled > 0 THEN gen_scheduled
                ELSE coalesce(recent, 0) END AS guide""",
    )


def train(features: DataFrame, warehouse: Warehouse) -> None:
    """Save the median output ratio per plant and baseline kind, as a table because the model grows with plant count."""
    grouped = features.filter("guide > 0").groupBy(
        "plant_code", "gen_type", "guide_kind"
    )
    ratios = grouped.agg(
        expr("median(gen_actual / guide) AS share"), count("*").alias("days")
    )
    warehouse.table(MODEL_TABLE, SHARES_LAYOUT).overwrite(ratios)


def predict(features: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted`` using the saved model. Ratios with little or no history shrink towards the plant-type mean."""
    ratios = warehouse.table(MODEL_TABLE, SHARES_LAYOUT).read()
    type_ratio_sql = (
        f"round(avg(least(greatest(share, 0), {_MAX_TYPICAL_SHARE})), 8) AS type_share"
    )
    type_ratios = ratios.groupBy("gen_type", "guide_kind").agg(expr(type_ratio_sql))
    joined = features.join(
        ratios.drop("gen_type"), ["plant_code", "guide_kind"], "left"
    )
    joined = join_lookup(joined, type_ratios, ["gen_type", "guide_kind"], "left")
    smoothed_ratio_sql = f"(coalesce(days * share, 0) + {_TYPE_PRIOR_DAYS} * coalesce(type_share, 1)) / (coalesce(days, 0) + {_TYPE_PRIOR_DAYS})"
    return joined.selectExpr(
        *features.columns, f"guide * {smoothed_ratio_sql} AS predicted"
    )


def evaluate(predictions: DataFrame) -> Row:
    """Return the mean absolute error of the model, the schedule and the redispatch."""
    forecast_columns = ("predicted", "gen_scheduled", "gen_redispatch")
    return predictions.selectExpr(
        *(f"avg(abs({name} - gen_actual)) AS {name}" for name in forecast_columns)
    ).first()


def backtest(
    generation: DataFrame, warehouse: Warehouse, test_start: date | None = None
) -> DataFrame:
    """Train on dates before ``test_start`` and forecast the rest. The test period defaults to the last two weeks."""
    features = materialize(with_baseline(generation))
    is_test = col("date") >= (test_start or first_test_date(features))
    train(features.filter(~is_test), warehouse)
    predictions = predict(features.filter(is_test), warehouse)
    log.info("generation forecast, test MAE: %s", evaluate(predictions).asDict())
    return predictions.select(*PLANT_DAY, *GENERATION_MEASURES, "predicted")
