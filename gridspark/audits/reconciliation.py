"""Feed-to-report reconciliation: whether each raw row is reported, and if not, which rule excludes it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit

from gridspark.conventions import MAIN_TYPES, NATIONAL_SERIES
from gridspark.functions.dates import month_of
from gridspark.functions.numbers import total
from gridspark.functions.parsing import parse_date, parse_number
from gridspark.operators.joins import join_lookup
from gridspark.operators.reshape import union_all
from gridspark.plans.plants import Directory
from gridspark.plans.spot import latest_national

_INVALID_KEY_CASES = (
    "WHEN month IS NULL THEN 'unreadable_time' WHEN plant_code IS NULL THEN 'null_key'"
)
_MISSING_NUMBER_CASE = "WHEN missing THEN 'missing_number'"
_RELATIVE_TOLERANCE = 1e-9


def summarize_row_outcomes(
    spot_feed: DataFrame,
    offer_feed: DataFrame,
    generation_feed: DataFrame,
    directory: Directory,
) -> DataFrame:
    """Count rows and sum values by ``feed``, ``month`` and ``fate`` (first matching exclusion, or ``reported``)."""
    latest_revisions = latest_national(spot_feed).select(
        "seq", lit(True).alias("stands")
    )
    flagged_spot = join_lookup(spot_feed, latest_revisions, ["seq"], "left")
    spot = _preaggregate_feed(
        flagged_spot, "codigo_variable", "fecha_hora", "valor", "stands"
    )
    offers = directory.enrich(
        _preaggregate_feed(offer_feed, "codigo_planta", "fecha_hora", "valor")
    )
    generation = directory.enrich(
        _preaggregate_feed(
            generation_feed, "codigo_planta", "fecha", "generacion_real_estimada"
        )
    )

    spot_cases = f"WHEN plant_code != '{NATIONAL_SERIES}' THEN 'other_series' WHEN stands IS NULL THEN 'superseded'"
    unidentified_case = "WHEN operator IS NULL OR gen_type IS NULL OR unit_name IS NULL THEN 'unidentified_plant'"
    other_type_case = f"WHEN (gen_type IN {MAIN_TYPES}) IS NOT TRUE THEN 'other_type'"

    def aggregate_by_outcome(feed_name: str, df: DataFrame, *cases: str) -> DataFrame:
        outcome = expr(
            f"CASE {_INVALID_KEY_CASES} {' '.join(cases)} ELSE 'reported' END AS fate"
        )
        grouped = df.groupBy(lit(feed_name).alias("feed"), "month", outcome)
        return grouped.agg(
            F.sum("row_count").alias("row_count"), total("value_sum").alias("value_sum")
        )

    return (
        aggregate_by_outcome("spot", spot, spot_cases, _MISSING_NUMBER_CASE)
        .union(
            aggregate_by_outcome(
                "offer", offers, _MISSING_NUMBER_CASE, unidentified_case
            )
        )
        .union(
            aggregate_by_outcome(
                "generation", generation, _MISSING_NUMBER_CASE, other_type_case
            )
        )
    )


def find_total_mismatches(
    outcomes: DataFrame, spot_price: DataFrame, generation: DataFrame
) -> DataFrame:
    """Find months where a clean table's ``stored`` total differs from the total in ``summarize_row_outcomes``."""

    def unpivot_measures(df: DataFrame, side: str, **measures: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', double({expression})" for name, expression in measures.items()
        )
        return df.selectExpr(
            "month", f"stack({len(measures)}, {stack_args}) AS (measure, {side})"
        )

    is_reported = "fate = 'reported'"
    is_main_type = f"gen_type IN {MAIN_TYPES}"
    spot_outcomes = outcomes.filter(f"feed = 'spot' AND {is_reported}")
    gen_outcomes = outcomes.filter(
        "feed = 'generation' AND fate IN ('reported', 'other_type')"
    )
    stored_spot, stored_gen = (
        df.withColumn("month", month_of()) for df in (spot_price, generation)
    )
    measure_dfs = [
        unpivot_measures(
            spot_outcomes, "expected", spot_hours="row_count", spot_prices="value_sum"
        ),
        unpivot_measures(stored_spot, "stored", spot_hours="1", spot_prices="price"),
        unpivot_measures(
            gen_outcomes,
            "expected",
            all_output="value_sum",
            main_types=f"if({is_reported}, value_sum, 0)",
        ),
        unpivot_measures(
            stored_gen,
            "stored",
            all_output="gen_actual",
            main_types=f"if({is_main_type}, gen_actual, 0)",
        ),
    ]
    totals = (total(side).alias(side) for side in ("expected", "stored"))
    monthly_totals = union_all(measure_dfs).groupBy("measure", "month").agg(*totals)
    return monthly_totals.filter(
        f"abs(expected - stored) > {_RELATIVE_TOLERANCE} * greatest(abs(expected), 1)"
    )


def _preaggregate_feed(
    feed: DataFrame, key_column: str, time_column: str, value_column: str, *flags: str
) -> DataFrame:
    """Aggregate rows with the same outcome before the plant lookup, to avoid skew on the join key."""
    columns = {
        "plant_code": feed[key_column],
        "month": month_of(parse_date(time_column)),
        "value": parse_number(value_column),
    }
    parsed = feed.withColumns(columns)
    grouped = parsed.groupBy(
        "plant_code", "month", isnull("value").alias("missing"), *flags
    )
    return grouped.agg(count("*").alias("row_count"), F.sum("value").alias("value_sum"))
