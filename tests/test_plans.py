"""Tests for physical plan properties that query results on small datasets cannot reveal."""

import random
import re
import string
from dataclasses import replace

import pytest

from gridspark import Selection, catalog, schemas
from gridspark.analytics.generation import aggregate_by_department
from gridspark.jobs import loads
from gridspark.operators.similarity import find_fuzzy_matches
from gridspark.plans.plants import join_plant_details
from gridspark.reports import pages, saved_pages
from tests.support import day, create_dataframe

QUERIES = catalog.queries()
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


def find_table_scan(plan: str, table_name: str) -> str:
    (line,) = (
        line for line in plan.splitlines() if "FileScan" in line and table_name in line
    )
    return line


@pytest.mark.parametrize(
    "name",
    [
        "plant_operator_match",
        "offer_daily_without_outliers",
        "filter_options",
        "unmatched_name_suggestions",
        "spot_page",
    ],
)
def test_no_python_udfs_or_nested_loop_joins(spark, odd, plans_run, name):
    plans = plans_run(lambda: QUERIES[name](spark, odd.folder).collect())
    assert "Scan parquet" in plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plans
    )


def test_series_filter_is_pushed_down(odd, plan_of):
    assert "EqualTo(codigo_variable,PB_Nal)" in find_table_scan(
        plan_of(odd.spot_price.select("*")), "spot_feed"
    )


def test_lookback_filter_is_pushed_down_to_raw_feed(spark, odd, plan_of):
    scan = find_table_scan(
        plan_of(QUERIES["offer_daily"](spark, odd.folder)), "offer_feed"
    )
    assert "GreaterThanOrEqual(fecha_hora,2024-03-14)" in scan


def test_selection_is_pushed_down_to_stored_table(odd, warehouse, plan_of):
    table = warehouse.table("generation")
    table.overwrite(odd.generation)
    scan = find_table_scan(
        plan_of(Selection(start=day(60), operators=["Zeta"]).apply(table.read())),
        "generation",
    )
    assert (
        "GreaterThanOrEqual(date,2024-02-29)" in scan
        and "EqualTo(operator,Zeta)" in scan
    )


def test_daily_total_prunes_columns_and_shuffles_once(spark, odd, plan_of):
    plan = plan_of(QUERIES["generation_daily_total"](spark, odd.folder))
    assert (
        "ReadSchema: struct<codigo_planta:string,fecha:string,generacion_real_estimada:string>"
        in plan
    )
    assert plan.count("Exchange") == 1


def test_small_plant_tables_avoid_sort_merge_join(odd, plan_of):
    assert "SortMergeJoin" not in plan_of(odd.directory.enrich(odd.offer_days))


def test_large_plant_tables_are_not_broadcast(odd, plan_of, as_on_a_cluster):
    (broadcast_join,) = re.findall(
        "BroadcastHashJoin.*", plan_of(odd.directory.enrich(odd.offer_days))
    )
    assert "isnull(match_key" in broadcast_join


def test_skewed_plant_code_uses_skew_join_when_master_is_not_broadcast(
    spark, odd, plan_of, settings
):
    settings(SKEW_JOIN_CONF)
    facts = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 5 > 0, 'BIG', string(id)) AS plant_code"
    )
    joined = join_plant_details(facts, odd.plants).selectExpr(
        "sum(id)", "count(gen_type)"
    )
    assert joined.collect()[0][1] == 80_000
    assert "skew=true" in plan_of(joined)


def test_skewed_plant_name_uses_skew_join(spark, odd, plan_of, settings):
    settings(SKEW_JOIN_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    plants = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "string(id) AS plant_code", "if(id % 5 > 0, 'GEMELA', 'N' || id) AS unit_name"
    )
    regions = aggregate_by_department(
        odd.generation_readings, replace(odd.directory, plants=plants)
    )
    regions.collect()
    assert re.search(r"Join\(skew=true\) \[match_key", plan_of(regions))


def test_pages_prune_month_partitions(spark, warehouse):
    table = warehouse.table("offer_price")
    table.overwrite(
        create_dataframe(
            spark,
            schemas.OFFER_PRICE,
            [(day(n), *"ABCD", None, 1) for n in range(1, 367)],
        )
    )

    def get_input_months(df) -> list[int]:
        return sorted(
            {int(re.search(r"part=2024-(\d\d)", file)[1]) for file in df.inputFiles()}
        )

    assert get_input_months(pages.offer_reports(table)["choices"]) == [
        7,
        8,
        9,
        10,
        11,
        12,
    ]
    assert get_input_months(Selection(day(45), day(70)).apply(table)) == [2, 3]
    filters = create_dataframe(
        spark,
        "report_filters",
        [(1, "offer", day(5), day(6)), (2, "offer", day(340)), (3, "spot")],
    )
    assert get_input_months(saved_pages.build_overview({"offer": table}, filters)) == [
        1,
        12,
    ]


def test_load_scans_feed_once(spark, market_of, warehouse, rows_moved):
    feed = [("A", "2024-01-01", "1")] * 10_000 + [("A", "soon", "1")]
    market = market_of(
        offer_feed=feed,
        generation_feed=feed,
        spot_feed=[(0, "PB_Nal", *row[1:]) for row in feed],
    )
    for load in (
        lambda: loads.load_spot_price(market.raw("spot_feed"), warehouse),
        lambda: loads.load_offer_price(
            market.raw("offer_feed"), market.directory, warehouse
        ),
        lambda: loads.load_generation(
            market.raw("generation_feed"), market.directory, warehouse
        ),
    ):
        assert 10_000 < rows_moved(load)["read"] < 10_100


def test_fuzzy_match_shuffle_is_bounded_for_long_common_prefix(spark, rows_moved):
    rng = random.Random(1)
    suffixes = (
        "".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(10_000)
    )
    names = [(f"PARQUE SOLAR FOTOVOLTAICO {suffix}",) for suffix in suffixes]
    left_df = create_dataframe(spark, "a string", names[:5000])
    right_df = create_dataframe(spark, "b string", names[5000:])
    assert (
        rows_moved(lambda: find_fuzzy_matches(left_df, right_df).collect())["shuffled"]
        < 1_000_000
    )
