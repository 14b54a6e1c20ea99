"""Check queries against hand-calculated results on a small synthetic market dataset.

    spot price     31 Jan: 10, 30 (mean 20)   1 Feb: 40   2 Feb: 60   3 Feb: withdrawn
    daily offer    A: 15, 25, 35 on those three days      B: 50 on 1 Feb      "a ": 5 on 1 Feb
    generation     A: 6 of 8 on 31 Jan, 2 of 5 on 1 Feb   B: 6 of 2 on 1 Feb  X: 4 of 0 on 3 Feb

Generation is shown as actual of scheduled. A is a solar plant operated by One. B is a thermal plant
registered to Two, with an operator override to Three. X and "a " are missing from the plant master.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from gridspark import catalog
from tests.support import DEFAULT_RECEIVED_AT, assert_same_rows, day, write_raw_tables

JAN = day(1)
FEB = day(32)
D0 = day(31)
D1 = day(32)
D2 = day(33)
D3 = day(34)
UNKNOWN_OPERATOR = "SIN OPERADOR"

RAW_TABLES = {
    "spot_feed": [
        (1, "PB_Nal", "2024-01-31 00:00:00", "TX1", "4", datetime(2024, 2, 1)),
        (2, "PB_Nal", "2024-01-31 00:00:00", "TX2", "10", datetime(2024, 2, 2)),
        (3, "PB_Nal", "2024-01-31 01:00:00", "TX1", "30", datetime(2024, 2, 20)),
        (4, "PB_Nal", "2024-02-01", "TXF", "40"),
        (5, "PB_Nal", "2024-02-02", "TXF", "60"),
        (6, "PB_Nal", "2024-02-03", "TXF", None),
        (7, "PB_Int", "2024-02-03", "TXF", "n/a"),
    ],
    "spot_sheets": [("a", 1, "2024-01-31", "10.005", "29", "7")],
    "offer_feed": [
        ("A", "2024-01-31 00:00:00", "10"),
        ("A", "2024-01-31 01:00:00", "20"),
        ("A", "2024-02-01", "25"),
        ("A", "2024-02-02", "35"),
        ("B", "2024-02-01", "50"),
        ("a ", "2024-02-01", "5"),
        (None, "2024-02-01", "7"),
        ("A", "soon", "9"),
    ],
    "generation_feed": [
        ("A", "2024-01-31", "3", "4", "2"),
        ("A", "2024-01-31T00:00:00", "3.0", "4", "2"),
        ("A", "2024-02-01", "2", "5", "6"),
        ("B", "2024-02-01", "6", "2", "2"),
        ("X", "2024-02-03", "4"),
    ],
    "plant_master": [
        (1, "A", "Uno 1", "Solar", "2024-02-01"),
        (2, "B", "Viejo", "Termica"),
    ],
    "plant_registry": [
        (1, "UNO", "One", "On", "North"),
        (2, "Uno 2", "Other"),
        (3, "DOS", "Two", "Off", "South"),
    ],
    "name_aliases": [("VIEJO", "DOS"), ("NADIE", "UNO")],
    "operator_overrides": [("B", "Three")],
    "feed_replies": [
        (1, 1, "spot", date(2020, 1, 1), date(2020, 1, 31), 1, 200, "[]"),
        (2, 2, "spot", date(2020, 1, 1), date(2020, 1, 31), 1, 503),
        (3, 3, "spot", date(2020, 2, 1), date(2020, 2, 10), 1, 503),
        (4, 3, "spot", date(2020, 2, 1), date(2020, 2, 10), 2, 200, "[{}]"),
        (5, 4, "generation", date(2020, 2, 1), date(2020, 2, 10), 1, 200, "[{"),
    ],
    "report_filters": [
        (1, "spot", None, D1, ["ignored"]),
        (2, "offer", D1, D1),
        (3, "offer", None, None, ["One"]),
        (4, "generation", D1, None, [], ["Termica"]),
        (5, "generation", D0, D0),
        (6, "spot", D2, D1),
        (
            7,
            "weather",
        ),
    ],
}


def build_measure_rows(
    filter_id: int, report: str, report_date: date | None, **measures: float
) -> list[tuple]:
    return [
        (filter_id, report, report_date, measure, value)
        for measure, value in measures.items()
    ]


def build_single_plant_rows(
    filter_id: int,
    report_date: date,
    plant_code: str,
    operator: str,
    type_and_rank: tuple,
    actual: int,
    deviation: int,
) -> list:
    return [
        (filter_id, "generation_daily_total", None, report_date, actual, None),
        (
            filter_id,
            "generation_by_type",
            type_and_rank[0],
            report_date,
            actual,
            type_and_rank[1],
        ),
        (filter_id, "generation_top_operator_series", operator, report_date, actual, 1),
        (filter_id, "deviation_daily", None, report_date, deviation, None),
        (filter_id, "deviation_top_operators", operator, None, deviation, 1),
        (filter_id, "deviation_top_plants", plant_code, None, deviation, 1),
    ]


BOX_PLOT_MEASURES = (
    "min_price",
    "p25",
    "median_price",
    "avg_price",
    "p75",
    "max_price",
)

EXPECTED = {
    "spot_page": (
        "filter_id long, report string, date date, measure string, value double",
        *build_measure_rows(
            1, "summary", None, avg_price=80 / 3, max_price=40, min_price=10, days=2
        ),
        *build_measure_rows(1, "band", D0, avg_price=20, min_price=10, max_price=30),
        *build_measure_rows(1, "band", D1, avg_price=40, min_price=40, max_price=40),
        *build_measure_rows(1, "heatmap", D0, h00=10, h01=30),
        *build_measure_rows(1, "heatmap", D1, h00=40),
        *build_measure_rows(1, "monthly", JAN, **dict.fromkeys(BOX_PLOT_MEASURES, 20)),
        *build_measure_rows(1, "monthly", FEB, **dict.fromkeys(BOX_PLOT_MEASURES, 40)),
    ),
    "offer_page": (
        "filter_id long, report string, label string, date date, value long, rank int",
        (2, "operator", "One", D1, 25, None),
        (2, "type", "Solar", D1, 25, None),
        (2, "plant", "A", D1, 25, None),
        (2, "operator", "Three", D1, 50, None),
        (2, "type", "Termica", D1, 50, None),
        (2, "plant", "B", D1, 50, None),
        (2, "plant_period", "A", None, 25, None),
        (2, "plant_period", "B", None, 50, None),
        (2, "top_operator", "Three", None, 50, 1),
        (2, "top_operator", "One", None, 25, 2),
        *(
            (3, report, label, report_date, price, None)
            for report, label in (
                ("operator", "One"),
                ("type", "Solar"),
                ("plant", "A"),
            )
            for report_date, price in ((D0, 15), (D1, 25), (D2, 35))
        ),
        (3, "plant_period", "A", None, 25, None),
        (3, "top_operator", "One", None, 25, 1),
    ),
    "generation_page": (
        "filter_id long, report string, label string, date date, value double, rank int",
        *build_single_plant_rows(4, D1, "B", "Three", ("Termica", 4), 6, 4),
        *build_single_plant_rows(5, D0, "A", "One", ("Solar", 1), 6, -2),
    ),
    "report_filter_selection": (
        "filter_id long, report_page string, start_date date, end_date date, valid boolean, row_count long, days long",
        (1, "spot", D0, D1, True, 3, 2),
        (2, "offer", D1, D1, True, 3, 1),
        (3, "offer", date(2023, 8, 6), D2, True, 3, 3),
        (4, "generation", D1, D3, True, 1, 1),
        (5, "generation", D0, D0, True, 1, 1),
        (6, "spot", D2, D1, False, 0, 0),
        (7, "weather", None, None, False, 0, 0),
    ),
    "filter_options": (
        "filter_id long, facet string, value string",
        *(
            (filter_id, facet, value)
            for filter_id, *facet_options in (
                (2, ["One", "Three"], ["Solar", "Termica"], ["Uno 1", "Viejo"]),
                (3, ["One", "Three"], ["Solar"], ["Uno 1"]),
                (
                    4,
                    ["One", "Three", UNKNOWN_OPERATOR],
                    ["Solar", "Termica"],
                    ["Viejo"],
                ),
                (5, ["One"], ["Solar"], ["Uno 1"]),
            )
            for facet, values in zip(
                ("operator", "gen_type", "unit_name"), facet_options
            )
            for value in values
        ),
    ),
    "name_key_collisions": (
        "name_key string, registry_rows long, operators long, kept_operator string, plants long",
        ("UNO", 2, 2, "One", 1),
    ),
    "matching_rule_usage": (
        "rule string, applies_to string, gives string, plants long, decides long",
        ("alias", "VIEJO", "DOS", 1, 0),
        ("alias", "NADIE", "UNO", 0, 0),
        ("override", "B", "Three", 1, 1),
    ),
    "plant_code_variants": (
        "feed string, plant_code string, master_code string, row_count long",
        ("offer", "a ", "A", 1),
    ),
    "feed_quality_profile": (
        "feed string, month date, row_count long, null_keys long, null_values long, junk_values long,"
        " distinct_keys long, first_date date, last_date date, max_delay_days int",
        ("spot", JAN, 3, 0, 0, 0, 1, D0, D0, 20),
        ("spot", FEB, 4, 0, 1, 1, 2, D1, D3, 242),
        ("offer", JAN, 2, 0, 0, 0, 1, D0, D0, 243),
        ("offer", FEB, 5, 1, 0, 0, 3, D1, D2, 242),
        ("offer", None, 1, 0, 0, 0, 1, None, None, None),
        ("generation", JAN, 2, 0, 0, 0, 1, D0, D0, 243),
        ("generation", FEB, 3, 0, 0, 0, 3, D1, D3, 242),
    ),
    "feed_report_reconciliation": (
        "feed string, month date, fate string, row_count long, value_sum double",
        ("spot", JAN, "superseded", 1, 4),
        ("spot", JAN, "reported", 2, 40),
        ("spot", FEB, "reported", 2, 100),
        ("spot", FEB, "missing_number", 1, 0),
        ("spot", FEB, "other_series", 1, 0),
        ("offer", JAN, "reported", 2, 30),
        ("offer", FEB, "reported", 3, 110),
        ("offer", FEB, "unidentified_plant", 1, 5),
        ("offer", FEB, "null_key", 1, 7),
        ("offer", None, "unreadable_time", 1, 9),
        ("generation", JAN, "reported", 2, 6),
        ("generation", FEB, "reported", 2, 8),
        ("generation", FEB, "other_type", 1, 4),
    ),
    "malformed_time_rows": (
        "feed string, series string, time_text string, value_text string, received_at timestamp_ntz",
        ("offer", "A", "soon", "9", DEFAULT_RECEIVED_AT),
    ),
    "generation_before_commissioning": (
        "plant_code string, unit_name string, commissioned_on date, first_output date, early_days long,"
        " early_output double",
        ("A", "Uno 1", D1, D0, 1, 6),
    ),
    "repeated_delivery_audit": (
        "plant_code string, month date, row_count long, surplus_rows long, surplus_actual double",
        ("A", JAN, 2, 1, 3),
    ),
    "fetch_month_coverage": (
        "dataset string, window_start date, window_end date, requests long, failed long, status string",
        ("spot", date(2020, 1, 1), date(2020, 1, 31), 2, 1, "partial"),
        ("spot", date(2020, 2, 1), date(2020, 2, 10), 1, 0, "complete"),
        ("generation", date(2020, 1, 1), date(2020, 1, 31), 0, 0, "missing"),
        ("generation", date(2020, 2, 1), date(2020, 2, 10), 1, 1, "failed"),
    ),
    "spot_source_reconciliation": (
        "date date, hour int, feed_price double, sheet_price double, difference double, status string",
        (D0, 0, 10, 10.005, -0.005, "agree"),
        (D0, 1, 30, 29, 1, "differ"),
        (D0, 2, None, 7, None, "sheet_only"),
        (D1, 0, 40, None, None, "feed_only"),
        (D2, 0, 60, None, None, "feed_only"),
    ),
    "spot_revision_impact": (
        "variable string, month date, hours long, revised_hours long, mean_abs_change double, max_abs_change double",
        ("PB_Nal", JAN, 2, 1, 3, 6),
    ),
    "spot_price_as_of": (
        "date date, hour int, lag_days int, price double, tx_version string",
        (D0, 0, 2, 4, "TX1"),
        (D0, 0, 7, 10, "TX2"),
        (D0, 0, 30, 10, "TX2"),
        (D0, 1, 30, 30, "TX1"),
    ),
    "generation_mix_rollup": (
        "grain string, month date, gen_type string, operator string, plants long, gen_actual double,"
        " gen_scheduled double",
        ("operator", JAN, "Solar", "One", 1, 6, 8),
        ("operator", FEB, "Solar", "One", 1, 2, 5),
        ("operator", FEB, "Termica", "Three", 1, 6, 2),
        ("operator", FEB, None, UNKNOWN_OPERATOR, 1, 4, 0),
        ("type", JAN, "Solar", None, 1, 6, 8),
        ("type", FEB, "Solar", None, 1, 2, 5),
        ("type", FEB, "Termica", None, 1, 6, 2),
        ("type", FEB, None, None, 1, 4, 0),
        ("month", JAN, None, None, 1, 6, 8),
        ("month", FEB, None, None, 3, 12, 7),
        ("total", None, None, None, 3, 18, 15),
    ),
    "generation_by_department": (
        "month date, department string, status string, plants long, gen_actual double",
        (JAN, "North", "On", 1, 6),
        (FEB, "North", "On", 1, 2),
        (FEB, "South", "Off", 1, 6),
        (FEB, None, None, 1, 4),
    ),
    "redispatch_accuracy": (
        "month date, gen_type string, plant_days long, scheduled_error double, redispatch_error double,"
        " moved_up double, moved_down double",
        (JAN, "Solar", 1, 2, 2, 0, 4),
        (FEB, "Solar", 1, 3, 4, 1, 0),
        (FEB, "Termica", 1, 4, 4, 0, 0),
        (FEB, None, 1, 4, 4, 0, 0),
    ),
    "operator_market_concentration": (
        "month date, operators long, hhi double, top3_share double, leader string, unattributed double",
        (JAN, 1, 10_000, 1, "One", 0),
        (FEB, 2, 625 + 5625, 1, "Three", 4),
    ),
    "generation_spot_value": (
        "month date, operator string, plant_days long, priced_days long, spot_value double, deviation_value double",
        (JAN, "One", 1, 1, 120, -40),
        (FEB, "One", 1, 1, 80, -120),
        (FEB, "Three", 1, 1, 240, 160),
        (FEB, UNKNOWN_OPERATOR, 1, 0, None, None),
    ),
    "spot_rolling_stats": (
        "variable string, date date, avg_price double, day_change double, days int, rolling_avg double,"
        " rolling_stddev double",
        ("PB_Nal", D0, 20, None, 1, 20, None),
        ("PB_Nal", D1, 40, 20, 2, 30, 200**0.5),
        ("PB_Nal", D2, 60, 20, 3, 40, 20),
    ),
    "offer_spot_spread": (
        "month date, operator string, offers long, in_merit long, avg_spread double",
        (JAN, "One", 2, 2, -5),
        (FEB, "One", 2, 2, -20),
        (FEB, "Three", 1, 0, 10),
        (FEB, None, 1, 1, -35),
    ),
    "marginal_offer_by_hour": (
        "date date, hour int, price double, plants_in_merit long, plant_code string, offer_price double",
        (D0, 0, 10, 0, None, None),
        (D0, 1, 30, 1, "A", 15),
        (D1, 0, 40, 2, "A", 25),
        (D2, 0, 60, 1, "A", 35),
    ),
    "offer_spot_sensitivity": (
        "plant_code string, days long, slope double, intercept double, r2 double",
        ("A", 3, 0.5, 5, 1),
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected queries concurrently in a session with automatic broadcast joins disabled."""
    data_dir = write_raw_tables(tmp_path_factory.mktemp("small"), RAW_TABLES)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str):
        result_df = catalog.queries()[name](session, data_dir)
        return result_df.dtypes, result_df.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(answers, name):
    (expected_ddl, *expected_rows), (actual_dtypes, actual_rows) = (
        EXPECTED[name],
        answers[name].result(),
    )
    assert actual_dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(expected_ddl)
    ]
    assert_same_rows(actual_rows, expected_rows)
