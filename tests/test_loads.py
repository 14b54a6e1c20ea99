import json
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridspark.audits import reconciliation
from gridspark.errors import EmptyInput, MalformedTimes, SchemaMismatch
from gridspark.jobs import fetches, loads
from gridspark.plans.plants import Directory, resolve_codes
from gridspark.schemas import RAW
from tests.support import assert_same_rows, day, create_dataframe

RAW_TABLES = {
    "spot_feed": [(1, "PB_Nal", "2024-01-01", "TX1", "5")],
    "offer_feed": [
        ("A", "2024-01-01", "10"),
        ("A", "2024-01-01 05:00:00", "20"),
        ("X", "2024-01-02", "n/a"),
    ],
    "generation_feed": [
        ("A", "2024-01-01", "4"),
        ("A", "2024-01-01", "6"),
        ("X", "2024-01-02", None, "1"),
    ],
    "plant_master": [(1, "A", " Río 1 ", "Solar", "2020-01-01")],
    "plant_registry": [(1, "RIO", "Op")],
}


class TestSpotLoad:
    @pytest.fixture
    def feed(self, spark):
        rows = [
            (1, "PB_Nal", "2024-01-01T00:00:00", "TXR", "30"),
            (2, "PB_Nal", "2024-01-01 00:00:00", "TXF", "20"),
            (3, "PB_Nal", "2024-01-01 01:00:00", "TX1", "10"),
            (4, "PB_Nal", "2024-01-01 01:00:00", "TX2", "n/a"),
            (5, "PB_NAL", "2024-01-01 02:00:00", "TX1", "1"),
            (6, "PB_Nal", "soon", "TX1", "1"),
            (7, "PB_Nal", None, "TX1", "1"),
        ]
        return create_dataframe(spark, "spot_feed", rows)

    def test_reports_input_and_output_metrics(self, feed, warehouse, caplog):
        report = loads.load_spot_price(feed, warehouse)
        assert_same_rows(report.table.read(), [(day(1), 0, 30)])
        assert tuple(report.source) == (7, 1, 1, "soon")
        assert tuple(report.stored) == (1, day(1), day(1), None)
        (bad_records_path,) = Path(warehouse.path("problems")).iterdir()
        assert "malformed time" in caplog.text and str(bad_records_path) in caplog.text
        assert_same_rows(
            feed.sparkSession.read.parquet(str(bad_records_path)),
            feed.filter("seq = 6").selectExpr("*", "1"),
        )

    def test_invalid_input_leaves_table_unchanged(self, feed, warehouse):
        table = loads.load_spot_price(
            feed.filter("seq != 6"), warehouse, strict=True
        ).table
        files_before = sorted(Path(table.path).rglob("*"))
        for invalid_df, expected_error in (
            (feed, MalformedTimes),
            (feed.limit(0), EmptyInput),
            (feed.drop("tx_version"), SchemaMismatch),
            (feed.withColumn("valor", feed.seq), SchemaMismatch),
        ):
            with pytest.raises(expected_error):
                loads.load_spot_price(invalid_df, warehouse, strict=True)
        assert sorted(Path(table.path).rglob("*")) == files_before


def test_later_sheet_only_fills_missing_values(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "gridspark")
    sheet_rows = [
        ("c", 1, "2024-01-01", "9", "9"),
        ("b", 1, "2024-01-01", "7", "7"),
        ("a", 2, "2024-01-01", " ", "1"),
    ]
    report = loads.load_spot_sheets(
        create_dataframe(spark, "spot_sheets", sheet_rows), warehouse
    )
    assert_same_rows(report.table.read(), [(day(1), 0, 7), (day(1), 1, 1)])
    assert "first rows: 2024-01-01 00h 7.0; 2024-01-01 01h 1.0" in caplog.text


def test_retains_fact_rows_for_unmatched_plants(market_of):
    market = market_of(**RAW_TABLES)
    expected_offers = [
        (day(1), "Op", "A", "Río 1", "Solar", day(-1460), 15),
        (day(2), None, "X", None, None, None, None),
    ]
    expected_generation = [
        (day(1), "Op", "A", "Río 1", "Solar", 10, 0, 0),
        (day(2), "SIN OPERADOR", "X", None, None, 0, 1, 0),
    ]
    assert_same_rows(market.offer_price, expected_offers)
    assert_same_rows(market.generation, expected_generation)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_match_precedence_is_override_then_alias_then_name(
    odd, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    resolved_rows = resolve_codes(odd.directory, odd.raw("offer_feed")).collect()
    assert len(resolved_rows) == len({row.plant_code for row in resolved_rows})
    assert {
        row.plant_code: (row.match_key, row.operator, row.matched_by)
        for row in resolved_rows
    }.items() >= {
        "00731": ("NORTE CC", "Árbol", "name"),
        "FORCED": ("NORTE CC", "Zeta", "override"),
        "STRAY": (None, "Árbol", "override"),
        "ALIAS": ("NUEVA", "SIN OPERADOR", "alias"),
        "TWIN1": ("GEMELA", "zeta", "name"),
        "ORPHAN": ("HUERFANA", None, "none"),
        "TYPO": ("GEMELO", None, "none"),
        "NONAME": (None, "ANONIMA", "name"),
        "UNKNOWN": (None, "ANONIMA", "name"),
    }.items()


def test_directory_accepts_inline_rules(odd):
    directory = Directory.with_rules(
        odd.plants, odd.operator_map, aliases={"GEMELO": "GEMELA"}, overrides={}
    )
    resolved_df = resolve_codes(directory).filter("plant_code IN ('TYPO', 'FORCED')")
    assert_same_rows(
        resolved_df.select("operator", "matched_by"),
        [("zeta", "alias"), ("Árbol", "name")],
    )


class TestFetch:
    def replies(self, spark, dataset, *bodies):
        rows = [
            (index, index, dataset, None, None, 1, 200, body)
            for index, body in enumerate(bodies)
        ]
        return create_dataframe(spark, "feed_replies", rows)

    def test_weights_responses_equally_and_skips_malformed_ones_entirely(
        self, spark, market_of, warehouse
    ):
        def build_body(*offers: tuple[str, int]) -> str:
            return json.dumps(
                [
                    {"CodigoPlanta": "A", "FechaHora": timestamp, "Valor": value}
                    for timestamp, value in offers
                ]
            )

        offer_date = "2024-01-01"
        bodies = (
            build_body((offer_date, 10), (offer_date, 10)),
            build_body((offer_date, 40)),
            build_body((offer_date, 99), ("soon", 99)),
            "<html>",
        )
        directory = market_of(**RAW_TABLES).directory
        report = fetches.load_offer_price(
            self.replies(spark, "offer", *bodies), directory, warehouse
        )
        assert report.table.read().first().offer_price == 25
        skip_reasons = {
            row.request_id: row.problem for row in report.problems["requests"].logged
        }
        assert skip_reasons == {
            2: "malformed FechaHora",
            3: "not a whole JSON array of objects",
        }

    def test_raises_when_no_records_are_fetched(self, spark, warehouse):
        with pytest.raises(EmptyInput):
            fetches.load_spot_price(
                self.replies(spark, "spot", "[]", "", "{}"), warehouse
            )
        with pytest.raises(EmptyInput):
            fetches.load_plants(self.replies(spark, "plants", "", "[{"), warehouse)
        assert [folder.name for folder in Path(warehouse.folder).iterdir()] == [
            "problems"
        ]

    @pytest.mark.parametrize("count", [1, 50])
    def test_writes_all_failed_attempts_to_warehouse(self, spark, warehouse, count):
        responses_df = self.replies(spark, "plants", "[{}]", *[""] * count)
        failed_attempts = fetches.load_plants(responses_df, warehouse).problems[
            "attempts"
        ]
        assert failed_attempts.full_list.startswith(warehouse.folder)
        assert (
            spark.read.parquet(failed_attempts.full_list).count()
            == failed_attempts.count
            == count
        )


def test_reconciliation_detects_missing_rows(odd):
    outcomes_df = reconciliation.summarize_row_outcomes(
        *map(odd.raw, ("spot_feed", "offer_feed", "generation_feed")), odd.directory
    )
    incomplete_df = odd.generation.filter(
        "NOT (plant_code = 'UNKNOWN' AND month(date) = 9)"
    )
    mismatches_df = reconciliation.find_total_mismatches(
        outcomes_df, odd.spot_price, incomplete_df
    )
    assert_same_rows(
        mismatches_df.select("measure", "month"), [("all_output", day(245))]
    )
