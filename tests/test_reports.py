import logging

import pytest

from gridspark import Selection, schemas
from gridspark.reports import generation, offers, pages, queries, spot
from tests.support import assert_same_rows, day, create_dataframe, in_order


def offer(day_number, operator, plant_code, price, gen_type="Solar"):
    return (
        day(day_number),
        operator,
        plant_code,
        plant_code.lower(),
        gen_type,
        None,
        price,
    )


def output(day_number, operator, plant_code, actual, scheduled=0, gen_type="Solar"):
    return (
        day(day_number),
        operator,
        plant_code,
        plant_code.lower(),
        gen_type,
        actual,
        scheduled,
        0,
    )


class TestSpot:
    def test_summary_of_empty_input(self, spark):
        assert in_order(
            spot.summary(create_dataframe(spark, schemas.SPOT_PRICE, []))
        ) == [(None, None, None, 0, *[None] * 4)]

    def test_summary_averages_hours_and_monthly_distribution_averages_days(self, spark):
        prices = [(day(1), 0, 1000), (day(1), 1, 1000), (day(2), 0, 4000)]
        reports = pages.spot_reports(
            create_dataframe(spark, schemas.SPOT_PRICE, prices)
        )
        labels = ("2,000.00", "4,000.00", "1,000.00")
        assert in_order(reports["summary"]) == [
            (2000, 4000, 1000, 2, day(2), *labels, day(2))
        ]
        assert reports["monthly_distribution"].first().avg_price == 2500

    def test_last_available_date_ignores_selection_and_null_prices(
        self, spark, warehouse
    ):
        table = warehouse.table("spot_price")
        table.overwrite(
            create_dataframe(
                spark,
                schemas.SPOT_PRICE,
                [(day(0), 0, 1), (day(9), 0, 1), (day(400), 0, None)],
            )
        )
        summary = pages.spot_reports(table, Selection(end=day(0)))["summary"].first()
        assert (summary.last_date, summary.last_available_date) == (day(0), day(9))

    @pytest.mark.parametrize(
        ("start", "end", "first", "last"),
        [(1, 50, 20, 50), (45, 50, 45, 50), (1, 120, 90, 99)],
    )
    def test_heatmap_lookback_is_anchored_to_selected_end_date(
        self, spark, start, end, first, last
    ):
        df = create_dataframe(
            spark, schemas.SPOT_PRICE, [(day(n), 5, 1) for n in range(1, 100)]
        )
        heatmap = pages.spot_reports(df, Selection(day(start), day(end)))[
            "hour_heatmap"
        ]
        assert in_order(heatmap.select("date", "h04", "h05")) == [
            (day(n), None, 1) for n in range(first, last + 1)
        ]


class TestOffers:
    @pytest.fixture
    def table(self, spark):
        rows = [
            offer(1, "A", "A1", 10),
            offer(1, "A", "A2", 10),
            offer(2, "A", "A1", 40),
        ]
        rows.append(offer(1, "B", "B1", 22.5, "Eolica"))
        return create_dataframe(
            spark,
            schemas.OFFER_PRICE,
            [*rows, offer(2, "C", "C1", None, "Otro"), offer(2, None, "X1", 99)],
        )

    def test_offer_page_reports(self, table):
        reports = {
            title: in_order(result)
            for title, result in pages.offer_reports(table).items()
        }
        assert reports["operator_matrix"] == [
            ("A", 10, 40),
            ("B", 22, None),
            ("C", None, None),
        ]
        assert reports["top_operators"] == [(1, "B", 22), (2, "A", 20), (3, "C", None)]
        assert reports["type_matrix"] == [("Eolica", 22, None), ("Solar", 10, 40)]
        assert reports["plant_matrix"][0] == ("A", "Solar", "A1", "a1", 25, 10, 40)
        assert [row[2] for row in reports["plant_matrix"]] == ["A1", "B1", "A2", "C1"]
        assert [row[1] for row in reports["plant_series"]] == [
            "b1",
            "c1",
            "a1",
            "a1",
            "a2",
        ]

    def test_filter_options_cascade(self, table):
        reports = pages.offer_reports(
            table,
            Selection(operators=["A", "B"], gen_types=["Eolica"], unit_names=["none"]),
        )
        types = [("gen_type", "Eolica"), ("gen_type", "Solar")]
        operators = [("operator", name) for name in "ABC"]
        assert in_order(reports.pop("choices")) == [
            *types,
            *operators,
            ("unit_name", "b1"),
        ]
        assert all(result.isEmpty() for result in reports.values())

    def test_lookback_is_anchored_to_unfiltered_max_date(self, spark):
        rows = [
            offer(19, "A", "A1", 1),
            offer(20, "A", "A1", 2),
            offer(200, None, "X1", 3),
        ]
        selected = Selection(end=day(100), operators=["A"]).apply(
            create_dataframe(spark, schemas.OFFER_PRICE, rows), 180
        )
        assert in_order(selected) == [rows[1]]

    def test_outliers_are_detected_within_selection(self, spark):
        df = create_dataframe(
            spark,
            schemas.OFFER_PRICE,
            [offer(n, "A", "A1", 9 if n > 4 else 1) for n in range(1, 9)],
        )
        counts = [
            offers.plant_days(
                Selection(end=day(end)).apply(df), drop_outliers=True
            ).count()
            for end in (5, 8)
        ]
        assert counts == [4, 8]


class TestGeneration:
    def test_other_types_are_included_in_total_but_not_type_breakdown(self, spark):
        actual_by_type = {"Termica": 1, "Solar": 5, "Otro": 3, None: 2}
        rows = [
            output(1, "A", f"P{actual}", actual, gen_type=gen_type)
            for gen_type, actual in actual_by_type.items()
        ]
        df = create_dataframe(spark, schemas.GENERATION, rows)
        reports = pages.generation_reports(df)
        assert (
            in_order(reports["daily_total"])
            == in_order(reports["daily_deviation"])
            == [(day(1), 11)]
        )
        assert in_order(reports["by_type"]) == [
            (day(1), "Solar", 1, 5),
            (day(1), "Termica", 4, 1),
        ]

    def test_rankings(self, spark):
        rows = [output(1, "A", "A1", 10), output(2, "A", "A1", 0, 10)]
        rows += [output(1, "B", "B1", 10, 13), output(1, "C", "C1", 2)]
        df = create_dataframe(spark, schemas.GENERATION, rows)
        assert in_order(generation.top_deviating_operators(df)) == [
            (1, "B", -3),
            (2, "C", 2),
            (3, "A", 0),
        ]
        assert in_order(generation.top_deviating_plants(df, k=1)) == [
            (1, "B1", "b1", -3, 3)
        ]
        assert_same_rows(
            generation.top_operator_series(df, k=1),
            [(day(1), "A", 1, 10), (day(2), "A", 1, 0)],
        )
