import json
from datetime import date, timedelta
from unittest.mock import MagicMock
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gridspark.errors import FetchFailed
from gridspark.operators.reshape import union_all
from gridspark.sources import http, remote, replies
from tests.support import assert_same_rows, create_dataframe, in_order

NO_DELAY_RETRIES = http.Retries(attempts=3, pause_seconds=0)


def reply(reply_id, body, status=200, dataset="offer", request_id=None):
    return (
        reply_id,
        reply_id if request_id is None else request_id,
        dataset,
        None,
        None,
        1,
        status,
        body,
    )


@pytest.mark.parametrize("datasets", [(), replies.DATASETS])
def test_non_blank_body_must_be_complete_json_array_of_objects(spark, datasets):
    valid = {
        "[]": 0,
        ' [{"Valor": 1}, {}]\n': 2,
        '[{"Valor": {"a": [1]}}]': 1,
        None: 0,
        "": 0,
        " \n\t": 0,
    }
    # Synthetic data: bodies that are truncated or are not JSON arrays of objects.
    invalid = [
        '[{"Valor": 1}',
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}],null]",
        '[]},{"seal":0}]',
    ]
    invalid += [
        "{}",
        "[1]",
        "[{}, null]",
        "[[]]",
        "null",
        '[{}],"x":[]',
        '[{}],"items":[]',
    ]
    invalid += [
        "[{'Valor': 1}]",
        '[{"Valor": NaN}]',
        '[{"Other": tru}]',
        "[{},]",
        '[""]',
        '""',
        "<html></html>",
    ]
    bodies = [*valid, *invalid]
    validated_df = replies.validate_replies(
        create_dataframe(spark, "feed_replies", map(reply, range(99), bodies)), datasets
    )
    outcomes = replies.request_outcomes(replies.settle_requests(validated_df))
    assert {
        bodies[row.request_id]: row.records for row in outcomes.collect()
    } == valid | dict.fromkeys(invalid)


def test_invalid_replies_have_rejection_reason(spark):
    rows = [
        reply(1, "[]", 429),
        reply(2, None, None),
        reply(3, " ", dataset="plants"),
        reply(4, "{}"),
    ]
    rows.append(reply(5, "[]", 399))
    invalid_df = replies.unusable_replies(
        replies.validate_replies(create_dataframe(spark, "feed_replies", rows))
    )
    expected = [
        (1, "HTTP 429"),
        (2, "no answer"),
        (3, "blank body"),
        (4, "not a whole JSON array of objects"),
    ]
    assert_same_rows(invalid_df.select("reply_id", "problem"), expected)


def test_uses_first_valid_reply_and_preserves_record_order(spark):
    body = '[{"CodigoPlanta": "\\u00d1", "Valor": 1e2}, {"Valor": "x", "FechaHora": "2024-01-01"}, {"Valor": " 3"}]'
    rows = [
        reply(9, '[{"Valor": 9}]', request_id=0),
        reply(4, body, request_id=0),
        reply(2, "[", request_id=0),
    ]
    resolved_df = replies.settle_requests(
        replies.validate_replies(
            create_dataframe(spark, "feed_replies", rows), replies.TIME_SERIES_DATASETS
        )
    )
    records = replies.extract_typed_records(resolved_df).selectExpr(
        "reply_id", "record_no", "series", "date(record_time)", "value"
    )
    assert_same_rows(
        records,
        [
            (4, 1, "Ñ", None, 100),
            (4, 2, None, date(2024, 1, 1), None),
            (4, 3, None, None, 3),
        ],
    )


def test_reads_json_payload_files(spark, tmp_path):
    (tmp_path / "1.json").write_text('[{"Valor": 1},\n {"CodigoPlanta": "00731"}]')
    (tmp_path / "2.json").write_text(" \n")
    records = replies.read_json_records(spark, str(tmp_path), "offer")
    assert_same_rows(
        records, [("1.json", 1, None, None, "1"), ("1.json", 2, None, "00731", None)]
    )

    (tmp_path / "3.json").write_text("[{")
    with pytest.raises((PySparkException, Py4JJavaError), match="3.json"):
        replies.read_json_records(spark, str(tmp_path), "offer").collect()


class TestRemote:
    def test_windows_align_to_month_start_and_clip_to_end_date(self, spark):
        requests = remote.plan_requests(
            spark, "offer", date(2023, 12, 15), date(2024, 3, 10)
        )
        assert in_order(
            requests.selectExpr("string(start_date)", "string(end_date)")
        ) == [
            ("2023-12-01", "2023-12-31"),
            ("2024-01-01", "2024-01-31"),
            ("2024-02-01", "2024-02-29"),
            ("2024-03-01", "2024-03-10"),
        ]

    @settings(max_examples=3, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.tuples(
                st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(0, 800)
            ),
            min_size=30,
        )
    )
    def test_windows_have_no_gaps_or_overlaps(self, spark, ranges):
        rows = [
            (i, start, start + timedelta(days))
            for i, (start, days) in enumerate(ranges)
        ]
        windows = remote.explode_month_windows(
            create_dataframe(spark, "at int, start date, end date", rows),
            "start",
            "end",
        )
        covered_dates = windows.selectExpr(
            "at", "explode(sequence(window_start, window_end))"
        )
        expected = [
            (i, end - timedelta(n))
            for i, start, end in rows
            for n in range((end - start).days + start.day)
        ]
        assert_same_rows(covered_dates, expected)

    @pytest.mark.parametrize("start", [date(2024, 5, 1), date(2024, 3, 11)])
    def test_reversed_date_range_plans_no_requests(self, spark, start):
        assert (
            remote.plan_requests(spark, "offer", start, date(2024, 3, 10)).count() == 0
        )

    @pytest.fixture
    def flaky_service(self, tmp_path):
        """Return a fake transport: January succeeds on the first attempt, February on the third, March always fails."""

        def fake_transport(request, attempt):
            month = request["start_date"].month
            with (tmp_path / "calls").open("a") as call_log:
                call_log.write(f"{month}.{attempt} ")
            if month == 1 or (month, attempt) == (2, 3):
                return 200, json.dumps([{"FechaHora": str(request["end_date"])}])
            return [(None, None), (200, '[{"Fecha'), (503, "[]")][attempt - 1]

        return fake_transport

    def test_skips_failed_months_without_duplicate_calls(
        self, spark, flaky_service, tmp_path
    ):
        feed = remote.read_feed(
            spark,
            flaky_service,
            "offer",
            end=date(2024, 3, 5),
            retries=NO_DELAY_RETRIES,
            on_error="skip",
        )
        assert feed.count() == 2
        assert in_order(feed.orderBy(*replies.ARRIVAL_ORDER).select("fecha_hora")) == [
            ("2024-01-31",),
            ("2024-02-29",),
        ]
        assert sorted((tmp_path / "calls").read_text().split()) == [
            "1.1",
            "2.1",
            "2.2",
            "2.3",
            "3.1",
            "3.2",
            "3.3",
        ]

    def test_failed_month_raises_by_default(self, spark, flaky_service):
        with pytest.raises(FetchFailed, match="2024-03-01"):
            remote.read_feed(
                spark,
                flaky_service,
                "offer",
                end=date(2024, 3, 5),
                retries=NO_DELAY_RETRIES,
            )

    def test_ids_do_not_collide_across_datasets(self, spark, flaky_service):
        datasets = ["spot", "offer"]
        requests = (
            remote.plan_requests(spark, name, date(2024, 1, 1), date(2024, 3, 5))
            for name in datasets
        )
        replies_df = union_all(
            remote.fetch_replies(df, flaky_service, NO_DELAY_RETRIES) for df in requests
        )
        assert (
            replies_df.select("reply_id").distinct().count() == replies_df.count() == 14
        )
        outcomes = replies.request_outcomes(
            remote.resolve_fetched_replies(replies_df, datasets, "skip")
        )
        expected = [
            (name, *month)
            for name in datasets
            for month in enumerate(("ok", "ok", "failed"), 1)
        ]
        assert_same_rows(
            outcomes.selectExpr("dataset", "month(start_date)", "outcome"), expected
        )
        assert (
            remote.resolve_fetched_replies(
                replies_df.filter("month(start_date) < 3"), datasets, "fail"
            ).count()
            == 4
        )
        with pytest.raises(FetchFailed, match="2 requests failed"):
            remote.resolve_fetched_replies(replies_df, datasets, "fail")

    def test_blank_snapshot_is_retried(self, spark):
        def fake_transport(_, attempt):
            return 200, "" if attempt == 1 else '[{"CodigoPlanta": "NA"}]'

        assert (
            remote.read_feed(spark, fake_transport, "plants", retries=NO_DELAY_RETRIES)
            .first()
            .codigo_planta
            == "NA"
        )


class TestHttp:
    TRANSPORT = http.HttpTransport("https://service.invalid/data", timeout_seconds=5)
    MONTH = {
        "dataset": "spot",
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 1, 31),
    }

    def test_sends_expected_post_request(self, monkeypatch):
        urlopen = MagicMock()
        urlopen.return_value.__enter__.return_value = MagicMock(
            status=200, read="ñ".encode
        )
        monkeypatch.setattr(http.request, "urlopen", urlopen)
        assert self.TRANSPORT(self.MONTH, 1) == (200, "ñ")
        (request,), kwargs = urlopen.call_args
        query = "datasetId=EC6945&startDate=2024-01-01&endDate=2024-01-31"
        assert request.full_url == f"https://service.invalid/data?{query}"
        assert (request.get_method(), request.data, kwargs) == (
            "POST",
            b"[]",
            {"timeout": 5},
        )

    def test_snapshot_request_omits_date_parameters(self):
        assert self.TRANSPORT.prepare(
            {"dataset": "plants", "start_date": None}
        ).full_url.endswith("?datasetId=670221")

    @pytest.mark.parametrize(
        ("failure", "status"),
        [(HTTPError("", 429, "", None, None), 429), (TimeoutError(), None)],
    )
    def test_transport_errors_are_returned_as_replies(
        self, monkeypatch, failure, status
    ):
        monkeypatch.setattr(http.request, "urlopen", MagicMock(side_effect=failure))
        assert self.TRANSPORT(self.MONTH, 1) == (status, None)
