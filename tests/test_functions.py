import math
import random
import re
import sys
import unicodedata
from contextlib import suppress
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import lit

from gridspark.functions import dates, lookups, names, numbers, parsing
from tests.support import create_dataframe, in_order

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, function, values, data_type="string") -> dict:
    result_df = create_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    ).select("value", function("value"))
    return dict(in_order(result_df))


def test_parse_number(spark):
    valid = {
        "7": 7,
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "1e3": 1000,
        "-2.E-1": -0.2,
        "3\t\r\n": 3,
        "007": 7,
        "1e-999": 0,
    }
    invalid = (
        None,
        "",
        " ",
        "n/a",
        "1,5",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2F",
        "0x1p3",
        "1e999",
        "9" * 400,
        ".",
        "1_0",
    )
    expected = valid | dict.fromkeys(
        (*invalid, "٣", "1\N{NO-BREAK SPACE}", "\x001", "1e", "+-1")
    )
    assert apply_column_function(spark, parsing.parse_number, expected) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("0123456789.eE+- df", max_size=6), min_size=100, max_size=200))
def test_parse_number_matches_python(spark, texts):
    def parse_with_python(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply_column_function(spark, parsing.parse_number, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parses_timestamps_and_flags_malformed_values(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_dates = (
        "",
        "2023-02-29",
        "2024-1-1",
        "2024",
        "31/01/2024",
        " 2024-01-01",
        "2024-01-01\n",
        "0000-01-01",
    )
    invalid_times = (
        "24:00:00",
        "23:60:00",
        "23:59:60",
        "10:00",
        "10:00:00.5",
        "10:00:00Z",
        "",
    )
    malformed = [*invalid_dates, *(f"2024-01-01T{time}" for time in invalid_times)]
    assert apply_column_function(
        spark, parsing.parse_timestamp, [*valid, *malformed]
    ) == valid | dict.fromkeys(malformed)
    flags = apply_column_function(
        spark, parsing.is_malformed_time, [*valid, *malformed, None]
    )
    assert [text for text, is_malformed in flags.items() if is_malformed] == malformed


def test_parse_timestamp_matches_python_on_fuzzed_input(spark):
    rng = random.Random(1)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 4)):
            index = rng.randint(0, min(len(text), 14))
            text = (
                text[:index]
                + rng.choice(("", "", "", *"0129 TZ+-:.\t"))
                + text[index + rng.randint(0, 1) :]
            )
        return text

    def parse_with_python(text: str) -> str | None:
        with suppress(ValueError):
            if re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?", text):
                return str(datetime(*map(int, re.split(r"\D", text))))

    seeds = ("2024-01-02 03:00:00", "2024-1-2T3:4:00:00", "2024-11-02")
    texts = {mutate(seed) for seed in seeds for _ in range(40_000)}
    parsed = apply_column_function(
        spark, lambda text: parsing.parse_timestamp(text).cast("string"), texts
    )
    assert [text for text in texts if parsed[text] != parse_with_python(text)] == []


def test_parses_hour_headers(spark):
    expected = {"0": "h00", "07": "h07", "23.0": "h23"} | dict.fromkeys(
        ("24", "-1", "1.5", "Versión", None)
    )
    assert (
        apply_column_function(
            spark, lambda text: dates.hour_label(parsing.parse_hour(text)), expected
        )
        == expected
    )


def test_hour_number_round_trips_across_midnight_and_dst(spark):
    hours = [(date(1969, 12, 31), 23), (date(1970, 1, 1), 0), (date(2024, 3, 10), 2)]
    hours_df = create_dataframe(spark, "date date, hour int", hours)
    result_df = hours_df.select(
        dates.hour_number(), dates.hour_start(dates.hour_number())
    )
    assert [epoch_hour for epoch_hour, _ in in_order(result_df)][:2] == [-1, 0]
    assert [(start.date(), start.hour) for _, start in in_order(result_df)] == hours


def test_name_key_normalizes_plant_names(spark):
    expected = {
        "Peñón Alto 1": "PENON ALTO",
        "Peñón": "PENON",
        "NORTE 4 CC": "NORTE 4 CC",
        "NORTE III": "NORTE III",
        "NORTE G3": "NORTE",
        "NORTE G3 1": "NORTE",
        "NORTE 1 G3": "NORTE 1",
        "NORTE CC2": "NORTE CC",
        "NORTE\tCC 2": "NORTE CC",
        "NORTE 500 1": "NORTE 500",
        "NORTE 1 ": "NORTE 1",
        "NORTE 1\n": "NORTE",
        "NORTE 1\r": "NORTE 1",
        "NORTE\x1f1": "NORTE",
        "NORTE\N{NO-BREAK SPACE}٣": "NORTE",
        "NORTE ²": "NORTE",
        "NORTE1": "NORTE1",
        "norte ⅱ": "NORTE II",
        " DOS  RIOS": "DOS  RIOS",
        "Straße Łódź": "STRASSE ŁODZ",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, names.name_key, expected) == expected


def test_fold_accents_matches_unicodedata_for_all_assigned_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = "".join(
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    )
    combining_marks = dict.fromkeys(
        ord(c) for c in assigned_chars if unicodedata.combining(c)
    )
    chunks = re.findall(".{1,500}", assigned_chars, re.DOTALL)
    expected = {
        chunk: unicodedata.normalize("NFKD", chunk).translate(combining_marks)
        for chunk in chunks
    }
    assert apply_column_function(spark, names.fold_accents, chunks) == expected


def test_strip_trims_unicode_whitespace(spark):
    spaces = filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    texts = [f"{space}a{space}b{space * 2}" for space in spaces] + [
        "\N{ZERO WIDTH SPACE}a",
        " ",
    ]
    assert apply_column_function(spark, names.strip, texts) == {
        text: text.strip() for text in texts
    }


def test_rounding_is_half_to_even(spark):
    expected = {2.5: 2, 3.5: 4, -2.5: -2, 2.5000001: 3, None: None}
    assert (
        apply_column_function(spark, numbers.round_to_int, expected, "double")
        == expected
    )


def test_format_price_matches_python(spark):
    prices = [1234.5, 0.0, -1234567.891, 2.675, 0.125]
    assert apply_column_function(spark, numbers.format_price, prices, "double") == {
        price: f"{price:,.2f}" for price in prices
    }


def test_clamped_mean_is_exact_for_identical_values(spark):
    rows = [(count, 0.1) for count in range(1, 25) for _ in range(count)] + [(0, None)]
    means_df = (
        create_dataframe(spark, "count int, price double", rows)
        .groupBy("count")
        .agg(numbers.clamped_mean("price"))
    )
    assert dict(in_order(means_df)) == {0: None} | dict.fromkeys(range(1, 25), 0.1)


@pytest.mark.parametrize(
    "values", [[5.0], [1.0, 2.0], [1.0, 2.0, 4.0, 10.0], [1.0, 1.0, 1.0, 2.0, 9.0]]
)
def test_sorted_quantile_matches_numpy(spark, values):
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    quantiles_df = create_dataframe(spark, "v array<double>", [(values,)]).select(
        *(numbers.sorted_quantile("v", q) for q in probabilities)
    )
    assert list(quantiles_df.first()) == list(np.quantile(values, probabilities))


def test_trailing_median_uses_only_preceding_rows(spark):
    series_df = create_dataframe(
        spark, "at int, value double", enumerate([5.0, 1.0, 100.0, 3.0, 2.0])
    )
    medians_df = series_df.select(
        numbers.trailing_median("value", Window.partitionBy(lit(1)).orderBy("at"), 3)
    )
    assert in_order(medians_df) == [(None,), (5,), (1,), (5,), (3,)]


def test_null_or_empty_allowlist_matches_all_values(spark):
    cases = [
        ("a", None),
        (None, []),
        ("a", ["a", None]),
        ("a", ["A", None]),
        (None, [None]),
    ]
    matches_df = create_dataframe(
        spark, "value string, allowed array<string>", cases
    ).select(lookups.matches_allowlist("value", "allowed"))
    assert [flag for (flag,) in in_order(matches_df)] == [
        True,
        True,
        True,
        False,
        False,
    ]
