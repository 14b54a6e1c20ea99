"""All personal data here is made up for the test."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest

from gridspark.llm.pseudonyms import pseudonymise, restore
from gridspark.llm.queries import pseudonymised_texts
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SECRET_KEY = "made up for the test"


def passes_luhn(value: str) -> bool:
    digits = map(int, re.findall(r"\d", value)[::-1])
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def is_iban(value: str) -> bool:
    return (
        int(
            "".join(
                str(int(char, 36)) for char in (value[4:] + value[:4]).replace(" ", "")
            )
        )
        % 97
        == 1
    )


PII_SAMPLES = {
    "4111111111111111": ("card", passes_luhn),
    "5500 0000 0000 0004": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "GB82 WEST 1234 5698 7654 32": ("iban", is_iban),
    "DE89370400440532013000": ("iban", is_iban),
    "123-45-6789": (
        "ssn",
        lambda value: not re.search("^(000|666|9)|-00-|-0000", value),
    ),
    "+1 (555) 555-0100": ("phone", lambda value: value.startswith("+1 (")),
    "555.555.0100": ("phone", bool),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "192.0.2.17": ("ipv4", ipaddress.ip_address),
    "2024-02-29": ("date", date.fromisoformat),
    "31.12.1999": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "12/31/1999": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "éñü@example.com": ("email", bool),
    "Añn.Lee+7@mail.example.com": (
        "email",
        lambda value: value.endswith("@mail.example.com"),
    ),
}


def pseudonyms(spark, texts, key=SECRET_KEY) -> list[str]:
    return [
        row.text
        for row in sorted(
            pseudonymise(create_numbered_documents(spark, texts), key).collect()
        )
    ]


def layout(text: str) -> str:
    for char_range in ("a-z", "A-Z", "0-9", "à-ÿ"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def test_pseudonym_is_different_valid_value_of_same_format(spark):
    rows = sorted(
        pseudonymise(
            create_numbered_documents(
                spark, [f"😀 ({value})." for value in PII_SAMPLES]
            ),
            SECRET_KEY,
        ).collect()
    )
    for row, (value, (pii_type, validator)) in zip(
        rows, PII_SAMPLES.items(), strict=True
    ):
        pseudonym = row.text[3:-2]
        assert (row.replaced, layout(row.text)) == (
            [pii_type],
            layout(f"😀 ({value})."),
        ), value
        assert pseudonym != value and validator(pseudonym), value


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-45-6789",
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
    ]
    texts += [
        "2023-02-29",
        "1899-12-31",
        "13/31/1999",
        "x4111111111111111",
        "1234 5678",
        "@example.com",
        "CC BY 4.0.",
    ]
    assert pseudonyms(spark, texts) == texts


def test_pseudonyms_are_consistent_across_formats_for_same_key(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "+1 555-555-0100",
        "(555) 555-0100",
        "1999-12-31",
        "31.12.1999",
    ]
    card, hyphenated_card, intl_phone, national_phone, iso_date, dotted_date = (
        results
    ) = pseudonyms(spark, texts)
    assert card == hyphenated_card.replace("-", "") and re.findall(r"\d", intl_phone)[
        1:
    ] == re.findall(r"\d", national_phone)
    assert iso_date.split("-") == dotted_date.split(".")[::-1]
    assert not set(results) & set(pseudonyms(spark, texts, "another key"))


def test_pseudonymisation_permutes_values_within_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    (permuted,) = pseudonyms(spark, [" ".join(addresses)])
    assert sorted(permuted.split()) == addresses
    assert sum(old == new for old, new in zip(addresses, permuted.split())) < 10


def test_pseudonymise_and_restore_round_trip(spark):
    rng = random.Random(4)
    dates = [
        str(date(1900, 1, 1) + timedelta(days))
        for days in (0, 73_048, *rng.sample(range(73_049), 50))
    ]
    ssns = [
        f"{rng.randrange(1000):03d}-{rng.randrange(100):02d}-{rng.randrange(10_000):04d}"
        for _ in range(300)
    ]
    fragments = [
        *PII_SAMPLES,
        *dates,
        *ssns,
        "2024-01-01T10:00",
        "x",
        *(str(rng.randrange(10**19)) for _ in range(200)),
    ]
    docs = create_numbered_documents(
        spark, [", ".join(rng.choices(fragments, k=20)) for _ in range(100)]
    )
    assert_same_rows(
        restore(pseudonymise(docs, SECRET_KEY), SECRET_KEY).drop("replaced"), docs
    )


def test_replaces_only_pii_in_sample_corpus(spark, corpus):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pseudonymised = dict(
        pseudonymised_texts(spark, corpus).select("doc_id", "text").collect()
    )
    for doc_id, text in (
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        assert re.sub(pii_pattern, "", text) == re.sub(
            pii_pattern, "", pseudonymised[doc_id]
        )
        assert not [
            v
            for v in re.findall(pii_pattern, text)
            if v in pseudonymised[doc_id] and (not v.isdigit() or passes_luhn(v))
        ]


def test_edge_case_rows(spark):
    value = "192.0.2.17"
    long_text = (
        generate_text("long", 200_000) + " " + "a" * 200_000 + " " + "1" * 200_000
    )
    rows = [
        (None, value),
        (1, value),
        (1, value),
        (2, None),
        (3, ""),
        (4, f"{long_text} {value}"),
    ]
    (pseudonym,) = pseudonyms(spark, [value])
    result = pseudonymise(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "1 AS replaced"
        ),
        SECRET_KEY,
    )
    expected = [
        (doc_id, text and text.replace(value, pseudonym), ["ipv4"] if text else [])
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "text", "replaced"), expected)
    assert conflicting_columns_preserved(result)


def test_accepts_empty_corpus_and_rejects_empty_key(spark):
    assert pseudonymise(documents(spark, []), SECRET_KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymise(documents(spark, []), "")
