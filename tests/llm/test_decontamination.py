import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm.decontamination import find_leaks
from gridspark.llm.edit_matching import find_best_match_end
from tests.llm.support import (
    documents,
    apply_random_edits,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def edit_distances_by_end_position(pattern, text) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = edit_distances_by_end_position(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [words(i, rng.randint(8, 40), vocabulary=5) for i in range(12)]
    texts = [
        words(-i, rng.randrange(20), 5)
        + apply_random_edits(rng.choice(items), rng.randrange(8), rng)
        + words(i / 7, i % 9, 5)
        for i in range(150)
    ]
    pairs = product(enumerate(texts), enumerate(items))
    distances = [
        (doc_id, item_id, min(edit_distances_by_end_position(item, text)))
        for (doc_id, text), (item_id, item) in pairs
    ]
    expected = [row for row in distances if row[2] <= len(items[row[1]]) // 5]
    benchmark = create_dataframe(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    leaks = find_leaks(
        create_numbered_documents(spark, map(" ".join, texts)),
        benchmark,
        block_bytes=block_bytes,
    )
    assert 50 < len(expected) < 150
    assert_same_rows(leaks.select("doc_id", "item_id", "distance"), expected)


def test_matching_ignores_case_and_punctuation(spark):
    item = "Wie groß ist die Summe von zwei und fünf, bitte?"
    leak = "WIE | GROSS | IST!! DIE SUMME VON 2 UND FÜNF\nBITTE"
    (row,) = find_leaks(
        create_numbered_documents(spark, [f"İ😀 « {leak} » Ende"]),
        create_dataframe(spark, ITEMS_SCHEMA, [(7, item)]),
    ).collect()
    assert (row.item_id, row.item_words, row.distance, row.start, row.end) == (
        7,
        10,
        1,
        5,
        5 + len(leak),
    )


def test_edge_case_rows(spark, caplog):
    item = generate_text("item", 20)
    long_text = generate_text("long", 300_000)
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    rows = [
        (None, item),
        (1, f"{item} {item}"),
        (1, f"{item} {item}"),
        (2, None),
        (3, ""),
        (4, f"{long_text} {item}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (5, halves[0]), (6, halves[1]), (7, "too short")])
    )
    benchmark = create_dataframe(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (None, item), (1, None), (2, ""), (3, "too short")],
    )
    leaks = find_leaks(docs.coalesce(1), with_conflicting_columns(benchmark)).select(
        "doc_id", "item_id", "start"
    )
    assert_same_rows(
        leaks,
        [(None, None, 0), (1, None, 0), (1, None, 0), (4, None, len(long_text) + 1)],
    )
    assert "3 benchmark items have fewer than 8 words" in caplog.text


def test_empty_corpus_or_benchmark(spark):
    assert find_leaks(
        documents(spark, []),
        create_dataframe(spark, ITEMS_SCHEMA, [(1, generate_text(1, 20))]),
    ).isEmpty()
    assert find_leaks(
        create_numbered_documents(spark, [generate_text(1, 20)]),
        create_dataframe(spark, ITEMS_SCHEMA, []),
    ).isEmpty()
