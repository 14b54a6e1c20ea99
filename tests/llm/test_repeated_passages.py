import random
from collections import defaultdict

import pyarrow as pa
import pytest

from gridspark.llm.repeated_passages import remove_passages, find_repeated_passages
from gridspark.llm.suffix_array import find_anchors
from gridspark.llm.words import tokenize_whitespace
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

SPAN_COLUMNS = ("doc_id", "start_word", "end_word", "is_first", "first_doc_id")


def find_repeated_spans_brute_force(
    texts: list[str], min_words: int, within_documents: bool
) -> list[list]:
    ngram_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        tokens = text.encode().split()
        for start in range(len(tokens) - min_words + 1):
            ngram_index[tuple(tokens[start : start + min_words])].append(
                (doc_id, start)
            )
    windows = []
    for occurrences in ngram_index.values():
        dedup_keys = (
            occurrences if within_documents else [doc_id for doc_id, _ in occurrences]
        )
        if len(set(dedup_keys)) > 1:
            windows += [
                (doc_id, key == dedup_keys[0], start, occurrences[0][0])
                for (doc_id, start), key in zip(occurrences, dedup_keys)
            ]
    spans = []
    for doc_id, is_first, start, first_doc_id in sorted(windows):
        if (
            spans
            and (spans[-1][0], spans[-1][3]) == (doc_id, is_first)
            and start <= spans[-1][2]
        ):
            spans[-1][2], spans[-1][4] = start + min_words, min(
                spans[-1][4], first_doc_id
            )
        else:
            spans.append([doc_id, start, start + min_words, is_first, first_doc_id])
    return spans


@pytest.mark.parametrize(
    ("anchor_words", "within", "max_bucket"),
    [(4, False, 2000), (2, True, 3), (6, False, 20), (12, True, 1)],
)
def test_spans_match_brute_force(
    spark, settings, as_on_a_cluster, anchor_words, within, max_bucket
):
    """A two-word vocabulary produces a wide variety of random repeats, with near misses on both sides."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(2)
    texts = [generate_text(i, rng.randrange(80), vocabulary=2) for i in range(60)] + [
        "same " * 40
    ]
    spans = find_repeated_passages(
        create_numbered_documents(spark, texts), 12, anchor_words, within, max_bucket
    )
    assert_same_rows(
        spans.select(*SPAN_COLUMNS), find_repeated_spans_brute_force(texts, 12, within)
    )


def test_sample_corpus_matches_brute_force(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    texts = [row.text or "" for row in docs.orderBy("doc_id").collect()]
    assert_same_rows(
        find_repeated_passages(create_numbered_documents(spark, texts)).select(
            *SPAN_COLUMNS
        ),
        find_repeated_spans_brute_force(texts, 50, False),
    )


def test_suffix_anchors_are_sparse():
    assert (
        len(
            find_anchors(
                tokenize_whitespace(pa.array([generate_text(0, 18_000)])), 50, 16
            ).position
        )
        < 1100
    )


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    passage = words("passage", 50)
    short_text = generate_text("short", 49)
    texts = [
        f"a {' '.join(passage)} b {short_text}",
        f" é\t{'\n'.join(passage)}  c {short_text}",
        " ".join(passage),
    ]
    docs = create_numbered_documents(spark, texts)
    result = remove_passages(docs, find_repeated_passages(docs)).select(
        "doc_id", "text"
    )
    assert_same_rows(result, [(0, texts[0]), (1, f" é\tc {short_text}"), (2, "")])


def test_edge_case_rows(spark, nothing_is_small):
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 60)
    long_text = generate_text("long", 300_000)
    rows = [
        (None, passage),
        (1, unique_text),
        (1, unique_text),
        (2, None),
        (3, ""),
        (4, f"{long_text} {passage}"),
        *[(5, passage)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (5, "other text")]))
    spans = find_repeated_passages(docs)
    assert_same_rows(
        spans.select(*SPAN_COLUMNS),
        [(4, 300_000, 300_060, True, 4), (5, 0, 60, False, 4)],
    )
    deduplicated = remove_passages(docs, spans)
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [*rows[:-2], (5, ""), (5, ""), (5, "other text")],
    )
    assert conflicting_columns_preserved(deduplicated)


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).isEmpty()


def test_duplicate_rows_do_not_count_as_within_document_repeats(spark):
    assert find_repeated_passages(
        documents(spark, [(1, generate_text(1, 60))] * 2), within_documents=True
    ).isEmpty()
