import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicates,
    deduplicate_by_group,
)
from gridspark.llm.queries import near_duplicate_groups
from gridspark.llm.sketches import build_shingle_sets, compute_sketches
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    apply_random_edits,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_near_duplicates_brute_force(
    texts: dict[int, str], shingle_size: int
) -> list[tuple]:
    tokens_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: (
            set(zip(*(tokens[i:] for i in range(shingle_size)))) or {tuple(tokens)}
        )
        - {()}
        for doc_id, tokens in tokens_by_doc.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and 4 * max(len(left), len(right)) <= 5 * min(len(left), len(right))
            and components[left_id] != components[right_id]
        ):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


@pytest.mark.parametrize("count", [3, 30, 3000])
def test_sketches_are_dense_and_as_precise_as_independent_hashes(count):
    vocabulary = [f"w{i}" for i in range(count)]
    shingles = build_shingle_sets(
        pa.array(
            [" ".join(vocabulary[: 2 * count // 3]), " ".join(vocabulary[count // 3 :])]
        ),
        1,
    )
    sketches = np.array([compute_sketches(shingles, 240, seed) for seed in range(100)])
    estimates = (sketches[:, 0] == sketches[:, 1]).mean(1)
    assert (sketches != np.iinfo(np.uint64).max).all()
    assert (
        estimates.mean() == pytest.approx(1 / 3, abs=0.01)
        and estimates.std() < 1.2 * (2 / 9 / 240) ** 0.5
    )


def test_sketches_do_not_depend_on_batching():
    texts = [generate_text(i, 1 + i**3) for i in range(12)]
    unbatched = [
        compute_sketches(build_shingle_sets(pa.array([text]), 5), 24, 0)[0]
        for text in texts
    ]
    assert (
        compute_sketches(build_shingle_sets(pa.array(texts), 5), 24, 0) == unbatched
    ).all()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, as_on_a_cluster, size):
    """Cover clusters near the similarity threshold, transitive matches, and texts dominated by shared boilerplate."""
    rng = random.Random(size)
    texts = [
        apply_random_edits(words(i % 3, 30 * size), rng.randrange(9), rng)
        for i in range(300)
    ]
    texts += [words("chain", 400)[start:][:100] for start in range(0, 300, 8)]
    texts += [words("boilerplate", 80) + words(i / 2, 5 + i % 40) for i in range(150)]
    rng.shuffle(texts)
    texts = list(map(" ".join, texts))
    groups = near_duplicates(
        create_numbered_documents(spark, texts), SimilarityConfig(size)
    )
    assert_same_rows(
        groups.select(*RESULT_COLUMNS),
        find_near_duplicates_brute_force(dict(enumerate(texts)), size),
    )


def test_sample_corpus_matches_brute_force(spark, corpus):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        near_duplicate_groups(spark, corpus), find_near_duplicates_brute_force(texts, 2)
    )


def test_threshold_boundary_casing_and_short_texts(spark):
    texts = [
        "a b c d e",
        "A b\tc d e\nf",
        "é",
        "É",
        "one",
        " ONE ",
        "one one",
        "one\xa0one",
        "p q r s",
        "p q r s t",
    ]
    rows = (
        near_duplicates(create_numbered_documents(spark, texts), SimilarityConfig(2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


def test_edge_case_rows(spark, nothing_is_small):
    text = generate_text(1, 50)
    long_text = generate_text("long", 300_000)
    expected = [
        (None, text),
        (-1, text),
        (2, None),
        (3, ""),
        (4, " "),
        (5, ""),
        (6, long_text),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*expected, (-1, text), (7, f"x {long_text}"), (8, text), (8, text)]
        )
    )
    groups = near_duplicates(docs)
    assert_same_rows(
        groups.filter("NOT kept").select("doc_id", "component_id"),
        [(7, 6), (8, -1), (8, -1)],
    )
    deduplicated = deduplicate_by_group(docs, groups)
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
    assert conflicting_columns_preserved(deduplicated)


def test_empty_corpus(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
