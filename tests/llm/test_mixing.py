import random
from collections import Counter
from itertools import product

import pytest

from gridspark.llm.flow import solve_min_cost_flow, allocate_by_weight
from gridspark.llm.mixing import mix_sources
from gridspark.llm.queries import rotating_weights, source_mix
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe


def test_allocation_above_source_capacity_is_redistributed():
    shares = allocate_by_weight(
        120, {"a": 1, "b": 2, "c": 3}, {"a": 999, "b": 50, "c": 30, "unweighted": 5}
    )
    assert shares == {"a": 40, "b": 50, "c": 30, "unweighted": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 2)
        for pattern in rng.sample(list(map(tuple, ["a", "b", "ab", "bc", "ac"])), 3)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        feasible = all(inflow[s] <= quotas[s] for s in quotas) and all(
            outflow[p] <= 2 * sizes[p] for p in sizes
        )
        cost = sum(
            (token / sizes[pattern]) ** 2
            for pattern in sizes
            for token in range(1, outflow[pattern] + 1)
        )
        return feasible, sum(amounts), -cost

    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    assert score_flow([flows[p][s] for p, s in arcs]) == max(
        map(score_flow, product(range(5), repeat=len(arcs)))
    )


def test_shared_documents_are_assigned_to_avoid_oversampling(spark):
    memberships = (
        [["web"]] * 100
        + [["web", "books"]] * 40
        + [["books", "web", "web"]] * 40
        + [["books"]] * 20
    )
    rows = [(doc_id, "a b", sources) for doc_id, sources in enumerate(memberships)]
    docs = create_dataframe(spark, "doc_id long, text string, of array<string>", rows)
    mix = mix_sources(docs, {"web": 1, "books": 1}, "of")
    assert_same_rows(mix.sources, [("web", 360, 200, 200), ("books", 200, 200, 200)])
    sampled = mix.documents().select("doc_id", "epoch", "drawn_for")
    assert_same_rows(
        sampled,
        [(doc_id, 0, "web" if doc_id < 100 else "books") for doc_id in range(200)],
    )


def test_sample_corpus_sources_are_within_one_document_of_target(
    spark, corpus, as_on_a_cluster
):
    mixed = source_mix(spark, corpus).toPandas()
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    assert dict(zip(mixed.doc_id, mixed["size"])) == {
        row.doc_id: len(row.text.encode().split()) for row in docs
    }
    weights = rotating_weights(sorted(set(mixed.source)))
    for source, group in mixed.groupby("source"):
        assert set(group.source_size) == {group["size"].sum()}
        assert group.target.iloc[0] == pytest.approx(
            mixed["size"].sum() * weights[source] / sum(weights.values())
        )
        assert (
            abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
        )
        assert group.copies.max() - group.copies.min() <= 1 and group.copies.max() <= 3


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 5), None, "only") for doc_id in range(100)],
    )

    def sample_ids(df, seed: int) -> set:
        return set(
            mix_sources(df, {"only": 1}, share=0.5, seed=seed)
            .documents()
            .select("doc_id")
            .collect()
        )

    assert (
        sample_ids(docs, 1) != sample_ids(docs, 0) == sample_ids(docs.repartition(7), 0)
    )


def test_edge_case_rows(spark, nothing_is_small):
    rows = [
        (None, "a b", None, "é"),
        (1, "a"),
        (1, "a"),
        (2, None, None, "Z"),
        (3, " ", None, "é"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, generate_text(4, 400_000), None, "a")])
    )
    mix = mix_sources(docs, rotating_weights)
    targets = [("Z", 0, 0), ("a", 400_000, 399_992), ("é", 2, 6), (None, 2, 6)]
    assert_same_rows(mix.sources.drop("routed"), targets)
    copies = mix.documents().groupBy("doc_id", "drawn_for").count()
    assert_same_rows(copies, [(None, "é", 3), (1, None, 6), (4, "a", 1)])
    assert conflicting_columns_preserved(mix.documents())


def test_empty_corpus(spark):
    assert mix_sources(documents(spark, []), rotating_weights).documents().isEmpty()


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="max_patterns"):
        mix_sources(
            documents(spark, [(doc_id, "a", None, str(doc_id)) for doc_id in range(3)]),
            {},
            max_patterns=2,
        )
