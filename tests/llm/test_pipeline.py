import re

import pytest

import corpus_pipeline
from gridspark.llm import queries
from gridspark.storage.scratch import materialize_as_parquet
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_dataframe

BENCHMARK_ITEM_TEXT = generate_text("item", 30, 200)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 300)]
    create_dataframe(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_dataframe(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM_TEXT)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    # The toxic word "grumpus" and the password are synthetic test data.
    texts = {
        doc_id: generate_text(doc_id, 10 + doc_id * 7 % 400, 200)
        + " grumpus" * (doc_id % 2)
        for doc_id in range(100, 300)
    }
    texts |= {
        1: f"{generate_text(1, 80, 200)} GRUMPUS",
        2: generate_text(2, 200, 200),
        3: generate_text(2, 198, 200),
    }
    texts |= {4: f"{generate_text(4, 50, 200)} {BENCHMARK_ITEM_TEXT}"}
    texts |= {
        5: "password = madeUp123",
        6: None,
        7: "",
        8: generate_text(8, 200_000, 200),
        9: "twice",
        None: "no id",
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (9, "twice", None, "web", 5)])
    )

    expected_ids = [*texts, 9]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([1, *range(101, 300, 2)], [3, 9], [4], [])
    ):
        input_dtypes = docs.dtypes
        docs = materialize_as_parquet(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == input_dtypes
        assert_same_rows(docs.select("doc_id"), zip(expected_ids))

    texts[5] = "password = <redacted>"
    expected_rows = [
        (doc_id, texts[doc_id], texts[doc_id] and len(texts[doc_id]) or None)
        for doc_id in expected_ids
    ]
    assert_same_rows(docs.select("doc_id", "text", "n_chars"), expected_rows)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert_same_rows(mixed.where("source IS NULL").select("epoch"), zip(range(3)))
    assert mixed.where("doc_id IN (6, 7)").isEmpty() and conflicting_columns_preserved(
        mixed
    )


def test_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_findings,
        queries.url_verdicts,
        queries.pseudonymised_texts,
        queries.document_fingerprints,
    ],
)
def test_native_operators_avoid_python_udfs_and_nested_loop_joins(
    spark, corpus, plans_run, query
):
    plans = plans_run(lambda: query(spark, corpus).collect())
    assert "Scan parquet" in plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plans
    )
