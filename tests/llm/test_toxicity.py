import random
import zlib
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm import convnet, toxicity
from gridspark.llm.queries import toxicity_scores
from tests.llm.support import (
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"


def hash_words(texts: list[str]) -> list[np.ndarray]:
    return convnet.encode_words(pa.array(texts))


def test_held_out_precision_and_recall_are_high(spark, corpus):
    larger_corpus = str(Path(corpus).with_name("sf0.1"))
    scored = (
        toxicity_scores(spark, larger_corpus)
        .join(spark.read.parquet(f"{larger_corpus}/labels.parquet"), "doc_id")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.9
        and true_positives / held_out.predicted.sum() > 0.9
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, corpus, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.selectExpr("doc_id", "text", "'xx' AS lang").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        *(
            toxicity_scores(spark, data_dir).select("doc_id", "score")
            for data_dir in (corpus, str(tmp_path))
        )
    )


def test_wider_filters_learn_word_order():
    rng = random.Random(6)
    labels, texts = np.arange(1200) % 2, []
    for i, label in enumerate(labels):
        tokens = words(i, 12, vocabulary=30)
        tokens.insert(rng.randrange(12), "sour grapes" if label else "grapes sour")
        texts.append(" ".join(tokens))
    model = convnet.train(hash_words(texts[:1000]), labels[:1000])
    assert (
        np.mean(
            [
                (model.score(hashes) >= 0.5) == label
                for hashes, label in zip(hash_words(texts[1000:]), labels[1000:])
            ]
        )
        > 0.95
    )


def test_chunked_pooling_matches_single_pass(monkeypatch):
    rng = np.random.default_rng(0)
    model = convnet.ConvNet(convnet.ConvNetConfig(table_bits=12), rng)
    model.table[:] = rng.normal(size=model.table.shape)
    embedding_indices = model.rows(hash_words([generate_text(0, 500)])[0])
    expected, _ = model.pool(embedding_indices)
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 7)
    assert model.pool(embedding_indices)[0] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(
    "text",
    ["", "same " * 40, generate_text(1, 3), generate_text(2, 100, vocabulary=6)],
    ids=len,
)
def test_pooling_returns_top_k_distinct_activations(monkeypatch, text):
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    model = convnet.ConvNet(convnet.ConvNetConfig(table_bits=12), rng)
    model.table[:] = rng.normal(size=model.table.shape)
    embedding_indices = model.rows(hash_words([text])[0])
    embeddings = np.vstack(
        [model.table[embedding_indices].sum(0), np.zeros((2, model.shape.dimensions))]
    )
    for weights, top_k, positions in zip(model.filters, *model.pool(embedding_indices)):
        activations = [
            round(weights @ embeddings[i : i + 3].ravel(), 6)
            for i in range(embedding_indices.shape[1])
        ]
        expected = sorted([*set(activations), *[0] * len(top_k)], reverse=True)[
            : len(top_k)
        ]
        assert top_k == pytest.approx(expected, abs=1e-4)
        assert [activations[i] for i in positions[top_k > 0]] == pytest.approx(
            top_k[top_k > 0], abs=1e-4
        )


def test_multiple_unseen_word_variants_score_higher_than_one():
    rng = random.Random(7)
    labels, texts = np.arange(800) % 2, []
    for i, label in enumerate(labels):
        # Words starting with "grump" are synthetic placeholders for insults.
        tokens = words(i, 40, vocabulary=200) + [
            f"grump{rng.getrandbits(32):x}" for _ in range(4 if label else 1)
        ]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    model = convnet.train(hash_words(texts[:600]), labels[:600])
    assert (
        np.mean(
            [
                (model.score(hashes) >= 0.5) == label
                for hashes, label in zip(hash_words(texts[600:]), labels[600:])
            ]
        )
        > 0.95
    )


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("loud", 0.55, 0),
        ("loud", 0.9, 1),
        (None, 0.02, 0),
        (None, 0.125, 1),
    ] * 50 + [("few", 0.8, 0)]
    thresholds = toxicity.calibrate_thresholds(
        create_dataframe(spark, "language string, score double, toxic int", rows)
    )
    assert_same_rows(thresholds, [("loud", 0.56), (None, 0.12), ("few", 0.3)])


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", Mock(wraps=partial(convnet.train, steps=1)))
    docs = create_numbered_documents(spark, [f"{doc_id:010d}" for doc_id in range(100)])
    labels = create_dataframe(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    toxicity.fit_toxicity(docs, labels, max_documents=20)
    toxicity.fit_toxicity(docs, labels, max_bytes=60)
    assert [len(call.args[0]) for call in toxicity.train.call_args_list] == [20, 6]


def test_handles_edge_case_rows(spark, nothing_is_small):
    # "grumpus" is a synthetic placeholder for an insult.
    training_rows = [
        (
            doc_id,
            generate_text(doc_id, 5 + doc_id * 7 % 400, 200)
            + " grumpus" * (doc_id % 2),
            "en",
        )
        for doc_id in range(10, 310)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, *_ in training_rows] + [
        (None, 1),
        (2, None),
        (11, 0),
        (11, 1),
        (9999, 1),
    ]
    edge_cases = [
        (None, "Grumpus!"),
        (1, "w1x", "zz"),
        (1, "w1x", "zz"),
        (2, None),
        (3, ""),
    ]
    edge_cases += [
        (4, generate_text(4, 200_000, 200) + " grumpus"),
        (5, generate_text(4, 200_000, 200)),
    ]
    docs = with_conflicting_columns(documents(spark, training_rows + edge_cases))
    labels = create_dataframe(spark, LABELS_SCHEMA, labels)
    model = toxicity.fit_toxicity(docs, labels)
    classified_df = toxicity.classify_toxicity(docs, labels, model).where(
        "score BETWEEN 0 AND 1 AND coalesce(doc_id, 0) < 10"
    )
    assert_same_rows(
        classified_df.select("doc_id", "rejected"),
        [(row[0], row[0] in (None, 4)) for row in edge_cases],
    )
    assert toxicity.score_toxicity(docs, model).columns == docs.columns


def test_handles_empty_documents_or_labels(spark):
    assert toxicity.classify_toxicity(
        documents(spark, []), create_dataframe(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
    assert (
        not toxicity.classify_toxicity(
            create_numbered_documents(spark, ["anything"]),
            create_dataframe(spark, LABELS_SCHEMA, []),
        )
        .first()
        .rejected
    )
