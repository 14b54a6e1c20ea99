import os
import random
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from gridspark.llm import token_counts
from gridspark.llm.queries import VOCABULARY, document_tokens
from gridspark.llm.token_counts import count_tokens
from tests.llm.support import (
    conflicting_columns_preserved,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def count_reference_tokens(vocabulary: str, texts: list[str]) -> list[int]:
    path = str(Path(os.environ["TOKENIZER_DIR"]) / vocabulary)
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return [
        len(encoded.ids)
        for encoded in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "vocabulary", [VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_whole_text_counts(spark, vocabulary):
    rng = random.Random(5)
    parts = [*" " * 8, *"\n\n\t\r\x00\x1c\x85\xa0 ᠎ ​ 　﻿́▁'.é😀日の。”Σ"]
    parts += ["the", "'s", "12", "<|endoftext|>", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    counts_df = count_tokens(
        create_numbered_documents(spark, texts), vocabulary, batch_bytes=2000
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        enumerate(count_reference_tokens(vocabulary, texts)),
    )


@pytest.mark.parametrize(
    "vocabulary, cut",
    [(VOCABULARY, True), ("word_bpe_49k.json", True), ("piece_bpe_32k.model", False)],
)
def test_splits_text_without_spaces_at_punctuation_when_safe(
    monkeypatch, vocabulary, cut
):
    monkeypatch.setattr(token_counts, "_CALL_BYTES", 4)
    rng = random.Random(8)
    parts = [
        *".,;:!?\"(){}=+/、。，！？'<|>_-aZ7é日のカ😀\u0301",
        "the",
        "com",
        "'s",
        "'ll",
        "2024",
        "<|endoftext|>",
        "</s>",
    ]
    texts = ["".join(rng.choices(parts, k=2000)) for _ in range(40)]
    path = Path(os.environ["TOKENIZER_DIR"], vocabulary)
    encode = Mock(wraps=token_counts._load_encoder(path.read_bytes(), path.suffix))
    counter = token_counts._TokenCounter(
        encode, token_counts._choose_split_strategy(encode)
    )
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        vocabulary, texts
    )
    assert (
        max(len(text) for call in encode.call_args_list for text in call.args[0]) < 1000
    ) == cut


def test_sample_corpus_counts_match_reference(spark, corpus):
    ids, texts = zip(
        *spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    counts = count_reference_tokens(VOCABULARY, list(texts))
    expected = [
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert_same_rows(document_tokens(spark, corpus), expected)


def test_does_not_split_text_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    tokenizer.enable_padding(length=8)
    tokenizer.save(str(tmp_path / "whole.json"))
    assert (
        count_tokens(
            create_numbered_documents(spark, ["a b c"]), "whole.json", str(tmp_path)
        )
        .first()
        .n_tokens
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "é a"),
        (1, " "),
        (1, " "),
        (2, None),
        (3, ""),
        (4, generate_text(4, 200_000)),
        (5, "ab" * 50_000),
    ]
    texts = [text or "" for _, text in rows]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)).selectExpr(
            "*", "'' AS n_tokens"
        ),
        VOCABULARY,
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        (len(text.encode()) for text in texts),
        count_reference_tokens(VOCABULARY, texts),
    )
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert conflicting_columns_preserved(counts_df)


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), VOCABULARY).collect() == []
