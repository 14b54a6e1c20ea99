import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridspark.llm.words import (
    NormalizedText,
    slice_by_size,
    hash_ngrams,
    tokenize_whitespace,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
TEXTS_STRATEGY = st.lists(st.text("aAbé \t\n\x00\xa0😀,", max_size=40), max_size=5)


def assert_hashes_map_one_to_one(actual, expected: list[list[str]]) -> None:
    assert [len(hashes) for hashes in actual.per_text()] == [
        len(words) for words in expected
    ]
    pairs = set(
        zip(actual.hashes.tolist(), (word for words in expected for word in words))
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.booleans())
def test_splits_on_ascii_whitespace(texts, lowercase):
    actual = tokenize_whitespace(pa.array(["sliced away", *texts])[1:], lowercase)
    expected_texts = [text.replace("A", "a") for text in texts] if lowercase else texts
    assert_hashes_map_one_to_one(
        actual, [re.findall(r"[^ \t-\r]+", text) for text in expected_texts]
    )


def test_long_word_hash_depends_on_every_byte():
    texts = ["a" * 40, *("a" * i + "b" + "a" * (39 - i) for i in range(40))]
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes.tolist())) == 41


def test_normalized_words_ignore_case_and_punctuation():
    normalized = NormalizedText(
        pa.array(["😀 “GROSSE”—Été,\xa0x1!", "", "große été。X1"])
    )
    assert_hashes_map_one_to_one(
        normalized.words, [["😀", "grosse", "été", "x1"], [], ["grosse", "été", "x1"]]
    )
    assert (normalized.span(0, 1, 3), normalized.span(2, 5, 7)) == ((3, 14), (6, 12))


def test_each_ideograph_is_a_word():
    assert_hashes_map_one_to_one(
        NormalizedText(pa.array(["ab日本の日c、本"])).words, [["ab", *"日本の日c本"]]
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 9))
def test_ngrams_map_one_to_one_to_hashes(letters, n):
    hashes = hash_ngrams(
        tokenize_whitespace(pa.array([" ".join(letters)])).hashes, n
    ).tolist()
    ngrams = [tuple(letters[i : i + n]) for i in range(len(letters) - n + 1)]
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_batches_are_balanced_by_size():
    sizes = np.array([4, 4, 4, 50, 0, 1, 9])
    assert [
        sizes[batch_slice].tolist() for batch_slice in slice_by_size(sizes, 10)
    ] == [[4, 4], [4], [50], [0, 1, 9]]
