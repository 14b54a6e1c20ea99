"""Helpers for building synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"row id_hash content_hash bucket count size score kept group root pattern start end term code".split(),
    *"found masked unwanted toxic turn rows shape scope _salt a.b".split(),
    "with space",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, DOCUMENTS_SCHEMA, rows)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def conflicting_columns_preserved(result: DataFrame) -> bool:
    return all(
        row[name] == "mine"
        for row in result.toArrow().to_pylist()
        for name in CONFLICTING_COLUMNS
    )


def words(seed: object, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(count)]


def generate_text(seed: object, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def apply_random_edits(
    original: Sequence[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` random word insertions, deletions or substitutions."""
    result = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        new_word = f"e{rng.randrange(10**6)}"
        result[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, result[index]]]
        )
    return result
