"""Helpers for selecting text from a DataFrame of documents and joining results back to its rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from gridspark.operators.joins import join_lookup

ROW_KEY = ("id_hash", "content_hash")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def row_key(*extra_columns: Column) -> dict[str, Column]:
    """Return a composite key of two non-null hashes that distinguishes rows even with null or duplicate IDs."""
    return dict(zip(ROW_KEY, (xxhash64("doc_id"), xxhash64("text", *extra_columns))))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the ``row_key`` columns and ``text``."""
    return docs.withColumns(row_key()).select(
        col("doc_id").cast("long"), *ROW_KEY, text_or_empty()
    )


def left_join_results(
    docs: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the documents, each packed into a ``row`` struct, to ``results`` (at most one row per key).

    The struct prevents column name collisions. If the measured size of ``results`` is small, it is broadcast to avoid
    shuffling the texts.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in join_keys.items())
    )
    return join_lookup(keyed_docs, results, list(join_keys), "left")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``exclusions``."""
    excluded_keys = (
        exclusions.select(*ROW_KEY).distinct().withColumn("unwanted", lit(True))
    )
    return (
        left_join_results(docs, excluded_keys, row_key())
        .filter("unwanted IS NULL")
        .select("row.*")
    )
