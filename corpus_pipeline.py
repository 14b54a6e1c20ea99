"""Build a training mix: filter toxic, duplicate and contaminated documents, redact secrets, then mix sources.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
Null or empty texts, null or duplicate ids, duplicate rows and extra columns pass through every filter unless a stage
documents otherwise. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridspark.llm.decontamination import find_leaks
from gridspark.llm.documents import exclude_documents
from gridspark.llm.mixing import mix_sources
from gridspark.llm.near_duplicates import near_duplicates, deduplicate_by_group
from gridspark.llm.queries import read_table, rotating_weights
from gridspark.llm.secret_scan import redact_secrets
from gridspark.llm.toxicity import classify_toxicity
from gridspark.session import build_session
from gridspark.storage.scratch import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's threshold. Nothing is dropped without toxic labels."""
    return exclude_documents(
        docs,
        classify_toxicity(docs, read_table(spark, sf_dir, "labels")).filter("rejected"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping one row with the lowest id per cluster."""
    return deduplicate_by_group(docs, near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even with 20% of its words changed."""
    return exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for modified texts. No documents are dropped."""
    return redact_secrets(docs, length="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same corpus size with source weights cycling 1, 2, 3, one row per copy. Drop zero-word texts."""
    return mix_sources(docs, rotating_weights).documents()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to shared storage to avoid recomputation after executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
