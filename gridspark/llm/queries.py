"""Run each operator on a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

import logging
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridspark.llm.decontamination import find_leaks
from gridspark.llm.documents import ROW_KEY
from gridspark.llm.fingerprints import build_lexicon, fingerprint_documents
from gridspark.llm.flow import Source
from gridspark.llm.mixing import mix_sources
from gridspark.llm.near_duplicates import SimilarityConfig, near_duplicates
from gridspark.llm.pseudonyms import FORMATS, pseudonymise
from gridspark.llm.repeated_passages import find_repeated_passages
from gridspark.llm.secret_scan import DETECTORS, scan_secrets
from gridspark.llm.token_counts import count_tokens
from gridspark.llm.toxicity import THRESHOLD, classify_toxicity
from gridspark.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from gridspark.operators.joins import join_lookup

log = logging.getLogger(__name__)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
PSEUDONYM_KEY_SETTING = "spark.gridspark.pseudonyms.secret"
_DEMO_KEY = "for demonstration only"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights 1, 2 and 3 to sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, with counts and a digest of the strong findings.

    Strong findings need no supporting match. They span the full match, so an assignment starts at the variable name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def to_span(finding: Column) -> Column:
        start = when(finding.kind.isin(strong_kinds), finding.match_start).otherwise(
            finding.start
        )
        label = concat_ws(":", finding.kind, start, finding.end)
        return struct(
            start.alias("start"),
            array_position(kinds, finding.kind).alias("rank"),
            label.alias("label"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, to_span)).label, ",")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *_count_by_kind(col("findings.kind"), strong_kinds),
        sha2(
            format_spans(
                F.filter("findings", lambda finding: finding.kind.isin(strong_kinds))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        size(F.filter("findings", lambda finding: finding.linked))
        .cast("long")
        .alias("n_linked"),
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return spans of at least 50 words that also occur in another document, flagging the copy to keep."""
    return find_repeated_passages(read_table(spark, folder, "documents")).drop(*ROW_KEY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a corpus of the same size with round-robin source weights 1, 2, 3."""
    mix = mix_sources(read_table(spark, folder, "documents"), rotating_weights)
    targets = mix.sources.withColumn("sources", array("source"))
    return join_lookup(mix.draws, targets, ["sources"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        size("drawn_for").alias("copies"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. A page is labelled bad if the document with the same ID is toxic or low quality."""
    labels = read_table(spark, folder, "labels").groupBy(col("doc_id").alias("page_id"))
    labels = labels.agg(expr("any(quality = 0 OR toxic = 1) AS bad"))
    pages = (
        read_table(spark, folder, "pages")
        .select("page_id", "url")
        .join(labels, "page_id", "left")
    )
    return classify_urls(pages, URL_RULES).drop("url", "bad")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents to the benchmark items they contain, allowing up to 20% of an item's words to differ."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).drop(*ROW_KEY)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each text using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: anyone with this library can undo these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    docs = pseudonymise(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        key or _DEMO_KEY,
    )
    counts = _count_by_kind(col("replaced"), [fmt.kind for fmt in FORMATS])
    return docs.select(
        "doc_id", "text", size("replaced").cast("long").alias("n_replaced"), *counts
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(read_table(spark, folder, "documents"), VOCABULARY)
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses the global threshold; ``rejected`` uses the threshold for the document's language.
    """
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = read_table(spark, folder, "labels").filter(~held_out)
    scored = classify_toxicity(read_table(spark, folder, "documents"), train_labels)
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on word bigrams."""
    return near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    ).drop(*ROW_KEY)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    docs = read_table(spark, folder, "documents")
    return fingerprint_documents(docs, build_lexicon(docs))


def _count_by_kind(detected: Column, kinds: Sequence[str]) -> list[Column]:
    return [
        (size(detected) - size(array_remove(detected, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    ]
