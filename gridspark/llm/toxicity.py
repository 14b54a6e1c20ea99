"""Score documents for toxicity with a convolutional classifier and calibrate a threshold per language.

The model is trained on a bounded sample of the labelled documents. Scoring covers every word of every document,
and thresholds are calibrated on all labelled documents.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridspark.llm.convnet import ConvNet, ConvNetConfig, train, encode_words
from gridspark.llm.documents import ROW_KEY, select_keyed_texts, row_key, text_or_empty
from gridspark.llm.words import split_batches_by_bytes
from gridspark.operators.joins import join_lookup
from gridspark.storage.scratch import materialize, materialize_as_parquet

THRESHOLD = 0.3
_GRID = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    shape: ConvNetConfig = ConvNetConfig(),
    seed: int = 0,
) -> ConvNet:
    """Train a classifier to predict ``labels`` (``doc_id``, ``toxic`` 0 or 1) from text alone.

    Collects a seeded, stratified sample of whole documents, limited to ``max_documents`` and ``max_bytes`` with half of
    each limit per class. The output bias is then corrected for the true class priors. Duplicate texts are sampled once.

    Rows with null labels or null ids are ignored. An id with multiple labels is toxic if any of them is. Without toxic
    examples, every text scores close to 0.
    """
    labelled = join_lookup(
        select_keyed_texts(docs), _deduplicate_labels(labels), ["doc_id"]
    )
    deduplicated = labelled.groupBy("toxic", "content_hash").agg(
        F.min("id_hash").alias("id_hash"), F.max(octet_length("text")).alias("bytes")
    )
    sampling_key = shiftrightunsigned(xxhash64(lit(seed), "content_hash"), 11) / (
        1 << 53
    )
    deduplicated = materialize(deduplicated.withColumn("turn", sampling_key))
    class_counts = deduplicated.selectExpr(
        "count_if(toxic = 0)", "count_if(toxic = 1)"
    ).first()
    # The sampling key is uniform on [0, 1), so this collects about twice the rows needed, regardless of input size.
    is_sampled = (
        col("turn")
        < lit([max_documents / max(count, 1) for count in class_counts])[col("toxic")]
    )
    keys = (
        deduplicated.filter(is_sampled & (col("bytes") <= max_bytes // 2))
        .toArrow()
        .sort_by("turn")
    )
    strata = (
        keys.filter(pc.field("toxic") == label)[: max_documents // 2]
        for label in (0, 1)
    )
    capped_strata = (
        stratum.filter(np.cumsum(stratum["bytes"].to_numpy()) <= max_bytes // 2)
        for stratum in strata
    )
    sample = docs.sparkSession.createDataFrame(
        pa.concat_tables(capped_strata), deduplicated.schema
    )

    texts, targets = _collect_sample(
        join_lookup(select_keyed_texts(docs), sample, ROW_KEY)
    )
    model = train(texts, targets, shape, seed=seed)

    if 0 < targets.sum() < len(targets):
        model.weights[-1] += math.log(
            class_counts[1]
            / class_counts[0]
            * (len(targets) - targets.sum())
            / targets.sum()
        )
    return model


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text, keeping all rows and columns. Null text is scored as empty."""

    @arrow_udf("double")
    def score_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_arrays:
            batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
            scores = (
                model.score(words)
                for batch in batches
                for words in encode_words(batch["text"])
            )
            yield pa.array(np.fromiter(scores, np.float64, len(texts)))

    return docs.withColumn("score", score_udf(text_or_empty()))


def calibrate_thresholds(
    scored: DataFrame, default: float = THRESHOLD, deviation_penalty: float = 5.0
) -> DataFrame:
    """Return the lowest-cost ``threshold`` per language, given rows of ``language``, ``score`` and ``toxic``.

    A false positive costs ``default`` and a false negative ``1 - default``, which makes ``default`` optimal for
    calibrated probabilities. Deviating from it costs ``deviation_penalty`` per unit, so languages with few labels keep
    the default. Thresholds are multiples of 0.01, and ties resolve to the lower threshold.
    """
    binned = scored.select(
        "language", floor(col("score") * _GRID).alias("step"), "toxic"
    )
    counts = binned.groupBy("language", "step", "toxic").count()
    candidates = counts.withColumn("cut", explode(sequence(lit(1), lit(_GRID - 1))))
    is_rejected = expr("step >= cut")
    is_toxic = expr("toxic = 1")
    error_cost = (
        when(is_rejected & ~is_toxic, default)
        .when(~is_rejected & is_toxic, 1 - default)
        .otherwise(0)
    )
    costs = candidates.groupBy("language", "cut").agg(
        F.sum(error_cost * col("count")).alias("cost")
    )
    threshold = col("cut") / _GRID
    total_cost = F.round(
        col("cost") + deviation_penalty * F.abs(threshold - default), 6
    )
    return costs.groupBy("language").agg(
        min_by(threshold, struct(total_cost, "cut")).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    model: ConvNet | None = None,
    language_col: str = "lang",
    default: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, row key, ``score``, language-specific ``threshold`` and ``rejected`` flag.

    If ``model`` is omitted, one is trained on ``labels``. Scores at or above the threshold are rejected. Null languages
    form their own group, and unlabelled languages use the ``default`` threshold. All rows are scored regardless of id.
    """
    rows = docs.withColumns(row_key()).select(
        "doc_id", *ROW_KEY, "text", xxhash64(language_col).alias("language")
    )
    scored = materialize_as_parquet(
        score_toxicity(rows, model or fit_toxicity(docs, labels)).drop("text")
    )
    thresholds = calibrate_thresholds(
        scored.join(_deduplicate_labels(labels), "doc_id"), default
    )
    with_thresholds = join_lookup(scored, thresholds, ["language"], "left").fillna(
        {"threshold": default}
    )
    return with_thresholds.select(
        "doc_id", *ROW_KEY, "score", "threshold", expr("score >= threshold AS rejected")
    )


def _collect_sample(sample: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect a sample's encoded words and labels, ordered by sampling key (``turn``). Raw text is not retained."""
    rows = sample.select("turn", "toxic", "text").distinct().toArrow()
    texts = [
        words
        for batch in split_batches_by_bytes(rows.to_batches())
        for words in encode_words(batch["text"])
    ]
    order = np.lexsort((rows["toxic"], rows["turn"]))
    return [texts[i] for i in order], rows["toxic"].to_numpy()[order]


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
