"""Mix sources to target weights, where a document may belong to several sources.

Spark aggregates word counts by membership pattern (the set of sources a document belongs to). A min-cost flow over
those totals allocates words to each source's target while minimising repetition. Spark then samples the documents
in a seeded order.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    posexplode,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspark.llm.documents import ROW_KEY, left_join_results, row_key, text_or_empty
from gridspark.llm.flow import (
    SourcePattern,
    Source,
    solve_min_cost_flow,
    allocate_by_weight,
)
from gridspark.llm.words import (
    split_batches_by_bytes,
    find_token_spans,
    to_utf8_buffers,
)
from gridspark.operators.joins import join_lookup
from gridspark.operators.ordering import with_running_totals
from gridspark.storage.scratch import materialize_as_parquet

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixResult:
    """Source allocations and sampled documents returned by ``mix_sources``.

    ``sources`` has one row per ``source`` with its ``source_size``, ``target`` and allocated word count (``routed``).
    The allocation falls short of the target only when sources compete for the same documents.

    ``draws`` has one row per distinct input row with its ``doc_id``, ``sources``, ``size``, occurrence count
    (``rows``), the source of each sampled copy (``drawn_for``), and the words sampled per occurrence (``taken``).
    """

    sources: DataFrame
    draws: DataFrame
    _docs: DataFrame
    _key: Mapping[str, Column]

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with all input columns, a zero-based ``epoch`` and ``drawn_for``."""
        joined = left_join_results(
            self._docs.drop("epoch", "drawn_for"),
            self.draws.select(*ROW_KEY, "drawn_for"),
            self._key,
        )
        return joined.select(
            "row.*", posexplode("drawn_for").alias("epoch", "drawn_for")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    source: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixResult:
    """Sample whole documents so that sources supply ``share`` of the corpus's words in proportion to their weights.

    The ``source`` column holds a source name or an array of names. ``weights`` maps names to weights (0 if missing),
    or is a callable that builds the mapping from all names sorted by code point, nulls last. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed by weight. No document is sampled more
    than ``max_epochs`` times, or resampled before all others with its membership pattern have been sampled. A source
    deviates from its allocation by at most one document per pattern. Sampling is deterministic for a given seed.

    Collects one row per pattern to the driver and raises ``ValueError`` if there are more than ``max_patterns``.

    A null name is treated as a separate source. Documents with no words, or with a null or empty source array, are
    never sampled. IDs may be null or duplicated. Duplicate rows are all counted and are sampled together.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    source_names = (
        col(source)
        if docs.select(source).dtypes[0][1].startswith("array")
        else array(source)
    )
    pattern = to_json(
        array_sort(
            array_distinct(coalesce(source_names.cast("array<string>"), array()))
        )
    )
    key = row_key(pattern)
    keyed = docs.select(
        "doc_id",
        *(key[name].alias(name) for name in ROW_KEY),
        pattern.alias("pattern"),
        _word_count(),
    )
    distinct_docs = materialize_as_parquet(
        keyed.groupBy(*keyed.columns).agg(count("*").alias("rows"))
    )

    totals = (
        distinct_docs.groupBy("pattern")
        .agg(expr("sum(size * rows)"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"documents belong to sources in more than max_patterns={max_patterns} ways"
        )
    patterns: dict[str, SourcePattern] = {
        pattern_json: tuple(json.loads(pattern_json)) for pattern_json, _ in totals
    }
    pattern_sizes = {patterns[pattern_json]: size for pattern_json, size in totals}

    source_sizes = _sum_by_source(
        {
            members: dict.fromkeys(members, size)
            for members, size in pattern_sizes.items()
        }
    )
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda name: (name is None, name or ""))
        )
    limits = {name: max_epochs * size for name, size in source_sizes.items()}
    targets = allocate_by_weight(share * sum(pattern_sizes.values()), weights, limits)
    flows = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_epochs,
    )
    allocated_words = _sum_by_source(flows)

    spark = docs.sparkSession
    sources = _create_dataframe(
        spark,
        "source string, source_size long, target double, routed long",
        [
            (name, size, targets[name], allocated_words[name])
            for name, size in source_sizes.items()
        ],
    )
    source_ranges = _create_dataframe(
        spark,
        "pattern string, ends array<long>",
        [
            (pattern_json, list(accumulate(flows[members].values())))
            for pattern_json, members in patterns.items()
        ],
    )
    return MixResult(
        sources,
        _sample_documents(distinct_docs, source_ranges, max_epochs, seed),
        docs,
        key,
    )


def _word_count() -> Column:
    """Return a ``size`` column that counts words delimited by ASCII whitespace."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = []
        for batch in split_batches_by_bytes([pa.record_batch({"text": texts})]):
            data, offsets = to_utf8_buffers(batch["text"])
            counts.append(
                np.diff(np.searchsorted(find_token_spans(data, offsets)[0], offsets))
            )
        return pa.array(np.concatenate(counts))

    return count_words(text_or_empty()).alias("size")


def _sum_by_source(
    counts_by_pattern: Mapping[SourcePattern, Mapping[Source, int]],
) -> Counter:
    totals = Counter()
    for source_counts in counts_by_pattern.values():
        totals.update(source_counts)
    return totals


def _create_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _sample_documents(
    distinct_docs: DataFrame, source_ranges: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Assign each pattern's documents to sources by cumulative word offset, in a seeded order repeated every epoch.

    Each copy is assigned to the source whose offset range contains its midpoint. Running totals for a large pattern
    are computed in slices across multiple tasks.
    """
    hashed = distinct_docs.withColumn("turn", xxhash64(lit(seed), *ROW_KEY))
    with_offsets = with_running_totals(
        hashed, ["pattern"], ["turn", *ROW_KEY], {"reached": expr("size * rows")}
    )
    sources = from_json("pattern", "array<string>")
    with_offsets = join_lookup(with_offsets, source_ranges, ["pattern"]).withColumn(
        "sources", sources
    )

    first_midpoint = expr("reached - size * rows / 2")
    midpoints = array(
        *(
            first_midpoint + epoch * col("reached_overall")
            for epoch in range(max_epochs)
        )
    )
    sampled = F.filter(
        midpoints, lambda mid: (col("size") > 0) & (mid < array_max("ends"))
    )
    drawn_for = transform(
        sampled,
        lambda mid: col("sources")[F.size(F.filter("ends", lambda end: end <= mid))],
    )
    draws = with_offsets.select(
        "doc_id", *ROW_KEY, "sources", "size", "rows", drawn_for.alias("drawn_for")
    )
    return draws.withColumn("taken", col("size") * F.size("drawn_for"))
