"""I-Match document fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

Very common and very rare terms say little about a text, so the lexicon keeps a band of inverse document frequency.
A text's sorted, distinct lexicon terms are hashed, and again for each of several random subsets of the lexicon. An
edit spoils only the hashes of the subsets that it touches. Everything here is a built-in function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridspark.llm.documents import text_or_empty
from gridspark.operators.joins import join_lookup
from gridspark.storage.scratch import materialize

# Subset k holds a random SHRINKAGE ** k of the lexicon. Large subsets notice small edits and small ones survive large
# edits, whatever the text's length. Subset 0 is the whole lexicon, which gives the classic I-Match signature.
SUBSETS = 32
SHRINKAGE = 0.8

# A broadcast takes about 100 bytes per term with a row for each, and about 20 with the terms packed into buckets.
BROADCAST_TERMS = 4_000_000
_TERMS_PER_BUCKET = 16
_BYTES_PER_TERM = 20


def build_lexicon(
    docs: DataFrame, low: float = 0.2, high: float = 0.8, seed: int = 0
) -> DataFrame:
    """The terms whose normalised inverse document frequency, log(N / df) / log(N), lies from ``low`` to ``high``.

    Terms are lower-case runs of letters and digits. All N rows count, repeated ones and those without text too.
    A row has the ``term``'s hash and its ``code``: the upper half of that hash, and one bit per subset that holds it.
    """
    if not 0 <= low <= high <= 1:
        raise ValueError("the band must lie between 0 and 1")
    total = docs.count()
    occurrences = docs.select(explode(_extract_terms()).alias("term")).select(
        xxhash64("term").alias("term")
    )
    band = col("count").between(
        round(total ** (1 - high), 9), round(total ** (1 - low), 9)
    )
    terms = occurrences.groupBy("term").count().filter(band)

    code = shiftleft(shiftright("term", SUBSETS), SUBSETS)
    for subset in range(SUBSETS):
        draw = shiftrightunsigned(xxhash64("term", lit(seed), lit(subset)), 11) / (
            1 << 53
        )
        code = code.bitwiseOR(
            shiftleft((draw < SHRINKAGE**subset).cast("long"), subset)
        )
    return terms.select("term", code.alias("code"))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    min_terms: int = 3,
) -> DataFrame:
    """One row per distinct ``keys`` and text, with ``n_terms``, its number of lexicon terms, and its ``fingerprint``.

    The fingerprint has one hash per subset, joined by colons, and nothing for a subset without terms. A text with
    fewer than ``min_terms`` lexicon terms would match strangers, so its fingerprint is just a hash of the whole text.
    Equal texts have equal fingerprints, a null text that of the empty text. Keys may be null; repeated rows give one.

    Up to ``BROADCAST_TERMS`` in the lexicon, the terms of a text are gathered by the task that reads it. Beyond that
    they are shuffled, with only the text's hash beside them.
    """
    inner = [f"key_{place}" for place in range(len(keys))]
    texts = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, inner)), text_or_empty()
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    lexicon = materialize(lexicon)
    size = lexicon.count()
    if size <= BROADCAST_TERMS:
        gathered = _collect_term_codes(texts, [*inner, "text_hash"], lexicon, size)
    else:
        gathered = (
            texts.drop("text")
            .distinct()
            .join(_collect_term_codes(texts, ["text_hash"], lexicon, size), "text_hash")
        )

    def signature(subset: int) -> Column:
        members = F.filter("codes", lambda code: code.bitwiseAND(1 << subset) != 0)
        return transform(
            array(members), lambda own: when(F.size(own) > 0, F.hex(xxhash64(own)))
        )[0]

    signatures = array_join(array(*map(signature, range(SUBSETS))), ":", "")
    fingerprint = when(F.size("codes") >= min_terms, signatures).otherwise(
        F.hex("text_hash")
    )
    named = (col(name).alias(key) for key, name in zip(keys, inner))
    return gathered.select(
        *named,
        F.size("codes").cast("long").alias("n_terms"),
        fingerprint.alias("fingerprint"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """From two fingerprints, an estimate of the Jaccard similarity of the texts' lexicon terms; 1 if they are equal.

    At similarity J about log(1 - J) / log(SHRINKAGE) subsets agree without being empty. This solves that for J.
    """
    agreeing = zip_with(
        split(left, ":"),
        split(right, ":"),
        lambda one, other: (one == other) & (one != ""),
    )
    estimate = 1 - F.pow(
        lit(SHRINKAGE), array_size(F.filter(agreeing, lambda agrees: agrees))
    )
    return when(left == right, 1.0).otherwise(estimate)


def _collect_term_codes(
    texts: DataFrame, by: Sequence[str], lexicon: DataFrame, size: int
) -> DataFrame:
    """The sorted ``codes`` of each text's terms in a lexicon of ``size`` terms."""
    bucket = pmod("term", lit(size // _TERMS_PER_BUCKET + 1)).alias("bucket")
    packed = lexicon.groupBy(bucket).agg(
        collect_list(struct("term", "code")).alias("entries")
    )
    packed = packed.selectExpr(
        "bucket", "entries.term AS bucket_terms", "entries.code AS bucket_codes"
    )

    terms = texts.select(*by, posexplode_outer(_extract_terms()).alias("place", "term"))
    terms = terms.withColumn("term", xxhash64("term")).select("*", bucket)
    coded = join_lookup(
        terms, packed, ["bucket"], "left", BROADCAST_TERMS * _BYTES_PER_TERM
    )
    code = "get(bucket_codes, int(array_position(bucket_terms, term)) - 1) AS code"
    # A text's first row stays in any case, so that texts without lexicon terms are not lost.
    coded = coded.selectExpr(*by, "place", code).filter(
        "code IS NOT NULL OR coalesce(place, 0) = 0"
    )
    return coded.groupBy(*by).agg(sort_array(collect_set("code")).alias("codes"))


def _extract_terms() -> Column:
    return array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
