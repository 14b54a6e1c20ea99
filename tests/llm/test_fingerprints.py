import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from gridspark.llm import fingerprints
from gridspark.llm.fingerprints import (
    build_lexicon,
    fingerprint_documents,
    estimate_jaccard,
)
from gridspark.llm.queries import document_fingerprints
from tests.llm.support import (
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def lexicon(spark):
    """Build a lexicon with every synthetic word in the frequency band; "the" is too common and "once" too rare."""
    return build_lexicon(
        create_numbered_documents(
            spark, ["once", *(f"the {generate_text(i, 200, 2000)}" for i in range(300))]
        )
    )


def test_first_hash_identifies_set_of_in_band_terms(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").collect()
    terms_by_doc = {
        row.doc_id: set(re.findall(r"[^\W_]+", row.text.lower())) for row in docs
    }
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    band_terms = frozenset(
        term
        for term, count in doc_freqs.items()
        if len(docs) ** 0.2 <= count <= len(docs) ** 0.8
    )
    rows = document_fingerprints(spark, corpus).collect()
    assert {row.doc_id: row.n_terms for row in rows} == {
        doc_id: len(band_terms & terms) for doc_id, terms in terms_by_doc.items()
    }
    pairs = {
        (row.fingerprint.split(":")[0], band_terms & terms_by_doc[row.doc_id])
        for row in rows
        if row.n_terms >= 3
    }
    assert (
        len(pairs)
        == len({first_hash for first_hash, _ in pairs})
        == len({terms for _, terms in pairs})
        < len(docs)
    )


def test_fingerprint_ignores_order_case_and_out_of_band_terms(spark, lexicon):
    terms = words("text", 50, 2000)
    texts = [
        " ".join(terms),
        "The once; " + ", ".join(terms[::-1] + terms).upper(),
        " ".join(terms[1:]),
    ]
    fingerprinted = fingerprint_documents(
        create_numbered_documents(spark, texts), lexicon
    )
    original, reworded, shorter = (
        row.fingerprint for row in sorted(fingerprinted.collect())
    )
    assert original == reworded != shorter


def test_jaccard_estimate_approximates_term_overlap(spark, lexicon):
    rng, rows = random.Random(7), []
    for trial in range(400):
        num_shared, terms = (0, 30, 60, 90)[trial % 4], [
            f"w{i}x" for i in rng.sample(range(2000), 100)
        ]
        doc_pair = terms[: 50 + num_shared // 2], terms[50 - num_shared // 2 :]
        rows += [
            (trial, " ".join(doc_terms), None, None, num_shared)
            for doc_terms in doc_pair
        ]
    fingerprinted = fingerprint_documents(
        documents(spark, rows), lexicon, ["doc_id", "n_chars"]
    )
    pairs = fingerprinted.groupBy("doc_id", "n_chars").agg(
        estimate_jaccard(F.min("fingerprint"), F.max("fingerprint")).alias("near")
    )
    for num_shared, mean in pairs.groupBy("n_chars").avg("near").collect():
        assert mean == pytest.approx(num_shared / 100, abs=0.1)


def test_edge_case_rows(spark, lexicon, nothing_is_small):
    text = generate_text(1, 50, 2000)
    long_text = "the " * 300_000
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, "the once"),
        (5, "once w1x"),
        (6, long_text + text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    by_fingerprint = fingerprint_documents(docs, lexicon, ["doc_id", "term"]).groupBy(
        "fingerprint"
    )
    ids = by_fingerprint.agg(
        expr("sort_array(collect_list(coalesce(doc_id, 0)))")
    ).drop("fingerprint")
    assert_same_rows(ids, [([0, 1, 6],), ([2, 3],), ([4],), ([5],)])
    assert build_lexicon(docs).count() == len({*text.split(), "the", "once"})


def test_million_term_lexicon_does_not_shuffle_document_terms(
    spark, lexicon, rows_moved
):
    docs = create_numbered_documents(
        spark, [generate_text(i, 200, 2000) for i in range(100)]
    )
    fingerprinted = fingerprint_documents(
        docs, lexicon.union(spark.range(1_000_000).select(xxhash64("id"), "id"))
    )
    assert rows_moved(fingerprinted.collect)["shuffled"] <= 100
    assert_same_rows(fingerprinted, fingerprint_documents(docs, lexicon))


def test_lexicon_above_broadcast_limit_gives_same_fingerprints(
    spark, lexicon, monkeypatch
):
    text = generate_text(1, 50, 2000)
    docs = documents(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (1, generate_text(2, 50, 2000)),
            (2, None),
            (3, "the once"),
        ],
    )
    expected = fingerprint_documents(docs, lexicon).collect()
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 10)
    assert_same_rows(fingerprint_documents(docs, lexicon), expected)


def test_empty_corpus(spark):
    docs = documents(spark, [])
    assert fingerprint_documents(docs, build_lexicon(docs)).isEmpty()
