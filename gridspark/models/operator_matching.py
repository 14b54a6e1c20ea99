"""Propose operators for plants whose names differ from the registry's by more than a misspelling.

Names are split into four kinds of token: words, unordered word bigrams, character 5-grams,
and tags (numbers and short words).
The registry is aggregated into an inverted index from each token to its most frequent operator and that
operator's share. Candidates come from token lookups, which avoids pairwise comparison even for common words.

A logistic regression converts each candidate's features into a confidence score. It is trained on matched
plants, adjusted to resemble unmatched ones: their names are augmented, and each registry fold is held out
in turn so that the training data includes cases where the correct entry is missing.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    crc32,
    encode,
    explode,
    lit,
    regexp_extract_all,
)

from gridspark.models.support import check_converged, load_parameters, save_parameters
from gridspark.operators.dedup import keep_first
from gridspark.operators.joins import join_lookup, spread
from gridspark.plans.plants import Directory, resolve_codes
from gridspark.storage.scratch import materialize
from gridspark.storage.warehouse import Warehouse

MODEL_NAME = "operator_matching"

# SQL expressions that derive each kind of token from the ``words`` and ``tags`` arrays.
_TOKEN_EXPRS = {
    "word": "words",
    "pair": """transform(slice(words, 2, array_size(words)),
                         (word, at) -> least(word, words[at]) || ' ' || greatest(word, words[at]))""",
    "stem": """flatten(transform(filter(words, word -> length(word) >= 5),
                                 word -> transform(sequence(1, length(word) - 4), at -> substr(word, at, 5))))""",
    "tag": "tags",
}

# Per token kind: the weighted fraction of tokens supporting the operator, and the log count of those unique to it.
FEATURES = {
    **{
        f"{kind}_support": f"sum(if(kind = '{kind}', share * share / siblings, 0))"
        for kind in _TOKEN_EXPRS
    },
    **{
        f"{kind}_exclusive": f"log1p(count_if(kind = '{kind}' AND share = 1))"
        for kind in _TOKEN_EXPRS
    },
}

# Simulate how unit names differ from plant names: added, dropped, reordered or modified words.
_AUGMENTATIONS = (
    "concat(words, array('UNLISTED', 'ADDITION'))",
    "slice(words, 2, array_size(words))",
    "reverse(words)",
    "transform(words, (word, at) -> if(at = array_size(words) - 1, word || 'X', word))",
)


def clues(df: DataFrame, name_col: str) -> DataFrame:
    """Explode ``name_col`` to one row per token (``clue``), with its ``kind`` and that kind's token count (``siblings``)."""
    stack_args = ", ".join(
        f"'{kind}', array_distinct({expr})" for kind, expr in _TOKEN_EXPRS.items()
    )
    tokens_by_kind = _tokenize_names(df, name_col).selectExpr(
        *df.columns, f"stack({len(_TOKEN_EXPRS)}, {stack_args}) AS (kind, clues)"
    )
    return tokens_by_kind.selectExpr(
        *df.columns, "kind", "array_size(clues) AS siblings", "explode(clues) AS clue"
    )


def top_operator_per_token(
    registry: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each token's most frequent ``operator``, its ``share`` of the names with that token, and an example name."""
    keys = [*group_cols, "kind", "clue"]
    grouped = clues(registry, "name_key").groupBy(*keys, "operator")
    counts = grouped.agg(count("*").alias("names"), F.min("name_key").alias("name_key"))
    top_operators = keep_first(
        counts, keys, [-col("names"), "operator"], F.sum("names").alias("all_names")
    )
    return top_operators.selectExpr(
        *keys, "operator", "name_key", "names / all_names AS share", "all_names"
    )


def build_candidate_features(
    names: DataFrame, registry: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``FEATURES`` for each row of ``names`` and each candidate operator found from its ``match_key`` tokens."""
    token_matches = join_lookup(
        clues(names, "match_key"),
        top_operator_per_token(registry, group_cols),
        [*group_cols, "kind", "clue"],
    )
    evidence = F.expr(
        "min_by(name_key, struct(all_names, -length(clue), name_key)) AS name_key"
    )
    feature_exprs = (F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items())
    return token_matches.groupBy(*names.columns, "operator").agg(
        evidence, *feature_exprs
    )


def train(
    matched: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    num_folds: int = 3,
    iterations: int = 200,
) -> None:
    """Fit and save the confidence model using the ``match_key`` and ``operator`` of plants matched by name.

    Candidates are generated with each registry fold held out in turn, so the model assumes one in ``num_folds``
    names has no registry entry. Raises ``ConvergenceError`` if the fit does not converge within ``iterations``.
    """
    augmentations_sql = ", ".join(
        f"array_join(concat({expr}, tags), ' ')" for expr in _AUGMENTATIONS
    )
    names = spread(
        materialize(matched.select("match_key", "operator").distinct()), "match_key"
    )
    augmented = _tokenize_names(names, "match_key").selectExpr(
        "match_key AS original",
        "operator AS truth",
        f"explode(array_distinct(array({augmentations_sql}))) AS match_key",
    )
    augmented, fold_registry = (
        df.withColumn("withheld", explode(lit(list(range(num_folds)))))
        for df in (augmented, registry)
    )
    fold_registry = fold_registry.filter(
        crc32(encode("name_key", "UTF-8")) % num_folds != col("withheld")
    )
    # Many feature vectors are nearly identical. Round and aggregate them into weighted rows to keep the training set small.
    rounded_features = array(*(F.round(name, 2) for name in FEATURES)).alias("features")
    counts = (
        build_candidate_features(augmented, fold_registry, ["withheld"])
        .groupBy(rounded_features, F.expr("double(operator = truth) AS label"))
        .count()
    )
    train_df = materialize(
        counts.withColumn("features", array_to_vector(col("features")))
    )

    intercept, weights = 0.0, [0.0] * len(FEATURES)
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=iterations, tol=1e-4
        ).fit(train_df)
        check_converged(MODEL_NAME, model.summary.totalIterations, iterations)
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    rounded_weights = {
        name: round(weight, 5) for name, weight in zip(FEATURES, weights)
    }
    save_parameters(
        warehouse,
        MODEL_NAME,
        {"intercept": round(intercept, 5), "weights": rounded_weights},
    )


def predict(names: DataFrame, registry: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the best ``operator``, its ``confidence`` and a supporting ``name_key`` per ``match_key`` with candidates."""
    model = load_parameters(warehouse, MODEL_NAME)
    logit_sql = " + ".join(
        [
            f"{model['intercept']}D",
            *(f"{weight}D * {name}" for name, weight in model["weights"].items()),
        ]
    )
    scored = build_candidate_features(
        names.select("match_key").distinct(), registry
    ).selectExpr(
        "match_key",
        "operator",
        "name_key",
        f"round(1 / (1 + exp(-({logit_sql}))), 6) AS confidence",
        "word_support",
    )
    order_by = [-col("confidence"), -col("word_support"), "operator"]
    return keep_first(scored, ["match_key"], order_by).drop("word_support")


def propose_operators(directory: Directory, warehouse: Warehouse) -> DataFrame:
    """Propose an operator for each named plant that lacks one, or null with confidence 0 if no token is in the registry."""
    registry = materialize(
        directory.operator_map.select("name_key", "operator").dropna()
    )
    plants = materialize(resolve_codes(directory).filter("match_key IS NOT NULL"))
    train(plants.filter("matched_by = 'name'"), registry, warehouse)
    unmatched = plants.filter("operator IS NULL").select(
        "plant_code", "unit_name", "match_key"
    )
    proposals = join_lookup(
        unmatched, predict(unmatched, registry, warehouse), ["match_key"], "left"
    ).fillna(0.0)
    return proposals.select(
        "plant_code", "unit_name", "match_key", "name_key", "operator", "confidence"
    )


def _tokenize_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add ``words`` and ``tags`` arrays extracted from ``name_col``.

    Numbers and one- or two-letter words usually identify units rather than plants, so they are weighted separately as tags.
    """
    patterns = {"words": r"\p{L}{3,}", "tags": r"\p{N}+|(?<!\p{L})\p{L}{1,2}(?!\p{L})"}
    return df.withColumns(
        {
            kind: regexp_extract_all(name_col, lit(pattern), 0)
            for kind, pattern in patterns.items()
        }
    )
