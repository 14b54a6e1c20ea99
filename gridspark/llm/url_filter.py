"""Judging URLs by hand-kept rules and, where none fits, by a tree of path templates learnt per host.

The tree is as deep as the paths. It grows from fork to fork, over counts per distinct path and not over the URLs, so a
large host is no heavier than many small ones. Everything here is a built-in function.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    median,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    unhex,
    when,
)

from gridspark.llm.documents import left_join_results
from gridspark.operators.joins import join_lookup
from gridspark.operators.reshape import union_all
from gridspark.storage.scratch import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "labelled", "purity")

_AUTHORITY_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = "(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)(?![0-9a-z])"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """How templates are formed and judged.

    min_urls: a segment under which fewer URLs lie is variable, and becomes ``*``.
    min_labels: it takes so many labels to call two branches alike, or to reject a template.
    max_deviation: a branch within so many standard errors of its median sibling joins ``*``.
    smoothing: a node's share of bad labels is drawn towards its parent's, as if by so many labels.
    min_purity: a template is rejected from this smoothed share of bad labels on.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_deviation: float = 2.5
    smoothing: float = 5.0
    min_purity: float = 0.7


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end. Empty if there is none."""
    return regexp_extract(coalesce(url, lit("")), _AUTHORITY_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: str = "bad",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """All rows and columns of a table with a ``url`` and a boolean ``label``, true for bad and null for unknown.

    Adds ``host``, ``path``, the longest ``rule`` that fits (the first listed on a tie; else null), the URL's
    ``template``, how many of its URLs are ``labelled``, their smoothed share of bad ones as ``purity``, and the
    ``verdict``: the rule's, else ``block`` for a rejected template, else ``allow``.

    A null URL, or one without ``://``, has an empty host and path and is judged with its like. Repeated rows
    count each time. Without labels no template is rejected.
    """
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    keys = {"host": host, "shape": _normalize_path(path)}
    bad = col(label).cast("boolean")
    paths = pages.select(
        *(value.alias(name) for name, value in keys.items()), bad.alias("bad")
    )
    counts = ("count(*) AS urls", "count(bad) AS labelled", "count_if(bad) AS bad")
    paths = paths.groupBy(*keys).agg(*map(expr, counts))

    judged = left_join_results(
        pages.drop(*_OUTPUT_COLUMNS), _build_templates(paths, settings), keys
    )
    judged = judged.withColumn("path", extract_path(col("row.url"))).withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    rejected = (col("labelled") >= settings.min_labels) & (
        col("purity") >= settings.min_purity
    )
    verdict = coalesce("fitting.verdict", when(rejected, BLOCK).otherwise(ALLOW))
    return judged.withColumns({"rule": col("fitting.rule"), "verdict": verdict}).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must say {ALLOW!r} or {BLOCK!r}, not {sorted(unknown)}"
        )
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*fitting, lit(None).cast("struct<rule: string, verdict: string>"))


def _normalize_path(path: Column) -> Column:
    """A path without outer and doubled slashes, its identifiers and numbers replaced by ``{id}`` and ``{n}``."""
    plain = btrim(regexp_replace(path, "//+", "/"), lit("/"))
    return regexp_replace(
        regexp_replace(plain, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _count_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("urls", "labelled", "bad")),
        F.max("prior").alias("prior"),
    ]


def _smoothed_rate(
    bad: Column, labelled: Column, prior: Column, settings: TreeSettings
) -> Column:
    return coalesce(
        try_divide(bad + settings.smoothing * prior, labelled + settings.smoothing),
        prior,
    )


def _build_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Each path's ``template``, with that template's ``labelled`` count and ``purity``."""
    # A path makes a row per segment, so short keys stand for it and for its node, however long their text is.
    keys = {"path_id": monotonically_increasing_id(), "node": _node_id()}
    paths = paths.withColumns(
        {"template": lit(""), "rest": array_remove(split("shape", "/"), "")}
    )
    paths = materialize_as_parquet(paths.withColumns(keys))
    overall = paths.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0]
    passes = [paths.withColumn("prior", lit(overall or 0.0))]
    while not (longer := passes[-1].filter("size(rest) > 0")).isEmpty():
        passes.append(materialize_as_parquet(_descend_to_next_branch(longer, settings)))
    paths = union_all(passes).filter("size(rest) = 0")

    purity = _smoothed_rate(col("bad"), col("labelled"), col("prior"), settings).alias(
        "purity"
    )
    leaves = (
        paths.groupBy("node")
        .agg(*_count_aggregates())
        .select("node", "labelled", purity)
    )
    judged = join_lookup(
        paths.select("host", "shape", "template", "node"), leaves, ["node"]
    )
    return judged.drop("node").replace("", "/", "template")


def _node_id() -> Column:
    return unhex(sha2(concat("host", "template"), 256))


def _descend_to_next_branch(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each path down from its ``node`` past the next fork, or to its end, and leave the ``rest`` of its segments.

    A node's paths stay together until a level has several children, so all levels down to that one are judged at once.
    """
    steps = paths.selectExpr(
        "* EXCEPT (host, shape, template, rest)", "posexplode(rest) AS (level, segment)"
    )
    children = materialize_as_parquet(_resolve_children(steps, settings))
    levels = children.groupBy("node", "level").agg(
        expr("count(*) > 1 AND any(child != '*') AS forks")
    )
    forks = levels.filter("forks").groupBy("node").agg(F.min("level").alias("fork"))
    reached = join_lookup(children, forks, ["node"], "left").filter(
        "fork IS NULL OR level <= fork"
    )

    walk = sort_array(
        collect_list(struct("level", "child", "level_bad", "level_labelled"))
    ).alias("walk")
    walks = (
        join_lookup(steps, reached, ["node", "level", "segment"])
        .groupBy("path_id")
        .agg(walk)
    )
    prior = aggregate(
        "walk",
        "prior",
        lambda above, at: _smoothed_rate(
            at.level_bad, at.level_labelled, above, settings
        ),
    )
    moved = {
        "template": concat_ws("/", "template", "walk.child"),
        "prior": prior,
        "rest": F.slice("rest", size("walk") + 1, size("rest")),
    }
    return (
        paths.join(walks, "path_id")
        .withColumns(moved)
        .withColumn("node", _node_id())
        .select(*paths.columns)
    )


def _resolve_children(steps: DataFrame, settings: TreeSettings) -> DataFrame:
    """At each level under a node, the ``child`` that each segment leads to, itself or ``*``, and the level's counts."""
    node = ["node", "level"]
    branches = materialize_as_parquet(
        steps.groupBy(*node, "segment").agg(*_count_aggregates())
    )
    variable = col("urls") < settings.min_urls
    measured = ~variable & (col("labelled") >= max(settings.min_labels, 1))

    # Rounded shares have 101 values at most, which bounds what an exact median holds in memory.
    typical = median(when(measured, F.round(col("bad") / col("labelled"), 2))).alias(
        "typical"
    )
    nodes = branches.groupBy(*node).agg(
        *_count_aggregates(), typical, count_if(measured).alias("measured")
    )
    nodes = nodes.selectExpr(
        *node, "typical", "measured", "bad AS level_bad", "labelled AS level_labelled"
    )
    branches = join_lookup(branches, nodes, node)

    variance = col("labelled") * expr("greatest(typical * (1 - typical), 0.05)")
    close = expr("abs(bad - labelled * typical)") <= settings.max_deviation * sqrt(
        variance
    )
    alike = measured & (col("measured") > 1) & close
    child = when(variable | alike, "*").otherwise(col("segment"))
    return branches.select(
        *node, "segment", child.alias("child"), "level_bad", "level_labelled"
    )
