"""Audits of plant-to-operator matching."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    min_by,
    upper,
)

from gridspark.conventions import NO_OPERATOR
from gridspark.functions.names import strip
from gridspark.operators.components import connected_components
from gridspark.operators.joins import join_lookup
from gridspark.operators.ordering import top_k
from gridspark.operators.reshape import union_all
from gridspark.operators.similarity import find_fuzzy_matches
from gridspark.plans.plants import (
    Directory,
    parse_registry,
    resolve_codes,
    unit_names,
    with_match_key,
)
from gridspark.storage.scratch import materialize

NAME_SORT_COLUMNS = ("unit_name", "plant_code")
MAX_SUGGESTIONS = 3


def lacks_operator(facts: DataFrame) -> Column:
    """Return a predicate for rows with no operator, including the generation table's ``NO_OPERATOR`` placeholder."""
    is_null = isnull("operator")
    return (
        is_null | (col("operator") == NO_OPERATOR)
        if "gen_actual" in facts.columns
        else is_null
    )


def unmatched_plants(facts: DataFrame) -> DataFrame:
    """Return the plants with no operator in an offer or generation table, with their ``plant_days`` count."""
    by_plant = facts.filter(lacks_operator(facts)).groupBy(
        "plant_code", "unit_name", "gen_type"
    )
    return by_plant.agg(count("*").alias("plant_days"))


def find_key_collisions(
    registry: DataFrame, plants: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find registry name keys that map to multiple operators, and count the plants matched to the first one."""
    key_stats = (
        parse_registry(registry)
        .filter("name_key IS NOT NULL")
        .groupBy("name_key")
        .agg(
            count("*").alias("registry_rows"),
            count_distinct("operator").alias("operators"),
            min_by("operator", "seq").alias("kept_operator"),
        )
    )
    keyed_plants = with_match_key(plants.filter("plant_code IS NOT NULL"), aliases)
    plant_counts = keyed_plants.groupBy(col("match_key").alias("name_key")).agg(
        count("*").alias("plants")
    )
    return (
        key_stats.filter("operators > 1")
        .join(plant_counts, "name_key", "left")
        .fillna(0, "plants")
    )


def count_rule_usage(directory: Directory, *feeds: DataFrame) -> DataFrame:
    """Count the ``plants`` that each manually maintained alias and override applies to.

    ``decides`` counts the plants whose operator would change without the rule. A rule for which
    this is zero can be removed.
    """
    resolved = materialize(
        resolve_codes(directory, *feeds).select("plant_code", "operator")
    )
    no_aliases = replace(directory, aliases=directory.aliases.limit(0)).enrich(
        resolved.select("plant_code")
    )
    no_overrides = replace(directory, overrides=directory.overrides.limit(0)).enrich(
        resolved.select("plant_code")
    )

    def count_usage(
        rule_type: str, rules: DataFrame, without_rules: DataFrame, key_column: str
    ) -> DataFrame:
        baseline = without_rules.selectExpr(
            "plant_code", f"{key_column} AS applies_to", "operator AS otherwise"
        )
        by_rule = baseline.join(resolved, "plant_code").groupBy("applies_to")
        counts = by_rule.agg(
            count("*").alias("plants"),
            expr("count_if(NOT operator <=> otherwise) AS decides"),
        )
        rule_usage = rules.toDF("applies_to", "gives").join(
            counts, "applies_to", "left"
        )
        return rule_usage.select(lit(rule_type).alias("rule"), "*").fillna(0)

    aliases = count_usage(
        "alias", directory.aliases.select("from_key", "to_key"), no_aliases, "match_key"
    )
    overrides = count_usage(
        "override",
        directory.overrides.select("codigo_planta", "operador"),
        no_overrides,
        "plant_code",
    )
    return aliases.union(overrides)


def find_code_variants(plants: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find feed codes that match a ``master_code`` only after normalizing case and surrounding whitespace.

    Codes are compared exactly everywhere else, so these variants are treated as separate plants. If
    several master codes match, the lowest is returned.
    """
    normalized_code = upper(strip("plant_code"))
    feed_codes = union_all(
        feed.select(lit(name).alias("feed"), "codigo_planta")
        for name, feed in feeds.items()
    )
    counts = feed_codes.groupBy("feed", col("codigo_planta").alias("plant_code")).agg(
        count("*").alias("row_count")
    )
    master_codes = plants.groupBy(normalized_code.alias("folded")).agg(
        F.min("plant_code").alias("master_code")
    )
    unmatched = counts.join(plants, "plant_code", "left_anti").withColumn(
        "folded", normalized_code
    )
    return unmatched.join(master_codes, "folded").select(
        "feed", "plant_code", "master_code", "row_count"
    )


def suggest_name_matches(directory: Directory, k: int = MAX_SUGGESTIONS) -> DataFrame:
    """Suggest aliases for each plant with no operator: the ``k`` nearest registry keys within edit distance 2."""
    unmatched = materialize(
        resolve_codes(directory)
        .filter("operator IS NULL AND match_key != ''")
        .select("plant_code", "match_key")
    )
    candidates = directory.operator_map.filter(
        "operator IS NOT NULL AND name_key != ''"
    ).select("name_key", "operator")
    # Match on keys rather than plants, so a name shared by many plants is searched only once.
    matches = find_fuzzy_matches(
        unmatched.select("match_key"), candidates.select("name_key")
    )
    top_matches = top_k(matches, ["distance", "name_key"], k, by=["match_key"]).join(
        candidates, "name_key"
    )
    return unmatched.join(top_matches, "match_key").select(
        "plant_code", "match_key", "rank", "name_key", "operator", "distance"
    )


def group_plants_by_site(master: DataFrame) -> DataFrame:
    """Group plant codes into sites: the connected components of codes that share a unit name key."""
    units = materialize(
        unit_names(master)
        .filter("plant_code IS NOT NULL")
        .select("plant_code", "name_key")
    )
    named_units = units.filter("name_key != ''")
    # Linking each code to the lowest code for its key yields the same components as linking all pairs.
    code_bounds = named_units.groupBy("name_key").agg(
        F.min("plant_code").alias("lowest"), F.max("plant_code").alias("highest")
    )
    edges = join_lookup(
        named_units,
        code_bounds.filter("lowest != highest").drop("highest"),
        ["name_key"],
    )
    components = connected_components(edges.select("plant_code", "lowest")).toDF(
        "plant_code", "site_code"
    )

    assignments = (
        units.select("plant_code").distinct().join(components, "plant_code", "left")
    )
    site_sizes = components.groupBy("site_code").agg(
        (count("*") + 1).alias("site_plants")
    )
    sites = assignments.withColumn("site_code", coalesce("site_code", "plant_code"))
    return join_lookup(sites, site_sizes, ["site_code"], "left").selectExpr(
        "plant_code", "site_code", "coalesce(site_plants, 1) AS site_plants"
    )
