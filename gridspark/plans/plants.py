"""Build the plant and operator dimensions and join them to fact tables.

Facts carry a plant code, the master maps that code to a name, and the registry maps only names to
operators. The plant table and operator map grow with the market, so they are broadcast only after a
size check. Otherwise Spark uses a shuffle join and splits the partitions of skewed plant codes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gridspark import schemas
from gridspark.conventions import NAME_ALIASES, NO_OPERATOR, OPERATOR_OVERRIDES
from gridspark.functions.names import name_key, strip
from gridspark.functions.parsing import parse_date
from gridspark.operators.dedup import keep_first
from gridspark.operators.joins import fits_broadcast, fits_in_bytes, prepare_lookup
from gridspark.operators.partitioning import RangePartitioned
from gridspark.storage.scratch import materialize

# Enough for over a million plants. Each has hundreds of fact rows, which would otherwise be shuffled with its attributes.
DIRECTORY_BROADCAST_BYTES = 192 << 20


@dataclass(frozen=True)
class Directory:
    """Lookup tables for resolving a plant code: two cleaned dimensions and two manually maintained rule tables."""

    plants: DataFrame
    operator_map: DataFrame
    aliases: DataFrame
    overrides: DataFrame
    matched: DataFrame | None = None

    @classmethod
    def with_rules(
        cls,
        plants: DataFrame,
        operator_map: DataFrame,
        aliases: Mapping[str, str] = NAME_ALIASES,
        overrides: Mapping[str, str] = OPERATOR_OVERRIDES,
    ) -> "Directory":
        """Create a directory with aliases and overrides given as mappings rather than DataFrames."""

        def to_dataframe(rules: Mapping[str, str], table_name: str) -> DataFrame:
            columns = [
                pa.array(values, pa.string())
                for values in (rules.keys(), rules.values())
            ]
            return plants.sparkSession.createDataFrame(
                pa.table(columns, schemas.RAW[table_name].names)
            )

        return cls(
            plants,
            operator_map,
            to_dataframe(aliases, "name_aliases"),
            to_dataframe(overrides, "operator_overrides"),
        )

    def pinned(self) -> "Directory":
        """Return a copy with both dimensions materialized, for jobs that enrich multiple batches."""
        return replace(
            self,
            plants=materialize(self.plants),
            operator_map=materialize(self.operator_map),
        )

    @cached_property
    def broadcast(self) -> "Directory | None":
        """A copy with ``matched`` precomputed and broadcast to avoid shuffling facts, or None if it is too large."""
        matched = materialize(self._match_names(_with_own_key(self.plants)))
        if not fits_in_bytes(
            DIRECTORY_BROADCAST_BYTES, matched.drop("own_key"), self.overrides
        ):
            return None
        return replace(
            self, matched=F.broadcast(matched), overrides=F.broadcast(self.overrides)
        )

    def enrich(self, facts: DataFrame) -> DataFrame:
        """Add the plant's details, ``match_key``, ``operator`` and the rule that resolved it (``matched_by``).

        A code override takes precedence over a name match. A registry row with no name matches every plant
        with no name, including unknown codes. No rows are added or dropped.
        """
        if (
            self.matched is None
            and fits_broadcast(self.plants)
            and fits_broadcast(self.operator_map)
        ):
            matched = self._match_names(
                join_plant_details(facts, _with_own_key(self.plants))
            )
        else:
            matched = self._match_per_plant(facts)
        return self._match_codes(matched).selectExpr(
            *facts.columns,
            "unit_name",
            "gen_type",
            "commissioned_on",
            "match_key",
            "coalesce(by_code, by_name) AS operator",
            """CASE WHEN by_code IS NOT NULL THEN 'override' WHEN by_name IS NULL THEN 'none'
                    WHEN match_key != own_key THEN 'alias' ELSE 'name' END AS matched_by""",
        )

    def attribute(self, energy: DataFrame) -> DataFrame:
        """Apply ``enrich`` and fill null operators with ``SIN OPERADOR`` so their energy appears in every report."""
        return self.enrich(energy).fillna(NO_OPERATOR, "operator")

    def enrich_ranges(self, facts: DataFrame) -> DataFrame | RangePartitioned:
        """Apply ``enrich``, preserving the input's range partitioning unless the directory is too large to broadcast."""
        return (
            RangePartitioned(self.broadcast.enrich(facts))
            if self.broadcast
            else self.enrich(facts)
        )

    def attribute_ranges(self, energy: DataFrame) -> DataFrame | RangePartitioned:
        """Apply ``attribute``, preserving range partitioning as ``enrich_ranges`` does."""
        return (
            RangePartitioned(self.broadcast.attribute(energy))
            if self.broadcast
            else self.attribute(energy)
        )

    def plants_with_operators(self) -> DataFrame:
        """Return the plant table with ``operator`` added, including any plant with a null code, which no fact can join to."""
        matched = self._match_codes(self._match_names(_with_own_key(self.plants)))
        return matched.selectExpr(
            *self.plants.columns, "coalesce(by_code, by_name) AS operator"
        )

    def _match_codes(self, rows: DataFrame) -> DataFrame:
        overrides = self.overrides.selectExpr(
            "codigo_planta AS plant_code", "operador AS by_code"
        )
        return rows.join(overrides, "plant_code", "left")

    def _match_names(self, keyed_df: DataFrame) -> DataFrame:
        operators = prepare_lookup(
            self.operator_map.selectExpr("name_key", "operator AS by_name")
        )
        return (
            _apply_aliases(keyed_df, self.aliases)
            .join(operators, expr("match_key <=> name_key"), "left")
            .drop("name_key")
        )

    def _match_per_plant(self, facts: DataFrame) -> DataFrame:
        """Match plants to operators first, so facts are shuffled only once when the tables are too large to broadcast."""
        if self.matched is None:
            matched = join_plant_details(
                facts, self._match_names(_with_own_key(self.plants))
            )
        else:
            matched = facts.join(self.matched, "plant_code", "left")
        # The operator map has one row per key, so this returns at most one row.
        default_operator = self.operator_map.filter("name_key IS NULL").selectExpr(
            "name_key", "operator AS by_default"
        )
        with_default = matched.join(
            F.broadcast(default_operator), expr("match_key <=> name_key"), "left"
        )
        return with_default.withColumn("by_name", coalesce("by_name", "by_default"))


def build_plants(master: DataFrame, order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Build the plant table by deduplicating the master on plant code, keeping each plant's first unit."""
    units = master.select(
        "codigo_planta", "nombre_unidad", "tipo_generacion", "fpo", *order_by
    )
    return keep_first(units, ["codigo_planta"], order_by).select(
        expr("codigo_planta AS plant_code"),
        strip("nombre_unidad").alias("unit_name"),
        expr("tipo_generacion AS gen_type"),
        parse_date("fpo").alias("commissioned_on"),
    )


def unit_names(master: DataFrame) -> DataFrame:
    """Return every unit in the master with its trimmed name and name key."""
    units = master.select(
        "seq",
        expr("codigo_planta AS plant_code"),
        strip("nombre_unidad").alias("unit_name"),
    )
    return units.withColumn("name_key", name_key("unit_name"))


def parse_registry(
    registry: DataFrame, passthrough_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Map every registry row to the operator map's columns, keeping ``passthrough_cols``."""
    return registry.selectExpr(
        "nombre AS name",
        "operador AS operator",
        "estado AS status",
        "departamento AS department",
        "municipio AS municipality",
        *passthrough_cols,
    ).withColumn("name_key", name_key("name"))


def build_operator_map(
    registry: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Build the operator map by deduplicating the registry on name key, keeping the first row."""
    return keep_first(
        parse_registry(registry, order_by), ["name_key"], order_by
    ).select(*schemas.OPERATOR_MAP.names)


def with_match_key(plants: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the join key ``match_key``: the plant's ``own_key``, or its alias if it has one. Aliases are not transitive."""
    return _apply_aliases(_with_own_key(plants), aliases)


def join_plant_details(facts: DataFrame, plants: DataFrame) -> DataFrame:
    """Left join facts to a table with one row per plant. Unmatched codes get null details."""
    return facts.join(prepare_lookup(plants), "plant_code", "left")


def resolve_codes(directory: Directory, *feeds: DataFrame) -> DataFrame:
    """Return the details and operator match for each distinct non-null code in the plant table and any raw feeds."""
    codes = directory.plants.select("plant_code")
    for feed in feeds:
        codes = codes.union(feed.select("codigo_planta"))
    return directory.enrich(codes.filter("plant_code IS NOT NULL").distinct())


def _with_own_key(plants: DataFrame) -> DataFrame:
    return plants.withColumn("own_key", name_key("unit_name"))


def _apply_aliases(keyed_df: DataFrame, aliases: DataFrame) -> DataFrame:
    joined = keyed_df.join(aliases, expr("own_key = from_key"), "left")
    return joined.selectExpr(
        *keyed_df.columns, "coalesce(to_key, own_key) AS match_key"
    )
