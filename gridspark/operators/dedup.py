"""Deduplication by key, using an explicit ordering.

These operators use aggregates rather than windows: with partial aggregation, even a heavily
skewed key shuffles only one row per task. Null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from gridspark.errors import DuplicateKeys
from gridspark.functions import ColumnOrName
from gridspark.functions.lookups import position_in


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Keep the first row per key. Its nulls are never filled from later rows.

    ``extra_aggs`` are computed over all rows of the key.
    """
    return _deduplicate(df, keys, "min_by", order_by, extra_aggs)


def keep_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    precedence: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
    unknown_wins: bool = True,
) -> DataFrame:
    """Keep the row with the highest ``version_rank`` per key. On ties, keep the last row by ``order_by``."""
    return _deduplicate(
        df,
        keys,
        "max_by",
        [version_rank(version, precedence, unknown_wins), *order_by],
        extra_aggs,
    )


def version_rank(
    version: str, precedence: Sequence[str], unknown_wins: bool = True
) -> Column:
    """Rank a version by ``precedence``, which lists versions from lowest to highest.

    Unlisted versions, including null, share one rank. If ``unknown_wins`` is set they rank above the
    listed ones, as a new settlement type would; otherwise they rank below them.
    """
    return coalesce(
        position_in(version, precedence),
        lit(len(precedence) + 1 if unknown_wins else 0),
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeys`` if any key has more than one row."""
    duplicate = df.groupBy(*keys).count().filter("count > 1").first()
    if duplicate:
        raise DuplicateKeys(f"not unique: {duplicate.asDict()}")


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    order_by: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # One aggregate per column allows column pruning. All see the rows in the same order, so they select the same row.
    columns = (
        expr(f"{agg_func}(`{name}`, _order) AS `{name}`")
        for name in df.columns
        if name not in keys
    )
    deduplicated = (
        df.withColumn("_order", struct(*order_by))
        .groupBy(*keys)
        .agg(*columns, *extra_aggs)
    )
    return deduplicated.select(*df.columns, *deduplicated.columns[len(df.columns) :])
