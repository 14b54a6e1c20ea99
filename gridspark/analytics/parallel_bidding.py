"""Screening for parallel bidding: competing plants with highly correlated daily offers.

All pairs of plants within a technology are compared, so no competitor is missed. Plants are hashed into groups of a
few thousand, and each pair of groups is a tile that one task computes by matrix multiplication. Cost is quadratic in
plants per technology, but a larger market adds tiles rather than enlarging them, and each tile emits only the top k
matches per plant.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    unix_date,
)

from gridspark.operators.joins import join_lookup
from gridspark.operators.ordering import top_k
from gridspark.storage.scratch import materialize

_BLOCKS_PER_GROUP = 8
# Each step keeps about a dozen values in memory per pair.
_PAIRS_PER_STEP = 1 << 18
_PAIR_SCHEMA = "plant_code string, operator string, gen_type string, peer_code string, peer_operator string"


def find_parallel_bidders(
    daily_offers: DataFrame,
    k: int = 3,
    min_days: int = 30,
    min_correlation: float = 0.8,
    block: int = 512,
) -> DataFrame:
    """Return up to ``k`` competitors per plant (same technology, different operator) by descending ``correlation``.

    A pair needs at least ``min_days`` ``shared_days``, over which neither offer is constant. A task compares at most
    ``block`` plants with a group at a time; this controls memory use without affecting which pairs are compared.
    """
    priced_offers = daily_offers.filter("offer_price IS NOT NULL").withColumn(
        "day", unix_date("date")
    )
    series = priced_offers.groupBy("plant_code", "operator", "gen_type").agg(
        expr("sort_array(collect_list(struct(day, offer_price))) AS offers")
    )
    series = series.selectExpr(
        "* EXCEPT (offers)", "offers.day AS days", "offers.offer_price AS prices"
    )
    series = materialize(
        series.filter(
            f"size(days) >= {min_days} AND array_min(prices) < array_max(prices)"
        )
    )

    def iter_top_matches(
        offers: np.ndarray, operators: np.ndarray, group: np.ndarray, peers: np.ndarray
    ):
        if not len(peers):
            return
        peer_powers = _compute_centered_powers(offers[peers])
        for chunk in _iter_chunks(
            group, min(block, max(1, _PAIRS_PER_STEP // len(peers)))
        ):
            is_competitor = operators[chunk, None] != operators[peers]
            matches = [np.empty((0, 4))]
            candidates = _find_candidate_pairs(
                _compute_centered_powers(offers[chunk]),
                peer_powers,
                is_competitor,
                k,
                min_days,
                min_correlation,
            )
            for pairs in _iter_chunks(candidates, block):
                plant_idx = chunk[pairs[:, 0]]
                peer_idx = peers[pairs[:, 1]]
                days, exact_corr = _compute_correlations(
                    offers[plant_idx], offers[peer_idx]
                )
                matches.append(
                    np.column_stack([plant_idx, peer_idx, days, exact_corr])[
                        exact_corr >= min_correlation
                    ]
                )
            yield _select_top_k(np.concatenate(matches), k)

    def correlate_tile(plants: pa.Table) -> pa.Table:
        plants = plants.sort_by("plant_code")
        offers = _to_offer_matrix(plants)
        matches = [np.empty((0, 4))]
        operators = pc.index_in(
            plants["operator"], plants["operator"].unique()
        ).to_numpy()
        group = plants["group"].to_numpy()
        low = plants["low"][0].as_py()
        high = plants["high"][0].as_py()
        for left, right in {(low, high), (high, low)}:
            matches += iter_top_matches(
                offers,
                operators,
                np.flatnonzero(group == left),
                np.flatnonzero(group == right),
            )
        plant, peer, days, correlation = np.concatenate(matches).T
        labels = plants.select(["plant_code", "operator", "gen_type"])
        plant, peer = labels.take(plant.astype(int)), labels.take(peer.astype(int))
        columns = {name: plant[name] for name in labels.column_names}
        columns |= {"peer_code": peer["plant_code"], "peer_operator": peer["operator"]}
        return pa.table(
            columns | {"shared_days": days.astype(int), "correlation": correlation}
        )

    tiles = _assign_tiles(series, block * _BLOCKS_PER_GROUP).groupBy(
        "gen_type", "low", "high"
    )
    matches = tiles.applyInArrow(
        correlate_tile, f"{_PAIR_SCHEMA}, shared_days long, correlation double"
    )
    ranked = top_k(
        matches.dropDuplicates(["plant_code", "peer_code"]),
        ["-correlation", "peer_code"],
        k,
        ["plant_code"],
    )
    return ranked.select(*matches.columns[:3], "rank", *matches.columns[3:])


def _assign_tiles(series: DataFrame, group_size: int) -> DataFrame:
    """Hash plants into groups of about ``group_size`` and replicate each to its group's (``low``, ``high``) tiles."""
    # Build a null-safe join key, since gen_type can be null.
    series = series.withColumn("technology", to_json(struct("gen_type")))
    counts = series.groupBy("technology").agg(
        ceil(count("*") / group_size).alias("groups")
    )
    grouped = join_lookup(series, counts, ["technology"]).withColumn(
        "group", pmod(F.hash("plant_code"), "groups")
    )
    paired = grouped.withColumn("other", explode(sequence(lit(0), col("groups") - 1)))
    paired = paired.withColumns(
        {"low": least("group", "other"), "high": greatest("group", "other")}
    )
    return paired.drop("technology", "groups", "other")


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _to_offer_matrix(plants: pa.Table) -> np.ndarray:
    """Build a plant-by-day price matrix, with NaN for missing offers."""
    days = np.sort(pc.list_flatten(plants["days"]).unique().to_numpy())
    offers = np.full((len(plants), len(days)), np.nan)
    for row, plant_days, prices in zip(offers, plants["days"], plants["prices"]):
        row[days.searchsorted(plant_days.values.to_numpy())] = prices.values.to_numpy()
    return offers


def _compute_centered_powers(offers: np.ndarray) -> np.ndarray:
    """Raise each plant's median-centered offers to the powers 0, 1 and 2, with zeros for missing offers."""
    powers = np.empty((3, *offers.shape))
    for rows in _iter_chunks(np.arange(len(offers)), 256):
        centered = np.nan_to_num(
            offers[rows] - np.nanmedian(offers[rows], 1, keepdims=True)
        )
        powers[:, rows] = ~np.isnan(offers[rows]), centered, np.square(centered)
    return powers


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Keep each plant's top ``k`` (plant, peer, days, correlation) rows by descending correlation, then peer."""
    matches = matches[np.lexsort((matches[:, 1], -matches[:, 3], matches[:, 0]))]
    return matches[
        np.arange(len(matches)) - matches[:, 0].searchsorted(matches[:, 0]) < k
    ]


def _find_candidate_pairs(
    powers: np.ndarray,
    peer_powers: np.ndarray,
    is_eligible: np.ndarray,
    k: int,
    min_days: int,
    min_correlation: float,
) -> np.ndarray:
    """Return index pairs for each plant's top ``k`` peers by approximate correlation, plus all unstable pairs."""
    if not is_eligible.any():
        return np.argwhere(is_eligible)
    (has_x, x, x_squared), (has_y, y, y_squared) = powers, peer_powers
    shared_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    scaled_var_x = shared_days * (x_squared @ has_y.T) - np.square(sum_x)
    scaled_var_y = shared_days * (has_x @ y_squared.T) - np.square(sum_y)
    with np.errstate(all="ignore"):
        approx_corr = (shared_days * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )

    # The sum-of-squares formula is numerically unstable for near-constant series, where rounding error dominates.
    is_unstable = (scaled_var_x < 1e-7 * np.square(sum_x)) | (
        scaled_var_y < 1e-7 * np.square(sum_y)
    )
    is_eligible = is_eligible & (shared_days >= min_days)
    is_candidate = is_eligible & is_unstable
    plant_idx = np.arange(len(is_eligible))
    approx_corr = np.where(
        is_eligible & ~is_unstable & (approx_corr > min_correlation - 1e-6),
        approx_corr,
        -np.inf,
    )
    for _ in range(k):
        best_idx = plant_idx, approx_corr.argmax(1)
        is_candidate[best_idx] |= approx_corr[best_idx] > -np.inf
        approx_corr[best_idx] = -np.inf
    return np.argwhere(is_candidate)


def _compute_correlations(
    plant_offers: np.ndarray, peer_offers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise shared day count and Pearson correlation over those days (NaN if either is constant)."""
    is_shared = ~np.isnan(plant_offers) & ~np.isnan(peer_offers)
    days = is_shared.sum(1, keepdims=True)
    first_idx = is_shared.argmax(1, keepdims=True)

    def center(offers: np.ndarray) -> np.ndarray:
        # Subtract the first shared value so that a constant series becomes exactly zero.
        shifted = np.where(
            is_shared, offers - np.take_along_axis(offers, first_idx, 1), 0
        )
        return is_shared * (shifted - shifted.sum(1, keepdims=True) / days)

    with np.errstate(all="ignore"):
        x, y = center(plant_offers), center(peer_offers)
        return days[:, 0], np.clip(
            (x * y).sum(1) / np.sqrt(np.square(x).sum(1) * np.square(y).sum(1)), -1, 1
        )
