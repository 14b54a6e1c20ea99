import random
from collections import Counter
from itertools import accumulate, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from gridspark.conventions import VERSION_ORDER
from gridspark.errors import DuplicateKeys
from gridspark.operators import (
    aggregates,
    dedup,
    filters,
    ordering,
    outliers,
    quantiles,
    reshape,
    runs,
)
from gridspark.operators.components import connected_components
from gridspark.operators.joins import join_lookup
from gridspark.operators.similarity import find_fuzzy_matches
from tests.support import assert_same_rows, day, create_dataframe, in_order


class TestFilters:
    @pytest.fixture
    def year(self, spark):
        return create_dataframe(spark, "date date", [(day(n),) for n in range(1, 367)])

    def test_date_range_is_inclusive(self, year):
        assert in_order(filters.filter_dates(year, day(2), day(3))) == [
            (day(2),),
            (day(3),),
        ]
        assert filters.filter_dates(year, end=day(3)).count() == 3

    def test_reversed_date_range_raises(self, year):
        with pytest.raises(ValueError, match="after it ends"):
            filters.filter_dates(year, day(3), day(2))

    @pytest.mark.parametrize(("anchor", "last"), [(day(91), 91), (None, 366)])
    def test_30_day_lookback_includes_31_dates(self, year, anchor, last):
        assert_same_rows(
            filters.filter_trailing_days(year, 30, anchor),
            [(day(n),) for n in range(last - 30, last + 1)],
        )

    def test_empty_values_disable_filter(self, spark):
        df = create_dataframe(spark, "name string", [("a",), ("b",), (None,)])
        assert [
            filters.filter_in(df, "name", values).count()
            for values in ([], None, ["a", None])
        ] == [3, 3, 1]


class TestDedup:
    def test_keeps_entire_first_row_per_key(self, spark):
        rows = [(2, "a", "x"), (1, "a", None), (4, None, "z"), (3, None, "y")]
        df = create_dataframe(spark, "at int, key string, value string", rows)
        assert_same_rows(
            dedup.keep_first(df.repartition(3), ["key"], ["at"]),
            [(1, "a", None), (3, None, "y")],
        )

    @pytest.mark.parametrize(
        ("versions", "unknown_wins", "winner"),
        [
            (["TX1", "TXR", "TXF"], True, 1),
            (["TX2", "TX2"], True, 1),
            (["TX9", "TXR"], True, 0),
            (["txr", None, "TXR"], True, 1),
            (["TX1", "TX9", None], False, 0),
        ],
    )
    def test_keeps_latest_version(self, spark, versions, unknown_wins, winner):
        df = create_dataframe(spark, "at int, version string", enumerate(versions))
        latest_df = dedup.keep_latest_version(
            df, [], "version", VERSION_ORDER, ["at"], unknown_wins=unknown_wins
        )
        assert in_order(latest_df) == [(winner, versions[winner])]

    def test_duplicate_keys_raise(self, spark):
        with pytest.raises(DuplicateKeys, match="'b'"):
            dedup.check_unique(
                create_dataframe(spark, "key string", ["a", "b", "b"]), ["key"]
            )


class TestAggregates:
    @pytest.fixture
    def rows(self, spark):
        values = [
            ("a", 1.0),
            ("a", 2.0),
            ("a", 4.0),
            ("a", 10.0),
            ("a", None),
            ("b", None),
            (None, 7.0),
        ]
        return create_dataframe(spark, "key string, value double", values)

    def test_drops_null_keys_and_keeps_all_null_groups(self, rows):
        assert_same_rows(
            aggregates.mean_by(rows, ["key"], "value"), [("a", 4.25), ("b", None)]
        )
        assert_same_rows(
            aggregates.sum_by(rows, ["key"], ["value"]), [("a", 17), ("b", 0)]
        )

    def test_quartiles_are_interpolated(self, rows):
        stats = aggregates.box_plot_stats(rows, ["key"], "value").filter("key = 'a'")
        assert in_order(stats) == [("a", 1, 1.75, 3, 4.25, 5.5, 10)]

    def test_grouping_sets_distinguish_null_keys_from_totals(self, rows):
        by_key, overall = aggregates.aggregate_at_grains(
            rows, [["key"], []], F.sum("value")
        )
        assert_same_rows(by_key, [("a", 17), ("b", None), (None, 7)])
        assert in_order(overall) == [(24,)]


class TestOutliers:
    def test_single_pass_iqr_filter(self, spark):
        groups = {
            "fence": [1, 2, 3, 4, 7],
            "out": [1, 2, 3, 4, 8, None],
            "one": [5],
            "flat": [2, 2],
            None: [1],
        }
        df = create_dataframe(
            spark,
            "key string, value double",
            [(key, v) for key, values in groups.items() for v in values],
        )
        inliers_df = outliers.remove_outliers_iqr(df, "value", ["key"])
        assert_same_rows(
            df.exceptAll(inliers_df), [("out", 8), ("out", None), (None, 1)]
        )

    def test_trim_until_stable_matches_repeated_iqr_filter(self, spark):
        rng = random.Random(1)
        groups = {
            key: [float(2 ** rng.randrange(40)) for _ in range(key + 1)]
            for key in range(60)
        }

        def trim_recursively(values, passes=0):
            p25, p75 = np.quantile(values, [0.25, 0.75])
            inliers = [
                v
                for v in values
                if p25 - 1.5 * (p75 - p25) <= v <= p75 + 1.5 * (p75 - p25)
            ]
            return (
                (passes, sorted(inliers))
                if inliers == values
                else trim_recursively(inliers, passes + 1)
            )

        expected = [
            (key, len(values), *trim_recursively(values))
            for key, values in groups.items()
        ]
        assert max(passes for _, _, passes, _ in expected) > 4
        df = create_dataframe(
            spark,
            "key int, value double",
            [(key, v) for key, values in groups.items() for v in values],
        )
        assert_same_rows(outliers.trim_until_stable(df, "value", ["key"]), expected)


class TestReshape:
    def test_unpivot_reverses_pivot(self, spark):
        prices = [(day(1), 0, 1.5), (day(1), 23, 2.5), (day(2), 7, 0.0)]
        wide_df = reshape.pivot_hours(
            create_dataframe(spark, "date date, hour int, price double", prices),
            ["date"],
            "price",
        )
        long_df = reshape.unpivot_hours(wide_df, ["date"], "price")
        assert long_df.count() == 48
        assert_same_rows(long_df.dropna(), prices)

    def test_date_columns_are_sorted_and_missing_values_are_null(self, spark):
        rows = [("b", day(2), 1), ("a", day(1), 2), ("c", day(1), None)]
        long_df = create_dataframe(spark, "key string, date date, value long", rows)
        wide_df = reshape.pivot_dates(long_df, ["key"], "value")
        assert wide_df.columns == ["key", "2024-01-01", "2024-01-02"]
        assert in_order(wide_df) == [("a", 2, None), ("b", None, 1), ("c", None, None)]
        assert reshape.pivot_dates(long_df, ["key"], "value", [day(9)]).columns == [
            "key",
            "2024-01-09",
        ]

    def test_pivot_supports_thousands_of_dates(self, spark):
        long_df = create_dataframe(
            spark,
            "key int, date date, value long",
            [(1, day(n), n) for n in range(4000)],
        )
        assert in_order(reshape.pivot_dates(long_df, ["key"], "value")) == [
            (1, *range(4000))
        ]

    def test_union_resolves_columns_by_name(self, spark):
        dfs = [
            create_dataframe(spark, "a int, b int", [(1, 2)] * 2),
            create_dataframe(spark, "b int", [(3,)]),
        ]
        assert in_order(reshape.union_all(dfs)) == [(1, 2), (1, 2), (None, 3)]


class TestOrdering:
    ORDER = ("-score", "name")
    SORTED = [("b", 2.0), ("c", 2.0), ("a", 1.0), ("d", None)]

    @pytest.fixture
    def scores(self, spark):
        return create_dataframe(spark, "name string, score double", self.SORTED[::-1])

    def test_sorts_nulls_last_and_breaks_ties_by_key(self, scores):
        assert in_order(ordering.sort(scores, self.ORDER)) == self.SORTED
        assert in_order(ordering.sort(scores, ["score", "name"]))[-1] == ("d", None)
        assert in_order(ordering.first_rows(scores, self.ORDER, 1)) == self.SORTED[:1]
        assert in_order(ordering.last_rows(scores, self.ORDER, 3)) == self.SORTED[1:]

    def test_top_k(self, scores):
        assert in_order(ordering.top_k(scores, self.ORDER, 2)) == [
            ("b", 2, 1),
            ("c", 2, 2),
        ]
        assert_same_rows(
            ordering.top_k(scores, ["name"], 1, by=["score"]).select("name"), "bad"
        )

    def test_ranks_are_consecutive_across_partitions(self, scores, as_on_a_cluster):
        assert_same_rows(
            ordering.with_rank(scores, self.ORDER),
            [(*row, i) for i, row in enumerate(self.SORTED, 1)],
        )

    def test_running_totals_with_skewed_key(self, spark, as_on_a_cluster):
        rng = random.Random(2)
        rows = [
            (rng.choice(("hot", "hot", "hot", "cold", None)), i, rng.randint(-5, 9))
            for i in range(2000)
        ]
        expected = []
        for key in ("hot", "cold", None):
            group_rows = [row for row in rows if row[0] == key]
            sums = list(accumulate(value for *_, value in group_rows))
            expected += [
                (*row, running_total, sums[-1])
                for row, running_total in zip(group_rows, sums)
            ]
        df = create_dataframe(spark, "key string, at int, value int", rows)
        assert_same_rows(
            ordering.with_running_totals(df, ["key"], ["at"], {"so_far": "value"}),
            expected,
        )


def test_exact_quantiles_for_group_spanning_partitions(spark, as_on_a_cluster):
    rng = random.Random(3)
    groups = {
        "hot": [rng.gauss(0, 100) for _ in range(3000)],
        "tied": [0.0] * 900 + [rng.random() for _ in range(301)],
        **{f"size {size}": [rng.random() for _ in range(size)] for size in range(1, 7)},
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_dataframe(spark, "key string, value double", rows)
    probabilities = {"least": 0.0, "p25": 0.25, "p60": 0.6, "p75": 0.75, "most": 1.0}
    expected = [
        (key, *np.quantile(values, list(probabilities.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(
        quantiles.exact_quantiles(df, ["key"], "value", probabilities), expected
    )


class TestLookupJoin:
    @pytest.fixture
    def sides(self, spark):
        facts = spark.range(0, 900, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
        )
        return facts, spark.range(40).selectExpr("id AS key", "string(id) AS label")

    @pytest.mark.parametrize("how", ["inner", "left"])
    @pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
    def test_salted_and_broadcast_joins_match_plain_join(
        self, sides, how, broadcast_bytes, as_on_a_cluster
    ):
        facts, lookup = sides
        assert_same_rows(
            join_lookup(facts, lookup, ["key"], how, broadcast_bytes, 30),
            facts.join(lookup, "key", how),
        )

    def test_salting_spreads_identical_rows_across_partitions(
        self, sides, as_on_a_cluster
    ):
        joined = join_lookup(*sides, ["key"], broadcast_bytes=0, rows_per_task=30)
        row_counts = Counter(
            pid
            for key, pid in in_order(joined.select("key", spark_partition_id()))
            if key == 0
        )
        assert max(row_counts.values()) <= row_counts.total() / 2


@pytest.mark.parametrize("block", [1, 5, runs.BLOCK_SIZE])
def test_runs_and_gaps_across_blocks(spark, block):
    rng = random.Random(4)
    series = {
        key: [pos for pos in range(-40, 90) if rng.random() < key / 10]
        for key in (1, 5, 9, 10)
    }
    expected_runs, expected_gaps = [], []
    for key, positions in series.items():
        for is_present, segment in groupby(
            range(positions[0], positions[-1] + 1), positions.__contains__
        ):
            segment = list(segment)
            span = (key, segment[0], segment[-1], len(segment))
            (expected_runs if is_present else expected_gaps).append(
                (*span, sum(segment)) if is_present else span
            )

    df = create_dataframe(
        spark,
        "key int, at int",
        [(key, pos) for key, positions in series.items() for pos in positions],
    )
    assert_same_rows(
        runs.find_consecutive_runs(df, ["key"], col("at"), {"at": F.sum}, block),
        expected_runs,
    )
    assert_same_rows(runs.find_gaps(df, ["key"], col("at"), block), expected_gaps)


@pytest.mark.parametrize("links_per_task", [2, 10_000])
def test_connected_components_of_path_star_and_cycle(spark, links_per_task):
    nodes = random.Random(5).sample([f"n{i}" for i in range(100)], 100)
    path = nodes[:40]
    star = nodes[40:90]
    cycle = nodes[90:99]
    isolated = nodes[99]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (isolated, isolated),
    ]
    edges_df = create_dataframe(spark, "a string, b string", edges + edges[:9])
    expected = [
        (node, min(group))
        for group in (path, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(connected_components(edges_df, links_per_task), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("bucket_size", [2, 1000])
def test_fuzzy_matches_agree_with_brute_force(spark, bucket_size):
    rng = random.Random(6)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(("", "A", "Ñ", "😀", " "))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    short_names = {
        "".join(letters)
        for length in range(5)
        for letters in product("AB", repeat=length)
    }
    base_names = ["RIO", "EL SALTO", "PARQUE SOLAR DEL NORTE"]
    left, right = (
        short_names | {mutate(name) for name in base_names for _ in range(60)}
        for _ in range(2)
    )
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edit_distance(a, b)) <= 2
    ]
    dfs = create_dataframe(
        spark, "a string", [(text,) for text in [*left, None]]
    ), create_dataframe(spark, "b string", zip([*right] * 2))
    assert_same_rows(find_fuzzy_matches(*dfs, bucket_size), expected)
