"""Test the generic operators against brute-force results, using the plans for large tables."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from earnspan.operators.graph import connected_components, find_roots
from earnspan.operators.intervals import (
    find_best_covering_rank,
    explode_days,
    fill_missing_months,
    overlap_join,
    sum_overlapping_intervals,
)
from earnspan.operators.joins import lookup_join
from earnspan.operators.ordered import with_running_totals
from earnspan.operators.rows import repeat_rows
from earnspan.operators.skew import fits_broadcast, get_hot_key_salt_counts
from earnspan.session import session_settings
from earnspan.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def random_intervals(seed: int, count: int) -> list[tuple[int, int, date, date]]:
    rng = Random(seed)
    starts = [rng.randrange(200) for _ in range(count)]
    return [
        (i, rng.randrange(3), day(start), day(start + rng.choice([0, 1, 9, 70])))
        for i, start in enumerate(starts)
    ]


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class TestLookup:
    @pytest.fixture(scope="class")
    @staticmethod
    def facts(spark):
        """Return a skewed fact table where a third of the keys are 0 and a third are null."""
        key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
        return materialize(spark.range(30_000).selectExpr("id", key_expr), "facts")

    @pytest.fixture(scope="class")
    @staticmethod
    def dimension(spark):
        return spark.range(900).selectExpr("nullif(id % 800, 7) AS key", "id AS label")

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_matches_unsalted_join(self, facts, dimension, how):
        joined_df = lookup_join(facts, dimension, ["key"], how)
        assert "_salt" in get_physical_plan(joined_df)
        assert_same_rows(joined_df, facts.join(dimension, "key", how))

    def test_distributes_hot_and_null_keys_across_partitions(self, facts, dimension):
        assert largest_partition_share(facts.join(dimension, "key", "left")) > 0.33
        assert largest_partition_share(lookup_join(facts, dimension, ["key"])) < 0.25

    def test_distributes_duplicate_rows_across_partitions(self, spark, dimension):
        duplicates_df = spark.range(32_000, numPartitions=64).selectExpr(
            "least(id, 1) AS key"
        )
        assert (
            largest_partition_share(lookup_join(duplicates_df, dimension, ["key"]))
            < 0.33
        )

    def test_partitioning_is_deterministic_when_retry_reorders_input(
        self, facts, dimension
    ):
        partition_assignments = [
            lookup_join(df, dimension, ["key"], keyed_like=facts).select(
                "id", F.spark_partition_id()
            )
            for df in (facts, facts.sortWithinPartitions(F.desc("id")))
        ]
        assert_same_rows(*partition_assignments)

    def test_salts_all_200_hot_keys(self, spark):
        df = spark.range(30_000).selectExpr("if(id < 24000, id % 200, id) AS key")
        with session_settings(spark, {"spark.sql.shuffle.partitions": "400"}):
            salted_keys_df = df.distinct().filter(
                get_hot_key_salt_counts(df, ["key"]) > 1
            )
        assert rows_of(salted_keys_df) == [(key,) for key in range(200)]

    def test_large_compressible_table_is_not_broadcast(self, spark):
        compressible_df = materialize(
            spark.range(1_000_000).selectExpr("0 AS key"), "zeros"
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            assert fits_broadcast(compressible_df.distinct()) and not fits_broadcast(
                compressible_df
            )

    def test_skips_salting_without_hot_keys(self, spark, dimension):
        uniform_df = spark.range(30_000).selectExpr("id % 1000 AS key")
        assert "_salt" not in get_physical_plan(
            lookup_join(uniform_df, dimension, ["key"])
        )

    def test_rejects_join_types_incompatible_with_salting(self, facts, dimension):
        with pytest.raises(ValueError, match="unmatched dimension rows"):
            lookup_join(facts, dimension, ["key"], "full")


@pytest.mark.parametrize("spread", [False, True])
def test_repeat_rows_returns_exact_counts_and_optionally_repartitions(spark, spread):
    counts = [(1, 1), (2, 4096), (3, 4097), (4, 200_000)]
    repeated_df = repeat_rows(
        make_df(spark, "id int, n long", counts), "n", spread=spread
    )
    assert rows_of(repeated_df.groupBy(*repeated_df.columns).count()) == counts
    assert (largest_partition_share(repeated_df) < 0.25) == spread


class TestIntervals:
    SCHEMA = "id int, key int, first date, last date"

    def test_sum_overlapping_intervals_returns_daily_counts_in_maximal_runs(
        self, spark
    ):
        intervals = random_intervals(1, 40)
        expected_counts = Counter(
            (key, start + timedelta(n))
            for _, key, start, end in intervals
            for n in range((end - start).days + 1)
        )
        intervals_df = make_df(spark, self.SCHEMA, intervals)
        runs_df = sum_overlapping_intervals(
            intervals_df, ["key"], "first", "last", {"n": F.lit(1)}
        )
        daily_counts = rows_of(explode_days(runs_df).select("key", "day", "n"))
        assert {(key, dt): n for key, dt, n in daily_counts if n} == expected_counts
        runs = rows_of(runs_df)
        for run, next_run in zip(runs, runs[1:], strict=False):
            if run[0] == next_run[0]:
                assert next_run[1] == run[2] + timedelta(1) and next_run[3] != run[3]

    def test_overlap_join_matches_non_equi_join(self, spark):
        df = make_df(
            spark, self.SCHEMA, random_intervals(2, 80) * 2 + [(-1, 0, None, day(5))]
        )
        period_schema = "period int, kind int, period_start date, period_end date"
        periods_df = make_df(spark, period_schema, random_intervals(3, 15))
        overlaps = F.expr("first <= period_end AND last >= period_start")
        assert_same_rows(
            overlap_join(df, "first", "last", periods_df), df.join(periods_df, overlaps)
        )

    def test_best_covering_rank_matches_brute_force_minimum(self, spark):
        intervals_df = make_df(spark, self.SCHEMA, random_intervals(4, 60))
        points_df = make_df(
            spark,
            "key int, day date",
            [(n % 4, day(n // 2)) for n in range(600)] + [(0, None)] * 2,
        )
        pairs_df = points_df.join(intervals_df, "key").filter(
            "day BETWEEN first AND last"
        )
        assert_same_rows(
            find_best_covering_rank(
                points_df, intervals_df, "key", "day", "first", "last", F.col("id")
            ),
            pairs_df.groupBy("key", "day").agg(F.min("id").alias("best")),
        )

    def test_fill_missing_months_fills_each_key_independently(self, spark):
        rows = [
            ("a", date(2023, 12, 1), 1),
            ("a", date(2024, 2, 1), 2),
            (None, day(0), 3),
        ]
        filled_df = fill_missing_months(
            make_df(spark, "key string, month date, n int", rows), ["key"]
        )
        assert set(rows_of(filled_df)) == {*rows, ("a", date(2024, 1, 1), None)}


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_functions(spark, keys):
    key_expr = "CASE id % 3 WHEN 0 THEN 500 WHEN 1 THEN id % 997 END AS key"
    df = spark.range(6000).selectExpr(
        "id", key_expr, "id % 5 AS tied", "hash(id) % 100 AS value"
    )
    ordered_window = Window.partitionBy(*keys).orderBy("tied", "id")
    expected_df = df.select(
        "*",
        F.lead(F.struct("tied", "id")).over(ordered_window).alias("following"),
        F.sum("value").over(ordered_window).alias("running_value"),
        F.sum("value").over(Window.partitionBy(*keys)).alias("total_value"),
    )
    actual_df = with_running_totals(df, keys, ["tied", "id"], {"value": F.col("value")})
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


class TestGraphs:
    def test_find_roots_on_long_chain_and_star_graph(self, spark):
        parents = (
            {n: n - 1 for n in range(1, 70)}
            | dict.fromkeys(range(100, 400), 35)
            | {501: 500}
        )

        def get_root_and_depth(node: int, depth: int = 0) -> tuple[int, int]:
            return (
                get_root_and_depth(parents[node], depth + 1)
                if node in parents
                else (node, depth)
            )

        roots_df = find_roots(
            make_df(spark, "node int, parent int", list(parents.items()))
        )
        assert rows_of(roots_df) == [
            (node, *get_root_and_depth(node)) for node in sorted(parents)
        ]

    def test_connected_components_on_shuffled_path_star_and_random_edges(self, spark):
        rng = Random(5)
        path = rng.sample(range(100), 100)
        edges = list(zip(path, path[1:], strict=False))
        edges += [(300, n) for n in range(200, 400)]
        edges += [
            (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
        ]
        components = {node: {node} for edge in edges for node in edge}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        labels_df = connected_components(
            make_df(spark, "a int, b int", edges + [(None, 1)])
        )
        assert rows_of(labels_df) == sorted(
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        )
