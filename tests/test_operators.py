"""Tests for the generic operators, using brute-force reference results and skewed keys."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from fleetlens.operators.components import edges_by_shared_key, with_component
from fleetlens.operators.filters import (
    exclude,
    filter_min_support,
    filter_groups_by_support,
    filter_trailing_periods,
)
from fleetlens.operators.joins import Lookup, salted_join
from fleetlens.operators.quantiles import exact_quantiles
from fleetlens.operators.ranking import (
    restrict_to_top,
    top_k,
    top_k_per_group,
    with_global_row_number,
)
from fleetlens.operators.sketches import frequent_combinations, frequent_values
from fleetlens.operators.timeline import latest_per_key, build_validity_periods
from fleetlens.sources.tables import literal_table
from tests.support import assert_same_rows, final_plan, rows_of

SCORES = [("b", 5), ("a", 5), (None, 5), ("c", 9), ("d", 1)]


@pytest.fixture
def scores(spark):
    return literal_table(spark, SCORES, "name string, score int")


class TestFilters:
    def test_exclude_keeps_rows_whose_condition_is_null(self, scores):
        assert_same_rows(
            exclude(scores, col("name") < "c"), [(None, 5), ("c", 9), ("d", 1)]
        )

    def test_min_support_is_inclusive_and_always_drops_null_keys(self, spark):
        keys_df = literal_table(spark, [[1]] * 3 + [[2]] * 2 + [[None]] * 4, "key int")
        assert rows_of(filter_min_support(keys_df, "key", 3)) == [(1,)] * 3

    def test_group_support_sums_counts_per_key(self, spark):
        groups_df = literal_table(
            spark, [(1, 1), (1, 2), (2, 2), (None, 9)], "key int, n int"
        )
        assert_same_rows(
            filter_groups_by_support(groups_df, "key", "n", 3), [(1, 1), (1, 2)]
        )

    def test_trailing_window_counts_periods_not_rows(self, spark):
        years_df = literal_table(spark, [[2015], [2016], [2020], [None]], "year int")
        assert_same_rows(
            filter_trailing_periods(years_df, "year", 5), [(2016,), (2020,)]
        )
        assert (
            rows_of(filter_trailing_periods(years_df.filter(isnull("year")), "year", 5))
            == []
        )


class TestRanking:
    def test_top_k_breaks_ties_at_cutoff(self, scores):
        assert rows_of(top_k(scores, [desc("score"), "name"], 3)) == [
            ("c", 9, 1),
            (None, 5, 2),
            ("a", 5, 3),
        ]

    def test_dense_rank_keeps_all_tied_rows(self, scores):
        ranked_df = top_k_per_group(
            scores.withColumn("group", lit(0)),
            ["group"],
            [desc("score")],
            2,
            dense=True,
        )
        assert dict(rows_of(ranked_df.select("name", "place"))) == {
            "c": 1,
            None: 2,
            "a": 2,
            "b": 2,
        }

    def test_null_key_is_ranked_but_its_rows_are_dropped(self, scores):
        assert_same_rows(
            restrict_to_top(scores, "name", F.sum("score"), 3), [("c", 9), ("a", 5)]
        )

    @pytest.mark.usefixtures("as_if_huge")
    def test_global_row_number_is_consecutive_across_partitions(self, spark):
        numbered_df = with_global_row_number(
            spark.range(1000).repartition(5), [desc("id")]
        )
        assert numbered_df.rdd.getNumPartitions() > 1
        assert_same_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])


class TestLookup:
    @pytest.fixture
    def skewed(self, spark):
        """Return a skewed DataFrame split evenly between hot key 7, null keys and unique keys."""
        key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
        return spark.range(6000, numPartitions=40).select(key.cast("int").alias("key"))

    @pytest.fixture
    def labels(self, spark):
        return spark.range(0, 3000, 7).select(
            col("id").alias("key"), F.hex("id").alias("label")
        )

    def test_small_lookup_is_broadcast_without_shuffle(self, skewed, labels):
        plan = final_plan(Lookup(labels, ["key"]).join(skewed))
        assert "BroadcastHashJoin" in plan
        assert "hashpartitioning" not in plan

    @pytest.mark.usefixtures("as_if_huge")
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_large_lookup_matches_plain_join(self, skewed, labels, how):
        lookup = Lookup(labels, ["key"])
        assert not lookup.fits_broadcast
        assert_same_rows(lookup.join(skewed, how), skewed.join(labels, "key", how))

    @pytest.mark.usefixtures("as_if_huge")
    def test_hot_key_is_split_across_partitions(self, skewed, labels):
        joined_df = Lookup(labels, ["key"]).join(skewed, "left")
        partition_sizes = Counter(
            part_id
            for part_id, _ in rows_of(joined_df.select(spark_partition_id(), "label"))
        )
        assert max(partition_sizes.values()) < 6000 / 4

    @pytest.mark.usefixtures("as_if_huge")
    def test_precomputed_counts_salt_hot_key_without_extra_scan(self, skewed):
        lookup = Lookup(skewed.groupBy("key").count(), ["key"])
        assert not lookup.fits_broadcast
        fail_on_scan_df = skewed.filter(raise_error("scanned").cast("boolean"))
        lookup.join(fail_on_scan_df, "left", counted_in="count")

        joined_df = lookup.join(skewed, "left", counted_in="count")
        assert_same_rows(joined_df, skewed.join(lookup.table, "key", "left"))
        partition_sizes = Counter(
            part_id
            for part_id, _ in rows_of(joined_df.select(spark_partition_id(), "count"))
        )
        assert max(partition_sizes.values()) < 6000 / 4

    @pytest.mark.usefixtures("as_if_huge")
    @pytest.mark.parametrize("n_rows", [0, 600])
    @pytest.mark.parametrize("counted_in", [None, "count"])
    def test_skips_salting_without_hot_keys(self, spark, n_rows, counted_in):
        df = spark.range(n_rows).select((col("id") % 100).alias("key"))
        joined_df = salted_join(
            df, df.groupBy("key").count(), ["key"], counted_in=counted_in
        )
        assert "_salt" not in final_plan(joined_df)
        assert_same_rows(joined_df, [(i % 100, 6) for i in range(n_rows)])

    def test_lookup_survives_source_overwrite_without_executor_caching(
        self, spark, skewed, labels, tmp_path
    ):
        labels.write.parquet(f"{tmp_path}/labels")
        persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
        lookup = Lookup(spark.read.parquet(f"{tmp_path}/labels"), ["key"])
        labels.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/labels")
        assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
        assert_same_rows(lookup.join(skewed), skewed.join(labels, "key"))

    @pytest.mark.usefixtures("as_if_huge")
    def test_string_length_counts_towards_broadcast_threshold(self, spark):
        short_df, long_df = (
            literal_table(spark, [(1, "x" * length)], "key int, text string")
            for length in (10, 1000)
        )
        assert Lookup(short_df, ["key"]).fits_broadcast
        assert not Lookup(long_df, ["key"]).fits_broadcast


class TestComponents:
    @staticmethod
    def least_connected(nodes, edges):
        components = {node: {node} for node in nodes}
        for a, b in edges:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        return [(node, min(component)) for node, component in components.items()]

    @pytest.mark.usefixtures("as_if_huge")
    def test_handles_long_chains_hubs_and_cycles_across_partitions(self, spark):
        rng = random.Random(3)
        nodes = rng.sample(range(-5000, 5000), 1500)
        chain = nodes[:500]
        star = nodes[500:1000]
        others = nodes[1000:]
        edges = [
            *pairwise(chain),
            *((max(star), node) for node in star),
            *(rng.choices(others, k=2) for _ in range(300)),
        ]

        nodes_df = literal_table(spark, [[node] for node in nodes], "node bigint")
        components_df = with_component(
            nodes_df, "node", literal_table(spark, edges, "a bigint, b bigint")
        )
        assert_same_rows(components_df, self.least_connected(nodes, edges))

    def test_shared_keys_connect_string_nodes_labelled_in_code_point_order(self, spark):
        rows = [
            ("🌲", [1]),
            ("Ａ", [1, 2]),
            ("￠", [2]),
            ("", [3]),
            ("z", [3]),
            ("alone", []),
        ]
        nodes_df = literal_table(spark, rows, "name string, keys array<int>")
        components_df = with_component(
            nodes_df, "name", edges_by_shared_key(nodes_df, "name", col("keys"))
        )
        assert dict(rows_of(components_df.select("name", "component"))) == {
            "🌲": "Ａ",
            "Ａ": "Ａ",
            "￠": "Ａ",
            "": "",
            "z": "",
            "alone": "alone",
        }


def test_exact_quantiles_match_numpy_on_expanded_values(spark):
    rng = random.Random(5)
    groups = {
        "wide": [
            (rng.randrange(-(2**31), 2**31), rng.randrange(1, 5)) for _ in range(300)
        ],
        "around a band's edge": [(65535, 2), (65536, 1), (65536, 1), (-1, 1), (0, 1)],
        None: [(42, 7)],
    }
    probabilities = {"least": 0, "low": 0.25, "middle": 0.5, "odd": 0.37, "greatest": 1}
    rows = [(name, value, n) for name, pairs in groups.items() for value, n in pairs]
    counts_df = literal_table(spark, rows, "name string, value int, n int")
    quantiles_df = exact_quantiles(counts_df, ["name"], "value", "n", probabilities)

    expanded = {
        name: [value for value, n in pairs for _ in range(n)]
        for name, pairs in groups.items()
    }
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in expanded.items()
    ]
    assert_same_rows(quantiles_df, expected)


class TestFrequentValues:
    @pytest.mark.usefixtures("as_if_huge")
    def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(self, spark):
        # Frequencies in 100,000 rows: -1 is 33%, -2 exactly 1%, -3 just under 0.5%; all other values occur once.
        slot = col("id") * 7919 % 100_000
        value = (
            when(slot < 33_000, -1)
            .when(slot < 34_000, -2)
            .when(slot < 34_499, -3)
            .otherwise(slot)
        )
        estimated_counts = dict(
            rows_of(frequent_values(spark.range(100_000, numPartitions=3), value, 0.01))
        )
        assert estimated_counts == pytest.approx({-1: 33_000, -2: 1_000}, abs=250)

    def test_combinations_preserve_special_characters(self, spark):
        rows = [('a"b', "c"), ("a", '"bc'), ("", "\\\n🔌")]
        pairs_df = literal_table(spark, rows * 2, "x string, y string")
        assert_same_rows(
            frequent_combinations(pairs_df, ["x", "y"], 0.1, "n"),
            [(*row, 2) for row in rows],
        )


class TestTimeline:
    COLUMNS = "key int, version int, text string"

    def test_latest_per_key_preserves_nulls_in_latest_row(self, spark):
        events_df = literal_table(
            spark,
            [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "only")],
            self.COLUMNS,
        )
        assert_same_rows(
            latest_per_key(events_df, ["key"], ["version"]),
            [(1, 2, None), (2, 1, "only")],
        )

    @pytest.mark.parametrize(
        "long_history", [1, 100, 10_000], ids=["all long", "some long", "none long"]
    )
    def test_validity_periods_match_sequential_reference(self, spark, long_history):
        rng = random.Random(9)
        timestamps = [
            datetime(2023, 3, 12)
            + timedelta(hours=hours, seconds=seconds, microseconds=microseconds)
            for hours, seconds, microseconds in product(
                range(10), range(58, 64), range(60)
            )
        ]
        events, expected = [], []
        # Range from a single event to many per second, so that runs of equal values start, end and continue
        # at every position within a second or hour.
        for key, count in enumerate([1, 2, 10, 40, 200, 3000]):
            history = [
                (ts, rng.choice(["a", "a", "a", "b", None]))
                for ts in sorted(rng.sample(timestamps, count))
            ]
            events += [(key, *event) for event in history]
            starts = [next(run) for _, run in groupby(history, lambda event: event[1])]
            expected += [
                (key, start, end, value)
                for (start, value), (end, _) in pairwise([*starts, (None, None)])
            ]

        events_df = literal_table(
            spark, events, "key int, time timestamp_ntz, value string"
        )
        assert_same_rows(
            build_validity_periods(events_df, "key", "time", "value", long_history),
            expected,
        )
