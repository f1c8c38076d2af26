"""Tests comparing the skew-aware and graph operators with brute-force reference implementations."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere import settings
from starmere.operators.components import connected_components
from starmere.operators.ordered import (
    NearestValue,
    RunningTotal,
    add_row_numbers,
    add_window_measures,
)
from starmere.operators.overlap import find_overlapping_pairs
from starmere.operators.sampling import stratified_sample
from starmere.operators.skew import find_hot_keys, lookup_join, salted_join
from starmere.storage.scratch import ScratchDirectory
from tests.compare import assert_same_rows
from tests.rows import table


@pytest.fixture
def skewed(spark, set_setting) -> DataFrame:
    """Return a DataFrame with key 0 in a third of its rows, and disable auto-broadcast and partition coalescing."""
    set_setting(settings.HOT_KEY_ROWS.key, 10)
    set_setting("spark.sql.autoBroadcastJoinThreshold", -1)
    set_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_setting("spark.sql.shuffle.partitions", 32)
    return spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def get_largest_task_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert len(find_hot_keys(skewed, ["key"]).hashes) == 1
    assert get_largest_task_share(skewed.join(key_counts_df, "key")) > 1 / 3
    assert get_largest_task_share(salted_join(skewed, key_counts_df, ["key"])) < 0.12


def test_salted_join_partitioning_is_stable_when_retry_changes_float_rounding(skewed):
    def get_partition_ids(mean: float) -> DataFrame:
        joined_df = salted_join(
            skewed.withColumn("mean", F.lit(mean)),
            skewed.groupBy("key").count(),
            ["key"],
        )
        return joined_df.select("id", F.spark_partition_id())

    assert_same_rows(get_partition_ids(0.1 + 0.2), get_partition_ids(0.3))


def test_window_measures_spread_hot_key_across_partitions(skewed):
    assert (
        get_largest_task_share(
            add_window_measures(skewed, ["key"], "id", before=RunningTotal(F.lit(1)))
        )
        < 0.12
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_only_within_limit_and_matches_plain_join(
    skewed, set_setting, capsys, how
):
    lookup_df = skewed.filter("key < 100").groupBy("key").count()
    for limit, is_broadcast in ((1 << 20, True), (100, False)):
        set_setting(settings.BROADCAST_BYTES.key, limit)
        joined_df = lookup_join(skewed, lookup_df, ["key"], how)
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key_rows", [5, 1000])
def test_window_measures_match_brute_force(spark, set_setting, hot_key_rows):
    set_setting(settings.HOT_KEY_ROWS.key, hot_key_rows)
    rng = Random(3)
    keys = [None, None, "hot", "hot", "hot", *"abcdefghijklmnop"]
    rows = [
        (rng.choice(keys), position, position if rng.random() < 0.2 else None)
        for position in range(-50, 250)
    ]
    expected = []
    for key, position, value in rows:
        earlier = [v for k, p, v in rows if k == key and p < position and v is not None]
        later = [v for k, p, v in rows if k == key and p > position and v is not None]
        expected.append(
            (
                key,
                position,
                value,
                max(earlier, default=None),
                min(later, default=None),
                sum(earlier),
            )
        )
    value = F.col("value")
    actual_df = add_window_measures(
        table(spark, rows, "key string, position bigint, value bigint"),
        ["key"],
        "position",
        previous=NearestValue(value),
        following=NearestValue(value, later=True),
        total=RunningTotal(value),
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("min_shared", "occasion"), [(1, []), (3, []), (2, ["day"]), (4, ["day"])]
)
def test_overlapping_pairs_match_brute_force(spark, set_setting, min_shared, occasion):
    set_setting(settings.HOT_KEY_ROWS.key, 5)
    set_setting(settings.TILE_ROWS.key, 3)
    set_setting(settings.MAX_EVENT_SETS.key, math.comb(7, min_shared))
    rng = Random(min_shared)
    rows = [
        (rng.randrange(40), int(rng.expovariate(0.2)), rng.randrange(2))
        for _ in range(400)
    ]
    events_by_owner = defaultdict(set)
    for owner, item, day in rows:
        events_by_owner[owner].add((item, day if occasion else 0))
    expected = []
    for owner_a, owner_b in combinations(sorted(events_by_owner), 2):
        shared_events = events_by_owner[owner_a] & events_by_owner[owner_b]
        items = {item for item, _ in shared_events}
        days = [day for _, day in shared_events]
        if len(items) >= min_shared:
            expected.append(
                (
                    owner_a,
                    owner_b,
                    len(items),
                    *([min(days), max(days)] if occasion else []),
                )
            )

    null_key_rows = [(None, 0, 0), (0, None, 0), (1, None, 0)]
    events_df = table(spark, rows + null_key_rows, "who int, what int, day int")
    pairs_df = find_overlapping_pairs(events_df, "who", "what", min_shared, occasion)
    days = ["first_occasion.day", "last_occasion.day"] if occasion else []
    assert expected
    assert_same_rows(pairs_df.select("owner_a", "owner_b", "shared", *days), expected)


def test_overlap_avoids_pair_explosion_on_popular_items(spark):
    popular_items_df = spark.range(60_000).select(
        F.col("id").alias("who"), F.explode(F.lit([1, 2])).alias("what")
    )
    events_df = popular_items_df.unionByName(
        table(spark, [(5, 3), (6, 3)], "who bigint, what int")
    )
    assert_same_rows(find_overlapping_pairs(events_df, "who", "what", 3), [(5, 6, 3)])


def test_overlap_on_popular_items_scales_linearly_with_owner_count(spark, monkeypatch):
    row_counts = []
    original_keep_measured = ScratchDirectory.keep_measured

    def spy_keep_measured(
        scratch: ScratchDirectory, df: DataFrame, **measures: object
    ) -> tuple:
        materialised_df, metrics = original_keep_measured(scratch, df, **measures)
        row_counts.append(metrics["rows"])
        return materialised_df, metrics

    def count_intermediate_rows(owner_count: int) -> int:
        row_counts.clear()
        popular_items_df = spark.range(owner_count).select(
            F.col("id").alias("who"), F.explode(F.lit([1, 2, 3, 4])).alias("what")
        )
        events_df = popular_items_df.withColumn(
            "day", F.pmod(F.xxhash64(F.greatest("who", F.lit(1)), "what"), F.lit(365))
        )
        assert (0, 1, 4) in [
            row[:3]
            for row in find_overlapping_pairs(
                events_df, "who", "what", 3, ["day"]
            ).collect()
        ]
        return sum(row_counts)

    monkeypatch.setattr(ScratchDirectory, "keep_measured", spy_keep_measured)
    assert count_intermediate_rows(20_000) < 2.1 * count_intermediate_rows(10_000)


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = add_row_numbers(spark.range(0, 3000, 3, numPartitions=7), "number")
    assert_same_rows(numbered_df, [(3 * index, index + 1) for index in range(1000)])


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = Random(4).sample(range(100), 100)
    star = [(200, node) for node in range(101, 130)]
    cycle = [(300, 301), (301, 302), (302, 300), (301, 300)]
    edges_df = table(
        spark,
        [*pairwise(chain), *star, *cycle, (400, 400), (401, None)],
        "a int, b int",
    )
    expected = {0: chain, 101: [200, *range(101, 130)], 300: [300, 301, 302]}
    components_df = connected_components(edges_df, "a", "b")
    assert_same_rows(
        components_df,
        [(node, min_node) for min_node, nodes in expected.items() for node in nodes],
    )


def test_stratified_sample_selects_smallest_hashes_per_stratum(spark):
    strata = {
        None: range(7),
        "exact": range(10, 30),
        "large": range(100, 3100),
        "single": [-1],
    }
    expected = []
    for stratum, keys in strata.items():
        sample_size = math.ceil(len(keys) / 10)
        sampled_keys = sorted(
            keys, key=lambda key: hashlib.sha256(str(key).encode()).digest()
        )[:sample_size]
        expected += [(stratum, key, len(keys) / sample_size) for key in sampled_keys]
    df = table(
        spark,
        [(stratum, key) for stratum, keys in strata.items() for key in keys],
        "stratum string, key int",
    )
    assert_same_rows(stratified_sample(df, ["stratum"], "key", 10), expected)
