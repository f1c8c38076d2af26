"""Exact set overlap join: find owners that share several items without pairing all owners of popular items.

Most owners have few events. Two of them share k items if and only if they share a set of k events, so they are joined
on those sets. This produces no false candidates, however popular an individual item is.

Pairs with a high-volume owner (`is_busy`) come from prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).
Items are ranked by how many pairs they would produce. If two owners share k items, the lowest-ranked of those is
not among the k - 1 highest-ranked items of either. So each owner's k - 1 highest-ranked items form its suffix,
candidates come only from the remaining items (the prefix), and suffix items are verified afterwards for those
candidates. The k - 1 highest-ranked items overall, such as a shared guest account, never generate a candidate.

An event is an item together with its occasion column values. It is a prefix event for an owner whose prefix
contains that item, and the highest rank in an owner's prefix is its cut-off.
"""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere import settings
from starmere.functions.columns import filled
from starmere.operators.ranking import top_n_per_group
from starmere.operators.skew import find_hot_keys, lookup_join, salted_join
from starmere.storage.scratch import ScratchDirectory
from starmere.storage.tables import run_concurrently


def find_overlapping_pairs(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int,
    occasion_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the pairs `owner_a` < `owner_b` with at least `min_shared` items in common, counted in `shared`.

    With `occasion_cols`, an item is shared only if both owners have it with equal values in those columns.
    The structs `first_occasion` and `last_occasion` then hold the minimum and maximum matching values.
    Rows with a null in any of these columns are dropped, and duplicate rows count once.
    """
    scratch = ScratchDirectory(df.sparkSession)
    events = df.filter(filled(owner_col, item_col, *occasion_cols)).select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item"), *occasion_cols
    )
    with ScratchDirectory(df.sparkSession) as temp_scratch:
        ranked_events, metrics = scratch.keep_measured(
            _rank_items(
                temp_scratch.keep(events.distinct()), occasion_cols, temp_scratch
            )
        )
        eligible_owners = _filter_eligible_owners(ranked_events, min_shared)
        eligible_events = temp_scratch.keep(
            salted_join(
                ranked_events, eligible_owners, ["owner"], row_count=metrics["rows"]
            )
        )
        prefix_events = eligible_events.filter(F.col("rank") <= F.get("top", 0))
        low_volume_pairs, (candidates, metrics) = run_concurrently(
            df.sparkSession,
            lambda: scratch.keep(
                _find_pairs_by_event_sets(
                    eligible_events.filter("NOT is_busy"),
                    occasion_cols,
                    min_shared,
                    temp_scratch,
                )
            ),
            lambda: scratch.keep_measured(
                _generate_candidate_pairs(
                    prefix_events, occasion_cols, min_shared, temp_scratch
                )
            ),
        )

    suffix_counts = _count_matches(
        _match_unchecked_items(
            candidates, ranked_events, occasion_cols, metrics["rows"]
        ),
        [],
        occasion_cols,
    )
    agg_exprs = [F.sum("shared").alias("shared")]
    if occasion_cols:
        agg_exprs += [
            F.min("first_occasion").alias("first_occasion"),
            F.max("last_occasion").alias("last_occasion"),
        ]
    return (
        candidates.select(*suffix_counts.columns)
        .unionByName(suffix_counts)
        .groupBy("owner_a", "owner_b")
        .agg(*agg_exprs)
        .filter(F.col("shared") >= min_shared)
        .unionByName(low_volume_pairs)
    )


def _rank_items(
    events: DataFrame, occasion_cols: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Drop single-owner events, and replace each item with a `rank` that grows with the number of pairs it produces."""
    event_keys = ["item", *occasion_cols]
    shared_events = events.groupBy(*event_keys).count().filter(F.col("count") > 1)
    item_ranks, max_counts = scratch.keep_measured(
        shared_events.groupBy("item")
        .agg(F.sum(F.pow("count", 2)).alias("weight"), F.sum("count").alias("events"))
        .orderBy("weight", "item")
        .select("item", "events", F.monotonically_increasing_id().alias("rank")),
        events=F.zeroifnull(F.max("events")),
    )
    hot_items = find_hot_keys(events, ["item"], max_counts["events"])
    if occasion_cols:
        events = salted_join(
            events,
            shared_events,
            event_keys,
            "left_semi",
            row_count=max_counts["events"],
        )
    return hot_items.join(events, item_ranks.drop("events")).drop("item")


def _filter_eligible_owners(ranked_events: DataFrame, min_shared: int) -> DataFrame:
    """Return the owners with at least `min_shared` distinct items.

    `top` holds their `min_shared` highest ranks, ascending. `is_busy` flags those with too many event sets to enumerate.
    """
    max_event_sets = settings.MAX_EVENT_SETS.get(ranked_events.sparkSession)
    high_volume_threshold = next(
        n for n in count(min_shared) if math.comb(n, min_shared) > max_event_sets
    )
    owner_items = ranked_events.select("owner", "rank").distinct()
    return (
        top_n_per_group(owner_items, ["owner"], [F.desc("rank")], min_shared, "place")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("rank")).alias("top"))
        .filter(F.size("top") == min_shared)
        .join(
            ranked_events.groupBy("owner").agg(
                (F.count("*") >= high_volume_threshold).alias("is_busy")
            ),
            "owner",
        )
    )


def _find_pairs_by_event_sets(
    events: DataFrame,
    occasion_cols: Sequence[str],
    min_shared: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Pair low-volume owners by joining on event sets. A pair's shared sets cover all of its shared events."""
    event_sets = events.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("rank", *occasion_cols))).alias("later"),
        F.array().alias("chosen"),
    )
    for _ in range(min_shared):
        event_sets = event_sets.withColumn("event", F.explode("later")).select(
            "owner",
            F.filter("later", lambda event: event["rank"] > F.col("event.rank")).alias(
                "later"
            ),
            F.concat("chosen", F.array("event")).alias("chosen"),
        )
    event_sets = event_sets.drop("later")
    duplicate_sets = (
        event_sets.groupBy("chosen").count().filter(F.col("count") > 1).select("chosen")
    )
    shared_sets = scratch.keep(
        lookup_join(
            event_sets, duplicate_sets, ["chosen"], "left_semi", scratch=scratch
        )
    )
    matches = _tiled_self_join(shared_sets, ["chosen"], F.lit(True), scratch)
    return _count_matches(
        matches.select("owner_a", "owner_b", F.inline("chosen")), [], occasion_cols
    )


def _generate_candidate_pairs(
    prefix_events: DataFrame,
    occasion_cols: Sequence[str],
    min_shared: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return pairs with a high-volume owner that share prefix items and could reach `min_shared` with `unchecked` ones.

    All shared items up to the lower of the two cut-offs are already counted. Only the suffix of the owner with
    that cut-off, the `holder`, remains to be verified against the `other` owner.
    """
    matches = _tiled_self_join(
        prefix_events, ["rank", *occasion_cols], F.col("is_busy"), scratch
    )
    prefix_counts = _count_matches(matches, ["top_a", "top_b"], occasion_cols)
    a_is_holder = F.get("top_a", 0) <= F.get("top_b", 0)

    def select_by_holder(col_if_a: str, col_if_b: str) -> Column:
        return F.when(a_is_holder, F.col(col_if_a)).otherwise(F.col(col_if_b))

    suffix_ranks = F.slice(select_by_holder("top_a", "top_b"), 2, min_shared)
    other_top = select_by_holder("top_b", "top_a")
    unchecked = F.filter(
        suffix_ranks,
        lambda rank: (rank < F.get(other_top, 0)) | F.array_contains(other_top, rank),
    )
    probe_cols = {
        "holder": select_by_holder("owner_a", "owner_b"),
        "other": select_by_holder("owner_b", "owner_a"),
        "unchecked": unchecked,
    }
    return (
        prefix_counts.withColumns(probe_cols)
        .filter(F.col("shared") + F.size("unchecked") >= min_shared)
        .drop("top_a", "top_b")
    )


def _tiled_self_join(
    df: DataFrame,
    join_keys: Sequence[str],
    is_leader: Column,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Self-join on `join_keys` to pair owners, at least one of which satisfies `is_leader`.

    Hot keys are spread over a grid of tasks. Non-key columns get the suffix `_a` for the smaller owner and `_b` for the other.
    """
    spark = df.sparkSession
    value_cols = [name for name in df.columns if name not in join_keys]
    tile_size = settings.TILE_ROWS.get(spark)
    grid_sizes = (
        df.groupBy(*join_keys)
        .agg(
            F.ceil(F.count_if(is_leader) / tile_size).alias("leader_strips"),
            F.ceil(F.count("*") / tile_size).alias("other_strips"),
        )
        .filter(F.col("other_strips") > 1)
    )
    with_grid_sizes = lookup_join(
        df, grid_sizes, join_keys, "left", scratch=scratch
    ).fillna({"leader_strips": 1, "other_strips": 1})
    tile_keys = [*join_keys, "leader_strip", "other_strip"]

    def replicate_to_tiles(
        side_df: DataFrame, side: str, opposite_side: str
    ) -> DataFrame:
        return side_df.select(
            *join_keys,
            F.struct(*value_cols, is_leader.alias("leads")).alias(side),
            F.pmod(F.xxhash64("owner"), f"{side}_strips").alias(f"{side}_strip"),
            F.explode(F.sequence(F.lit(0), F.col(f"{opposite_side}_strips") - 1)).alias(
                f"{opposite_side}_strip"
            ),
        ).repartition(settings.get_shuffle_partitions(spark), *tile_keys)

    leaders = replicate_to_tiles(with_grid_sizes.filter(is_leader), "leader", "other")
    others = replicate_to_tiles(
        with_grid_sizes.filter(F.col("leader_strips") > 0), "other", "leader"
    )
    leader, other = F.col("leader"), F.col("other")
    is_ordered = leader["owner"] < other["owner"]
    pair_members = {
        "a": F.when(is_ordered, leader).otherwise(other),
        "b": F.when(is_ordered, other).otherwise(leader),
    }
    return (
        leaders.hint("merge")
        .join(others, tile_keys)
        .filter(is_ordered | ~other["leads"])
        .select(
            *join_keys,
            *(
                member[name].alias(f"{name}_{suffix}")
                for suffix, member in pair_members.items()
                for name in value_cols
            ),
        )
    )


def _match_unchecked_items(
    candidates: DataFrame,
    ranked_events: DataFrame,
    occasion_cols: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Return the events of unchecked items that both owners of a candidate pair share."""
    probes = candidates.select(
        "owner_a", "owner_b", "holder", "other", F.explode("unchecked").alias("rank")
    )
    if not occasion_cols:
        probes = probes.withColumnRenamed("other", "owner")
        return salted_join(
            probes, ranked_events, ["owner", "rank"], "left_semi", row_count=row_count
        )
    probes = probes.withColumnRenamed("holder", "owner")
    holder_events = salted_join(
        probes, ranked_events, ["owner", "rank"], row_count=row_count
    )
    other_probes = holder_events.drop("owner").withColumnRenamed("other", "owner")
    return salted_join(
        other_probes, ranked_events, ["owner", "rank", *occasion_cols], "left_semi"
    )


def _count_matches(
    matches: DataFrame, passthrough_cols: Sequence[str], occasion_cols: Sequence[str]
) -> DataFrame:
    occasion_bounds = [
        F.min(F.struct(*occasion_cols)).alias("first_occasion"),
        F.max(F.struct(*occasion_cols)).alias("last_occasion"),
    ]
    pairs = matches.groupBy("owner_a", "owner_b", *passthrough_cols)
    return pairs.agg(
        F.count_distinct("rank").alias("shared"),
        *(occasion_bounds if occasion_cols else []),
    )
