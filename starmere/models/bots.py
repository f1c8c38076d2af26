"""Detect likely bots by ranking accounts on anomalous reviewing behaviour.

There are no labels, so the model uses the empirical distribution of each signal over all accounts (based on
Li et al., "ECOD", IEEE TKDE 2022). Each signal contributes its surprisal: -log2 of the fraction of accounts
with an equal or higher value. Similar bots do not mask each other, as they would by forming their own
cluster, and every score can be attributed to its signals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmere.analytics.curated import aggregate_score_totals
from starmere.functions.columns import filled
from starmere.functions.hashing import text_digest
from starmere.functions.reviews import has_star_score, has_text
from starmere.operators.ordered import RunningTotal, add_window_measures
from starmere.operators.skew import lookup_join, salted_join
from starmere.storage.scratch import ScratchDirectory

# For every signal, a higher value is more suspicious.
SIGNALS = (
    "peak_day_reviews",
    "same_day_share",
    "repeated_text_share",
    "disagreement",
    "lockstep",
)

# Round floating-point sums to this many decimals so that identical accounts tie deterministically.
_DECIMALS = 9


def score_accounts(reviews: DataFrame) -> DataFrame:
    """Return one row per account, regardless of review count, with its signals and anomaly score.

    * `peak_day_reviews`: the maximum number of reviews written in one day.
    * `same_day_share`: the fraction of the account's dated reviews that follow another on the same day.
    * `repeated_text_share`: the fraction of the account's texts that duplicate another of its own.
    * `disagreement`: the absolute value of the mean deviation from others' mean score for the same products,
      times the square root of the number of reviews compared, so that consistent bias outweighs noise.
    * `lockstep`: the mean number of reviews with the same product, score and day, in excess of the usual count.

    `anomaly_score` is the total surprisal in bits, `main_signal` is its largest contributor, and `anomaly_rank`
    is 1 for the highest score.
    """
    user_reviews = reviews.filter(filled("user_id"))
    scratch = ScratchDirectory(reviews.sparkSession)
    accounts, metrics = scratch.keep_measured(
        _compute_timing_signals(user_reviews)
        .join(_compute_repetition_signal(user_reviews), "user_id", "left")
        .join(_compute_rating_signals(user_reviews), "user_id", "left")
        .fillna(0, list(SIGNALS))
    )
    signal_structs = (
        F.struct(
            F.lit(name).alias("signal"),
            F.round(F.col(name).cast("double"), _DECIMALS).alias("value"),
        )
        for name in SIGNALS
    )
    signals_df = _with_rank_counts(
        accounts.select("*", F.inline(F.array(*signal_structs))), scratch
    )
    surprisal = F.log2(metrics["rows"] / (F.col("higher") + F.col("equal")))
    scored = scratch.keep(
        signals_df.groupBy(*accounts.columns).agg(
            F.lit("all").alias("signal"),
            F.round(F.sum(surprisal), _DECIMALS).alias("value"),
            F.max(F.when(surprisal > 0, F.struct(surprisal, "signal")))["signal"].alias(
                "main_signal"
            ),
        )
    )
    return _with_rank_counts(scored, scratch).select(
        *accounts.columns,
        F.col("value").alias("anomaly_score"),
        "main_signal",
        (F.col("higher") + 1).alias("anomaly_rank"),
    )


def _with_rank_counts(signals_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Add `higher` and `equal`: exact counts of rows with the same `signal` and a higher or equal `value`."""
    value_counts = scratch.keep(
        signals_df.groupBy("signal", "value").agg(F.count("*").alias("equal"))
    )
    ranks = add_window_measures(
        value_counts,
        ["signal"],
        "value",
        higher=RunningTotal(F.col("equal"), later=True),
    )
    return lookup_join(signals_df, ranks, ["signal", "value"], scratch=scratch)


def _compute_timing_signals(reviews: DataFrame) -> DataFrame:
    daily_count = F.when(filled("review_date"), F.col("count"))
    return (
        reviews.groupBy("user_id", "review_date")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("review_count"),
            F.max(daily_count).alias("peak_day_reviews"),
            (F.sum(daily_count - 1) / F.sum(daily_count)).alias("same_day_share"),
        )
    )


def _compute_repetition_signal(reviews: DataFrame) -> DataFrame:
    distinct_share = F.count_distinct(text_digest(F.col("review_text"))) / F.count("*")
    return (
        reviews.filter(has_text())
        .groupBy("user_id")
        .agg((1 - distinct_share).alias("repeated_text_share"))
    )


def _compute_rating_signals(reviews: DataFrame) -> DataFrame:
    """Compute `disagreement` and `lockstep` from a single aggregation by product, day and score."""
    group_keys = ["product_id", "review_date", "score"]
    ratings = reviews.filter(filled(*group_keys) & has_star_score()).select(
        "id", "user_id", *group_keys
    )
    window = Window.partitionBy("product_id")
    count = F.col("review_count")
    others_mean = F.try_divide(
        F.sum("score_sum").over(window) - F.col("score"), F.sum(count).over(window) - 1
    )
    expected_count = F.try_divide(
        F.sum(count * count).over(window) - count * count,
        F.sum(count).over(window) - count,
    )
    group_stats = aggregate_score_totals(ratings, *group_keys).select(
        *group_keys,
        (F.col("score") - others_mean).alias("lean"),
        F.greatest(count - F.coalesce(expected_count, F.lit(1)), F.lit(0)).alias(
            "excess"
        ),
    )
    return (
        salted_join(ratings, group_stats, group_keys)
        .groupBy("user_id")
        .agg(
            (F.abs(F.avg("lean")) * F.sqrt(F.count("lean"))).alias("disagreement"),
            F.avg("excess").alias("lockstep"),
        )
    )
