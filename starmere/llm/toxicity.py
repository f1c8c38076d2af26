"""Detect toxic documents by comparing their likelihood under language models of toxic and ordinary text.

Spark counts n-grams over a bounded sample of labelled texts. The resulting models are small enough to serialize with
every task, so scoring a corpus takes a single scan and no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmere.llm.arrays import factorize
from starmere.llm.rows import text_or_empty, unwrap_rows, wrap_rows
from starmere.llm.shingle_sets import SKETCH_TYPE, ShingleSimilarity
from starmere.llm.tasks import apply_text_udf, use_small_batches
from starmere.llm.toxicity_model import CLASSES, SCORES_TYPE, Tokens, ToxicityModel
from starmere.operators.skew import lookup_join
from starmere.settings import get_shuffle_partitions
from starmere.storage.scratch import ScratchDirectory

REJECT_THRESHOLD = 0.3

# An n-gram is discriminative if its toxic-to-ordinary frequency ratio and its G statistic reach these minimums.
# Each text contributes at most three occurrences (votes), so a single repetitive text cannot dominate the counts.
_LEAST_RATIO = 4.0
_LEAST_G = 25.0
_VOTES_PER_TEXT = 3

# Number of five-word shingles per example used for near-duplicate detection.
_COMPARED_SHINGLES = 32

_MEASURES = ("count", "pair_votes", "token_votes")
_PAIR_COUNTS_SCHEMA = "previous bigint, token bigint, " + ", ".join(
    f"{c}_{m} bigint" for c in CLASSES for m in _MEASURES
)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 5_000,
    max_example_bytes: int = 16 << 20,
) -> ToxicityModel:
    """Train a toxicity model on the documents that have a row in `labels` (`doc_id`, `toxic` as 0 or 1).

    Each class contributes at most `max_examples` distinct texts and `max_example_bytes` bytes, which also limits the
    model size. Texts are sampled by hash and never truncated. Labels with a null ID or value are ignored.
    Exact duplicates form one example, which is toxic if at least half of its labels are. Near-duplicates within a
    class also count once. If either class has no examples, the model assigns every text a toxicity of 0.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    with ScratchDirectory(spark) as scratch:
        examples, toxic_fraction = _sample_examples(
            documents, labels, max_examples, max_example_bytes, scratch
        )
        model = ToxicityModel.estimate(*_count_tokens_and_pairs(examples, scratch))
        scores = apply_text_udf(model.scores, SCORES_TYPE, F.col("text"))
        margin = scores["toxic_log_likelihood"] - scores["ordinary_log_likelihood"]
        calibration_data = examples.select(margin.alias("margin"), "is_toxic").toArrow()
    calibration_data = calibration_data.sort_by(
        [("margin", "ascending"), ("is_toxic", "ascending")]
    )
    return model.calibrated(
        calibration_data["margin"].to_numpy(),
        calibration_data["is_toxic"].to_numpy(),
        toxic_fraction,
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, and the per-token `ordinary_log_likelihood` and `toxic_log_likelihood`.

    Scores depend only on the text and replace existing columns with the same names. A null text is scored as an
    empty string, which contains only the end token.
    """
    scored = wrap_rows(
        documents, scores=apply_text_udf(model.scores, SCORES_TYPE, F.col("text"))
    )
    return unwrap_rows(
        scored, **{name: F.col("scores")[name] for name in SCORES_TYPE.names}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Filter to rows with toxicity below `threshold`, leaving their columns unchanged."""
    return documents.filter(
        apply_text_udf(model.scores, SCORES_TYPE, F.col("text"))["toxicity"] < threshold
    )


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, float]:
    """Return the training sample and the toxic fraction of all labelled texts.

    Sampling uses hashes and sizes, so only the sampled texts are shuffled.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    sizes = texts.select("doc_id", "text_hash", F.octet_length("text").alias("bytes"))
    labelled, metrics = scratch.keep_measured(
        lookup_join(sizes, mean_labels, ["doc_id"], scratch=scratch)
        .groupBy("text_hash")
        .agg((F.avg("toxic") >= 0.5).alias("is_toxic"), F.max("bytes").alias("bytes")),
        toxic_share=F.avg(F.col("is_toxic").cast("int")),
    )
    class_window = Window.partitionBy("is_toxic").orderBy("text_hash")
    eligible = labelled.filter(F.col("bytes") <= max_bytes)
    toxic, ordinary = (
        eligible.filter(F.col("is_toxic") == label)
        .orderBy("text_hash")
        .limit(max_examples)
        for label in (True, False)
    )
    sampled = toxic.unionByName(ordinary).withColumn(
        "bytes", F.sum("bytes").over(class_window)
    )
    examples = (
        texts.join(
            F.broadcast(sampled.filter(F.col("bytes") <= max_bytes)), "text_hash"
        )
        .groupBy("text_hash", "is_toxic")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
        .repartition(
            min(get_shuffle_partitions(documents.sparkSession), 16), "text_hash"
        )
    )
    return (
        _drop_near_duplicate_examples(scratch.keep(examples), scratch),
        metrics["toxic_share"] or 0.0,
    )


def _drop_near_duplicate_examples(
    examples: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Drop examples whose sketched shingles mostly occur in earlier examples of the same class, in hash order.

    Otherwise, lightly edited copies of one toxic text would make all of its harmless words look discriminative.
    """
    sketch = apply_text_udf(
        ShingleSimilarity(sketch_size=_COMPARED_SHINGLES).sketches,
        SKETCH_TYPE,
        F.col("text"),
    )["sketch"]
    first_text_hash = F.min("text_hash").over(Window.partitionBy("is_toxic", "shingle"))
    near_duplicates = (
        examples.select("text_hash", "is_toxic", F.explode(sketch).alias("shingle"))
        .withColumn("is_repeat", F.col("text_hash") > first_text_hash)
        .groupBy("text_hash")
        .agg((2 * F.count_if("is_repeat") > F.count("*")).alias("is_copy"))
        .filter("is_copy")
    )
    return lookup_join(
        examples, near_duplicates, ["text_hash"], "left_anti", scratch=scratch
    )


def _count_tokens_and_pairs(
    examples: DataFrame, scratch: ScratchDirectory
) -> tuple[pa.Table, pa.Table]:
    """Return counts for all tokens in the sample and for its discriminative bigrams."""
    sums = {
        f"{class_name}_{measure}": F.sum(f"{class_name}_{measure}")
        for class_name in CLASSES
        for measure in _MEASURES
    }
    sum_columns = [total.alias(name) for name, total in sums.items()]
    pair_counts, totals = scratch.keep_measured(
        examples.mapInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA)
        .groupBy("previous", "token")
        .agg(*sum_columns),
        **sums,
    )
    context_counts = [
        F.count_if(F.col(f"{class_name}_count") > 0).alias(f"{class_name}_contexts")
        for class_name in CLASSES
    ]
    token_counts = pair_counts.groupBy("token").agg(
        *sum_columns, *context_counts, F.count("*").alias("shared_contexts")
    )
    return (
        token_counts.withColumn(
            "is_telling", _is_discriminative("token_votes", totals)
        ).toArrow(),
        pair_counts.filter(_is_discriminative("pair_votes", totals)).toArrow(),
    )


def _is_discriminative(measure: str, totals: dict[str, int | None]) -> Column:
    ordinary_votes, toxic_votes = (
        F.col(f"{class_name}_{measure}") for class_name in CLASSES
    )
    ordinary_total, toxic_total = (
        totals[f"{class_name}_{measure}"] or 1 for class_name in CLASSES
    )
    pooled_rate = (ordinary_votes + toxic_votes) / (ordinary_total + toxic_total)

    def compute_g_term(count: Column, total: int) -> Column:
        return F.when(count > 0, count * F.log(count / total / pooled_rate)).otherwise(
            0.0
        )

    g_statistic = 2 * (
        compute_g_term(ordinary_votes, ordinary_total)
        + compute_g_term(toxic_votes, toxic_total)
    )
    return (
        toxic_votes / toxic_total >= _LEAST_RATIO * ordinary_votes / ordinary_total
    ) & (g_statistic >= _LEAST_G)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = Tokens.of(batch["text"])
        token_codes = tokens.codes
        previous_codes = np.roll(tokens.codes, 1)
        positions, pair_codes = factorize(
            previous_codes.astype(np.int64) << 32 | token_codes
        )
        text_indices = np.repeat(np.arange(len(batch)), np.diff(tokens.bounds))
        is_toxic = batch["is_toxic"].to_numpy(False)[text_indices]
        weights = dict(
            zip(
                _MEASURES,
                [
                    1,
                    _compute_votes(text_indices, pair_codes),
                    _compute_votes(text_indices, token_codes),
                ],
                strict=True,
            )
        )
        sums = {
            f"{class_name}_{measure}": np.bincount(
                pair_codes, class_mask * weight
            ).astype(np.int64)
            for class_name, class_mask in zip(
                CLASSES, [~is_toxic, is_toxic], strict=True
            )
            for measure, weight in weights.items()
        }
        keys = {
            "previous": tokens.hashes[previous_codes[positions]],
            "token": tokens.hashes[token_codes[positions]],
        }
        yield pa.record_batch(keys | sums)


def _compute_votes(text_indices: np.ndarray, ngram_codes: np.ndarray) -> np.ndarray:
    """Return the capped count of each (text, n-gram) pair at one of its positions, with zeros at the others."""
    positions, group_codes = factorize(text_indices << 32 | ngram_codes)
    votes = np.zeros(len(text_indices), np.int64)
    votes[positions] = np.minimum(np.bincount(group_codes), _VOTES_PER_TEXT)
    return votes
