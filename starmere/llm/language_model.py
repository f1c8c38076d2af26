"""Score every text with an n-gram language model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and is never materialised on a single node. Texts are stored in
blocks of a few megabytes. Each block receives the corpus-wide counts of its own n-grams, builds the part of the backoff
automaton reachable from its texts, and scores them with it. The scores equal those of the full automaton.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.llm.arrays import (
    GOLDEN_GAMMA,
    compress_integers,
    row_sums,
    hash_strings,
    decompress_integers,
)
from starmere.llm.backoff_automaton import (
    END_TOKEN,
    BackoffAutomaton,
    Ngrams,
    SmoothingConfig,
    ngram_hashes,
)
from starmere.llm.counting import (
    PARTIAL_COUNTS_SCHEMA,
    compute_corpus_totals,
    encode_partial_counts,
    decode_totals,
)
from starmere.llm.rows import text_or_empty
from starmere.llm.tasks import eager_shuffle_cleanup, use_small_batches
from starmere.llm.words import tokenize_whitespace
from starmere.settings import Threshold
from starmere.storage.scratch import ScratchDirectory

# Batches of texts are packed into blocks of up to this size. A block's automaton uses about 25 times as much memory.
BLOCK_BYTES = Threshold("spark.starmere.llm.blockBytes", 6 << 20)

_BLOCK_SCHEMA = "is_training array<boolean>, token_hashes binary, tokens binary, train_tokens bigint"
_SCORES_SCHEMA = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_texts(
    documents: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> DataFrame:
    """Train an n-gram model of the given `order` on the rows where `is_training` is true, and score all rows.

    Texts are split on whitespace, with A to Z lowercased and an end token appended. Each output row contains:

    * `doc_id`, and `held_out`: whether the row was excluded from training, including when `is_training` is null;
    * `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (the size of the training corpus);
    * `base_score` and `score`: the log10 probability of the text under the unigram model and the full model;
    * `perplexity` per token. Training rows are scored in-sample, so compare them only with other training rows.

    A null or empty text consists of just the end token. Duplicate rows are each counted and scored, and ids are only
    passed through. Without training rows, every score is 0. N-grams are identified by 63-bit hashes.
    """
    if order < 1:
        raise ValueError("The order of a model is at least 1")
    spark = documents.sparkSession
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scratch = ScratchDirectory(spark)
    use_small_batches(spark)
    texts = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    encoded = texts.mapInArrow(
        partial(_encode_blocks, BLOCK_BYTES.get(spark)),
        f"ids array<{id_type}>, {_BLOCK_SCHEMA}",
    )
    blocks, corpus_metrics = scratch.keep_measured(
        encoded.withColumn("block", F.monotonically_increasing_id()),
        tokens=F.sum("train_tokens"),
    )

    responses, distinct_counts = [], []
    for length in range(1, order + 1):
        totals = compute_corpus_totals(
            blocks.mapInArrow(partial(_count_ngrams, length), PARTIAL_COUNTS_SCHEMA),
            corpus_metrics["rows"],
        )
        with eager_shuffle_cleanup(spark):
            stored_totals, ngram_metrics = scratch.keep_measured(
                totals, ngrams=F.sum("occurring_keys")
            )
        responses.append(stored_totals.withColumn("length", F.lit(length)))
        distinct_counts.append(ngram_metrics["ngrams"] or 0)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block,
            counts,
            order,
            smoothing,
            corpus_metrics["tokens"] or 0,
            distinct_counts[0],
        )

    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.unionByName, responses).groupBy("sender"))
        .applyInArrow(score, f"doc_id {id_type}, {_SCORES_SCHEMA}")
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        if buffer and sum(part.nbytes for part in [*buffer, batch]) > block_bytes:
            yield _build_block(pa.concat_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _build_block(pa.concat_batches(buffer))
    # Later stages reuse this worker, and their NumPy arrays cannot use memory retained by Arrow's allocator.
    pa.default_memory_pool().release_unused()


def _build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = tokenize_whitespace(batch["text"])
    is_training = batch["is_training"].to_numpy(False)
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "is_training": [is_training],
            "token_hashes": [
                np.insert(
                    hash_strings(words.vocabulary), END_TOKEN, GOLDEN_GAMMA
                ).tobytes()
            ],
            "tokens": [
                compress_integers(
                    np.insert(words.codes + 1, words.bounds[1:], END_TOKEN)
                )
            ],
            "train_tokens": [int(np.sum(np.diff(words.bounds)[is_training] + 1))],
        }
    )


def _decode_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token ids, the hash for each token id, and the offsets of its texts."""
    tokens = decompress_integers(block["tokens"][0].as_py(), np.int32)
    offsets = np.concatenate([[0], np.flatnonzero(tokens == END_TOKEN) + 1])
    return tokens, np.frombuffer(block["token_hashes"][0].as_py(), np.uint64), offsets


def _count_ngrams(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's n-grams of the given length. N-grams found only in held-out texts get a count of 0."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, token_hashes, offsets = _decode_block(block)
        ngrams = Ngrams.of(
            *next(islice(ngram_hashes(tokens, token_hashes), length - 1, None))
        )
        is_counted = np.repeat(block["is_training"][0].as_py(), np.diff(offsets)) & (
            ngrams.ending_at >= 0
        )
        counts = np.bincount(ngrams.ending_at[is_counted], minlength=len(ngrams.keys))
        yield pa.record_batch(
            encode_partial_counts(block["block"][0].as_py(), ngrams.keys, counts)
        )


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    smoothing: SmoothingConfig,
    train_tokens: int,
    vocab_size: int,
) -> pa.Table:
    tokens, token_hashes, offsets = _decode_block(block)
    levels = (
        (
            Ngrams.of(*hashes),
            decode_totals(counts.filter(pc.equal(counts["length"], length))),
        )
        for length, hashes in enumerate(
            islice(ngram_hashes(tokens, token_hashes), order), 1
        )
    )
    automaton = BackoffAutomaton(
        tokens, levels, order, smoothing, train_tokens, vocab_size
    )
    unigram_log_probs = np.log10(
        smoothing.token_probabilities(automaton.token_counts, train_tokens, vocab_size)
    )
    return pa.table(
        {
            "doc_id": block["ids"][0].values,
            "held_out": pc.invert(block["is_training"][0].values),
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(np.sign(automaton.token_counts)[tokens], offsets),
            "train_tokens": np.full(len(offsets) - 1, train_tokens),
            "base_score": row_sums(unigram_log_probs[tokens], offsets),
            "score": row_sums(automaton.log_probabilities(tokens), offsets),
        }
    )
