"""Tests for the blockwise backoff automaton against a reference n-gram model computed from raw counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmere.llm import queries
from starmere.llm.backoff_automaton import SmoothingConfig
from starmere.llm.counting import FAN_IN
from starmere.llm.language_model import score_texts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_on_selected_columns,
    documents,
    generate_text,
    tokenize_on_whitespace,
    with_clashing_columns,
)

END_TOKEN = " "
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 30 * seed, 40) for seed in range(20)),
    generate_text("long", 30_000, 300),
]
ROWS = [*enumerate(TEXTS), (8, TEXTS[8]), (None, "no id"), (30, "Only HELD out words")]


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.smoothing = SmoothingConfig()
        self.counts = Counter()
        for text in texts:
            self.counts.update(
                ngram[start:]
                for ngram in self.ngrams(text)
                for start in range(len(ngram))
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.total = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *tokenize_on_whitespace(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (self.total + 0.1 * (self.distinct + 1))
        backoff_prob = self.probability(ngram[1:])
        prior = self.smoothing.prior_count
        backoff_weight = self.smoothing.shorter_share
        smoothed_prob = (self.counts[ngram] + prior * backoff_prob) / (
            self.counts[ngram[:-1]] + prior
        )
        return (1 - backoff_weight) * smoothed_prob + backoff_weight * backoff_prob

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        num_in_vocab = sum(ngram[-1:] in self.counts for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        return (
            len(ngrams),
            num_in_vocab,
            self.total,
            unigram_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize(("order", "fan_in"), [(1, 1024), (3, 1024), (4, 2)])
def test_scores_match_reference_model(spark, set_setting, order, fan_in):
    set_setting(FAN_IN.key, fan_in)
    is_held_out = {doc_id: doc_id is None or doc_id % 3 == 0 for doc_id, _ in ROWS}
    model = ReferenceNgramModel(
        [text for doc_id, text in ROWS if not is_held_out[doc_id]], order
    )
    scored = score_texts(
        with_clashing_columns(documents(spark, ROWS)),
        F.col("doc_id") % 3 != 0,
        order=order,
    )
    expected = [
        (doc_id, is_held_out[doc_id], *model.scores(text)) for doc_id, text in ROWS
    ]
    assert_same_rows(scored.drop("perplexity"), expected)


@pytest.mark.parametrize(
    "context", [(END_TOKEN,), (END_TOKEN, "w1"), ("w1", "w2"), ("never", "seen")]
)
def test_conditional_probabilities_sum_to_one(context):
    model = ReferenceNgramModel(TEXTS, 3)
    unigrams = [ngram for ngram in model.counts if len(ngram) == 1] + [
        ("unknown word",)
    ]
    assert sum(
        model.probability(context + unigram) for unigram in unigrams
    ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(documents(spark, [(1, "a b")]), F.lit(False))
    assert_same_rows(untrained_scores, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir)
    assert_matches_sql_on_selected_columns(
        scored, queries.TOKEN_COUNT_SCORES_SQL, sample_dir
    )
    ngram_score, unigram_score = (
        scored.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert ngram_score > unigram_score
