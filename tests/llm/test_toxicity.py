"""Tests for the toxicity model on held-out texts. The insults and all labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmere.llm import queries
from starmere.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from starmere.sources.snapshot import Snapshot
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)


def generate_document_text(doc_id: int) -> str:
    """Generate text that is toxic for every fifth ID, via a word with a unique suffix or a bigram of benign words."""
    phrase = {0: f"Grobble{doc_id}!", 5: "shut up"}.get(doc_id % 10, "up shut")
    return " ".join(
        f"{generate_text((doc_id, part), 30, 400)} {phrase}" for part in range(3)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        *((doc_id, generate_document_text(doc_id)) for doc_id in range(400)),
        (1, generate_document_text(1)),
        (None, "no id"),
        (401, None),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)),
        (None, 1),
        (2, None),
        (5, 1),
    ]
    return with_clashing_columns(documents(spark, rows)), with_clashing_columns(
        make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_detects_unseen_word_forms_and_toxic_phrases(spark, model):
    input_df = with_clashing_columns(
        documents(
            spark,
            ((doc_id, generate_document_text(doc_id)) for doc_id in range(1000, 1200)),
        )
    )
    filtered_df = drop_toxic(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert [row["doc_id"] for row in filtered_df.collect()] == [
        doc_id for doc_id in range(1000, 1200) if doc_id % 5
    ]


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words(spark):
    benign_text = " ".join(f"h{index}" for index in range(100))
    texts = {doc_id: generate_document_text(doc_id) for doc_id in range(400)}
    near_duplicates = {
        doc_id: f"{edited(benign_text, doc_id, 1)} grobble and grobble"
        for doc_id in range(400, 700, 5)
    }
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts | near_duplicates]
    )
    model = fit_toxicity(documents(spark, (texts | near_duplicates).items()), labels_df)
    filtered_df = drop_toxic(
        documents(
            spark,
            enumerate(
                [
                    benign_text,
                    near_duplicates[400],
                    generate_document_text(1000),
                    generate_document_text(1001),
                ]
            ),
        ),
        model,
    )
    assert [row["doc_id"] for row in filtered_df.collect()] == [0, 3]


def test_both_class_models_sum_to_one_in_every_context(model):
    assert len(model.pairs) and model.unigrams.min() > 0 and model.backoff.min() > 0
    for unigrams, backoff, masses in zip(
        model.unigrams, model.backoff, model.pair_masses, strict=True
    ):
        assert np.bincount(
            model.pairs >> 32, masses, len(backoff)
        ) + backoff * unigrams.sum() == pytest.approx(1)


def test_detects_toxicity_at_any_length_and_scores_edge_cases_low(spark, model):
    texts = [
        generate_document_text(1000),
        f"{generate_document_text(1000)} " * 2000,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = with_toxicity(
        with_clashing_columns(documents(spark, enumerate(texts))), model
    )
    short_score, long_score, *edge_case_scores = (
        row["toxicity"] for row in scored_df.collect()
    )
    assert short_score > 0.5 and long_score > 0.5
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score < 0.3 for score in edge_case_scores
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


def test_sampling_limits_bound_vocabulary_size(training, model):
    assert (
        len(fit_toxicity(*training, max_examples=1).vocabulary)
        < 200
        < len(model.vocabulary)
    )
    assert len(fit_toxicity(*training, max_example_bytes=600).vocabulary) < 200


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_scores_are_zero_unless_both_classes_have_examples(spark, labels):
    input_df = documents(spark, [(0, generate_document_text(0)), (1, None)])
    scored_df = with_toxicity(
        input_df, fit_toxicity(input_df, make_labels_df(spark, labels))
    )
    assert [row["toxicity"] for row in scored_df.collect()] == [0, 0]


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels_df = Snapshot(spark, sample_dir).table("labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rejection_rates = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert rejection_rates[1] >= 0.6 and rejection_rates[0] <= 0.02
