"""Tests for validation, the row-loss gate, deduplication and pseudonymisation."""

import pytest
from pyspark.sql import functions as F

from starmere.analytics.integrity import count_zone_violations
from starmere.operators.dedup import get_latest_reviews
from starmere.operators.privacy import (
    find_identifier_leaks,
    mask_identifiers,
    pseudonymise,
)
from starmere.operators.quality import DEFAULT_GATE, RowLossGate, Rule, RowLossError
from starmere.schema import (
    PROCESSED_SCHEMA,
    REVIEWS,
    SchemaMismatchError,
    require_schema,
)
from starmere.settings import SALT as SALT_SETTING
from starmere.storage.quarantine import validate
from tests.compare import assert_same_rows
from tests.rows import (
    SALT,
    hash_account,
    to_processed_review,
    make_raw_df,
    make_review,
    table,
)


def test_rows_without_id_or_score_are_quarantined(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        make_review(1),
        make_review(2, score=None),
        make_review(None),
        make_review(4, score=0),
    )
    result = validate(raw_df, str(tmp_path))
    assert (result.raw_rows, result.quarantined_rows, result.valid_rows) == (4, 2, 2)
    assert result.null_counts == dict.fromkeys(REVIEWS.columns, 0) | {
        "id": 1,
        "score": 1,
    }
    assert_same_rows(result.valid.select("id"), [(1,), (4,)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rule=schema_violation").select("id"),
        [(2,), (None,)],
    )


def test_clean_run_clears_previously_quarantined_rows(spark, tmp_path):
    validate(make_raw_df(spark, make_review(None)), str(tmp_path))
    result = validate(make_raw_df(spark, make_review(1)), str(tmp_path))
    assert (result.raw_rows, result.quarantined.count()) == (1, 0)


def test_validation_counts_rows_with_non_nullable_schema(spark, tmp_path):
    result = validate(spark.range(3).withColumn("score", F.lit(5)), str(tmp_path))
    assert (result.raw_rows, result.quarantined_rows, result.null_counts) == (
        3,
        0,
        {"id": 0, "score": 0},
    )


def test_row_is_quarantined_once_under_first_failed_rule(spark, tmp_path):
    rules = [Rule("shouting", "summary = upper(summary)"), Rule("low", "score < 2")]
    raw_df = make_raw_df(
        spark,
        make_review(1, summary="BAD", score=1),
        make_review(2, score=1),
        make_review(3, summary=None, score=None),
    )
    result = validate(raw_df, str(tmp_path), rules)
    quarantined_df = result.quarantined.select("id", "rule", "failed_rules")
    assert_same_rows(
        quarantined_df, [(1, "shouting", "shouting,low"), (2, "low", "low")]
    )
    assert_same_rows(result.valid.select("id"), [(3,)])


@pytest.mark.parametrize(("raw", "valid"), [(4, 2), (0, 0), (5, 3)])
def test_row_loss_gate_passes_when_at_least_half_of_rows_are_valid(raw, valid):
    DEFAULT_GATE.enforce(raw, valid)


@pytest.mark.parametrize(("gate", "valid"), [(DEFAULT_GATE, 4), (RowLossGate(0.9), 8)])
def test_row_loss_gate_raises_when_valid_ratio_is_below_threshold(gate, valid):
    with pytest.raises(
        RowLossError, match=f"FAIL: Too many rows lost. Raw: 10, Valid: {valid}"
    ):
        gate.enforce(10, valid)


def test_schema_mismatch_reports_missing_extra_and_mistyped_columns(spark):
    mismatched_df = (
        make_raw_df(spark)
        .withColumnRenamed("summary", "title")
        .withColumn("score", F.lit("5"))
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        require_schema(mismatched_df.schema, REVIEWS.schema)
    assert vars(exc_info.value) == {
        "missing": ["summary"],
        "extra": ["title"],
        "mistyped": ["score"],
    }


def test_deduplication_keeps_one_intact_row_regardless_of_input_order(spark):
    latest = make_review(1, review_time=9, product_id="", score=1)
    rows = [
        make_review(1, review_time=None, product_id="z"),
        make_review(1, review_time=9, product_id=None),
        latest,
        latest,
    ]
    for ordering in (rows, rows[::-1]):
        assert_same_rows(
            get_latest_reviews(make_raw_df(spark, *ordering), count_as="rows"),
            [(*latest.values(), 4)],
        )


def test_pseudonymise_hashes_exact_user_ids_and_preserves_null_ids(spark):
    accounts = ["ann", "Ann", " ann", "", "ö", None]
    raw_df = make_raw_df(
        spark,
        *(make_review(1, user_id=account, profile_name=None) for account in accounts),
    )
    pseudonymised_df = pseudonymise(raw_df, SALT).select("user_id", "profile_name")
    assert_same_rows(
        pseudonymised_df, [(hash_account(account), "REDACTED") for account in accounts]
    )


def test_salt_is_not_exposed_in_query_plans(spark, capsys):
    pseudonymised_df = pseudonymise(make_raw_df(spark, make_review(1)), SALT)
    pseudonymised_df.collect()
    for mode in ("extended", "formatted"):
        pseudonymised_df.explain(mode)
    assert SALT not in capsys.readouterr().out


def test_missing_or_empty_salt_raises(spark):
    with pytest.raises(ValueError, match=SALT_SETTING.key):
        SALT_SETTING.get(spark)
    with pytest.raises(ValueError, match="salt"):
        pseudonymise(make_raw_df(spark), "")


def test_masking_removes_all_identifier_leaks(spark):
    raw_df = make_raw_df(
        spark,
        make_review(
            1,
            user_id="A1B2C",
            profile_name=" J. (Zoë) ",
            summary="a1b2c!",
            review_text="Jo (Zoë) or j. (ZOË)",
        ),
        make_review(2, profile_name="Al", review_text="Al also"),
    )
    masked_df = mask_identifiers(raw_df)
    assert_same_rows(find_identifier_leaks(raw_df), [(1, True, True)])
    assert_same_rows(
        masked_df.select("summary", "review_text"),
        [("***!", "Jo (Zoë) or ***"), ("Good", "Al also")],
    )
    assert find_identifier_leaks(masked_df).isEmpty()


def test_masking_fully_covers_overlapping_identifiers(spark):
    raw_df = make_raw_df(
        spark,
        make_review(
            1,
            user_id="anna",
            profile_name="Anna Kowalski",
            review_text="Regards, Anna Kowalski",
        ),
        make_review(
            2,
            user_id="x_mary",
            profile_name="Mary Lee",
            review_text="x_Mary Lee 😀 x_maryx_mary",
        ),
        make_review(3, user_id="abab", profile_name=None, review_text="ababab, aba"),
    )
    masked_df = mask_identifiers(raw_df).select("review_text")
    assert_same_rows(masked_df, [("Regards, ***",), ("*** 😀 ******",), ("***, aba",)])


def test_zone_integrity_check_detects_each_violation_type(spark):
    invalid_overrides = [
        {"id": None},
        {"id": 2},
        {"user_id": "ann"},
        {"profile_name": "Ann"},
        {"sentiment_band": "Neutral"},
        {"helpfulness_ratio": None},
        {"review_month": 1},
        {"review_year": 1999},
    ]
    rows = [
        to_processed_review(make_review(review_id)) | override
        for review_id, override in enumerate(invalid_overrides)
    ]
    violations_df = count_zone_violations(table(spark, rows, PROCESSED_SCHEMA))
    assert_same_rows(violations_df.select("violations", "row_count"), [(1, 8)] * 8)
