"""Pseudonymisation and its residual risks: identifiers in free text, and re-identification of reviewers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import any_of, filled
from starmere.functions.hashing import pseudonymise_account
from starmere.operators.skew import find_hot_keys
from starmere.schema import FREE_TEXT_COLUMNS, IDENTIFIER_COLUMNS

# Placeholders for a display name and for an identifier inside free text, respectively.
REDACTED, MASK = "REDACTED", "***"

# Shorter identifiers are skipped because they would match text by chance.
_MIN_IDENTIFIER_LENGTH = 4


def pseudonymise(
    df: DataFrame,
    salt: str,
    hash_cols: Sequence[str] = ("user_id",),
    redact_cols: Sequence[str] = ("profile_name",),
) -> DataFrame:
    """Replace `hash_cols` with salted pseudonyms and `redact_cols` with a placeholder.

    Free text is left unchanged: see `find_identifier_leaks` and `mask_identifiers`.
    """
    pseudonyms = {name: pseudonymise_account(F.col(name), salt) for name in hash_cols}
    return df.withColumns(pseudonyms | {name: F.lit(REDACTED) for name in redact_cols})


def find_identifier_leaks(
    df: DataFrame,
    key: str = "id",
    identifier_cols: Sequence[str] = IDENTIFIER_COLUMNS,
    text_cols: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Return the keys whose text contains one of the row's own identifiers, with a `leaks_<identifier>` flag for each."""
    leak_flags = {
        f"leaks_{name}": any_of(
            _contains_identifier(text_col, name) for text_col in text_cols
        )
        for name in identifier_cols
    }
    return (
        df.filter(F.col(key).isNotNull() & any_of(leak_flags.values()))
        .groupBy(key)
        .agg(*(F.bool_or(flag).alias(name) for name, flag in leak_flags.items()))
    )


def mask_identifiers(
    df: DataFrame,
    identifier_cols: Sequence[str] = IDENTIFIER_COLUMNS,
    text_cols: Sequence[str] = FREE_TEXT_COLUMNS,
) -> DataFrame:
    """Mask each row's own identifiers in its text columns. Run this before `pseudonymise` removes the identifiers.

    All identifiers are matched against the original text, and every matched character is masked.
    Overlapping matches are merged into one mask.
    """
    return df.withColumns(
        {text_col: _mask_text(text_col, identifier_cols) for text_col in text_cols}
    )


def compute_k_anonymity(
    reviews: DataFrame,
    public: Sequence[str] = ("product_id", "review_date", "score"),
    safe_crowd: int = 5,
) -> DataFrame:
    """Measure the k-anonymity of reviewers, treating the `public` columns as quasi-identifiers.

    A review's equivalence class is all reviewers with a review that matches on those columns. One review in a
    class of size 1 re-identifies the pseudonym, exposing all of that reviewer's reviews. Reviewers are therefore
    counted by their smallest class size, `smallest_crowd`, which is capped at `safe_crowd`.
    """
    attributed_reviews = reviews.filter(filled("user_id"))
    review_counts = attributed_reviews.groupBy("user_id", *public).count()
    at_risk_classes = (
        review_counts.groupBy(*public)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") < safe_crowd)
    )
    min_class_size = F.coalesce(F.min("crowd"), F.lit(safe_crowd)).cast("int")
    return (
        find_hot_keys(attributed_reviews, public)
        .join(review_counts, at_risk_classes, "left", match_nulls=True)
        .groupBy("user_id")
        .agg(min_class_size.alias("smallest_crowd"), F.sum("count").alias("reviews"))
        .groupBy("smallest_crowd")
        .agg(
            F.count("*").alias("reviewer_count"), F.sum("reviews").alias("review_count")
        )
    )


def _mask_text(text_col: str, identifier_cols: Sequence[str]) -> Column:
    """Mask identifiers in one text column. Regexes are compiled only for the few rows that contain an identifier."""

    def apply_mask(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text_col, acc["end"] + 1, span["start"] - acc["end"])
        extended_text = F.when(
            span["start"] >= acc["end"], F.concat(acc["text"], gap_text, F.lit(MASK))
        )
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            extended_text.otherwise(acc["text"]).alias("text"), end.alias("end")
        )

    spans = F.sort_array(
        F.concat(*(_find_match_spans(text_col, name) for name in identifier_cols))
    )
    initial_state = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    masked = F.aggregate(
        spans,
        initial_state,
        apply_mask,
        lambda acc: F.concat(acc["text"], F.substr(text_col, acc["end"] + 1)),
    )
    return F.when(
        any_of(_contains_identifier(text_col, name) for name in identifier_cols), masked
    ).otherwise(F.col(text_col))


def _find_match_spans(text_col: str, identifier_col: str) -> Column:
    """Return the 0-based `start` and `end` of every match, by splitting before each and summing the segment lengths."""
    identifier = F.trim(identifier_col)
    lookahead_pattern = F.concat(
        F.lit("(?iu)(?="),
        F.regexp_replace(identifier, r"\p{Punct}", r"\\$0"),
        F.lit(")"),
    )
    # A lookahead never splits before the first character, so prepend a space, which cannot start a trimmed identifier.
    segments = F.when(
        _contains_identifier(text_col, identifier_col),
        F.split(F.concat(F.lit(" "), text_col), lookahead_pattern),
    ).otherwise(F.lit([""]))
    start_offsets = F.aggregate(
        segments,
        F.lit([-1]),
        lambda offsets, segment: F.array_append(
            offsets, F.element_at(offsets, -1) + F.length(segment)
        ),
        lambda offsets: F.slice(offsets, 2, F.size(offsets) - 2),
    )
    return F.transform(
        start_offsets,
        lambda start: F.struct(
            start.alias("start"), (start + F.length(identifier)).alias("end")
        ),
    )


def _contains_identifier(text_col: str, identifier_col: str) -> Column:
    """Return whether the text contains the identifier, ignoring case. Never null."""
    identifier = F.trim(identifier_col)
    return (
        (F.length(identifier) >= _MIN_IDENTIFIER_LENGTH)
        & F.lower(text_col).contains(F.lower(identifier))
    ).eqNullSafe(True)
