"""Deterministic deduplication by key.

Deduplication uses aggregates, so each task partially aggregates the duplicates of a hot key before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.columns import filled, concat_matching_names
from starmere.functions.hashing import text_digest
from starmere.operators.skew import Lookup
from starmere.storage.scratch import ScratchDirectory


def keep_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the maximum row per key, comparing the `order_by` columns and breaking ties on the others in order.

    Nulls sort first and strings compare bytewise. `count_as` adds a column with the key's original row count.
    """
    return _deduplicate_by_key(df, keys, order_by, F.max, count_as)


def keep_min_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the minimum row per key, using the same ordering as `keep_max_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, F.min, count_as)


def get_latest_reviews(
    reviews: DataFrame, group_cols: Sequence[str] = (), count_as: str | None = None
) -> DataFrame:
    """Return the latest raw review per id, or per id within each `group_cols` group, such as a delivery."""
    return keep_max_per_key(reviews, [*group_cols, "id"], ["review_time"], count_as)


def get_latest_reviews_with_sparse_duplicates(
    reviews: DataFrame, scratch: ScratchDirectory, count_as: str | None = None
) -> DataFrame:
    """Like `get_latest_reviews`, for a stored table with mostly unique ids. Only rows with duplicate ids are shuffled."""
    duplicate_ids = find_duplicate_keys(reviews, "id", scratch)
    unique_reviews = duplicate_ids.join(
        reviews, "left_anti", match_nulls=True
    ).withColumns({count_as: F.lit(1)} if count_as else {})
    return get_latest_reviews(
        duplicate_ids.join(reviews, "left_semi", match_nulls=True), count_as=count_as
    ).unionByName(unique_reviews)


def find_duplicate_keys(
    df: DataFrame, key: str, scratch: ScratchDirectory | None = None
) -> Lookup:
    """Return a lookup of the `key` values that occur more than once, reading only that column."""
    return Lookup(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key), [key], scratch
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_kept"),
        F.count("*").alias("_rows"),
    )
    output_cols = [name if name in keys else f"_kept.{name}" for name in df.columns]
    return deduplicated.select(
        *output_cols, *([F.col("_rows").alias(count_as)] if count_as else [])
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, scratch: ScratchDirectory, key: str = "id"
) -> DataFrame:
    """Return the rows of `df` whose key is not in the much larger `existing_df`. Keys must be unique in `df`.

    A plain anti join would shuffle every existing key. Instead, `df` is materialised in `scratch`, which
    tells Spark whether it can be broadcast, and the matching keys are found by a scan that skips the
    row groups outside its key range.
    """
    df, key_range = scratch.keep_measured(df, lowest=F.min(key), highest=F.max(key))
    keys_in_range = existing_df.select(key).filter(
        F.col(key).between(key_range["lowest"], key_range["highest"])
    )
    matched_keys = keys_in_range.join(df.select(key), key, "left_semi")
    return df.join(matched_keys, key, "left_anti").select(*df.columns)


def find_key_conflicts(
    df: DataFrame, key: str, long_texts: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate key.

    Null differs from every non-null value. Duplicate keys are found from the key column alone, and the
    `long_texts` columns are compared by digest, so only narrow rows are shuffled.
    """
    value_cols = [name for name in df.columns if name != key]
    keyed = df.filter(filled(key))
    hashed = keyed.withColumns({name: text_digest(F.col(name)) for name in long_texts})
    duplicates = find_duplicate_keys(keyed, key).join(hashed, "left_semi")
    versions = duplicates.groupBy(key, *value_cols).agg(F.count("*").alias("_rows"))
    conflict_flags = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in value_cols
    }
    return versions.groupBy(key).agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(conflict_flags).alias("differing_columns"),
    )
