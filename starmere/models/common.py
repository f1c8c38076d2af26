"""Shared model utilities: the holdout split, review tokenization and clamping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.settings import get_shuffle_partitions

SEED = 7
HOLDOUT_MODULUS = 5

# Below this many reviews, a table has too few Parquet row groups to use the cluster's full parallelism.
_SMALL_TABLE_ROWS = 1_000_000


def is_holdout() -> Column:
    """Return true for reviews held out from training for model evaluation.

    Holdout reviews still get predictions. The split depends only on the id, so it is stable as the data lake grows.
    """
    return F.col("id") % HOLDOUT_MODULUS == 0


def with_words(reviews: DataFrame, review_count: int) -> DataFrame:
    """Add a `words` column with the case-folded tokens of the summary and review text, in order.

    Tokenizing costs far more than shuffling, so small tables are repartitioned first to increase parallelism.
    """
    if review_count < _SMALL_TABLE_ROWS:
        reviews = reviews.repartition(
            get_shuffle_partitions(reviews.sparkSession), "id"
        )
    # Upper-case first so that 'ß' matches 'SS'. Spark would optimise away an `upper` directly inside `lower`.
    text = F.lower(F.concat_ws(" ", F.upper("summary"), F.upper("review_text")))
    return reviews.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}']+"), 0)
    )


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(min_value))), F.lit(float(max_value)))
