"""Top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, ordered by `order_by` and numbered from 1 in `rank_col`.

    Spark applies a row-number limit both before and after the shuffle, so each task shuffles
    at most `n` rows per group, however large the group is. This optimisation applies for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
