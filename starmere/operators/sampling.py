"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmere.operators.skew import lookup_join

# Four hex digits split the hash range into 65,536 equal bins.
_BIN_DIGITS = 4


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key: str, downsample_factor: int
) -> DataFrame:
    """Sample ceil(n / `downsample_factor`) rows from each stratum of n rows, and add their `sample_weight`.

    The sampled rows are those whose unique `key` has the smallest SHA-256. No stratum is fully sorted:
    a histogram of the hash identifies the bin in which the quota is reached, all rows in earlier bins
    are selected, and ranks matter only within that last bin.
    """
    key_hash = F.sha2(F.col(key).cast("string"), 256)
    binned = df.withColumn(
        "_bin", F.conv(F.substring(key_hash, 1, _BIN_DIGITS), 16, 10).cast("int")
    )

    stratum_window = Window.partitionBy(*strata_cols)
    stratum_size = F.col("_size")
    bin_size = F.col("count")
    quota = F.col("_quota")
    preceding_count = F.col("_before")
    cutoffs = (
        binned.groupBy(*strata_cols, "_bin")
        .count()
        .withColumn("_size", F.sum(bin_size).over(stratum_window))
        .withColumn(
            "_before", F.sum(bin_size).over(stratum_window.orderBy("_bin")) - bin_size
        )
        .withColumn("_quota", F.ceil(stratum_size / downsample_factor))
        .filter((preceding_count < quota) & (quota <= preceding_count + bin_size))
        .select(
            *strata_cols,
            F.col("_bin").alias("_last_bin"),
            (quota - preceding_count).alias("_from_last_bin"),
            (stratum_size / quota).alias("sample_weight"),
        )
    )
    return (
        lookup_join(binned, cutoffs, strata_cols, match_nulls=True)
        .filter(F.col("_bin") <= F.col("_last_bin"))
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(*strata_cols, "_bin").orderBy(key_hash)
            ),
        )
        .filter(
            (F.col("_bin") < F.col("_last_bin"))
            | (F.col("_rank") <= F.col("_from_last_bin"))
        )
        .select(*df.columns, "sample_weight")
    )
