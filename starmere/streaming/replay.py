"""Replay historical data through a streaming job, to backfill its table or test the job."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.functions.dates import epoch_seconds
from starmere.settings import get_shuffle_partitions
from starmere.sources.landing import unpack_archive
from starmere.streaming.job import StreamJob, read_feed
from starmere.streaming.landing import LandingStream

# The minimum number of chunks that forces a job to resume from its checkpoint.
DEFAULT_NUM_CHUNKS = 2

# Use fewer state partitions when a feed has fewer than this many rows per shuffle partition.
_ROWS_PER_STATE_PARTITION = 25_000


def replay_feed(
    job: StreamJob, feed: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> DataFrame:
    """Replay a feed in `feed_id` order, restarting the job for each chunk, and return the job's output table."""
    input_dir = f"{job.folder}/inbox"
    state_partitions = min(
        get_shuffle_partitions(job.spark), 2 + feed.count() // _ROWS_PER_STATE_PARTITION
    )
    for index, chunk in enumerate(
        _split_into_chunks(feed, F.col("feed_id"), num_chunks)
    ):
        chunk.write.parquet(f"{input_dir}/wave-{index}")
        job.catch_up(read_feed(job.spark, input_dir), state_partitions)
    return job.result()


def replay_files(
    job: LandingStream, archive: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> DataFrame:
    """Unpack an archive into the landing directory in arrival order, restarting the job for each chunk."""
    for chunk in _split_into_chunks(
        archive, epoch_seconds(F.col("modified_at")), num_chunks
    ):
        unpack_archive(chunk, job.landing_folder)
        job.catch_up(job.source())
    return job.result()


def _split_into_chunks(
    df: DataFrame, sort_key: Column, num_chunks: int
) -> list[DataFrame]:
    """Split `df` into at most `num_chunks` contiguous ranges of `sort_key` with similar row counts."""
    quantiles = [index / num_chunks for index in range(num_chunks)]
    lower_bounds = sorted(
        set(df.agg(F.percentile_approx(sort_key, quantiles)).first()[0] or [0])
    )
    bounded_chunks = [
        df.filter((sort_key >= start) & (sort_key < end))
        for start, end in pairwise(lower_bounds)
    ]
    return [*bounded_chunks, df.filter(sort_key >= lower_bounds[-1])]
