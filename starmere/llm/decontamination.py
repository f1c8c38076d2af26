"""Find and drop documents that contain an exact or near-duplicate copy of a benchmark item.

Item-length windows slide over each text, one word at a time. Their SimHashes are looked up in a multi-index of the
items' SimHashes, and an exact comparison of weighted shingles verifies each candidate. Items are sent to the
executors in size-bounded blocks, so the search needs no shuffle.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmere.llm.benchmark_index import BenchmarkIndex, OverlapConfig
from starmere.llm.rows import document_key, text_or_empty, unwrap_rows, wrap_rows
from starmere.llm.tasks import apply_text_udf
from starmere.operators.skew import lookup_join
from starmere.settings import Threshold
from starmere.storage.scratch import ScratchDirectory

# The approximate size of the benchmark block matched in one pass over the documents.
BENCHMARK_BYTES = Threshold("spark.starmere.llm.benchmarkBytes", 8 << 20)

_BYTES_PER_ITEM = 64


def with_leaks(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `leaks`: the `benchmark` items (`item_id`, `text`) found in each document, sorted by ascending similarity.

    Each entry has the `similarity`, the `item_id`, and the zero-based `first_word` and `last_word` of the best window.
    Matching ignores case and punctuation. A text shorter than an item is compared as a single window. Texts and items
    that are null or shorter than a shingle never match. Items are deduplicated, duplicate documents are preserved,
    and ids may be null. An existing `leaks` column is replaced.
    """
    leak = F.struct("similarity", "item_id", "first_word", "last_word")
    with ScratchDirectory(documents.sparkSession) as scratch:
        matches = _find_leaks(documents, benchmark, config, scratch)
        document_leaks = matches.groupBy("document").agg(
            F.sort_array(F.collect_set(leak)).alias("leaks")
        )
        joined = lookup_join(
            wrap_rows(documents, document=document_key()),
            document_leaks,
            ["document"],
            "left",
        )
    return unwrap_rows(joined, leaks=F.coalesce("leaks", F.array()))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows, unchanged, for which `with_leaks` finds no match. Filters by one benchmark block at a time."""
    clean = documents
    scratch = ScratchDirectory(documents.sparkSession)
    for block_id, items in enumerate(_partition_benchmark(benchmark)):
        index = BenchmarkIndex(items, config)
        remaining = scratch.keep(clean) if block_id else clean
        clean = remaining.filter(
            F.size(apply_text_udf(index.leaks, index.leak_type, F.col("text"))) == 0
        )
    return clean


def _find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    scratch: ScratchDirectory,
) -> DataFrame:
    block_matches = []
    for items in _partition_benchmark(benchmark):
        index = BenchmarkIndex(items, config)
        leaks = F.inline(apply_text_udf(index.leaks, index.leak_type, F.col("text")))
        block_matches.append(
            scratch.keep(documents.select(document_key().alias("document"), leaks))
        )
    return reduce(DataFrame.unionByName, block_matches)


def _partition_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of about `BENCHMARK_BYTES`."""
    spark = benchmark.sparkSession
    with ScratchDirectory(spark) as scratch:
        items, metrics = scratch.keep_measured(
            benchmark.select(
                "item_id", F.make_valid_utf8(text_or_empty()).alias("text")
            ).distinct(),
            size=F.sum(F.octet_length("text") + _BYTES_PER_ITEM),
        )
        block_count = math.ceil((metrics["size"] or 1) / BENCHMARK_BYTES.get(spark))
        for block_id in range(block_count):
            yield items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block_id
            ).toArrow()
