"""Corpus pipeline that filters, deduplicates, decontaminates and mixes raw documents into a training order.

Each stage takes the Spark session, the previous stage's output, and the snapshot directory containing the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns.
Null and empty texts pass every filter, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmere.llm.decontamination import drop_contaminated, with_leaks
from starmere.llm.line_dedup import remove_repeated_passages, remove_repeated_runs
from starmere.llm.mixing import compute_capped_weights, mix_sources
from starmere.llm.near_dedup import drop_near_duplicates, with_original_id
from starmere.llm.rows import unwrap_rows, wrap_rows
from starmere.llm.toxicity import drop_toxic, fit_toxicity
from starmere.operators.skew import lookup_join
from starmere.session import build_session
from starmere.sources.snapshot import Snapshot
from starmere.storage.scratch import ScratchDirectory


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on labelled documents and drop any document it flags. No-op without labels."""
    return drop_toxic(docs, fit_toxicity(docs, Snapshot(spark, sf_dir).table("labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, then passages within lines. Update `n_chars` and drop documents that become empty.

    Editing a benchmark leak or a near-duplicate would prevent later stages from detecting it and leave fragments
    in the corpus, so these documents are passed through intact for those stages to drop. A near-duplicate is
    dropped here if a passage is removed from its original, since the two may no longer match.
    """
    leak_checked = with_leaks(
        _wrap_for_editing(docs), Snapshot(spark, sf_dir).table("benchmark")
    )
    is_leak = F.size("leaks") > 0
    line_deduped = _apply_text_edits(
        remove_repeated_runs(leak_checked.filter(~is_leak)), F.col("removed_lines") > 0
    )

    clustered = with_original_id(
        _wrap_for_editing(ScratchDirectory(spark).keep(line_deduped))
    )
    is_duplicate = F.col("original_id").isNotNull()
    is_edited = F.size("removed_passages") > 0
    originals = remove_repeated_passages(clustered.filter(~is_duplicate))
    edited_ids = (
        originals.filter(is_edited)
        .select(F.col("doc_id").alias("original_id"))
        .distinct()
    )
    duplicates = lookup_join(
        clustered.filter(is_duplicate), edited_ids, ["original_id"], "left_anti"
    )
    return (
        _apply_text_edits(originals, is_edited)
        .union(unwrap_rows(duplicates))
        .union(unwrap_rows(leak_checked.filter(is_leak)))
    )


def _wrap_for_editing(docs: DataFrame) -> DataFrame:
    return wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def _apply_text_edits(cleaned: DataFrame, is_changed: Column) -> DataFrame:
    """Unwrap rows from `_wrap_for_editing` with updated `text` and `n_chars`, dropping edited rows left blank."""
    return unwrap_rows(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, Snapshot(spark, sf_dir).table("benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, with weights capped at the source average, until one source is exhausted."""
    return mix_sources(docs, compute_capped_weights(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materialising each output and then deleting the previous one."""
    docs = Snapshot(spark, sf_dir).table("documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDirectory(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a snapshot into a training order."
    )
    parser.add_argument(
        "snapshot",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.snapshot).orderBy("slot", "block_offset").write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
