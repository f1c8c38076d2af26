"""Deduplicate runs of lines across a corpus, such as copied paragraphs, footers and menus.

1. Winnowing: each minimal run that meets the length threshold is a window, fingerprinted by its line with the smallest
   hash. Identical windows select the same line, so no repeated run is missed.
2. Each occurrence of a fingerprint is joined only to its first occurrence. Even a line that appears in a third of
   all documents therefore produces just one row per occurrence.
3. Each match is extended backward and forward over the neighboring lines. Overlapping or adjacent matches are merged.
4. The first occurrence of a common line may have different neighbors. Windows not covered by their match repeat
   steps 2 and 3 with all of their lines as the join key, which makes the result exact.
5. A line too short to form a window is still deduplicated if an exact count shows a high document frequency.

A passage copied into the middle of a long line shares no complete line with its source. For such texts,
`remove_repeated_passages` applies the same steps to word windows, fingerprinted by word n-grams. Because there is one
window per word, windows are hashed only within spans whose fingerprints occur more than once.

Runs are matched by hash only. Lines and windows are identified by 64-bit hashes.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmere.llm.passage_fingerprints import SPANS_TYPE, WINDOWS_TYPE, PassageThreshold
from starmere.llm.rows import document_key, let, unwrap_rows, wrap_rows
from starmere.llm.run_fingerprints import FINGERPRINTS_TYPE, RunThreshold
from starmere.llm.tasks import apply_text_udf, eager_shuffle_cleanup
from starmere.operators.dedup import find_duplicate_keys
from starmere.operators.skew import lookup_join, salted_join
from starmere.storage.scratch import ScratchDirectory


def remove_repeated_runs(
    documents: DataFrame, shortest: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove runs of lines from `text` that meet the `shortest` threshold and also occur earlier in the corpus.

    Occurrences are ordered by `doc_id` (nulls first), then by start line, so repeats within a document are removed too.
    Leading and trailing whitespace is ignored. Blank lines neither count toward nor break a run, and are kept or
    removed with the preceding line.

    Returns all rows, adding or replacing `removed_lines` and `removed_runs`. Each removed run has a zero-based
    `first_line` and `last_line`, and the `source_id` of an earlier document containing part of it. Null and empty texts
    are unchanged. Different texts with the same ID are ordered by hash. Rows with the same ID and text are treated as
    one document and get the same result.
    """
    joined = _with_runs(
        documents, partial(_find_repeated_runs, documents, shortest), "line"
    )
    removed_runs = F.coalesce("runs", F.array())
    line_numbers = F.flatten(
        F.transform(
            removed_runs, lambda run: F.sequence(run["first_line"], run["last_line"])
        )
    )
    text = F.col("row.text")
    return unwrap_rows(
        joined,
        text=F.when(F.col("runs").isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        removed_lines=F.size(line_numbers).cast("bigint"),
        removed_runs=removed_runs,
    )


def remove_repeated_passages(
    documents: DataFrame, shortest: PassageThreshold = PassageThreshold()
) -> DataFrame:
    """Remove passages from `text` that meet the `shortest` threshold and also occur earlier in the corpus.

    A passage can start and end at any word, regardless of punctuation, and can span multiple lines. Whitespace between
    words is ignored when matching, and is kept or removed with the preceding word. Lines are never merged: if a removed
    span starts mid-line and contains a line break, the whitespace character before it is replaced with a newline.

    Returns all rows, adding or replacing `removed_passages`. Each removed span has zero-based UTF-8 offsets
    `first_byte` and `last_byte`, and a `source_id`. Occurrence order, null and empty texts, and duplicate rows are
    handled as in `remove_repeated_runs`.
    """
    text = F.col("row.text")
    return unwrap_rows(
        _with_runs(
            documents, partial(_find_repeated_passages, documents, shortest), "byte"
        ),
        text=F.when(F.col("runs").isNull(), text).otherwise(
            _remove_byte_ranges(text, F.col("runs"))
        ),
        removed_passages=F.coalesce("runs", F.array()),
    )


def _with_runs(
    documents: DataFrame, find_runs: Callable[[ScratchDirectory], DataFrame], unit: str
) -> DataFrame:
    """Wrap each row and attach the `runs` to remove, or null if none. `unit` is the offset unit (line or byte)."""
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch, eager_shuffle_cleanup(spark):
        runs = _merge_overlapping_runs(find_runs(scratch), unit, "source_id")
        return lookup_join(
            wrap_rows(documents, document=document_key()), runs, ["document"], "left"
        )


def _find_repeated_runs(
    documents: DataFrame, shortest: RunThreshold, scratch: ScratchDirectory
) -> DataFrame:
    fingerprints = F.inline(
        apply_text_udf(shortest.fingerprints, FINGERPRINTS_TYPE, F.col("text"))
    )
    occurrences = scratch.keep(
        documents.select(document_key().alias("document"), fingerprints)
    )
    matches = scratch.keep(_extend_matches(occurrences, scratch))
    extended = matches.filter(F.exists("windows", _is_covered)).withColumns(
        _match_bounds(F.col("back"), F.col("forward"))
    )

    back = F.col("window.back")
    forward = F.col("window.forward")
    window_hash = F.xxhash64(
        "hash", back, F.slice("before.hash", 1, back), F.slice("after.hash", 1, forward)
    )
    uncovered = scratch.keep(
        matches.withColumn(
            "window",
            F.explode(F.filter("windows", lambda window: ~_is_covered(window))),
        )
        .withColumns({"hash": window_hash, **_match_bounds(back, forward)})
        .select("document", "hash", "start", "until")
    )
    run_dfs = [extended, _find_duplicate_occurrences(uncovered, scratch)]
    if shortest.documents is not None:
        run_dfs.append(
            _filter_frequent_line_matches(matches, shortest.documents, scratch)
        )
    return _deduplicate_runs(*run_dfs)


def _filter_frequent_line_matches(
    matches: DataFrame, documents: int, scratch: ScratchDirectory
) -> DataFrame:
    """Keep matches for lines whose document frequency, including the source document, is at least `documents`."""
    other_doc_counts = (
        matches.filter("in_other_document")
        .select("hash", "document")
        .distinct()
        .groupBy("hash")
        .count()
    )
    frequent_hashes = other_doc_counts.filter(F.col("count") + 1 >= documents).select(
        "hash"
    )
    return lookup_join(matches, frequent_hashes, ["hash"], "left_semi", scratch=scratch)


def _find_repeated_passages(
    documents: DataFrame, shortest: PassageThreshold, scratch: ScratchDirectory
) -> DataFrame:
    def to_document_offsets(start: Column, end: Column) -> dict[str, Column]:
        return {"start": F.col("offset") + start, "until": F.col("offset") + end}

    def is_shared(window: Column) -> Column:
        return F.array_contains("first.hashes", window["hash"])

    document_offsets = to_document_offsets(F.col("start"), F.col("until"))
    with ScratchDirectory(documents.sparkSession) as candidate_scratch:
        candidate_spans = _find_candidate_spans(documents, shortest, candidate_scratch)
        windows = F.inline(
            apply_text_udf(shortest.windows, WINDOWS_TYPE, F.col("text"))
        )
        occurrences = scratch.keep(
            candidate_spans.select("document", "offset", windows).withColumns(
                document_offsets
            )
        )
    resolved = occurrences.filter(F.col("hash").isNull()).withColumn(
        "source_id", F.col("document.doc_id")
    )
    unresolved = occurrences.filter(F.col("hash").isNotNull()).withColumn(
        "hashes", F.col("windows.hash")
    )
    shared_windows = F.col("shared")
    matches = scratch.keep(
        _find_duplicate_occurrences(unresolved, scratch, "hashes")
        .withColumn("shared", F.filter("windows", is_shared))
        .withColumns(
            to_document_offsets(
                F.array_min(shared_windows["start"]),
                F.array_max(shared_windows["until"]),
            )
        )
        .withColumn("windows", F.filter("windows", lambda window: ~is_shared(window)))
        .select("document", "offset", "start", "until", "source_id", "windows")
    )
    extended = matches.filter(F.col("start").isNotNull())
    uncovered = (
        matches.select("document", "offset", F.inline("windows"))
        .withColumns(document_offsets)
        .drop("offset")
    )
    return _deduplicate_runs(
        resolved, extended, _find_duplicate_occurrences(uncovered, scratch)
    )


def _find_candidate_spans(
    documents: DataFrame, shortest: PassageThreshold, scratch: ScratchDirectory
) -> DataFrame:
    """Return the `text` and byte `offset` of spans with duplicate fingerprints. Every copy of a passage is in one."""
    texts = documents.select(document_key().alias("document"), "text")
    occurrences = scratch.keep(
        texts.select(
            "document",
            F.inline(apply_text_udf(shortest.fingerprints, SPANS_TYPE, F.col("text"))),
        )
    )
    candidates = _merge_overlapping_runs(
        find_duplicate_keys(occurrences, "hash", scratch).join(
            occurrences, "left_semi"
        ),
        "byte",
    )

    def extract_spans(text_bytes: Column) -> Column:
        def extract_span(run: Column) -> Column:
            text = F.substring(
                text_bytes,
                run["first_byte"] + 1,
                run["last_byte"] - run["first_byte"] + 1,
            )
            return F.struct(run["first_byte"].alias("offset"), text.alias("text"))

        return F.transform("runs", extract_span)

    spans = let(F.make_valid_utf8("text").cast("binary"), extract_spans)
    return lookup_join(texts, candidates, ["document"], scratch=scratch).select(
        "document", F.inline(spans)
    )


def _deduplicate_runs(*run_dfs: DataFrame) -> DataFrame:
    return (
        reduce(
            DataFrame.unionByName,
            (
                runs.select("document", "start", "until", "source_id")
                for runs in run_dfs
            ),
        )
        .groupBy("document", "start", "until")
        .agg(F.min("source_id").alias("source_id"))
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, scratch: ScratchDirectory, *compare_cols: str
) -> DataFrame:
    """Return all but the first occurrence of each hash, with the first's `source_id` and `compare_cols` (in `first`).

    Most hashes are unique, so they are identified from the hash column alone before any other columns are shuffled.
    """
    duplicates, metrics = scratch.keep_measured(
        find_duplicate_keys(occurrences, "hash", scratch).join(occurrences, "left_semi")
    )
    first_occurrences = duplicates.groupBy("hash").agg(
        F.min(F.struct("document", "start", *compare_cols)).alias("first")
    )
    return (
        salted_join(duplicates, first_occurrences, ["hash"], row_count=metrics["rows"])
        .filter(
            (F.col("document") != F.col("first.document"))
            | (F.col("start") != F.col("first.start"))
        )
        .withColumn("source_id", F.col("first.document.doc_id"))
    )


def _extend_matches(occurrences: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each duplicate occurrence with the number of lines `back` and `forward` that match the first one."""

    def count_matching_neighbors(side: str) -> Column:
        is_equal = F.zip_with(
            f"{side}.hash",
            f"first.{side}.hash",
            lambda left, right: (left == right).eqNullSafe(True),
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    duplicates = _find_duplicate_occurrences(occurrences, scratch, "before", "after")
    duplicates = duplicates.withColumn(
        "in_other_document", F.col("document") != F.col("first.document")
    )
    return duplicates.withColumns(
        {
            "back": count_matching_neighbors("before"),
            "forward": count_matching_neighbors("after"),
        }
    ).drop("first")


def _match_bounds(back: Column, forward: Column) -> dict[str, Column]:
    """Return the bounds of an occurrence extended by `back` preceding and `forward` following lines."""
    return {
        "start": F.coalesce(F.get("before", back - 1)["start"], "start"),
        "until": F.coalesce(F.get("after", forward - 1)["until"], "until"),
    }


def _is_covered(window: Column) -> Column:
    return (window["back"] <= F.col("back")) & (window["forward"] <= F.col("forward"))


def _merge_overlapping_runs(runs: DataFrame, unit: str, *extra_cols: str) -> DataFrame:
    """Merge overlapping or adjacent runs into one `runs` array per document, aggregating `extra_cols` by minimum."""
    first_col = f"first_{unit}"
    last_col = f"last_{unit}"
    window_spec = Window.partitionBy("document").orderBy("start", "until")
    previous_max_end = F.max("until").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("follows_gap", F.col("start") > previous_max_end + 1)
        .withColumn("stretch", F.count_if("follows_gap").over(window_spec))
        .groupBy("document", "stretch")
        .agg(
            F.min("start").alias(first_col),
            F.max("until").alias(last_col),
            *(F.min(name).alias(name) for name in extra_cols),
        )
        .groupBy("document")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(first_col, last_col, *extra_cols))
            ).alias("runs")
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda idx: lines[idx],
        )

    return F.array_join(let(F.split(text, "\n"), get_remaining_lines), "\n")


def _remove_byte_ranges(text: Column, runs: Column) -> Column:
    segment_starts = F.array_prepend(
        F.transform(runs, lambda run: run["last_byte"] + 1), 0
    )

    def get_remaining_segments(text_bytes: Column) -> Column:
        def decode_range(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def get_segment_before_run(start: Column, run: Column) -> Column:
            segment = decode_range(
                start, F.coalesce(run["first_byte"], F.length(text_bytes))
            )
            run_has_newline = decode_range(
                run["first_byte"], run["last_byte"] + 1
            ).contains("\n")
            return F.when(
                run_has_newline, F.regexp_replace(segment, r"\s\z", "\n")
            ).otherwise(segment)

        return F.zip_with(segment_starts, runs, get_segment_before_run)

    return F.array_join(
        let(F.make_valid_utf8(text).cast("binary"), get_remaining_segments), ""
    )
