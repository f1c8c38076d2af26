"""Tests for line and passage deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starmere import settings
from starmere.llm import queries
from starmere.llm.line_dedup import remove_repeated_passages, remove_repeated_runs
from starmere.llm.passage_fingerprints import PassageThreshold
from starmere.llm.run_fingerprints import RunThreshold
from starmere.sources.snapshot import Snapshot
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def remove_repeated_runs_brute_force(
    rows: list[tuple], threshold: RunThreshold
) -> list[tuple]:
    doc_frequencies = Counter(
        line
        for _, text in rows
        for line in set(map(bytes.strip, (text or "").encode().split(b"\n")))
    )
    frequent_lines = {
        (line,)
        for line, count in doc_frequencies.items()
        if threshold.documents and count >= threshold.documents
    }
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").encode().split(b"\n")
        non_blank_indices, removed = [
            index for index, line in enumerate(lines) if line.strip()
        ], set()
        for start, first in enumerate(non_blank_indices):
            run, word_count = (), 0
            for last in non_blank_indices[start:]:
                run = (*run, lines[last].strip())
                word_count = word_count + len(lines[last].split())
                if run in seen and (
                    len(run) >= threshold.lines
                    or word_count >= threshold.words
                    or run in frequent_lines
                ):
                    removed.update(range(first, last + 1))
                seen.add(run)
        for index, line in enumerate(lines):
            if not line.strip() and index - 1 in removed:
                removed.add(index)
        remaining = b"\n".join(
            line for index, line in enumerate(lines) if index not in removed
        ).decode()
        cleaned.append((doc_id, remaining if removed else text, len(removed)))
    return cleaned


def remove_repeated_passages_brute_force(
    rows: list[tuple], threshold: PassageThreshold
) -> list[tuple]:
    """Remove repeated passages, comparing only minimum-length windows since they cover any longer repeat."""
    seen, cleaned = set(), []
    for doc_id, text, *other_fields in sorted(rows):
        words = list(re.finditer(r"(?a)(\S+)\s*", text or ""))
        tokens = [word[1] for word in words]
        removed = set()
        for start in range(len(words) - threshold.words + 1):
            window = " ".join(tokens[start : start + threshold.words])
            if window in seen:
                removed.update(range(start, start + threshold.words))
            seen.add(window)
        remaining = text[: words[0].start()] if words else text
        for index, word in enumerate(words):
            if index not in removed:
                remaining += word[0]
            elif remaining and "\n" in word[0]:
                remaining = remaining[:-1] + "\n"
        cleaned.append((doc_id, remaining, *other_fields))
    return cleaned


@pytest.mark.parametrize(
    "shortest",
    [
        RunThreshold(),
        RunThreshold(lines=1),
        RunThreshold(documents=None),
        RunThreshold(lines=5, words=45, documents=None),
        RunThreshold(lines=5, words=45, documents=48),
    ],
)
def test_line_dedup_matches_brute_force(spark, shortest):
    rng = random.Random(1)
    lines = [
        "",
        "  ",
        *(
            generate_text(seed, length)
            for seed, length in enumerate([1, 2, 3, 5, 8, 14, 16, 29, 30])
        ),
    ]
    lines.append(f" {lines[4]}\r")
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    cleaned_df = remove_repeated_runs(
        with_clashing_columns(documents(spark, rows)), shortest
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "removed_lines"),
        remove_repeated_runs_brute_force(rows, shortest),
    )


def test_removes_short_line_only_if_document_frequency_is_high(spark):
    def make_text(doc_id: int, *body_lines: str) -> str:
        return "\n".join([f"top {doc_id}", *body_lines, f"bottom {doc_id}"])

    boilerplate_rows = [
        (doc_id, make_text(doc_id, "All rights reserved.")) for doc_id in range(5)
    ]
    infrequent_rows = [
        (doc_id, make_text(doc_id, "Yes.", f"why {doc_id}", "Yes."))
        for doc_id in [5, 6, 7, 8, 8]
    ]
    cleaned_df = remove_repeated_runs(
        documents(spark, boilerplate_rows + infrequent_rows)
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df,
        [
            boilerplate_rows[0],
            *((doc_id, make_text(doc_id)) for doc_id in range(1, 5)),
            *infrequent_rows,
        ],
    )


def test_line_dedup_handles_hot_keys_null_ids_duplicate_rows_and_long_text(
    spark, set_setting
):
    set_setting(settings.BROADCAST_BYTES.key, 0)
    set_setting(settings.HOT_KEY_ROWS.key, 5)
    rows = [
        (None, "a\nb\nc\nd"),
        (1, "own\na\nb\n\nc\nd\nend"),
        (2, "x\ny\nz"),
        (2, "x\ny\nz"),
        (3, "again\n" * 20_000 + "last"),
    ]
    cleaned_rows = (
        remove_repeated_runs(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [
        (row["text"], list(map(tuple, row["removed_runs"]))) for row in cleaned_rows
    ] == [
        ("a\nb\nc\nd", []),
        ("own\nend", [(1, 5, None)]),
        ("x\ny\nz", []),
        ("x\ny\nz", []),
        ("again\nlast", [(1, 19_999, 3)]),
    ]


@pytest.mark.parametrize("shortest", [PassageThreshold(), PassageThreshold(words=4)])
def test_passage_dedup_matches_brute_force(spark, shortest):
    rng = random.Random(2)
    sentences = [
        "Né.",
        "Oh 😀!",
        "no end",
        "a.b c?",
        *(f"{generate_text(length, length)}." for length in [5, 8, 14, 29, 30]),
    ]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice([" ", " ", "  ", "\n", " \r\n\n "])
            for _ in range(count)
        )
        for count in rng.choices(range(25), k=80)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    cleaned_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), shortest
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        remove_repeated_passages_brute_force(rows, shortest),
    )


def test_passage_dedup_handles_inline_repeats_null_ids_duplicate_rows_and_long_text(
    spark, set_setting
):
    set_setting(settings.BROADCAST_BYTES.key, 0)
    set_setting(settings.HOT_KEY_ROWS.key, 5)
    shared_text = f"{generate_text(1, 25)}. {generate_text(2, 25)}!"
    unique_text = f"{generate_text(3, 40)}."
    rows = [
        (None, f"First. {shared_text} and so on"),
        (1, f"Déjà vu First. {shared_text} the rest"),
        (2, unique_text),
        (2, unique_text),
        (3, "again. " * 20_000 + "last"),
    ]
    cleaned_rows = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [
        (row["text"], list(map(tuple, row["removed_passages"]))) for row in cleaned_rows
    ] == [
        (f"First. {shared_text} and so on", []),
        ("Déjà vu the rest", [(10, 17 + len(shared_text), None)]),
        (unique_text, []),
        (unique_text, []),
        ("again. last", [(7, 139_999, 3)]),
    ]


def test_removes_entire_passage_without_sentence_boundaries(spark):
    rows, expected = [], []
    for length in [29, 30, 31, *range(51, 121)]:
        passage = generate_text(length, length)
        prefix = generate_text(f"before {length}", length % 40)
        suffix = generate_text(-length, 35)
        source = (length, f"source {passage} ends")
        duplicate = (1000 + length, f"{prefix} here {passage} there {suffix}")
        rows += [source, duplicate]
        expected += [
            source,
            (
                (duplicate[0], f"{prefix} here there {suffix}")
                if length >= 30
                else duplicate
            ),
        ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


@pytest.mark.parametrize("remove", [remove_repeated_runs, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[], [""], [" \n", "too short."]])
def test_batch_without_full_window_has_no_fingerprints(texts):
    assert PassageThreshold().fingerprints(
        pa.array(texts, pa.string())
    ).to_pylist() == [[] for _ in texts]
    assert PassageThreshold().windows(pa.array(texts, pa.string())).to_pylist() == [
        [] for _ in texts
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = list(
        map(
            tuple,
            Snapshot(spark, sample_dir)
            .table("documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    cleaned_df = queries.deduplicate_lines(spark, sample_dir).drop(
        "removed_runs", "removed_passages"
    )
    line_deduped_rows = remove_repeated_runs_brute_force(rows, RunThreshold())
    assert_same_rows(
        cleaned_df,
        remove_repeated_passages_brute_force(line_deduped_rows, PassageThreshold()),
    )
