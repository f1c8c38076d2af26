"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from starmere import settings
from starmere.llm import queries
from starmere.llm.near_dedup import (
    TILE_DOCUMENTS,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from starmere.llm.shingle_sets import ShingleSimilarity
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    tokenize_on_whitespace,
    with_clashing_columns,
)


def cluster_duplicates_brute_force(rows: list[tuple], threshold: str) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = tokenize_on_whitespace(text)
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets, groups = [extract_shingles(text) for _, text in rows], [
        {index} for index in range(len(rows))
    ]
    for left, right in combinations(
        [index for index, (doc_id, _) in enumerate(rows) if doc_id is not None], 2
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    min_ids = [min(rows[index][0] for index in group) for group in groups]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def make_mixed_corpus() -> list[tuple]:
    """Build a corpus with a cluster of varying similarity, an edit chain, a shared passage, a long pair and edge cases."""
    base = generate_text("base", 300)
    passage = generate_text("passage", 120)
    long_text = generate_text("long", 20_000)
    chain = [generate_text("chain", 200)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 3))
    texts = [
        *(edited(base, seed, seed % 12) for seed in range(70)),
        *(edited(edited(base, "branch", 7), seed, seed % 3) for seed in range(8)),
        *reversed(chain),
        *(f"{generate_text(seed, 2 * seed)} {passage}" for seed in range(25)),
        long_text,
        edited(long_text, 1, 100),
        *EDGE_CASE_TEXTS * 2,
        "Two Words",
        "two\twords",
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (5, "another text under a used id"),
        (None, base),
        (-(2**62), chain[4]),
    ]


@pytest.mark.parametrize(("threshold", "tile_documents"), [("0.8", 1000), ("0.85", 7)])
def test_groups_match_brute_force(spark, set_setting, threshold, tile_documents):
    set_setting(TILE_DOCUMENTS.key, tile_documents)
    rows = make_mixed_corpus()
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)),
        ShingleSimilarity(float(threshold)),
    )
    assert_same_rows(groups_df, cluster_duplicates_brute_force(rows, threshold))


def test_links_pair_at_exact_threshold_with_broadcast_disabled(spark, set_setting):
    set_setting(settings.BROADCAST_BYTES.key, 0)
    set_setting(settings.HOT_KEY_ROWS.key, 5)
    words_a = generate_text(1, 1004, 10**6).split()
    words_b = generate_text(2, 1004, 10**6).split()
    word_lists = [
        words_a,
        words_a[:854],
        words_b,
        words_b[:853],
        *[["hot", "copy"]] * 30,
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(map(" ".join, word_lists))), ShingleSimilarity(0.85)
    )
    assert [row["component_id"] for row in groups_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        *[4] * 30,
    ]


def test_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, edited(text, 1, 1)),
        (4, generate_text(2, 50)),
        (5, None),
        (6, ""),
        (None, text),
    ]
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.find_near_duplicates(spark, sample_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        sample_dir,
    )
