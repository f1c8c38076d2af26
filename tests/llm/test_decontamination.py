"""Tests for benchmark leak detection against a brute-force comparison of every window with every item."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmere.llm import queries
from starmere.llm.decontamination import BENCHMARK_BYTES, drop_contaminated, with_leaks
from starmere.llm.simhash import HammingIndex
from starmere.sources.snapshot import Snapshot
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    *enumerate(
        generate_text(f"item {size}", size) for size in (5, 14, 30, 60, 61, 150)
    ),
    (8, "too short"),
    (9, None),
]
LONGEST_ITEM_TEXT = BENCHMARK_ITEMS[5][1]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(item_id, 40)} {text} {generate_text(-item_id, 3)}"
        for item_id, text in BENCHMARK_ITEMS
    ),
    *(
        f"{generate_text(num_edits, 20)} {edited(LONGEST_ITEM_TEXT, num_edits, num_edits)} end"
        for num_edits in range(1, 8)
    ),
    BENCHMARK_ITEMS[2][1].upper().replace(" ", ", “"),
    LONGEST_ITEM_TEXT.rsplit(" ", 10)[0],
    LONGEST_ITEM_TEXT[: len(LONGEST_ITEM_TEXT) // 2],
    LONGEST_ITEM_TEXT[len(LONGEST_ITEM_TEXT) // 2 :],
    f"{generate_text('long', 3000)} {BENCHMARK_ITEMS[1][1]} and {BENCHMARK_ITEMS[3][1]} {BENCHMARK_ITEMS[1][1]}",
    *(generate_text(seed, 200) for seed in range(10)),
]
ROWS = [*enumerate(TEXTS), (None, LONGEST_ITEM_TEXT), (9, TEXTS[9])]


def find_leaks_brute_force(text: str | None) -> list[tuple]:
    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (raw_text or "").lower())

    def weight_shingles(words: list[str]) -> Counter:
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )
        return Counter(
            {
                shingle: count * len("".join(shingle))
                for shingle, count in counts.items()
            }
        )

    words, leaks = tokenize(text), []
    for item_id, item in BENCHMARK_ITEMS:
        size, item_weights = min(len(tokenize(item)), len(words)), weight_shingles(
            tokenize(item)
        )
        if item_weights:
            window_weights = (
                weight_shingles(words[start : start + size])
                for start in range(len(words) - size + 1)
            )
            scores = [
                (weights & item_weights).total() / (weights | item_weights).total()
                for weights in window_weights
            ]
            if (best_score := max(scores)) >= 0.8:
                leaks.append(
                    (
                        best_score,
                        item_id,
                        scores.index(best_score),
                        scores.index(best_score) + size - 1,
                    )
                )
    return sorted(leaks)


@pytest.fixture(scope="module")
def expected_leaks() -> list[list[tuple]]:
    return [find_leaks_brute_force(text) for _, text in ROWS]


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_leaks_match_brute_force_search(
    spark, set_setting, expected_leaks, block_bytes
):
    set_setting(BENCHMARK_BYTES.key, block_bytes)
    benchmark = spark.createDataFrame(
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[2]], "item_id bigint, text string"
    )
    docs = with_clashing_columns(documents(spark, ROWS))
    expected = list(zip([doc_id for doc_id, _ in ROWS], expected_leaks, strict=True))
    assert any(0.8 < leak[0] < 1 for leaks in expected_leaks for leak in leaks)

    actual = with_leaks(docs, benchmark).select("doc_id", F.inline("leaks"))
    assert_same_rows(
        actual, [(doc_id, *leak) for doc_id, leaks in expected for leak in leaks]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(
        clean_docs.select("doc_id"),
        [(doc_id,) for doc_id, leaks in expected if not leaks],
    )


@pytest.mark.parametrize("radius", [0, 5, 6, 17])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    query_hashes = rng.integers(0, 2**64, 20, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.permutation(64)[: i % 23].tolist())
        for i in range(2000)
    ]
    indexed_hashes = np.resize(query_hashes, 2000) ^ np.array(flip_masks, np.uint64)
    groups = rng.integers(7, 9, 2000)
    is_match = (np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius) & (
        groups == 7
    )
    assert sorted(
        HammingIndex(indexed_hashes, groups, radius).near(query_hashes, 7)
    ) == list(map(tuple, np.argwhere(is_match)))


def test_handles_empty_corpus_and_empty_benchmark(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    assert with_leaks(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )


def test_detects_verbatim_benchmark_items_in_sample(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    items = [row["text"] for row in snapshot.table("benchmark").collect()]
    texts = dict(snapshot.table("documents").select("doc_id", "text").collect())
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.find_benchmark_leaks(spark, sample_dir).collect()
    assert len(actual) == len(texts) and contaminated_ids
    assert {
        row["doc_id"] for row in actual if row["similarity"] == 1
    } == contaminated_ids
