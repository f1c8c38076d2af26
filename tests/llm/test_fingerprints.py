"""Tests for winnowing fingerprints against the algorithm's definition and detection guarantee."""

import random

import pytest
from pyspark.sql import functions as F

from starmere.llm.fingerprints import (
    Winnowing,
    format_fingerprint,
    jaccard_similarity,
    find_matching_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(("gram", "guaranteed"), [(20, 64), (3, 6), (1, 2)])
def test_selects_rightmost_minimum_hash_per_window(spark, gram, guaranteed):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 200,
        "ab😀" * 90,
        generate_text(1, 8),
        generate_text(2, 20_000),
        generate_text(2, 20_000),
    ]
    all_kgrams, winnowed = (
        Winnowing(gram, length).fingerprint(F.col("text"))
        for length in (gram, guaranteed)
    )
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    for text, kgrams, fingerprint in docs.select(
        F.coalesce("text", F.lit("")), all_kgrams, winnowed
    ).collect():
        hashes = [value % 2**64 for value in kgrams["hashes"]]
        substrings = [
            text[pos : pos + gram]
            for pos in range(max(len(text) - gram + 1, min(len(text), 1)))
        ]
        assert (
            len(set(zip(substrings, hashes, strict=True)))
            == len(set(substrings))
            == len(set(hashes))
        )
        window_size = min(guaranteed - gram + 1, len(hashes)) or 1
        windows = (
            reversed(range(start, start + window_size))
            for start in range(len(hashes) - window_size + 1)
        )
        assert fingerprint["positions"] == sorted(
            {min(window, key=hashes.__getitem__) for window in windows}
        )
        assert fingerprint["hashes"] == [
            kgrams["hashes"][pos] for pos in fingerprint["positions"]
        ]


def test_locates_shared_passage_of_guaranteed_length_in_both_texts(spark):
    def pad_passage(passage: str, seed: str) -> str:
        return f"{generate_text(seed, random.Random(seed).randrange(40))}é{passage}{generate_text(seed + 'after', 9)}"

    passages = [generate_text(seed, 30)[:64] for seed in range(200)]
    pairs = [
        (pad_passage(passage, f"one{passage}"), pad_passage(passage, f"other{passage}"))
        for passage in passages
    ]
    fingerprint = Winnowing().fingerprint
    matches = find_matching_positions(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    for left, right, positions in (
        spark.createDataFrame(pairs, "one string, other string")
        .select("*", matches)
        .collect()
    ):
        assert positions and all(
            left[i : i + 20] == right[j : j + 20] for i, j in positions
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    unrelated = generate_text(2, 3000)
    pairs = [
        (text, text),
        (text, text + unrelated),
        (text, unrelated),
        (text, None),
        (None, ""),
    ]
    left, right = (Winnowing().fingerprint(F.col(name)) for name in ("one", "other"))
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    actual = pairs_df.select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
        F.size(find_matching_positions(left, right)) > 0,
    )
    assert actual.collect() == [
        (1, True, True),
        (pytest.approx(0.5, abs=0.05), False, True),
        (0, False, False),
        (0, False, False),
        (1, True, False),
    ]
    assert pairs_df.limit(0).select(left).collect() == []
