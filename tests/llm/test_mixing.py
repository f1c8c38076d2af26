"""Tests for source mixing and its deviation bound against a slot-by-slot reference schedule."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmere.llm import queries
from starmere.llm.mixing import (
    MAX_WEIGHTS,
    Sources,
    compute_capped_weights,
    mix_sources,
    with_mix_slots,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns


def make_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string")


@pytest.mark.parametrize(
    "weights",
    [{"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}, {"a": 1, "b": 13, "c": 7, "d": 2}],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights):
    sources = ["a"] * 400 + ["b"] * 150 + ["c"] * 90 + ["d"] * 60
    input_df = make_documents_df(
        spark, [(doc_id, source, "text") for doc_id, source in enumerate(sources)]
    )
    mixed_rows = mix_sources(
        with_clashing_columns(input_df), weights, block_size=2, size=F.lit(1)
    ).collect()

    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    block_counts, expected = Counter(), []
    while True:
        eligible_sources = [
            source
            for source in shares
            if block_counts[source] // shares[source] <= block_counts.total()
        ]
        next_source = min(
            eligible_sources,
            key=lambda source: math.ceil((block_counts[source] + 1) / shares[source]),
        )
        if 2 * block_counts[next_source] == sources.count(next_source):
            break
        expected += [
            (next_source, block_counts.total(), 0),
            (next_source, block_counts.total(), 1),
        ]
        block_counts[next_source] += 1
        assert all(
            abs(block_counts[source] - share * block_counts.total()) < 1
            for source, share in shares.items()
        )
    assert [
        (row["source"], row["slot"], row["block_offset"]) for row in mixed_rows
    ] == expected
    assert len({row["doc_id"] for row in mixed_rows}) == len(mixed_rows)


def test_document_offsets_are_contiguous_regardless_of_partitioning(spark, set_setting):
    rows = [
        (
            doc_id,
            ["hot", "hot", None, "unweighted"][doc_id % 4],
            generate_text(doc_id, doc_id),
        )
        for doc_id in range(90)
    ]
    rows += [
        *((None, "hot", text) for text in EDGE_CASE_TEXTS),
        rows[8],
        (99, None, generate_text(1, 20_000)),
    ]
    weights = {"hot": 2, None: 1, "absent": 50, "unweighted": 0}
    scheduled_rows = with_mix_slots(
        make_documents_df(spark, rows), weights, block_size=300
    ).collect()
    assert len(scheduled_rows) == len(rows)
    assert {
        (row["slot"], row["in_mix"])
        for row in scheduled_rows
        if row["source"] == "unweighted"
    } == {(None, False)}
    for source in ("hot", None):
        offset = 0
        for row in sorted(
            (row for row in scheduled_rows if row["source"] == source),
            key=lambda row: row[3:5],
        ):
            assert divmod(offset, 300) == (row["block"], row["block_offset"])
            assert (
                row["release"]
                == row["block"] * 3 // weights[source]
                <= row["slot"]
                < row["deadline"]
            )
            offset += max(len(row["text"] or ""), 1)

    set_setting("spark.sql.shuffle.partitions", 1)
    assert_same_rows(
        with_mix_slots(make_documents_df(spark, rows[::-1]), weights, block_size=300),
        scheduled_rows,
    )


def test_weights_cap_large_sources_at_mean_size(spark):
    sizes = {"huge": 3090, "medium": 600, None: 300, "small": 10}
    input_df = make_documents_df(
        spark, [(1, source, "x" * size) for source, size in sizes.items()]
    )
    assert compute_capped_weights(input_df) == {
        "huge": 100,
        "medium": 60,
        None: 30,
        "small": 1,
    }


def test_source_below_minimum_weight_is_pooled_with_next_smallest(spark):
    sizes = {"huge": 3099, "medium": 600, None: 300, "tiny": 1}
    input_df = make_documents_df(
        spark, [(1, source, "x" * size) for source, size in sizes.items()]
    )
    weights = compute_capped_weights(input_df)
    assert weights == {"huge": 100, "medium": 60, Sources.OTHERS: 30}
    assert with_mix_slots(input_df, weights).where("slot IS NULL").isEmpty()


def test_pooled_sources_exclude_zero_weight_sources(spark):
    rows = [
        (doc_id, ["a", "b", None, "excluded", "c"][doc_id % 5], "x")
        for doc_id in range(50)
    ]
    mixed_rows = mix_sources(
        make_documents_df(spark, rows),
        {"a": 1, "excluded": 0, Sources.OTHERS: 3},
        block_size=1,
    ).collect()
    assert [row["source"] == "a" for row in mixed_rows] == [
        False,
        False,
        True,
        False,
    ] * 10
    assert Counter(row["source"] for row in mixed_rows) == {
        "a": 10,
        "b": 10,
        None: 10,
        "c": 10,
    }


def test_every_document_gets_a_slot_when_sources_exceed_max_weights(spark):
    rows = [
        (doc_id, f"host{doc_id}" if doc_id % 3 else "hot", "x" * 10)
        for doc_id in range(4500)
    ]
    weights = compute_capped_weights(make_documents_df(spark, rows))
    assert len(weights) == MAX_WEIGHTS
    scheduled_rows = with_mix_slots(
        make_documents_df(spark, rows), weights, block_size=1
    ).collect()
    assert len({row["slot"] for row in scheduled_rows} - {None}) == len(rows)
    assert all(
        row["release"] <= row["slot"] < row["deadline"] for row in scheduled_rows
    )
    source_counts = Counter(row["source"] for row in scheduled_rows if row["in_mix"])
    assert len(source_counts) > 2700 and source_counts["hot"] <= 2


def test_handles_empty_input_and_rejects_overly_precise_weights(spark):
    empty_df = make_documents_df(spark, [])
    assert mix_sources(empty_df, compute_capped_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="Round the weights"):
        mix_sources(
            make_documents_df(spark, [(1, "a", ""), (2, "b", "")]),
            {"a": math.pi, "b": 1},
        )


def test_sample_is_scheduled_without_python_udfs(spark, sample_dir, capsys):
    scheduled_df = queries.build_source_mix(spark, sample_dir)
    scheduled_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = scheduled_df.collect()
    assert len({(row["slot"], row["block_offset"]) for row in rows}) == len(rows)
    assert sum(row["in_mix"] for row in rows) > 0.8 * len(rows)
