"""Tests for the suffix automaton against brute-force substring search, and for spans chained from its matches."""

import random

from starmere.llm import queries
from starmere.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from starmere.llm.licenses import format_span_labels, with_licenses
from starmere.llm.suffix_automaton import ROOT, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql_on_selected_columns,
    documents,
    generate_text,
    with_clashing_columns,
)

NOTICES = {
    template.label: template.text
    for template in sorted(STANDARD_TEMPLATES, key=lambda t: len(t.text))
}


def test_matching_statistics_and_occurrences_agree_with_substring_search():
    rng = random.Random(1)
    for _ in range(100):
        *sequences, text = (
            bytes(rng.choices(range(3), k=rng.randrange(1, 30))) for _ in range(4)
        )
        automaton, state, length = SuffixAutomaton(sequences), ROOT, 0
        occurrences = automaton.occurrences([1] * len(sequences))
        for prefix_len, token in enumerate(text, 1):
            state, length = automaton.advance(state, length, token)
            expected = {
                (seq_id, end): max(
                    size
                    for size in range(end + 1)
                    if text[:prefix_len].endswith(sequence[end - size : end])
                )
                for seq_id, sequence in enumerate(sequences)
                for end in range(1, len(sequence) + 1)
                if sequence[end - 1] == token
            }
            assert length == max(expected.values(), default=0)
            assert {
                pos: min(length, max_length)
                for pos, max_length in occurrences[state].items()
            } == expected


def test_detects_notices_despite_comment_markers_and_edits(spark):
    mit = NOTICES["mit"]
    labels_by_text = {
        "\n".join(f" * {line.upper()}" for line in mit.splitlines()): "mit",
        mit.replace("any person", "each and every customer").replace(
            "sublicense, ", ""
        ): "mit",
        mit[: len(mit) // 2]: "",
        f"{mit[: len(mit) // 2]} {generate_text(1, 50)} {mit[len(mit) // 2 :]}": "",
        NOTICES["bsd-2-clause"]: "bsd-2-clause",
        NOTICES["bsd-3-clause"].replace(
            "the copyright holder", "Example Ltd"
        ): "bsd-3-clause",
        NOTICES["gpl"]: "gpl",
        NOTICES["lgpl"]: "gpl,lgpl",
        f"{generate_text(2, 100_000)} {NOTICES['isc']} {generate_text(3, 20)} {NOTICES['mpl']}": "isc,mpl",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "a licensed pilot, in general public": "",
    }
    result = with_licenses(
        with_clashing_columns(documents(spark, enumerate(labels_by_text)))
    )
    assert [
        row[0]
        for row in result.select(format_span_labels(result["license_spans"])).collect()
    ] == list(labels_by_text.values())


def test_reports_license_spans_and_coverage(spark):
    templates = [
        LicenseTemplate("long", "a b c d e f g h i j"),
        LicenseTemplate("name", "x x", is_name=True),
    ]
    texts = [
        "so a b c d, not e: g h i j!",
        "a b c d e",
        "x x x",
        "x",
        *EDGE_CASE_TEXTS[:3],
    ]
    rows = with_licenses(documents(spark, enumerate(texts)), templates).collect()
    assert [
        (
            row["n_words"],
            list(map(tuple, row["license_spans"])),
            row["license_coverage"],
        )
        for row in rows
    ] == [
        (11, [(1, 10, "long", False, 0.8)], 0.8),
        (5, [], 0.5),
        (3, [(0, 1, "name", True, 1.0), (1, 2, "name", True, 1.0)], 1.0),
        (1, [], 0.0),
        *[(0, [], 0.0)] * 3,
    ]
    assert with_licenses(documents(spark, [])).collect() == []


def test_license_names_match_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT_license mit\nLICENSE; émit license",
        "the mit",
        "license",
        *NOTICES.values(),
    ]
    documents(spark, enumerate(texts)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql_on_selected_columns(
            queries.detect_licenses(spark, data_dir),
            queries.LICENSE_NAMES_SQL,
            data_dir,
        )
