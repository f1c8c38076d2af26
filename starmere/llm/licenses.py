"""Detect license notices in text, including reflowed, commented-out, edited or truncated ones.

Each text is run through a suffix automaton built from all templates, which yields the longest template match ending at
each word. Long matches that appear in the same order in the text and in one template are chained, and a chain that
covers enough of its template is reported as a span. The automaton is serialized with the UDF, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmere.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from starmere.llm.rows import unwrap_rows, wrap_rows
from starmere.llm.suffix_automaton import ROOT, SuffixAutomaton
from starmere.llm.tasks import apply_text_udf
from starmere.llm.words import Words, tokenize_alphanumeric

_SPAN_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "label": pa.string(),
        "is_name": pa.bool_(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "license_spans": pa.list_(_SPAN_TYPE),
        "license_coverage": pa.float64(),
    }
)


def with_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    min_match_length: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace the `n_words`, `license_spans` and `license_coverage` columns.

    Words are alphanumeric tokens, ASCII-lowercased and indexed from 0. Each span has a `first_word` and `last_word`,
    the template's `label` and `is_name`, and a `coverage`: the fraction of the template's words that matched. A span is
    a chain of matches of at least `min_match_length` words, at most `max_gap` words apart, that reaches `min_coverage`.
    When notices overlap, only the best match is reported, with ties broken by template order. `license_coverage` is
    the highest coverage of any chain, including those below the threshold.

    Null or empty text has no words and no spans. Each row is scanned independently.
    """
    scanner = _LicenseScanner(templates, min_match_length, max_gap, min_coverage)
    scanned = wrap_rows(
        documents, scan=apply_text_udf(scanner.scan, _SCAN_RESULT_TYPE, F.col("text"))
    )
    return unwrap_rows(
        scanned, **{name: F.col("scan")[name] for name in _SCAN_RESULT_TYPE.names}
    )


def format_span_labels(spans: Column) -> Column:
    """Return the distinct span labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


# Maps (template index, start in the text, start in the template) to the match length.
_Matches = dict[tuple[int, int, int], int]


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_match_length: int,
        max_gap: int,
        min_coverage: float,
    ):
        words = tokenize_alphanumeric(
            pa.array([template.text for template in templates], pa.string())
        )
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        ]
        if not all(sequences):
            raise ValueError(
                "Give at least one template, and at least one word in each"
            )
        self._templates = templates
        self._longest_gap = max_gap
        self._least_coverage = min_coverage
        self._vocabulary = words.vocabulary
        self._lengths = [len(sequence) for sequence in sequences]
        self._shortest = [
            length if template.is_name else min(length, min_match_length)
            for template, length in zip(templates, self._lengths, strict=True)
        ]
        self._pairs = np.unique(_pair_keys(words.codes))
        self._automaton = SuffixAutomaton(sequences)
        self._occurrences = self._automaton.occurrences(self._shortest)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        matches = self._matches(words)
        rows = [
            (
                (word_count, *self._spans(matches[text_idx], word_count))
                if text_idx in matches
                else (word_count, [], 0.0)
            )
            for text_idx, word_count in enumerate(np.diff(words.bounds).tolist())
        ]
        return pa.array(rows, _SCAN_RESULT_TYPE)

    def _matches(self, words: Words) -> dict[int, _Matches]:
        """Return the maximal matches that meet the minimum length, keyed by text index."""
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = self._places_to_read(tokens)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        matches = defaultdict(dict)
        state, length, expected = ROOT, 0, None
        stream = zip(
            text_indices.tolist(),
            (positions - words.bounds[text_indices]).tolist(),
            tokens[positions].tolist(),
            strict=True,
        )
        for text_idx, position, token in stream:
            if (text_idx, position) != expected:
                state, length = ROOT, 0
            expected = text_idx, position + 1
            state, length = self._automaton.advance(state, length, token)
            for (template_idx, template_end), max_length in self._occurrences[
                state
            ].items():
                match_length = min(length, max_length)
                if match_length >= self._shortest[template_idx]:
                    matches[text_idx][
                        template_idx,
                        position + 1 - match_length,
                        template_end - match_length,
                    ] = match_length
        return matches

    def _places_to_read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the token positions to scan. A token outside any template bigram can only be a one-word match."""
        in_vocabulary = tokens >= 0
        if min(self._shortest) < 2:
            return np.flatnonzero(in_vocabulary)
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        bigram_starts = bigram_starts[
            np.isin(_pair_keys(tokens)[bigram_starts], self._pairs)
        ]
        return np.union1d(bigram_starts, bigram_starts + 1)

    def _spans(self, matches: _Matches, word_count: int) -> tuple[list[tuple], float]:
        chains = [
            (chain.covered / self._lengths[template_idx], template_idx, chain)
            for template_idx, chain in self._chains(matches)
        ]
        chains.sort(key=lambda entry: (-entry[0] * entry[2].covered, entry[1:]))
        spans = []
        covered_mask = np.zeros(word_count, bool)
        for coverage, template_idx, chain in chains:
            template = self._templates[template_idx]
            word_slice = slice(chain.start, chain.end)
            if coverage >= self._least_coverage and (
                template.is_name or not covered_mask[word_slice].any()
            ):
                spans.append(
                    (
                        chain.start,
                        chain.end - 1,
                        template.label,
                        template.is_name,
                        coverage,
                    )
                )
                covered_mask[word_slice] |= not template.is_name
        return sorted(spans), max(coverage for coverage, _, _ in chains)

    def _chains(self, matches: _Matches) -> Iterator[tuple[int, _MatchChain]]:
        """For each match, yield its template index and the highest-coverage chain ending at that match."""
        active_chains = defaultdict(list)
        for (template_idx, start, template_start), match_length in sorted(
            matches.items()
        ):
            end = start + match_length
            template_end = template_start + match_length
            candidates = [
                chain
                for chain in active_chains[template_idx]
                if start - chain.end <= self._longest_gap
            ]
            best_chain = _MatchChain(match_length, start, end, template_end)
            for chain in candidates:
                added_words = min(
                    match_length, end - chain.end, template_end - chain.template_end
                )
                if added_words > 0:
                    best_chain = max(
                        best_chain,
                        _MatchChain(
                            chain.covered + added_words, chain.start, end, template_end
                        ),
                    )
            active_chains[template_idx] = [*candidates, best_chain]
            yield template_idx, best_chain


def _pair_keys(tokens: np.ndarray) -> np.ndarray:
    return tokens[:-1].astype(np.int64) << 32 | tokens[1:]
