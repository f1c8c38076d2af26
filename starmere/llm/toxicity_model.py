"""Kneser-Ney bigram language models for ordinary and toxic text, with a shared backoff distribution.

Words are split into stem and suffix tokens so that inflected forms share counts. Only *discriminative* tokens and
bigrams, those clearly more frequent in toxic text, keep class-specific discounted counts. All other counts go to
the shared backoff distribution, which favours neither class. Otherwise, sampling noise from hundreds of harmless
words would outweigh the few informative ones.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmere.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    find_sorted_matches,
    row_sums,
    mix64,
    hash_strings,
)
from starmere.llm.words import tokenize_unicode

CLASSES = ("ordinary", "toxic")
SCORES_TYPE = pa.struct(
    dict.fromkeys(
        ["ordinary_log_likelihood", "toxic_log_likelihood", "toxicity"], pa.float64()
    )
)

_STEM_CHARS = 5
_DISCOUNT = 0.75
_NEWTON_STEPS = 50
_RIDGE = 1e-3
_MIN_SPREAD = 1e-6


@dataclass(frozen=True)
class Tokens:
    """Encoded tokens. Text i is `codes[bounds[i]:bounds[i + 1]]`: indexes into `hashes`, ending with sentinel 0."""

    codes: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = tokenize_unicode(texts)
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, _STEM_CHARS
        ).dictionary_encode()
        suffixes = pc.utf8_slice_codeunits(
            words.vocabulary, _STEM_CHARS
        ).dictionary_encode()
        has_suffix = words.lengths() > _STEM_CHARS
        offsets = lengths_to_offsets(1 + has_suffix)
        codes = np.empty(offsets[-1], np.int32)
        codes[offsets[:-1]] = 1 + stems.indices.to_numpy()[words.codes]
        suffix_codes = 1 + len(stems.dictionary) + suffixes.indices.to_numpy()
        codes[offsets[:-1][has_suffix] + 1] = suffix_codes[words.codes[has_suffix]]
        bounds = offsets[words.bounds]
        hashes = [
            [GOLDEN_GAMMA],
            hash_strings(stems.dictionary),
            mix64(hash_strings(suffixes.dictionary)),
        ]
        return cls(
            np.insert(codes, bounds[1:], 0),
            bounds + np.arange(len(bounds)),
            np.concatenate(hashes).view(np.int64),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram toxicity classifier. Two-dimensional arrays have one row per class.

    Token IDs index `vocabulary`, and `len(vocabulary)` is the out-of-vocabulary ID. `pairs` holds the sorted bigram
    keys, `prev_id << 32 | token_id`, and `backoff` the probability mass that each context reserves for `unigrams`.
    `slope` and `intercept` map the per-token log-likelihood ratio to log-odds.
    """

    vocabulary: np.ndarray
    unigrams: np.ndarray
    pairs: np.ndarray
    pair_masses: np.ndarray
    backoff: np.ndarray
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def estimate(cls, tokens: pa.Table, bigrams: pa.Table) -> "ToxicityModel":
        """Estimate smoothed probabilities from the counts of tokens and discriminative bigrams.

        The `*_contexts` columns hold continuation counts: the number of distinct tokens that precede each token.
        """

        def stack_by_class(table: pa.Table, metric: str) -> np.ndarray:
            return np.stack([table[f"{name}_{metric}"].to_numpy() for name in CLASSES])

        def discounted_probs(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
            return np.maximum(counts - _DISCOUNT, 0) / np.maximum(totals, 1)

        tokens = tokens.sort_by("token")
        vocabulary = tokens["token"].to_numpy()
        shared_contexts = np.append(tokens["shared_contexts"], 0)
        shared_probs = discounted_probs(shared_contexts, shared_contexts.sum())
        shared_probs += (1 - shared_probs.sum()) / len(shared_probs)
        contexts = stack_by_class(tokens, "contexts")
        class_probs = (
            discounted_probs(contexts, contexts.sum(1, keepdims=True))
            * tokens["is_telling"].to_numpy()
        )
        unigrams = (
            np.pad(class_probs, [(0, 0), (0, 1)])
            + (1 - class_probs.sum(1, keepdims=True)) * shared_probs
        )

        bigrams = bigrams.sort_by([("previous", "ascending"), ("token", "ascending")])
        prev_ids, token_ids = (
            np.searchsorted(vocabulary, bigrams[name]) for name in ("previous", "token")
        )
        masses = discounted_probs(
            stack_by_class(bigrams, "count"),
            stack_by_class(tokens, "count")[:, prev_ids],
        )
        backoff = np.stack(
            [1.0 - np.bincount(prev_ids, row, len(shared_probs)) for row in masses]
        )
        return cls(vocabulary, unigrams, prev_ids << 32 | token_ids, masses, backoff)

    def calibrated(
        self, margins: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
    ) -> "ToxicityModel":
        """Calibrate the log-odds with Platt scaling, reweighting the classes to match `toxic_prior`.

        Margins are floored at the margin of a fully out-of-vocabulary text, so that such a text is not rejected.
        """
        n_toxic = int(is_toxic.sum())
        n_ordinary = int((~is_toxic).sum())
        if not n_toxic or not n_ordinary:
            return self
        margins = np.maximum(
            margins, np.log(self.unigrams[1, -1] / self.unigrams[0, -1])
        )
        targets = np.where(
            is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2)
        )
        weights = np.where(
            is_toxic, toxic_prior / n_toxic, (1 - toxic_prior) / n_ordinary
        ) * len(margins)
        mean = margins.mean()
        std = max(margins.std(), _MIN_SPREAD)
        features = np.stack([(margins - mean) / std, np.ones(len(margins))])

        def loss(coefficients: np.ndarray) -> float:
            logits = coefficients @ features
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + _RIDGE / 2 * coefficients @ coefficients
            )

        params = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = _logistic(params @ features)
            gradient = features @ (weights * (probs - targets)) + _RIDGE * params
            hessian = (
                features * weights * probs * (1 - probs)
            ) @ features.T + _RIDGE * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            params = min(
                (params - step / 4**exponent for exponent in range(6)), key=loss
            )
        return replace(
            self, slope=params[0] / std, intercept=params[1] - params[0] * mean / std
        )

    def scores(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-token log-likelihood (in nats) under each class, and its toxicity probability."""
        tokens = Tokens.of(texts)
        code_to_id = np.full(len(tokens.hashes), len(self.vocabulary))
        known_codes, vocab_ids = find_sorted_matches(self.vocabulary, tokens.hashes)
        code_to_id[known_codes] = vocab_ids
        token_ids = code_to_id[tokens.codes]
        prev_ids = np.roll(token_ids, 1)
        candidates = np.flatnonzero((self.backoff.min(0) < 1)[prev_ids])
        matched, bigram_indices = find_sorted_matches(
            self.pairs, prev_ids[candidates] << 32 | token_ids[candidates]
        )
        log_likelihoods = []
        for unigrams, backoff, masses in zip(
            self.unigrams, self.backoff, self.pair_masses, strict=True
        ):
            probs = backoff[prev_ids] * unigrams[token_ids]
            probs[candidates[matched]] += masses[bigram_indices]
            log_likelihoods.append(
                row_sums(np.log(probs), tokens.bounds) / np.diff(tokens.bounds)
            )
        toxicity = _logistic(
            self.slope * (log_likelihoods[1] - log_likelihoods[0]) + self.intercept
        )
        return pa.StructArray.from_arrays(
            [*log_likelihoods, toxicity], type=SCORES_TYPE
        )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
