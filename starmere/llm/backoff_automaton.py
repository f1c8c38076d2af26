"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state is a context. An arc consumes a token seen after that context in training, weighted by its log-probability.
If a state has no arc for the next token, it backs off to the context that is one token shorter and applies its
backoff weight. The empty context has an arc for every token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from starmere.llm.arrays import GOLDEN_GAMMA, factorize, mix64

# End-of-text token, which is also the start context of the next text.
END_TOKEN = 0

_EMPTY_CONTEXT = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class SmoothingConfig:
    """Additive smoothing for unigrams and two-stage smoothing for higher orders (Zhai and Lafferty, SIGIR 2002).

    Each context gets `prior_count` pseudo-counts from the lower-order distribution and always reserves `shorter_share`
    of its mass for that distribution. Probabilities sum to 1 per context, with all unknown words treated as one token.
    """

    added_count: float = 0.1
    prior_count: float = 200.0
    shorter_share: float = 0.25

    def token_probabilities(
        self, counts: np.ndarray, total: int, vocab_size: int
    ) -> np.ndarray:
        return (counts + self.added_count) / (
            total + self.added_count * (vocab_size + 1)
        )

    def mass_per_observation(self, context_counts: np.ndarray) -> np.ndarray:
        return (1 - self.shorter_share) / (context_counts + self.prior_count)


@dataclass(frozen=True)
class Ngrams:
    """The distinct n-grams of one length in a token sequence, indexed in ascending order of their 63-bit `keys`.

    `places` holds one end position per n-gram. `ending_at` maps each position to the n-gram ending there, or -1.
    """

    keys: np.ndarray
    places: np.ndarray
    ending_at: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, is_valid: np.ndarray) -> "Ngrams":
        positions = np.flatnonzero(is_valid)
        keys = (hashes[positions] >> 1).view(np.int64)
        unique_indices, codes = factorize(keys)
        ending_at = np.full(len(hashes), -1, np.int32)
        ending_at[positions] = codes
        return cls(keys[unique_indices], positions[unique_indices], ending_at)


def ngram_hashes(
    tokens: np.ndarray, token_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield n-gram hashes by end position and a mask of the n-grams that lie within one text."""
    unigram_hashes = token_hashes[tokens]
    hashes = unigram_hashes
    is_valid = np.ones(len(tokens), bool)
    for length in count(1):
        yield hashes, is_valid
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + unigram_hashes)
        if length > 1:
            is_valid = np.roll(is_valid & (tokens != END_TOKEN), 1)


class BackoffAutomaton:
    """The subset of a model's states and arcs that is reachable by one token sequence.

    `levels` yields the sequence's n-grams by increasing length, paired with their counts in the full training corpus.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        levels: Iterable[tuple[Ngrams, np.ndarray]],
        order: int,
        smoothing: SmoothingConfig,
        total: int,
        vocab_size: int,
    ):
        keys, weights, targets = [], [], []
        failure_targets = [np.zeros(1, np.int32)]
        failure_weights = [np.zeros(1)]
        state_count = 1
        ending_at = states = probabilities = mass = backoff = None
        for length, (ngrams, counts) in enumerate(levels, 1):
            labels = tokens[ngrams.places]
            if length == 1:
                sources = backoff_states = np.full(
                    len(counts), _EMPTY_CONTEXT, np.int32
                )
                probabilities = smoothing.token_probabilities(counts, total, vocab_size)
                start_state = (
                    state_count + ngrams.ending_at[-1] if order > 1 else _EMPTY_CONTEXT
                )
                self.token_counts = counts[np.argsort(labels)]
            else:
                contexts = ending_at[ngrams.places - 1]
                suffixes = ending_at[ngrams.places]
                sources = states[contexts]
                backoff_states = states[suffixes]
                probabilities = (
                    counts * mass[contexts]
                    + backoff[contexts] * probabilities[suffixes]
                )
            states = backoff_states
            ending_at = ngrams.ending_at
            if length < order:
                states = np.arange(
                    state_count, state_count + len(counts), dtype=np.int32
                )
                state_count += len(counts)
                mass = smoothing.mass_per_observation(counts)
                backoff = 1 - counts * mass
                failure_targets.append(backoff_states)
                failure_weights.append(np.log10(backoff))
            arcs = np.argsort(_arc_keys(sources, labels))
            arcs = arcs[(counts[arcs] > 0) | (length == 1)]
            keys.append(_arc_keys(sources[arcs], labels[arcs]))
            weights.append(np.log10(probabilities[arcs]))
            targets.append(
                np.where(labels == END_TOKEN, start_state, states)[arcs].astype(
                    np.int32, copy=False
                )
            )

        self._order = order
        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)
        # State IDs increase with context length, so the concatenated arcs are already sorted by key.
        self._keys, self._weights, self._targets = map(
            _joined, (keys, weights, targets)
        )

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in a single left-to-right pass.

        The sequence is split into lanes that advance in vectorised steps. A state depends only on the previous
        `order - 1` tokens, so each lane consumes those first to find its initial state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_CONTEXT, np.int32)
        for offset in range(1 - self._order, 0):
            states, _ = self._step(
                states, tokens.take(lane_starts + offset, mode="wrap")
            )
        log_probs = np.empty(len(tokens))
        for offset in range(min(_LANE_TOKENS, len(tokens))):
            labels = tokens[offset::_LANE_TOKENS]
            states, log_probs[offset::_LANE_TOKENS] = self._step(
                states[: len(labels)], labels
            )
        return log_probs

    def _step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs until a state has an arc for the label, then take that arc."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current_states = states[pending]
            lookup_keys = _arc_keys(current_states, labels[pending])
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            weights[pending] += np.where(
                has_arc, self._weights[arcs], self._failure_weights[current_states]
            )
            states[pending] = np.where(
                has_arc, self._targets[arcs], self._failures[current_states]
            )
            pending = pending[~has_arc]
        return states, weights


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate `parts` and clear the list to free memory."""
    concatenated = np.concatenate(parts)
    parts.clear()
    return concatenated


def _arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | labels
