"""A generalised suffix automaton that recognises every substring of several token sequences (Blumer et al., 1987)."""

from collections.abc import Sequence

ROOT = 0


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. Its suffix link points to the next shorter suffixes.

    Tokens are non-negative integers. Sequences are concatenated with negative separators, which no text can match.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._arcs: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        self._prefix_ends: dict[int, tuple[int, int]] = {}
        last_state = ROOT
        for sequence_index, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, 1):
                last_state = self._append(last_state, token)
                self._prefix_ends[last_state] = sequence_index, end
            last_state = self._append(last_state, -1 - sequence_index)

    def advance(self, state: int, length: int, token: int) -> tuple[int, int]:
        """Consume a token and return the new state and the length of the longest match ending at that token."""
        while token not in self._arcs[state]:
            if state == ROOT:
                return ROOT, 0
            state = self._links[state]
            length = self._longest[state]
        return self._arcs[state][token], length + 1

    def occurrences(
        self, min_lengths: Sequence[int]
    ) -> list[dict[tuple[int, int], int]]:
        """For each state, map each (sequence, end) position where a suffix of its substrings ends to its maximum length.

        Matches shorter than `min_lengths[sequence]` are omitted.
        """
        matches_by_state = [{} for _ in self._arcs]
        for state, position in self._prefix_ends.items():
            while state != ROOT and self._longest[state] >= min_lengths[position[0]]:
                matches_by_state[state][position] = self._longest[state]
                state = self._links[state]
        for state in sorted(
            range(1, len(matches_by_state)), key=self._longest.__getitem__
        ):
            matches_by_state[state] = (
                matches_by_state[self._links[state]] | matches_by_state[state]
            )
        return matches_by_state

    def _append(self, last_state: int, token: int) -> int:
        new_state = self._new_state(self._longest[last_state] + 1, ROOT, {})
        state = last_state
        while state >= ROOT and token not in self._arcs[state]:
            self._arcs[state][token] = new_state
            state = self._links[state]
        if state >= ROOT:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._arcs[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._links[target], dict(self._arcs[target])
        )
        self._links[target] = clone
        while state >= ROOT and self._arcs[state].get(token) == target:
            self._arcs[state][token] = clone
            state = self._links[state]
        return clone

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self._arcs.append(transitions)
        return len(self._arcs) - 1
