"""Suffix automaton for substring matching against multiple token sequences (Blumer et al., 1987)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from sigwin.llm.int_table import ABSENT, IntTable

_ROOT = 0


class SuffixAutomaton:
    """A generalised suffix automaton over non-empty sequences of token ids from ``0`` to ``n_tokens - 1``.

    Each state represents the substrings with the same set of end positions. Its suffix link points to the state of
    their longest suffix with a larger set of end positions. There are fewer than two states per input token.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], n_tokens: int):
        self._n_tokens = n_tokens
        self._sizes = [len(tokens) for tokens in sequences]
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [ABSENT], [0]
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for seq_id, tokens in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(tokens, start=1):
                state = self._extend(state, token)
                self._ends.setdefault(state, []).append((seq_id, end))

        self._children: dict[int, list[int]] = {}
        self._wholes: list[tuple[int, ...]] = [()] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self._children.setdefault(self._links[state], []).append(state)
            completed_ids = (
                seq_id
                for seq_id, end in self._ends.get(state, ())
                if end == self._sizes[seq_id]
            )
            self._wholes[state] = (*self._wholes[self._links[state]], *completed_ids)
        self._shortest_whole = np.array(
            [self._sizes[seq_ids[0]] if seq_ids else np.inf for seq_ids in self._wholes]
        )

        self._first_states = np.array(
            [
                self._moves[_ROOT].get(token, _ROOT)
                for token in [*range(n_tokens), ABSENT]
            ]
        )
        bigrams = np.array(
            [
                left * n_tokens + right
                for seq in sequences
                for left, right in pairwise(seq)
            ],
            np.int64,
        )
        self._pairs = IntTable().add(bigrams, np.zeros_like(bigrams))

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state != ABSENT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state(self._longest[state] + 1, _ROOT, {})
        while state != ABSENT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state != ABSENT:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def matching_statistics(
        self, tokens: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position of ``tokens``.

        Unknown tokens are encoded as ``ABSENT``, and matches never cross a position in ``boundaries``. A bigram that
        occurs in no sequence resets the match, so only positions that end a known bigram need an automaton step.
        """
        states = self._first_states[tokens]
        lengths = (states != _ROOT).astype(np.int32)
        both_known = np.zeros(len(tokens) + 1, bool)
        both_known[1:-1] = (lengths[:-1] & lengths[1:]) > 0
        both_known[boundaries] = False
        positions = np.flatnonzero(both_known)
        positions = positions[
            self._pairs.get(
                tokens[positions - 1] * np.int64(self._n_tokens) + tokens[positions]
            )
            != ABSENT
        ]

        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        restart_states = np.where(
            np.diff(positions, prepend=-1) > 1, states[positions - 1], _ROOT
        )
        state = _ROOT
        length = 0
        match_states = []
        match_lengths = []
        for restart_state, token in zip(
            restart_states.tolist(), tokens[positions].tolist()
        ):
            if restart_state != _ROOT:
                state, length = restart_state, 1
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            match_states.append(state := transitions[state][token])
            match_lengths.append(length := length + 1)
        states[positions], lengths[positions] = match_states, match_lengths
        return states, lengths

    def occurrences(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield the sequence id and exclusive end position of every occurrence of the substrings in ``state``."""
        stack = [state]
        while stack:
            state = stack.pop()
            yield from self._ends.get(state, ())
            stack += self._children.get(state, ())

    def longest_suffixes(
        self, state: int, min_length: int
    ) -> list[tuple[int, int, int]]:
        """Find each sequence's longest matches with a suffix of the substrings in ``state``.

        Returns ``(sequence id, end, length)`` tuples, omitting matches shorter than ``min_length``.
        """
        matches, seen_ids = [], set()
        while self._longest[state] >= min_length:
            occurrences = [
                (seq_id, end)
                for seq_id, end in self.occurrences(state)
                if seq_id not in seen_ids
            ]
            matches += [
                (seq_id, end, self._longest[state]) for seq_id, end in occurrences
            ]
            seen_ids.update(seq_id for seq_id, _ in occurrences)
            state = self._links[state]
        return matches

    def whole_sequences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the last position and sequence id of every full-sequence match in the given matching statistics."""
        for position in np.flatnonzero(
            lengths >= self._shortest_whole[states]
        ).tolist():
            for seq_id in self._wholes[states[position]]:
                if self._sizes[seq_id] <= lengths[position]:
                    yield position, seq_id
