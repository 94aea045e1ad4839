"""A generalised suffix automaton (Blumer et al., 1987) for matching n-grams from test items."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Accepts every substring of the token sequences in ``items``, in at most two states per token.

    Each state represents the substrings that share a set of end positions: the longest one, plus
    those of its suffixes that are longer than any substring of the state's suffix link.
    ``window_sizes[i]`` is the number of consecutive tokens required to match item ``i``.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [_NONE]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for token in item:
                state = self._extend(state, token)

        self._items: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_idx, (item, window_size) in enumerate(zip(items, window_sizes)):
            for state in self._window_states(item, window_size):
                self._items[state].setdefault(window_size, set()).add(item_idx)

        # Precompute the nearest output state and minimum window size along each suffix link chain.
        self._marked = [_NONE] * len(self._link)
        self._shortest = [math.inf] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            state_windows = self._items.get(state, ())
            link = self._link[state]
            self._marked[state] = state if state_windows else self._marked[link]
            self._shortest[state] = min([self._shortest[link], *state_windows])

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` plus ``token``."""
        if token in self._moves[state]:
            return self._split(state, token)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state != _NONE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state != _NONE:
            self._link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Follow ``token`` from ``state``, cloning the target if it also has longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        self._link[target] = self._add_state(
            dict(self._moves[target]), self._link[target], length
        )
        while state != _NONE and self._moves[state].get(token) == target:
            self._moves[state][token] = self._link[target]
            state = self._link[state]
        return self._link[target]

    def _window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        state = _ROOT
        for count, token in enumerate(item, 1):
            state = self._moves[state][token]
            while self._longest[self._link[state]] >= window_size:
                state = self._link[state]
            if count >= window_size:
                yield state

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self._moves
        links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state != _ROOT and token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            length = length + 1 if state != _ROOT else 0
            yield state, length

    def occurrences(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield ``(start, end, length, item_indices)`` for each matching window in ``tokens``.

        ``length`` is the length of the longest match ending at ``end``.
        """
        min_window_sizes = self._shortest
        for end, (state, length) in enumerate(self.longest_matches(tokens), 1):
            if length < min_window_sizes[state]:
                continue
            while (state := self._marked[state]) != _NONE:
                for window_size, item_indices in self._items[state].items():
                    if window_size <= length:
                        yield end - window_size, end, length, item_indices
                state = self._link[state]
