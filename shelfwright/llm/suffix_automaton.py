"""A generalised suffix automaton (Blumer et al., 1987): the minimal automaton for substrings of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A substring index over integer sequences.

    State 0 represents the empty string. Every other state represents the suffixes of its longest string that are
    longer than the strings of its suffix `link`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(
        self, symbols: Iterable[int], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, length, state) of the longest match ending at each symbol, if at least `min_length`."""
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            if length >= min_length:
                yield end, length, state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        # Return the state whose longest string is that of `state` plus `symbol`, cloning the target if necessary.
        target = self.moves[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self.link[target] = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
