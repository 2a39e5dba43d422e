"""The minimal automaton accepting every substring of a set of sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A generalized suffix automaton over integer tokens.

    Each state represents the substrings that share the same end positions. ``lengths`` holds the
    length of the longest one, ``links`` the suffix links, and ``moves`` the transitions. State 0 is
    the root and represents the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length += 1
            yield state, length

    def states_by_length(self) -> list[int]:
        """Return the non-root states sorted by length, so each comes after its suffix link."""
        return sorted(range(1, len(self.lengths)), key=self.lengths.__getitem__)

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest string is ``state``'s plus ``token``, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.lengths) - 1
