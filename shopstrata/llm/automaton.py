"""A word-level suffix automaton (Blumer et al., 1985) with linear-time construction and matching."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """Matches any contiguous word sequence in the indexed passages."""

    def __init__(self):
        self._edges: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Iterable[Hashable]) -> None:
        """Index a passage, appending a sentinel so that matches cannot span passages."""
        for word in (*words, None):
            self._extend(word)

    def _new_state(self, edges: dict, link: int, length: int) -> int:
        self._edges.append(edges)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._edges) - 1

    def _extend(self, word: Hashable) -> None:
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state = self._last
        self._last = new_state = self._new_state({}, 0, lengths[state] + 1)
        while state >= 0 and word not in edges[state]:
            edges[state][word] = new_state
            state = links[state]
        if state < 0:
            return
        links[new_state] = next_state = edges[state][word]
        if lengths[next_state] > lengths[state] + 1:
            clone = self._new_state(
                dict(edges[next_state]), links[next_state], lengths[state] + 1
            )
            links[new_state] = links[next_state] = clone
            while state >= 0 and edges[state][word] == next_state:
                edges[state][word] = clone
                state = links[state]

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match against the indexed passages that ends at each word."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            if word in edges[state]:
                state = edges[state][word]
                match_length = match_length + 1
            yield match_length
