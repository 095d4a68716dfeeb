"""A word-level suffix automaton that tracks the first document containing each phrase."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Sentinel between passages. It is never a valid word, so matches cannot span passages.
_SEPARATOR = ""


class SuffixAutomaton(NamedTuple):
    """Transitions, suffix link, longest phrase length and first document id, indexed by state."""

    moves: list[dict[str, int]]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, list[str]]]) -> "SuffixAutomaton":
        """Build an automaton from ``(doc_id, words)`` pairs in linear time (Blumer et al., 1985)."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_docs = [0]
        last = 0
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            for word in (*words, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_docs.append(doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = transitions[state][word]
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_docs.append(first_docs[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return cls(transitions, links, lengths, first_docs)

    def matching_statistics(self, words: list[str], before_doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before_doc_id`` are matched.
        """
        transitions, links, lengths, first_docs = self
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_docs[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            match_lengths.append(match_length)
        return match_lengths

    def maximal_spans(
        self, words: list[str], before_doc_id: int, min_words: int
    ) -> Iterator[tuple]:
        """Yield ``(start, end)`` for each maximal match of at least ``min_words`` words."""
        match_lengths = self.matching_statistics(words, before_doc_id)
        for end, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        ):
            if next_length <= length >= min_words:
                yield end - length, end
