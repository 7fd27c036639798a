"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie. A matcher state is the set of trie nodes reachable by the Levenshtein automaton of
the characters read so far, each with its minimum edit distance. States and transitions are computed lazily and
cached across words, so matching costs one lookup per character, and most words are rejected after the first
few characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

# A term with this suffix is a stem: it matches any word that starts with the stem or a misspelling of it.
STEM_MARK = "*"

# (term index, edit distance between the word and the term)
Match = tuple[int, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms allow fewer edits to avoid false positives."""
    length = len(term.removesuffix(STEM_MARK))
    return 0 if length < 4 else 1 if length < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    """``budget`` is the maximum edit distance of any term in the subtree. ``tail`` consumes any suffix after a stem."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int | None = None
    tail: _TrieNode | None = None


@dataclass(eq=False)
class _AutomatonState:
    reached: dict[_TrieNode, int]
    matches: tuple[Match, ...]
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class LexiconMatcher:
    """The intersection of Levenshtein automata with the trie of ``terms``. Caches up to ``max_states`` states."""

    def __init__(self, terms: Sequence[str], max_states: int = 50_000) -> None:
        self._allowed = [allowed_edits(term) for term in terms]
        self._max_states = max_states
        self._root = _TrieNode()
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._forget()

    def matches(self, word: str) -> tuple[Match, ...]:
        """Return all terms within their allowed edit distance of the word, closest first."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                break
        return state.matches

    def _insert(self, term_index: int, term: str) -> None:
        path = [self._root]
        for char in term.removesuffix(STEM_MARK):
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        for node in path:
            node.budget = max(node.budget, self._allowed[term_index])
        if term.endswith(STEM_MARK):
            tail = path[-1].tail = _TrieNode(
                budget=self._allowed[term_index], term=term_index
            )
            tail.tail = tail
        else:
            path[-1].term = term_index

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        distances: dict[_TrieNode, int] = {}
        _add_epsilon_closure(distances, self._root, 0)
        self._start = self._state(distances)

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        if len(self._states) > self._max_states:
            self._forget()
        distances: dict[_TrieNode, int] = {}
        for node, edits in state.reached.items():
            _add_epsilon_closure(distances, node, edits + (node.tail is not node))
            for label, child in node.children.items():
                _add_epsilon_closure(distances, child, edits + (label != char))
        state.moves[char] = self._state(distances)
        return state.moves[char]

    def _state(self, distances: dict[_TrieNode, int]) -> _AutomatonState:
        key = frozenset(distances.items())
        if key not in self._states:
            candidates = sorted(
                (edits, node.term)
                for node, edits in distances.items()
                if node.term is not None
            )
            matches = tuple(
                (term, edits)
                for edits, term in candidates
                if edits <= self._allowed[term]
            )
            self._states[key] = _AutomatonState(distances, matches)
        return self._states[key]


def _add_epsilon_closure(
    distances: dict[_TrieNode, int], node: _TrieNode, edits: int
) -> None:
    """Record the edit distance of a node and of all nodes reachable from it without consuming a character."""
    if edits > node.budget or distances.get(node, edits + 1) <= edits:
        return
    distances[node] = edits
    if node.tail:
        _add_epsilon_closure(distances, node.tail, edits)
    if edits < node.budget:
        for child in node.children.values():
            _add_epsilon_closure(distances, child, edits + 1)
