"""Fuzzy term matching by intersecting Levenshtein automata with a trie of the lexicon.

Each word gets an automaton that accepts all strings within its maximum edit distance, in the
bit-parallel form of Wu and Manber (1992): bit ``i`` of state vector ``d`` is set if the word's first
``i`` letters can be matched with ``d`` edits. The trie is traversed for a batch of words at a time,
and a branch is pruned for a word as soon as its automaton has no active states.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ridecast.llm.arrays import expand_ranges, lengths_to_segment_ids

# Minimum word lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)
MAX_WORD_LENGTH = 63

_WORD_BATCH_SIZE = 2**11


class Trie(NamedTuple):
    """Array-backed trie in breadth-first order, so that each node's children are contiguous."""

    alphabet: np.ndarray
    letters: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    terms: np.ndarray  # index of the term that ends at each node, or -1


def build_trie(terms: Sequence[str]) -> Trie:
    prefixes = {"", *(term[:n] for term in terms for n in range(1, len(term) + 1))}
    node_ids = {
        prefix: i
        for i, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
    }
    code_points = np.array([ord(prefix[-1]) if prefix else 0 for prefix in node_ids])
    alphabet, letters = np.unique(code_points, return_inverse=True)
    parents = np.array([node_ids[prefix[:-1]] for prefix in node_ids if prefix], int)
    n_children = np.bincount(parents, minlength=len(node_ids))
    term_ids = np.full(len(node_ids), -1)
    term_ids[[node_ids[term] for term in terms]] = np.arange(len(terms))
    return Trie(
        alphabet, letters, np.cumsum(n_children) - n_children + 1, n_children, term_ids
    )


def _build_letter_masks(trie: Trie, words: np.ndarray) -> np.ndarray:
    """Build a bitmask per word and trie letter, with bit ``i`` set if it is the i-th letter."""
    code_points = words.view(np.uint32).reshape(len(words), -1)
    masks = np.zeros((len(words), len(trie.alphabet)), np.uint64)
    word_ids = np.arange(len(words))
    for position, column in enumerate(
        code_points.T[: np.strings.str_len(words).max()], 1
    ):
        letters = np.minimum(
            np.searchsorted(trie.alphabet, column), len(trie.alphabet) - 1
        )
        masks[word_ids, letters] |= (trie.alphabet[letters] == column).astype(
            np.uint64
        ) << position
    return masks


def _search_trie(
    trie: Trie, words: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = _build_letter_masks(trie, words)
    accept_masks = 1 << np.strings.str_len(words).astype(np.uint64)
    term_ids = np.full(len(words), -1)
    distances = np.full(len(words), max_edits + 1)
    word_ids = np.arange(len(words))
    node_ids = np.zeros(len(words), int)
    states = [
        np.full(len(words), 2 ** (d + 1) - 1, np.uint64) for d in range(max_edits + 1)
    ]
    while len(word_ids):
        parents = lengths_to_segment_ids(trie.n_children[node_ids])
        word_ids = word_ids[parents]
        node_ids = expand_ranges(trie.first_child[node_ids], trie.n_children[node_ids])
        prev_states = [state[parents] for state in states]
        matches = masks[word_ids, trie.letters[node_ids]]
        states = [prev_states[0] << 1 & matches]
        for d in range(1, max_edits + 1):
            states.append(
                prev_states[d] << 1 & matches
                | prev_states[d - 1]
                | (prev_states[d - 1] | states[-1]) << 1
            )
        active = np.flatnonzero(states[-1])
        word_ids, node_ids, states = (
            word_ids[active],
            node_ids[active],
            [state[active] for state in states],
        )
        terminal = np.flatnonzero(trie.terms[node_ids] >= 0)
        for d, state in enumerate(states):
            improved = terminal[
                (state[terminal] & accept_masks[word_ids[terminal]] > 0)
                & (d < distances[word_ids[terminal]])
            ]
            term_ids[word_ids[improved]], distances[word_ids[improved]] = (
                trie.terms[node_ids[improved]],
                d,
            )
    return term_ids, distances


def find_closest_terms(
    trie: Trie, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's closest term index (-1 if none is within its limit) and edit distance.

    Ties are broken by choosing the shortest term, then the last in alphabetical order.
    """
    lengths = np.fromiter(map(len, words), int, len(words))
    allowed_edits = np.where(
        lengths <= MAX_WORD_LENGTH,
        np.searchsorted(EDIT_LENGTH_THRESHOLDS, lengths, "right"),
        -1,
    )
    term_ids = np.full(len(words), -1)
    distances = np.zeros(len(words), int)
    word_array = np.array(words, object)
    for max_edits in range(len(EDIT_LENGTH_THRESHOLDS) + 1):
        word_ids = np.flatnonzero(allowed_edits == max_edits)
        for start in range(0, len(word_ids), _WORD_BATCH_SIZE):
            batch = word_ids[start : start + _WORD_BATCH_SIZE]
            term_ids[batch], distances[batch] = _search_trie(
                trie, word_array[batch].astype(str), max_edits
            )
    return term_ids, distances
