"""Match toxic terms in a batch of texts and weight each hit by its context."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridecast.llm.arrays import (
    Spans,
    lengths_to_offsets,
    find_byte_spans,
    concat_text_bytes,
)
from ridecast.llm.fuzzy_trie import build_trie, find_closest_terms

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yourself bist dich dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = """
    said says called calls wrote quoted quote word term slur insult
    sagte nannte wort zitat dit appelé traité mot dijo llamó palabra
    """.split()

# A fuzzy match's weight is multiplied by this factor for each edit.
EDIT_DISCOUNT = 0.8

_QUOTE_MARKS = '"“”„«»'
# Symbols treated as masked letters when they appear inside a word, as in "id!ot".
_MASK_CHARACTERS = b"*@$!"


class ContextWeights(NamedTuple):
    """Weight multipliers for hits that are quoted or within ``window`` words of a cue word."""

    window: int = 5
    addressed: float = 2.0
    reported: float = 0.3
    quoted: float = 0.15


class Lexicon(NamedTuple):
    """Term weights for exact and fuzzy matches.

    Benign words that resemble a term are allowlisted with an ``exact`` weight of 0.
    """

    exact: Mapping[str, float]
    misspelled: Mapping[str, float]


def _find_character_positions(data: np.ndarray, characters: str) -> np.ndarray:
    matches = []
    for encoded in map(str.encode, characters):
        positions = np.flatnonzero(data == encoded[0])
        for offset, byte in enumerate(encoded[1:], 1):
            positions = positions[data.take(positions + offset, mode="clip") == byte]
        matches.append(positions)
    return np.sort(np.concatenate(matches))


def tokenize_lowercase(texts: pa.Array) -> tuple[Spans, np.ndarray, pa.Array]:
    """Split into lowercase alphanumeric words; return spans, dictionary codes and vocabulary."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, Latin-1 symbols take two bytes and general punctuation takes three.
    symbols = np.flatnonzero(data == 0xC2)
    punct = np.flatnonzero(data == 0xE2)
    punct = punct[data[punct + 1] == 0x80]
    in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    mask_idx = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:-1] == byte for byte in _MASK_CHARACTERS])
        )
        + 1
    )
    in_word[mask_idx] = in_word[mask_idx - 1] & in_word[mask_idx + 1]
    words = find_byte_spans(data, offsets, in_word)
    encoded = pc.dictionary_encode(words.hashes())
    codes = encoded.indices.to_numpy()
    word_idx = np.empty(len(encoded.dictionary), np.int64)
    word_idx[codes] = np.arange(len(codes))
    return words, codes, words.strings(word_idx)


def _is_quoted(words: Spans, hits: np.ndarray) -> np.ndarray:
    """Return whether each hit is enclosed in quotation marks on the same line."""
    quotes = _find_character_positions(words.data, _QUOTE_MARKS)
    newlines = _find_character_positions(words.data, "\n")
    quotes_before_line = np.append(0, np.searchsorted(quotes, newlines))
    line, quotes_before_hit = (
        np.searchsorted(positions, words.starts[hits])
        for positions in (newlines, quotes)
    )
    return ((quotes_before_hit - quotes_before_line[line]) % 2 == 1) & (
        quotes_before_hit < quotes_before_line[line + 1]
    )


class TermMatcher:
    """Matches words against a lexicon using exact and fuzzy lookups."""

    def __init__(self, lexicon: Lexicon, context: ContextWeights):
        self._context = context
        self._known = pa.array(list(lexicon.exact), pa.large_string())
        self._trie = build_trie(list(lexicon.misspelled))
        # Unmatched words have index -1, which selects the trailing zero weight.
        self._exact = np.array([*lexicon.exact.values(), 0.0])
        self._misspelled = np.array([*lexicon.misspelled.values(), 0.0])

    def _weights(self, vocabulary: pa.Array) -> np.ndarray:
        exact_idx = pc.index_in(vocabulary, self._known).fill_null(-1).to_numpy()
        weights = self._exact[exact_idx]
        unmatched = np.flatnonzero(exact_idx < 0)
        term_idx, edit_distances = find_closest_terms(
            self._trie, vocabulary.take(unmatched).to_pylist()
        )
        weights[unmatched] = self._misspelled[term_idx] * EDIT_DISCOUNT**edit_distances
        return weights

    def weigh(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return ``n_words``, ``n_hits``, ``n_mentions`` and ``evidence`` for each text.

        Mentions are hits down-weighted by their context; evidence is the weighted sum of all hits.
        """
        words, codes, vocabulary = tokenize_lowercase(texts)
        weights = self._weights(vocabulary)[codes]
        context = self._context
        hits = np.flatnonzero(weights)
        rows = np.searchsorted(words.bounds, hits, side="right") - 1
        window_starts = np.maximum(hits - context.window, words.bounds[rows])
        window_ends = np.minimum(hits + context.window + 1, words.bounds[rows + 1])

        def has_nearby_cue(cues: list[str]) -> np.ndarray:
            is_cue = pc.is_in(vocabulary, pa.array(cues)).to_numpy(zero_copy_only=False)
            prefix_sums = lengths_to_offsets(is_cue[codes])
            return prefix_sums[window_ends] > prefix_sums[window_starts]

        conditions = [
            _is_quoted(words, hits),
            has_nearby_cue(SECOND_PERSON_WORDS),
            has_nearby_cue(REPORTED_SPEECH_WORDS),
        ]
        factors = np.select(
            conditions, [context.quoted, context.addressed, context.reported], 1.0
        )
        return {
            "n_words": np.diff(words.bounds),
            "n_hits": np.bincount(rows, minlength=len(texts)),
            "n_mentions": np.bincount(rows[factors < 1], minlength=len(texts)),
            "evidence": np.bincount(rows, weights[hits] * factors, len(texts)).astype(
                float
            ),
        }
