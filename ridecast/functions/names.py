"""Normalization of station and football team names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that name an entrance rather than a station: south, north, west, east, stadium entrance.
ENTRANCE_WORDS = ("GUNEY", "KUZEY", "BATI", "DOGU", "STAD GIRISI")

# Lowercase Turkish letters and their ASCII equivalents.
TURKISH_LETTERS = "ışğçüö"
PLAIN_LETTERS = "isgcuo"

_DOT_ABOVE = "\N{COMBINING DOT ABOVE}"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# Captures the station name, excluding surrounding whitespace and any trailing gate
# number.
_NAME_WITHOUT_GATE_PATTERN = r"(?sU)\A\s*+(.*(?!\d++\s*+\z)\S)"


def station_name(
    label: Column | str, entrance_words: Sequence[str] = ENTRANCE_WORDS
) -> Column:
    """Extract the station name from an entrance label: ``X 2 GUNEY`` and ``X1`` both become ``X``.

    Removes entrance words (whole-word matches only), then surrounding whitespace and one trailing
    number. Preserves case, accents, leading digits and internal spaces.
    """
    if entrance_words:
        # The first-letter lookahead is only an optimization: it rejects most positions early.
        initials = "".join(re.escape(word[0]) for word in entrance_words)
        alternatives = "|".join(re.escape(word) for word in entrance_words)
        pattern = f"(?=[{initials}])(?<!{_WORD_CHARACTER})(?:{alternatives})(?!{_WORD_CHARACTER})"
        label = F.regexp_replace(label, pattern, "")
    return F.regexp_extract(label, _NAME_WITHOUT_GATE_PATTERN, 1)


def team_name(spelling: Column | str) -> Column:
    """Lowercase a team name and transliterate Turkish letters to ASCII, e.g. to ``besiktas``."""
    # Lowercasing U+0130 leaves a combining dot, which translate drops as it has no replacement.
    return F.translate(F.lower(spelling), TURKISH_LETTERS + _DOT_ABOVE, PLAIN_LETTERS)
