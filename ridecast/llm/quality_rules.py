"""Rule-based quality filtering that compiles a table of thresholds into a single projection.

All rules use row-level built-in expressions, so the job is a plain scan with no shuffle or Python
UDFs. The metrics follow Rae et al. (2021), "Scaling Language Models".
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.documents import document_id, document_text
from ridecast.llm.expressions import extract_all_matches, let, map_sliding_windows


class Rule(NamedTuple):
    """Inclusive bounds on the count ``measure``, or on ``measure / per`` if ``per`` is set."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("shouting", "n_shouted_words", per="n_words", at_most=0.3),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.5),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    auf das dem den der die ein eine für ist mit nicht sich und von zu
    au dans de des du en est et la le les pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_ALL_CAPS_WORD_PATTERN = r"^\p{Lu}{2}\P{Ll}*$"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSES = ("...", "…")
_REPEAT_WIDTH = 3


def _count(items: Column, predicate) -> Column:
    return F.size(F.filter(items, predicate))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a duplicate n-gram. Sorting makes duplicates adjacent."""

    def build_ngram(tokens: list[Column], start: Column) -> Column:
        return F.struct(F.concat_ws(" ", *tokens).alias("words"), start.alias("start"))

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.words == F.get(sorted_ngrams, i - 1).words)
            | (ngram.words == F.get(sorted_ngrams, i + 1).words),
        )

    duplicates = let(
        F.sort_array(map_sliding_windows(words, _REPEAT_WIDTH, build_ngram)),
        find_duplicates,
    )
    positions = F.transform(
        duplicates, lambda x: F.sequence(x.start, x.start + (_REPEAT_WIDTH - 1))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _compute_quality_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    """Return a struct of all the counts that a rule can reference."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )
    dots, ellipsis = _ELLIPSES
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": _count(words, lambda word: word.isin(stop_word_forms)),
        "n_shouted_words": _count(
            words, lambda word: word.rlike(_ALL_CAPS_WORD_PATTERN)
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": _count(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN)),
        "n_cut_off_lines": _count(
            lines, lambda x: x.endswith(dots) | x.endswith(ellipsis)
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _check_rule(rule: Rule, counts: Column) -> Column:
    """Return the rule's name if it fails, otherwise null. A zero denominator always passes."""
    value = counts[rule.measure]
    if rule.per:
        value = F.try_divide(value, counts[rule.per])
    return F.when(
        (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most)), rule.name
    )


def compile_rules(
    text: Column,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Build a struct expression with a text's ``counts`` and the names of its ``failed_rules``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    tokenized = F.struct(
        extract_all_matches(text, _WORD_PATTERN).alias("words"), lines.alias("lines")
    )

    def evaluate_rules(counts: Column) -> Column:
        failures = F.array(*(_check_rule(rule, counts) for rule in rules)).cast(
            "array<string>"
        )
        return F.struct(
            counts.alias("counts"), F.array_compact(failures).alias("failed_rules")
        )

    return let(
        let(
            tokenized,
            lambda x: _compute_quality_counts(text, x.words, x.lines, stop_words),
        ),
        evaluate_rules,
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``failed_rules`` and a ``kept`` flag for each row.

    Words are split on ASCII whitespace, and blank lines are ignored. Thresholds are inclusive. Null
    and empty texts have all-zero counts, so they fail only ``too_short``. Rows are evaluated
    independently, so null ids and duplicate rows have no effect. For languages other than the four
    covered by ``STOP_WORDS``, pass custom ``stop_words``.
    """
    assessment = compile_rules(document_text(), rules, stop_words).alias("verdict")
    return docs.select(document_id(), assessment).select(
        "doc_id",
        "verdict.counts.*",
        "verdict.failed_rules",
        (F.size("verdict.failed_rules") == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    return docs.where(
        F.size(compile_rules(document_text(), rules, stop_words).failed_rules) == 0
    )
