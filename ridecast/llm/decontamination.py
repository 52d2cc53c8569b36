"""Finding benchmark passages in training documents by winnowing, in built-in functions only.

Each window of words is represented by the smallest hash of its k-grams (Schleimer, Wilkerson and
Aiken, 2003). Neighbouring windows mostly share that fingerprint, so few rows enter the join, and
equal windows always do, so no shared window is missed. A hit is then extended from its k-gram to
the windows that chose it, whose words are compared, and matching windows grow into longest spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.documents import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    document_text,
    select_key_and_row,
    select_key_and_text,
)
from ridecast.llm.expressions import (
    extract_all_matches,
    let,
    lower_ascii,
    map_sliding_windows,
)
from ridecast.llm.staging import stage

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# Up to so many fingerprints, of 16 bytes each, are broadcast; more are joined by a shuffle.
BROADCAST_FINGERPRINTS = 1_000_000

# All of ASCII but letters and digits. Java finds listed characters in one table lookup, whereas it
# would try ranges one after the other for every character of the corpus.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _tokenize(text: Column) -> Column:
    return extract_all_matches(lower_ascii(text), _WORD_PATTERN)


def _window_fingerprints(words: Column, width: int) -> Column:
    """The fingerprint of every window of ``width`` words."""
    gram = min(width, max(3, width // 2))
    choices = width - gram + 1
    hashes = map_sliding_windows(
        words, gram, lambda parts, _: F.xxhash64(F.lit(width), *parts)
    )
    if choices == 1:
        return hashes
    return let(
        hashes,
        lambda bound: map_sliding_windows(
            bound, choices, lambda parts, _: F.least(*parts)
        ),
    )


def _winnow(minima: Column) -> Column:
    """One entry per run of windows with one fingerprint, with its ``first`` and ``last`` window."""
    changes = F.transform(
        minima, lambda this, n: F.when(~this.eqNullSafe(F.get(minima, n - 1)), n)
    )

    def runs(firsts: Column) -> Column:
        return F.transform(
            firsts,
            lambda first, n: F.struct(
                minima[first].alias("fingerprint"),
                first.alias("first"),
                (F.coalesce(F.get(firsts, n + 1), F.size(minima)) - 1).alias("last"),
            ),
        )

    return let(F.array_compact(changes), runs)


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    places = F.sequence(start, start + length - 1)
    return F.array_join(F.transform(places, lambda n: F.get(words, n)), " ").alias(
        "passage"
    )


def _search_width(length: int, window: int) -> int:
    """Short items are sought by their first 1, 2, 4, ... words, so that few widths are winnowed."""
    return window if length == window else 1 << (length.bit_length() - 1)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """The distinct windows with their fingerprints and items, and the widths to search at."""
    items = (
        benchmark.select(
            F.col("item_id").cast("string"), _tokenize(document_text()).alias("words")
        )
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
        .where("length > 0")
    )
    lengths = [row.length for row in items.select("length").distinct().collect()]
    widths = sorted({_search_width(length, window) for length in lengths}) or [window]

    def windows(words: Column) -> Column:
        length = F.col("length")
        minima = F.coalesce(
            *(
                F.when(length >= n, _window_fingerprints(words, n))
                for n in reversed(widths)
            )
        )
        return F.transform(
            F.slice(minima, 1, F.size(words) - length + 1),
            lambda least, n: F.struct(
                least.alias("fingerprint"), _extract_passage(words, n, length)
            ),
        )

    distinct = (
        items.select("item_id", "length", F.inline(let(F.col("words"), windows)))
        .groupBy("fingerprint", "length", "passage")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return stage(distinct), widths


def _find_fingerprint_matches(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Per document, the runs of its windows whose fingerprint the benchmark has too."""
    sought = windows.select("fingerprint", "length").distinct()
    if sought.count() <= BROADCAST_FINGERPRINTS:
        sought = F.broadcast(sought)
    winnowed = let(
        _tokenize(F.col("text")),
        lambda words: F.concat(
            *(let(_window_fingerprints(words, width), _winnow) for width in widths)
        ),
    )
    return (
        texts.select(*DOCUMENT_KEY, F.inline(winnowed))
        .join(sought, "fingerprint")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("first", "last", "length")).alias("hits"))
    )


def _expand_hit_windows(words: Column) -> Column:
    """Every window around a document's ``hits``, spelled out."""

    def windows(hit: Column) -> Column:
        return F.transform(
            F.sequence(hit.first, hit.last),
            lambda start: F.struct(
                F.size(words).alias("n_words"),
                start.alias("start"),
                hit.length.alias("length"),
                _extract_passage(words, start, hit.length),
            ),
        )

    return F.flatten(F.transform("hits", windows))


def _merge_spans(edges: Column) -> Column:
    """Merge ranges, given as their sorted ``starts`` and sorted ``ends``."""
    starts, ends = edges.starts, edges.ends
    opening = F.filter(
        starts, lambda start, n: start > F.coalesce(F.get(ends, n - 1), F.lit(-1))
    )
    closing = F.filter(
        ends, lambda end, n: end < F.coalesce(F.get(starts, n + 1), end + 1)
    )
    return F.arrays_zip(opening, closing).cast(_SPANS_TYPE)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """The findings of ``find_contamination`` by document key, for documents that have any."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = select_key_and_text(docs)
    windows, widths = _build_benchmark_windows(benchmark, window)
    matches = (
        texts.join(
            stage(_find_fingerprint_matches(texts, windows, widths)), DOCUMENT_KEY
        )
        .select(
            *DOCUMENT_KEY, F.inline(let(_tokenize(F.col("text")), _expand_hit_windows))
        )
        .join(windows, ["length", "passage"])
    )
    # Repeated rows share a key. Sets keep its group as small as one text, however many there are.
    ranges = F.collect_set(
        F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    )
    edges = F.struct(
        F.sort_array("ranges.start").alias("starts"),
        F.sort_array("ranges.end").alias("ends"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return (
        matches.groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            ranges.alias("ranges"),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        )
        .withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))
        .withColumn("spans", let(edges, _merge_spans))
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated", 100 * F.col("n_hit") / F.col("n_words") >= min_hit_percent
        )
        .drop("ranges", "n_words")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure how much of each document occurs in ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, ASCII letters in either case and non-ASCII characters. An item's
    windows are its runs of ``window`` words; a shorter item is one window, and a null or wordless
    one has none. A document's word is hit if it lies in an occurrence of a window.

    Returns per row ``doc_id``, ``n_words``, ``n_hit``, the half-open word ``spans`` that are hit,
    the ``item_ids`` as sorted strings, and ``contaminated``: some words, and at least
    ``min_hit_percent`` of all, are hit. Null and empty texts are clean. Rows with null or repeated
    ids are each judged by their own text. A repeated item is listed once, and an item without an
    id hits words but is not listed.
    """
    n_words = F.regexp_count(document_text(), F.lit(_WORD_PATTERN)).cast("long")
    found = find_benchmark_overlap(docs, benchmark, window, min_hit_percent)
    return (
        docs.select(*document_key(), document_id(), n_words.alias("n_words"))
        .join(found, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """The rows that ``find_contamination`` does not call contaminated, with all their columns."""
    found = find_benchmark_overlap(docs, benchmark, window, min_hit_percent)
    contaminated = stage(found.where("contaminated").select(*DOCUMENT_KEY))
    return (
        select_key_and_row(docs)
        .join(contaminated, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )
