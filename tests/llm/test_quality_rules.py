import re
from collections import Counter

from ridecast.llm.quality_rules import Rule, assess_quality, drop_low_quality
from ridecast.llm.queries import document_quality
from tests.llm.corpus import row_multiset, make_df, generate_text, split_words


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark, corpus_dir, rows):
    report = document_quality(spark, corpus_dir).collect()
    assert Counter(row[:7] for row in report) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in report)


def test_each_rule_flags_only_its_target_case(spark):
    words = split_words(generate_text(1, 100))
    distinct_words = [f"word{i}" for i in range(100)]
    text_by_rule = {
        "": " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 2),
        "word_length": " ".join(
            word * 4 if i % 4 else word for i, word in enumerate(words)
        ),
        "symbols": " ".join(word + "#" * (i < 11) for i, word in enumerate(words)),
        "few_stop_words": " ".join(distinct_words),
        "shouting": " ".join(words + [word.upper() for word in distinct_words]),
        "duplicate_lines": "".join(["menu\n"] * 5) + " ".join(words),
        "bullet_lines": "\n".join(
            f"• {' '.join(words[i : i + 10])}" for i in range(0, 100, 10)
        ),
        "cut_off_lines": "\n".join(
            f"{' '.join(words[i : i + 10])}…" for i in range(0, 100, 10)
        ),
    }
    quality_df = assess_quality(
        make_df(spark, list(enumerate(text_by_rule.values())))
    ).sort("doc_id")
    assert [",".join(row.failed_rules) for row in quality_df.collect()] == list(
        text_by_rule
    )


def test_custom_rules_filter_rows_and_preserve_columns(docs, rows):
    filtered_df = drop_low_quality(docs, [Rule("tiny", "n_words", at_most=2)])
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if len(split_words(row[1])) <= 2
    )


def test_query_plan_has_no_shuffle_or_python_udf(docs, capsys):
    assess_quality(docs).explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow|Generate", plan)
    assert plan.count("sort_array") == 1


def test_empty_input_returns_no_rows(no_docs):
    assert assess_quality(no_docs).collect() == []
