import re
from collections import Counter, defaultdict
from hashlib import sha256

from ridecast.llm import decontamination
from ridecast.llm.decontamination import find_contamination
from ridecast.llm.queries import benchmark_contamination
from tests.llm.corpus import row_multiset, make_df, lower_ascii, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_decontamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 13, 0) + bool(words)):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, words in (
        (doc_id, split_normalized_words(text)) for doc_id, text in rows
    ):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, 0 < len(words) <= 20 * len(matched_positions)


def test_report_matches_reference_on_edge_case_rows_and_items(spark, corpus_dir, rows):
    base_words = split_normalized_words(generate_text(1, 200))
    long_doc_words = split_normalized_words(generate_text(3, 30_000))
    items = [
        (2, generate_text(2, 60)),
        (10, generate_text(2, 60)),
        (10, "?".join(base_words[5:18])),
        (3, " ".join(base_words[100:112])),
        (4, " ".join(long_doc_words[-20:])),
        (5, "ONE!"),
        (6, "éa b"),
        (7, "a " * 20),
        (8, " ".join(base_words[150:155])),
        (9, " ".join([*base_words[40:52], "different"])),
        (None, " ".join(base_words[-9:])),
        (11, None),
        (12, "..."),
    ]
    make_df(spark, items, ITEMS_SCHEMA).write.parquet(f"{corpus_dir}/benchmark.parquet")
    assert row_multiset(benchmark_contamination(spark, corpus_dir)) == Counter(
        reference_decontamination(rows, items)
    )


def test_flags_five_percent_overlap_with_broadcast_disabled(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", 0)
    item_text = " ".join(f"q{i}" for i in range(14))
    docs = spark.sql(
        "SELECT id AS doc_id, concat('x ', :item, repeat(' x', 265 + id)) AS text FROM range(2)",
        {"item": item_text},
    )
    result_df = find_contamination(
        docs, make_df(spark, [(1, item_text)], ITEMS_SCHEMA)
    ).sort("doc_id")
    actual = [
        (list(map(tuple, row.spans)), row.contaminated) for row in result_df.collect()
    ]
    assert actual == [([(1, 15)], True), ([(1, 15)], False)]
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_duplicate_rows_get_identical_spans_without_collect_list(spark, capsys):
    items_df = make_df(
        spark, [(1, "a b c"), (2, "a b c d e"), (3, "d e"), (4, "y z")], ITEMS_SCHEMA
    )
    result_df = find_contamination(
        make_df(spark, [(None, "x a b c d e x y z")] * 2000), items_df
    )
    span_counts = Counter(tuple(map(tuple, row.spans)) for row in result_df.collect())
    assert span_counts == {((1, 6), (7, 9)): 2000}
    result_df.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_empty_inputs_report_no_contamination(spark, docs, no_docs, rows):
    items_df = make_df(spark, [(1, "one")], ITEMS_SCHEMA)
    assert find_contamination(no_docs, items_df).collect() == []
    assert row_multiset(find_contamination(docs, items_df.limit(0)), "n_hit") == {
        (0,): len(rows)
    }
