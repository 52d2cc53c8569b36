from collections import Counter
from hashlib import sha256

from ridecast.llm.queries import repeated_passages
from ridecast.llm.substring_dedup import compact_paths, remove_repeated_passages
from tests.llm.corpus import row_multiset, make_df, split_words


def reference_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(window)
        }
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), sha256(
            deduped_text.encode()
        ).hexdigest()


def test_report_matches_reference_on_edge_case_rows(spark, corpus_dir, rows):
    assert row_multiset(repeated_passages(spark, corpus_dir)) == Counter(
        reference_substring_dedup(rows, 35)
    )


def test_shared_path_compacts_to_single_unitig(spark):
    docs = make_df(spark, [(1, "x a b c d e y"), (2, "a b\tc d e z")])
    paths = compact_paths(docs, window=3).collect()
    (unitig, n_occurrences), *_ = Counter(
        bytes(path.unitig) for path in paths
    ).most_common()
    shared_spans = {(p.doc, p.start, p["count"]) for p in paths if p.unitig == unitig}
    assert (n_occurrences, shared_spans) == (2, {(1, 1, 5), (2, 0, 5)})


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []
