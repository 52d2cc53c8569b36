import math
from collections import Counter

from pyspark.sql import functions as F

from ridecast.llm.backoff_scoring import count_ngrams, score_documents
from tests.llm.corpus import row_multiset, make_df, lower_ascii, split_words


def ngram_counts(texts, order):
    counts = Counter()
    for words in (tuple(split_words(lower_ascii(text))) for text in texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )
    return counts


def reference_backoff_score(text, order, count):
    def score(ngram):
        if count(ngram):
            return count(ngram) / count(ngram[:-1])
        return 0.4 * (score(ngram[1:]) if ngram[1:] else 1 / max(count(()), 1))

    words = tuple(split_words(lower_ascii(text)))
    ngrams = [words[max(end - order, 0) : end] for end in range(1, len(words) + 1)]
    return (
        len(words),
        sum(not count((word,)) for word in words),
        sum(not count(ngram) for ngram in ngrams),
        round(math.fsum(math.log10(score(ngram)) for ngram in ngrams), 4),
    )


def rounded(scores):
    return row_multiset(
        scores.withColumn("log10_score", F.round("log10_score", 4)).drop("perplexity")
    )


def test_leave_one_out_scores_match_reference(docs, rows):
    corpus_counts = ngram_counts([text for _, text in rows], 3)
    expected = Counter()
    for doc_id, text in rows:
        doc_counts = ngram_counts([text], 3)
        expected[
            doc_id,
            *reference_backoff_score(
                text, 3, lambda ngram: corpus_counts[ngram] - doc_counts[ngram]
            ),
        ] += 1
    assert rounded(score_documents(docs, bucket_records=30_000)) == expected


def test_pretrained_model_scores_match_reference(spark, docs, rows):
    train_rows = rows[10:30]
    counts = ngram_counts([text for _, text in train_rows], 4)
    expected = Counter(
        (doc_id, *reference_backoff_score(text, 4, counts.__getitem__))
        for doc_id, text in rows
    )
    assert (
        rounded(score_documents(docs, count_ngrams(make_df(spark, train_rows), 4)))
        == expected
    )


def test_null_or_blank_text_has_null_perplexity(spark):
    scores = score_documents(make_df(spark, [(1, None), (2, " ")]))
    assert row_multiset(scores, "n_words", "log10_score", "perplexity") == {
        (0, 0.0, None): 2
    }


def test_empty_input_returns_no_rows(no_docs):
    assert score_documents(no_docs).collect() == []
