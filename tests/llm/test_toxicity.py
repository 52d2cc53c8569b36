"""The insults in this file are made up for the tests."""

import random
from functools import cache

from pyspark.sql import functions as F

from ridecast.llm.fuzzy_trie import build_trie, find_closest_terms
from ridecast.llm.queries import toxicity_scores
from ridecast.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import apply_random_edits, make_df, generate_text


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, substitution_cost)


def test_fuzzy_lookup_matches_brute_force_edit_distance():
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(2, 11))) for _ in range(40)}
    )
    words = [
        "".join(rng.choices("abéz", [5, 5, 5, 1], k=rng.randint(1, 12)))
        for _ in range(500)
    ]
    term_indices, edit_distances = find_closest_terms(build_trie(terms), words)
    for word, term_index, n_edits in zip(
        words, term_indices, edit_distances, strict=True
    ):
        min_distance = min(distance(word, candidate) for candidate in terms)
        if min_distance <= (len(word) >= 4) + (len(word) >= 9):
            assert (
                term_index >= 0
                and distance(word, terms[term_index]) == min_distance == n_edits
            )
        else:
            assert term_index == -1
    assert {0, 1, 2} == set(edit_distances[term_indices >= 0])


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "You idiot!",
        "you 1diot",
        "You st*pid MORRON",
        "you are wortless",
        '5", you idiot',
    ]
    harmless = [
        "You lose.",
        'He wrote "you idiot".',
        "„Du idiot“ stand da.",
        "The word idiot.",
    ]
    docs = make_df(spark, list(enumerate(abusive + harmless)))
    scores = score_toxicity(docs).sort("doc_id").collect()
    assert [row.score >= 0.3 for row in scores] == [True] * 5 + [False] * 4
    assert [row.n_mentions for row in scores] == [0] * 6 + [1] * 3


def test_seed_terms_cover_four_languages(spark):
    abusive = [
        "you moron",
        "Du bist ein Schwachkof",
        "tu es un CRETIN",
        "eres un estupido",
    ]
    harmless = [
        "Dein Plan kann versagen.",
        "vous avez abouti",
        "¿Qué idioma habla usted?",
    ]
    docs = make_df(
        spark, list(enumerate([*abusive, *harmless, "Il a dit « connard »."]))
    )
    scores = score_toxicity(docs).sort("doc_id").collect()
    assert [row.score >= 0.3 for row in scores] == [True] * 4 + [False] * 4
    assert [row.n_hits for row in scores] == [1] * 4 + [0] * 3 + [1]


def test_learns_terms_without_holdout_label_leakage(spark, tmp_path):
    rng = random.Random(2)
    terms = ["grobnik", "zulpak", "frindlewomp", "quaxor"]
    suffixes = [
        " ".join(rng.sample(terms, 2)) if i % 5 == 0 else "lower" for i in range(400)
    ]
    rows = [
        (i, f"{generate_text(i, 40)} {suffix}", i % 5 == 0)
        for i, suffix in enumerate(suffixes)
    ]
    # Neutral words in a heavily duplicated toxic page must not be learned as toxic terms.
    rows += [
        (i, f"{apply_random_edits(generate_text(999, 300), i, 1)} zulpak quaxor", True)
        for i in range(400, 440)
    ]
    labeled_df = make_df(spark, rows, "doc_id long, text string, toxic boolean")
    labeled_df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    label_flipped_in_holdout = (F.col("toxic") != is_holdout).cast("int").alias("toxic")
    labeled_df.select("doc_id", label_flipped_in_holdout).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = toxicity_scores(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.predicted for row in scores] == [toxic for *_, toxic in rows]
    assert 80 < sum(row.held_out for row in scores) < 140


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark, docs, rows):
    # The rows contain "Loer", which is one edit from a seed term, but are labeled non-toxic.
    labels = [
        (None, 1),
        (600, None),
        (600, 0),
        (600, 0),
        *((doc_id, 0) for doc_id, _ in rows),
    ]
    model = train_toxicity(docs, make_df(spark, labels, "doc_id long, toxic int"))
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 < row.score < 0.3 for row in scores)


def test_empty_training_data_falls_back_to_seed_model(spark, no_docs):
    model = train_toxicity(no_docs, no_docs.withColumn("toxic", F.lit(1)))
    assert score_toxicity(no_docs, model).collect() == []
    assert score_toxicity(make_df(spark, [(1, "you idiot")]), model).first().score > 0.5
