"""Lexicon-based toxicity scoring that handles misspellings and distinguishes quotes from abuse.

Labelled documents are used to extend a seed lexicon, identify false-positive fuzzy matches, and
calibrate the weighted hits into a probability. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.arrays import (
    split_batches,
    mix64,
    lengths_to_segment_ids,
    find_run_starts,
    split_words,
    rolling_hashes,
    window_starts,
)
from ridecast.llm.documents import document_id, document_text
from ridecast.llm.fuzzy_trie import MAX_WORD_LENGTH, build_trie, find_closest_terms
from ridecast.llm.staging import stage
from ridecast.llm.toxic_terms import (
    ContextWeights,
    Lexicon,
    TermMatcher,
    tokenize_lowercase,
)
from ridecast.storage.workspace import discard_materialized

# Common English, German, French and Spanish insults that seed the lexicon before training.
SEED_TERMS = tuple("""
    asshole bastard cretin disgusting dumbass idiot imbecile loser moron pathetic scumbag stupid
    worthless
    abschaum arschloch dummkopf mistkerl schwachkopf trottel versager vollidiot
    abruti connard crétin enfoiré imbécile salaud stupide
    asqueroso cabrón estúpido gilipollas idiota imbécil pendejo
    """.split())
# Benign words within the allowed edit distance of a seed term.
SEED_FALSE_POSITIVES = tuple("""
    boron closer disguising disputing idiom laser loner looser lose loses lover lower mormon poser
    salad trotter wordless
    abschauen trotten verlager versagen
    abouti
    idioma
    """.split())

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000

_BATCH_BYTES = 2**22
# Assumed P(document is toxic | it contains a term), and the prior odds that a word is a term.
_TERM_PRECISION, _TERM_ODDS = 0.95, 1 / 300
_WEAKEST_TERM, _SURE_TERM = 0.15, 0.98
_SKETCHES, _SHINGLE_WORDS = 4, 5
# Prior intercept and coefficients for log evidence and log length; the fit shrinks towards these.
_PRIOR_COEFFICIENTS = (-4.0, 5.0, 0.0)
_PRIOR_STRENGTH = 0.5


class ToxicityModel(NamedTuple):
    """Toxicity scoring parameters. Defaults to the untrained seed lexicon."""

    lexicon: Lexicon = Lexicon(
        dict.fromkeys(SEED_FALSE_POSITIVES, 0.0), dict.fromkeys(SEED_TERMS, 1.0)
    )
    curve: tuple[float, float, float] = _PRIOR_COEFFICIENTS
    context: ContextWeights = ContextWeights()


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(document_text()).alias("text")


def _compute_minhashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a small MinHash sketch per text; near-duplicates share most of its values."""
    for chunk in split_batches(batches):
        words = split_words(chunk["text"])
        starts, rows = window_starts(words.bounds, _SHINGLE_WORDS)
        shingles = rolling_hashes(words.hashes(), _SHINGLE_WORDS)[starts]
        sketches = np.full((len(chunk), _SKETCHES), np.iinfo(np.int64).max)
        for seed, column in enumerate(sketches.T):
            np.minimum.at(column, rows, mix64(shingles + seed).view(np.int64))
        yield chunk.drop_columns("text").append_column(
            "sketch", pa.array(sketches.tolist())
        )


def _sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join document texts to a sample of labels small enough to broadcast."""
    sampled_labels_df = (
        labels.select(document_id(), (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return stage(
        docs.select(document_id(), _valid_utf8_text()).join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
    )


def _weights(examples_df: DataFrame) -> pa.Table:
    """Assign each ``doc_id`` a sample ``weight`` and a calibration split flag (``calibrates``).

    Near-duplicates are down-weighted; otherwise, benign words on a heavily duplicated toxic page
    would be learned as toxic terms.
    """
    sketches_df = examples_df.mapInArrow(
        _compute_minhashes, "doc_id long, toxic boolean, sketch array<long>"
    )
    table = (
        sketches_df.groupBy("doc_id", "toxic")
        .agg(F.min("sketch").alias("sketch"))
        .toArrow()
    )
    sketches = pc.list_flatten(table["sketch"]).to_numpy().reshape(-1, _SKETCHES)
    _, inverse, hash_counts = np.unique(
        sketches, return_inverse=True, return_counts=True
    )
    bucket_sizes = hash_counts[inverse].reshape(sketches.shape)
    cluster_ids = sketches[np.arange(len(table)), bucket_sizes.argmax(axis=1)]
    table = table.drop_columns("sketch").append_column(
        "calibrates", pa.array(cluster_ids % 3 == 0)
    )
    return table.append_column(
        "weight", pa.array(1 / np.sort(bucket_sizes, axis=1)[:, -2])
    )


def _count_words_by_label(examples_df: DataFrame) -> DataFrame:
    """Compute weighted document frequencies per ``word`` in ``toxic`` and ``clean`` examples."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, size=_BATCH_BYTES):
            words, codes, vocabulary = tokenize_lowercase(chunk["text"])
            pairs = np.sort(lengths_to_segment_ids(np.diff(words.bounds)) << 32 | codes)
            pairs = pairs[find_run_starts(pairs)]
            rows, codes = pairs >> 32, pairs & (2**32 - 1)
            is_toxic, weight, is_calibration = (
                chunk[name].to_numpy(zero_copy_only=False)[rows]
                for name in ("toxic", "weight", "calibrates")
            )
            masks = (
                is_toxic,
                ~is_toxic,
                is_toxic & ~is_calibration,
                ~is_toxic & ~is_calibration,
            )
            sums = [
                np.bincount(codes, weight * mask, len(vocabulary)).astype(float)
                for mask in masks
            ]
            yield pa.record_batch(
                [vocabulary.cast(pa.string()), *sums], ["word", *count_columns]
            )

    count_columns = ["toxic", "clean", "early_toxic", "early_clean"]
    schema = ", ".join(["word string", *(f"{name} double" for name in count_columns)])
    counts_df = examples_df.mapInArrow(count_words, schema).where(
        F.length("word") <= MAX_WORD_LENGTH
    )
    return stage(
        counts_df.groupBy("word").agg(
            *(F.round(F.sum(c), 9).alias(c) for c in count_columns)
        )
    )


def _learn_lexicon(
    counts_df: DataFrame, base_rate: float, seed_terms: Sequence[str], max_terms: int
) -> Lexicon:
    """Build a lexicon, weighting each word by its posterior probability of being a toxic term."""
    log_odds = (
        math.log(_TERM_ODDS)
        + F.col("toxic") * math.log(_TERM_PRECISION / base_rate)
        + F.col("clean") * math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    )
    scored_df = counts_df.withColumn("log_odds", log_odds).withColumn(
        "p", 1 / (1 + F.exp(-log_odds))
    )
    ranked_df = scored_df.where(F.col("p") >= _WEAKEST_TERM).orderBy(
        F.desc("log_odds"), "word"
    )
    exact = dict(ranked_df.limit(max_terms).select("word", "p").collect())
    exact |= dict.fromkeys(seed_terms, 1.0)
    confident_terms = sorted(
        term for term, probability in exact.items() if probability >= _SURE_TERM
    )
    trie = build_trie(confident_terms)

    def find_fuzzy_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_idx, edit_distances = find_closest_terms(
                trie, batch["word"].to_pylist()
            )
            yield batch.append_column("term", pa.array(term_idx)).filter(
                (term_idx >= 0) & (edit_distances > 0)
            )

    fuzzy_matches = counts_df.mapInArrow(
        find_fuzzy_matches, "word string, toxic double, clean double, term long"
    )
    fuzzy_matches = (
        fuzzy_matches.orderBy(F.desc("clean"), "word").limit(max_terms).collect()
    )
    # The more of a term's fuzzy matches appear in clean texts, the lower its misspelling weight.
    n_benign = np.bincount(
        [row.term for row in fuzzy_matches if row.clean], minlength=len(confident_terms)
    )
    n_toxic = np.bincount(
        [row.term for row in fuzzy_matches if not row.clean],
        minlength=len(confident_terms),
    )
    precision = ((n_toxic + 1) / (n_toxic + n_benign + 1) - base_rate) / (1 - base_rate)
    misspelled = dict(
        zip(confident_terms, (precision.clip(0) ** 2).tolist(), strict=True)
    )
    allowlist = [
        *SEED_FALSE_POSITIVES,
        *(row.word for row in fuzzy_matches if row.clean > row.toxic),
    ]
    return Lexicon(dict.fromkeys(allowlist, 0.0) | exact, misspelled)


def _compute_term_features(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with the features computed by ``TermMatcher``."""
    lexicon, context = model.lexicon, model.context

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(lexicon, context)
        for chunk in split_batches(batches, size=_BATCH_BYTES):
            passthrough = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            yield pa.record_batch(passthrough | matcher.weigh(chunk["text"]))

    feature_schema = "n_words long, n_hits long, n_mentions long, evidence double"
    return df.mapInArrow(
        extract_features, f"{df.drop('text').schema.toDDL()}, {feature_schema}"
    )


def _logistic_features() -> list[Column]:
    """Return the intercept, log evidence and length features.

    Length applies only when there is evidence, to correct for chance hits in long texts.
    """
    length = F.least(F.col("evidence"), F.lit(1.0)) * F.log1p(F.col("n_words") / 100)
    return [F.lit(1.0), F.log1p("evidence"), length]


def _fit_logistic_regression(features_df: DataFrame) -> tuple[float, float, float]:
    """Fit a logistic regression using a fixed Hessian bound, L2-regularized towards the prior."""
    columns = [*_logistic_features(), F.col("toxic").cast("double"), "weight"]
    rows = np.array(
        features_df.dropDuplicates(["doc_id"]).select(*columns).collect()
    ).reshape(-1, 5)
    features = rows[:, :3]
    labels = rows[:, 3]
    weight = rows[:, 4]
    hessian_bound = (features.T * weight) @ features / 4 + _PRIOR_STRENGTH * np.eye(3)
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(500):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (
            weight * (probabilities - labels)
        ) + _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        coefficients -= np.linalg.solve(hessian_bound, gradient)
    return tuple(coefficients.tolist())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    context: ContextWeights = ContextWeights(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train on up to ``max_examples`` ids sampled by hash from ``labels`` (``doc_id``, ``toxic``).

    Adds up to ``max_terms`` terms and as many allowlisted words to the lexicon. The calibration
    curve is fitted on a held-out third of the examples, using a lexicon learned from the rest.
    Label rows containing nulls are ignored, and ids with conflicting labels are treated as toxic.
    With no labels, the model falls back to the seed terms and prior coefficients.
    """
    sample_df = _sample_labelled_examples(docs, labels, max_examples)
    weights = _weights(sample_df)
    is_toxic = weights["toxic"].to_numpy()
    weight = weights["weight"].to_numpy()
    base_rate = min((weight @ is_toxic + 1) / (weight.sum() + 2), 0.9)
    weights = docs.sparkSession.createDataFrame(weights.drop_columns("toxic"))
    examples_df = sample_df.join(F.broadcast(weights), "doc_id")
    counts_df = _count_words_by_label(examples_df)
    train_lexicon, full_lexicon = (
        _learn_lexicon(
            df.toDF("word", "toxic", "clean"), base_rate, seed_terms, max_terms
        )
        for df in (
            counts_df.drop("toxic", "clean"),
            counts_df.select("word", "toxic", "clean"),
        )
    )
    calibration_df = _compute_term_features(
        examples_df.where("calibrates"), ToxicityModel(train_lexicon, context=context)
    )
    coefficients = _fit_logistic_regression(calibration_df)
    discard_materialized(sample_df, counts_df)
    return ToxicityModel(full_lexicon, coefficients, context)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Score each row for toxicity.

    Returns ``doc_id``, ``n_words``, ``n_hits``, ``n_mentions``, ``evidence`` and ``score``.

    A hit is a word that matches a term exactly or within one or two edits. Hits are up-weighted
    near a second-person word, and down-weighted as mentions if quoted or near a reported-speech
    word. The score is between 0 and 1 and depends only on the text, so null ids and duplicate rows
    do not affect it. Null and empty texts score the same as any text without hits.
    """
    features_df = _compute_term_features(
        docs.select(document_id(), _valid_utf8_text()), model
    )
    logit = sum(
        coefficient * x
        for coefficient, x in zip(model.curve, _logistic_features(), strict=True)
    )
    return features_df.withColumn("score", 1 / (1 + F.exp(-logit)))
