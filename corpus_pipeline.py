"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last return only the columns of the
``documents`` table. Nulls in non-text columns are preserved, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.decontamination import drop_contaminated
from ridecast.llm.jaccard_join import drop_near_duplicates
from ridecast.llm.packing import pack_documents
from ridecast.llm.quality_rules import drop_low_quality
from ridecast.llm.queries import VOCABULARY_FILE, read_corpus_table
from ridecast.llm.staging import stage
from ridecast.llm.substring_dedup import remove_repeated_passages
from ridecast.llm.token_lookup import resolve_tokenizer_path
from ridecast.storage.workspace import discard_materialized

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in COLUMNS if name in docs.columns))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(_select_document_columns(docs))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop documents that contain nothing else.

    ``n_chars`` is recomputed for modified documents. Others, including null texts, are unchanged.
    """
    docs = _select_document_columns(docs)
    deduped_df = remove_repeated_passages(
        docs.withColumn("has_text", F.col("text").isNotNull())
    )
    is_unchanged = F.col("n_removed") == 0
    updated_columns = {
        "text": F.when(F.col("row.has_text"), F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    return deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    ).select(
        *(
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(
        _select_document_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs, resolve_tokenizer_path(VOCABULARY_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", merge_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        previous_df = docs
        docs = stage(transform(spark, docs, sf_dir))
        discard_materialized(previous_df)
    return docs
