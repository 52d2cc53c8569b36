"""Corpus-level reports, each running one operator with standard settings on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.backoff_scoring import score_documents
from ridecast.llm.decontamination import find_contamination
from ridecast.llm.jaccard_join import near_duplicate_groups
from ridecast.llm.packing import SEQUENCE_LENGTH, pack_documents
from ridecast.llm.quality_rules import assess_quality
from ridecast.llm.substring_dedup import remove_repeated_passages
from ridecast.llm.suffix_dedup import remove_repeated_bytes
from ridecast.llm.token_lookup import resolve_tokenizer_path
from ridecast.llm.toxicity import score_toxicity, train_toxicity
from ridecast.llm.warc import index_records, read_archives, write_archives
from ridecast.storage.workspace import resolve_output_folder

VOCABULARY_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicates and a hash of the remainder."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% ``held_out`` labels from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_hits",
        "n_mentions",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_corpus_table(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of bytes duplicating earlier text and a hash of the rest."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with word-trigram Jaccard similarity >= 0.9."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicate_groups(docs, shingle_words=3, threshold=0.9)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and index them."""
    archive_dir = resolve_output_folder(spark, output_dir)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_records(read_archives(spark, archive_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key counts and rule results; ``base_failed`` flags short or repetitive documents."""
    base_rules = F.array(F.lit("too_short"), F.lit("repetitive"))
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    return pack_documents(read_corpus_table(spark, data_dir), tokenizer_path)
