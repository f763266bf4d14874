"""The text operators applied to stored tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import benchmark_leaks
from tickframe.llm.language_net import train_language_model, with_language
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.minhash_forest import near_duplicates
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality_net import held_out, train_quality_model, with_quality
from tickframe.llm.spelling_variants import corpus_spelling_variants
from tickframe.llm.term_ranking import rank_documents
from tickframe.llm.vector_lattice import near_duplicate_vectors
from tickframe.sources.tables import read_stored

# Documents scored below this are taken for low quality.
QUALITY_BOUND = 0.3


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its links to others of the same label at cosine 0.93 or more."""
    return near_duplicate_vectors(read_stored(spark, base, "embeddings"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its group of near copies, by sets of four-word shingles."""
    return near_duplicates(read_stored(spark, base, "documents"), k=4)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out fifth of the labels."""
    documents = read_stored(spark, base, "documents")
    model = train_quality_model(documents, read_stored(spark, base, "labels"))
    scored = with_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_BOUND).cast("int").alias("predicted"),
    )


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without lines seen earlier in the corpus."""
    return dedup_lines(read_stored(spark, base, "documents").select("doc_id", "text"))


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, verbatim or with other numbers, names or units."""
    return benchmark_leaks(read_stored(spark, base, "documents"), read_stored(spark, base, "benchmark"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1024 tokens."""
    pieces = pack_documents(read_stored(spark, base, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_by_item(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item's terms best."""
    return rank_documents(read_stored(spark, base, "documents"), read_stored(spark, base, "benchmark"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, from a model that never saw the held-out quarter of the documents."""
    documents = read_stored(spark, base, "documents").select("doc_id", "text", "lang")
    kept_back = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~kept_back))
    named = with_language(documents.select("doc_id", "text"), model)
    return named.select("doc_id", kept_back.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def word_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the corpus that occurs twice or more, with the frequent spelling it is a variant of."""
    return corpus_spelling_variants(read_stored(spark, base, "documents"))
