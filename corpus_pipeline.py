"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.decontamination import benchmark_leaks
from tickframe.llm.line_dedup import dedup_lines
from tickframe.llm.minhash_forest import near_duplicates
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality_net import train_quality_model, with_quality
from tickframe.llm.queries import QUALITY_BOUND, tokenizer_path
from tickframe.llm.stored import stored
from tickframe.operators.sizing import broadcast_if_small
from tickframe.sources.tables import read_stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality_model(docs, read_stored(spark, sf_dir, "labels"))
    return with_quality(docs, model).where(F.col("quality_score") >= QUALITY_BOUND).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; a document that loses all its words goes."""
    left = dedup_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles; rows that repeat an id count as one."""
    groups = stored(near_duplicates(docs, k=5), "near_duplicates")
    copies = stored(groups.where("NOT kept").select("doc_id").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated_ids")
    kept = docs.join(broadcast_if_small(copies), "doc_id", "left_anti")
    once = kept.join(broadcast_if_small(repeated), "doc_id", "left_anti")
    return once.unionByName(kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(benchmark_leaks(docs, read_stored(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("line_dedup", fresh_lines),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each stage's result is written before the next reads it."""
    docs = read_stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
