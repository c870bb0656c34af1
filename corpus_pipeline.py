"""Turns raw documents into token ids for training, stage by stage.

Each stage reads what the one before wrote, so a lost executor or a stopped job
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm.decontamination import with_leaks
from delaycast.llm.line_dedup import without_repeated_lines
from delaycast.llm.minhash_dedup import near_duplicate_groups
from delaycast.llm.quality_rules import with_quality_verdict
from delaycast.llm.sentence_pieces import decode_ids, default_model, encode_texts
from delaycast.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return with_quality_verdict(docs).where("quality.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that an earlier document or line has; a document of nothing else goes."""
    left = without_repeated_lines(docs).where(F.regexp_like("text", F.lit("[^\\x20\\x09-\\x0D]"))).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return with_leaks(docs, items).where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    model = default_model()
    encoded = decode_ids(encode_texts(docs, model), model)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_ids"), (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep; each stage's table stays in the run's folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
