"""From raw documents to token ids: each stage works on all that the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagcast.llm import bpe, contamination, lines, quality, simhash
from tagcast.session import run_folder, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``rejected`` (key_id, key_text), which are told by id and text."""
    keyed = rejected.select("key_id", "key_text").alias("r")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("r.key_id")) & (F.xxhash64("text") == F.col("r.key_text"))
    return docs.join(keyed, same, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = quality.judge_quality(docs).filter("not kept")
    return _without(docs, judged.select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_text")))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that resemble an earlier line."""
    return lines.without_similar_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that of the least ``doc_id`` (null comes last)."""
    path = run_folder(spark, "rows")  # written, as row ids must stay the same each time they are read
    docs.withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_id"), "component_id").join(rows.select("row_id", "doc_id"), "row_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    kept = members.groupBy("component_id").agg(F.min(place).alias("first")).select(F.col("first.row_id").alias("row_id"))
    return rows.join(kept, "row_id", "left_semi").drop("row_id")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = contamination.contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, found.select(F.col("doc_id").alias("key_id"), "key_text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, and a digest of the text that they spell when decoded."""
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "tokens", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
