"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.ngram_jaccard import ngram_jaccard_groups
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality_model, score_quality
from ledgerloom.llm.queries import KEEP_FROM, tokenizer_file
from ledgerloom.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = fit_quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_quality(docs, model).filter(F.col("score") >= KEEP_FROM).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).filter((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    groups = ngram_jaccard_groups(docs, width=5, percent=80)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048, end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
