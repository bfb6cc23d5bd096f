"""Jobs over a folder of Parquet tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.collocations import mine_collocations
from ledgerloom.llm.embedding_links import embedding_links
from ledgerloom.llm.line_dedup import drop_repeated_lines
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.ngram_jaccard import ngram_jaccard_groups
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality import fit_quality_model, score_quality
from ledgerloom.llm.token_counts import token_counts
from ledgerloom.llm.token_files import token_file_index, write_token_files
from ledgerloom.llm.whitening import whitened_components
from ledgerloom.llm.word_table import bpe_decode, bpe_encode
from ledgerloom.session import scratch_path

KEEP_FROM = 0.3


def tokenizer_file() -> str:
    """The vocabulary used by these jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_jaccard_groups(_documents(spark, base_dir), width=4, percent=85)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document has."""
    return drop_repeated_lines(_documents(spark, base_dir)).withColumn("n_chars", F.length("text").cast("long"))


def encode_and_decode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents and the texts decoded from them, as digests."""
    encoded = bpe_encode(_documents(spark, base_dir), tokenizer_file())
    return bpe_decode(encoded, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = _documents(spark, base_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet").filter(~held_out))
    return (score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")))


def link_similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of one label linked by a cosine of at least 0.93."""
    return embedding_links(spark.read.parquet(f"{base_dir}/embeddings.parquet"), threshold=0.93)


def write_and_index_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as a compact token file and read back where each document lies."""
    path = scratch_path(spark, "token-file")
    write_token_files(_documents(spark, base_dir), path, tokenizer_file(), end_id=2)
    return token_file_index(spark, path)


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word pieces and words of every document, to size a corpus without tokenizing it."""
    return token_counts(_documents(spark, base_dir), tokenizer_file())


def pack_all_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, base_dir), tokenizer_file(), capacity=2048, end_id=1)


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, scaled to unit variance."""
    return whitened_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"), components=32)


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_collocations(_documents(spark, base_dir), least=30, top=2000)


def mix_all_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document goes into a mix of 1.5 times the corpus, with sources weighing 5, 2 and 1 in turn."""
    mix = mix_sources(_documents(spark, base_dir), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
