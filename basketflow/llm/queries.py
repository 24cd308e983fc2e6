"""Jobs over a folder of tables: each reads its table whole and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.common_lines import drop_common_lines
from basketflow.llm.jaccard_join import jaccard_components
from basketflow.llm.license_scan import license_summary, scan_licenses
from basketflow.llm.line_rules import apply_line_rules
from basketflow.llm.mixing import temper_mixture
from basketflow.llm.neighbours import nearest_neighbours
from basketflow.llm.packing import pack_documents
from basketflow.llm.quality import fit_quality, with_quality_score
from basketflow.llm.repeats import remove_repeats
from basketflow.llm.sharding import shard_documents
from basketflow.llm.storage import read_table

SHARD_BYTES = 64 << 20
KEEP_SCORE = 0.3
MIXED_COLUMNS = ["source", "lang", "topic"]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_documents(docs, SHARD_BYTES).select("doc_id", "n_bytes", "shard", "depth")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return apply_line_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_left")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return license_summary(scan_licenses(read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, to audit the embedding space."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from labels of four fifths of the ids; the rest measures accuracy."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents in which large sources, languages and topics weigh less than in the table."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return temper_mixture(read_table(spark, data_dir, "documents"), MIXED_COLUMNS, tokenizer).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
