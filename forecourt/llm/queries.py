"""The operators of this package over the tables of a stored export.

Every function takes the session and the export's folder.  Tokenizer files lie in the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import byte_bpe, cotraining, decontaminate, language_model, learned_partitions, license_rules, line_dedup, ngram_join, quality_rules, sharding, token_alignment, token_files
from forecourt.llm.storage import keep, small_batches

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read(spark, source_dir, "benchmark")


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat benchmark items, and where."""
    return decontaminate.benchmark_overlaps(read(spark, source_dir, "documents"), benchmark_table(spark, source_dir))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each text is under a language model of the corpus; a seventh of it is held out."""
    return language_model.score_texts(read(spark, source_dir, "documents"), language_model.held_out_by_id()).drop("perplexity")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen shards of near equal size, with equal texts together."""
    return sharding.shard_report(read(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that repeat earlier ones."""
    return line_dedup.repeated_lines(read(spark, source_dir, "documents"))


def token_file_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place and checksum of each document in token files that are written and read back."""
    return token_files.token_digest(read(spark, source_dir, "documents"), tokenizer_path(WORD_TOKENIZER))


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return license_rules.scan_licences(read(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return cotraining.score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are near copies of one another."""
    return ngram_join.near_duplicates(read(spark, source_dir, "documents"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of each document's byte-level tokens and of the text decoded from them."""
    return byte_bpe.encoding_digest(byte_bpe.encode_documents(read(spark, source_dir, "documents"), tokenizer_path(BYTE_RANKS)))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of each document and whether it passes the quality rules."""
    stats = quality_rules.score_documents(read(spark, source_dir, "documents"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    router, index = learned_partitions.build_index(read(spark, source_dir, "embeddings"))
    return learned_partitions.search(router, index, index.filter("vec_id % 50 = 0"))


def token_alignment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the tokens of two tokenizers match in each document, and a checksum of the groups they form."""
    files = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    index = token_alignment.index_pairs(read(spark, source_dir, "documents"), *files)
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    index = keep(index.withColumn("groups_sha256", checksum).drop("groups"), "token-pairs")
    scored = token_alignment.score_documents(index)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
