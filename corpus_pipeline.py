"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes the session, the documents that its predecessor kept and the export's
folder.  Its result is stored in the shared folder and read again by the next one, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import byte_bpe, decontaminate, line_dedup, ngram_join, quality_rules, queries
from forecourt.llm.storage import keep


def pass_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are bad or lose too much."""
    return quality_rules.clean_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones.

    A near copy would leave its few changed lines, which resemble nothing any more, so
    documents that lose most of their words, or become too short, go as a whole.
    """
    return line_dedup.drop_repeated_lines(docs, max_lost=0.5, min_words=quality_rules.MIN_WORDS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.drop_contaminated(docs, queries.benchmark_table(spark, source_dir))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id``, ``n_tokens``, ``token_ids`` (little-endian, 32 bits each)."""
    return byte_bpe.encode_documents(docs, queries.tokenizer_path(queries.BYTE_RANKS)).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of an export."""
    docs = queries.read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
