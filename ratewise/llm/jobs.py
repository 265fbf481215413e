"""The text operators as jobs over a folder of tables, each ``(spark, tables) -> DataFrame``.

Every job covers its whole table with production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.hilbert import hilbert_shards
from ratewise.llm.lines import drop_repeated_lines
from ratewise.llm.mixing import mix_sources
from ratewise.llm.packing import pack_documents
from ratewise.llm.passages import repeated_passages
from ratewise.llm.quality import score_quality
from ratewise.llm.rules import screen_documents
from ratewise.llm.simhash import simhash_groups
from ratewise.llm.storage import read_table
from ratewise.llm.suffix_tree import score_texts
from ratewise.llm.syncmers import fingerprint_documents
from ratewise.llm.vectors import near_vectors


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that several documents share, by paragraph, with what to remove."""
    return repeated_passages(read_table(spark, tables, "documents"))


def near_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its links and group at cosine 0.98 within its label."""
    return near_vectors(read_table(spark, tables, "embeddings"))


def repeated_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the blocks of lines that occurred before it."""
    return drop_repeated_lines(read_table(spark, tables, "documents"))


def language_score_job(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of every text under a suffix tree of the corpus."""
    return score_texts(read_table(spark, tables, "documents"))


def quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def simhash_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash and near-copy group, at 3 differing bits of 64."""
    return simhash_groups(read_table(spark, tables, "documents"))


def hilbert_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes along a Hilbert curve."""
    return hilbert_shards(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve")


def packing_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))


def fingerprint_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every text's syncmer fingerprint beside that of an edited copy and of the next text."""
    return fingerprint_documents(read_table(spark, tables, "documents"))


def source_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """How often a mix with source weights 5, 2, 1 takes every document."""
    return mix_sources(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def quality_rules_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts and whether the learnt quality rules keep it."""
    return screen_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
