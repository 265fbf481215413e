"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables)``, works on all that its predecessor kept and
returns a DataFrame.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.lines import drop_repeated_lines
from ratewise.llm.mixing import mixed_documents
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import keep_good_documents
from ratewise.llm.simhash import drop_near_copies
from ratewise.llm.storage import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return keep_good_documents(docs, read_table(spark, tables, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut blocks of lines that occurred before."""
    return drop_repeated_lines(docs, report=None)


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take every document as often as the source weights ask for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("lines", lines), ("near_copies", near_copies),
          ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stages to the documents table, each to the stored result of the one before."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables)
