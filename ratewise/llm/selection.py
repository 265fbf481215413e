"""Carrying decisions about documents back to the whole rows.

An operator decides on a few columns, and the rows follow in one join.  They are matched
by a hash of their content, as ids may be missing or repeated, and travel as one struct,
so no column of theirs can clash with one of the operator's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def content_key() -> Column:
    """A 64-bit name for a document; rows with equal id, source and text share it."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("doc_id", "source", "text")])


def id_text() -> Column:
    """``doc_id`` as text, for Python code: pandas keeps a long column with nulls as doubles, which changes large ids."""
    return F.col("doc_id").cast("string").alias("doc_id")


def with_long_ids(rows: DataFrame) -> DataFrame:
    """Turn ``doc_id`` back into a number."""
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Rows ``(document, content_key)``; select ``document.*`` to get the columns back."""
    return docs.select(F.struct("*").alias("document"), content_key().alias("content_key"))
