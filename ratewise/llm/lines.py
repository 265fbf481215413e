"""Removing repeated blocks of lines.

A block of lines recurs exactly where all its pairs of neighbouring lines recur, so every
pair gets a SHA-256 digest, whatever stands around it.  Equal digests mean equal pairs, so
texts are read once and only digests travel, however much of a collection is repeats.  The
lines of every pair but the first in document order are removed.  Blank lines belong to the
line before them, and the newline after a pair doesn't count, so a block matches at the end
of a text too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.selection import whole_rows
from ratewise.llm.storage import stored

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def split_lines(text: str) -> list[str]:
    """Cut a text before each line that isn't blank; ``"".join`` restores it."""
    pieces: list[str] = []
    for line in LINE.findall(text):
        if pieces and not line.strip():
            pieces[-1] += line
        else:
            pieces.append(line)
    return pieces


def line_pairs(text: str) -> list[str]:
    """Each line with the next one, without what follows that."""
    pieces = split_lines(text)
    return [one + two.split("\n", 1)[0] for one, two in zip(pieces, pieces[1:])]


def drop_repeated_lines(docs: DataFrame, report: str | None = "removed_chunks") -> DataFrame:
    """The documents without blocks of two or more lines that occurred before.

    "Before" is the order of ``doc_id``, then of the text.  The column named by ``report`` counts the
    pairs of neighbouring lines that a document lost; ``None`` leaves it out.  All columns stay; ``text`` and,
    where present, ``n_chars`` change in documents that lose lines.  Texts of one line
    are never cut.  Null texts stay null, and a text made of repeats only becomes
    empty.  Equal rows (same id, source and text) share one decision.
    """
    rows = whole_rows(docs)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, doc_id, at, sha256(pair.encode("utf-8", "surrogatepass")).digest())
                    for key, doc_id, text in zip(batch["content_key"], batch["doc_id"], batch["text"])
                    for at, pair in enumerate(line_pairs(text)) if pair.split("\n", 1)[0].strip()]
            yield pd.DataFrame(rows, columns=["content_key", "doc_id", "chunk", "digest"])

    texts = rows.where("document.text is not null").select("content_key", "document.doc_id", "document.text")
    chunks = stored(texts.mapInPandas(digests, "content_key long, doc_id long, chunk int, digest binary"),
                    "line-chunks")
    place = F.struct("doc_id", "content_key", "chunk")
    # Stored, so that the join below starts from two shuffles and Spark can split a hot digest.
    firsts = stored(chunks.groupBy("digest").agg(F.count("*").alias("uses"), F.min(place).alias("first"))
                    .where("uses > 1").select("digest", "first"), "line-repeats")
    # In a run of equal lines the second pair shares a line with the first, which must stay whole.
    overlaps = (F.col("content_key") == F.col("first.content_key")) & (F.col("chunk") == F.col("first.chunk") + 1)
    removed = (chunks.join(firsts, "digest").where(~overlaps & ~place.eqNullSafe(F.col("first")))
               .groupBy("content_key").agg(F.collect_set("chunk").alias("removed")))

    def without(text: str, pairs: list[int]) -> str:
        gone = {line for pair in pairs for line in (pair, pair + 1)}
        left = "".join(piece for at, piece in enumerate(split_lines(text)) if at not in gone)
        return left if left.strip() else ""

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([text if gone is None else without(text, gone) for text, gone in zip(texts, removed)],
                         dtype=object)

    text, gone = F.col("document.text"), F.col("removed").isNotNull()
    cut = rows.join(removed, "content_key", "left").select(
        "document", F.when(gone, rest(text, "removed")).otherwise(text).alias("text"),
        F.when(gone, F.size("removed")).otherwise(0).alias("removed_chunks"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("removed_chunks") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns if c != report],
                      *([F.col("removed_chunks").alias(report)] if report else []))
