"""Sharding along a Hilbert curve over document metadata.

Source, language and length are quantised to a grid, and each document gets its
cell's place on a Hilbert curve through that grid.  Neighbours on the curve are
neighbours in every dimension, so runs cut from the curve order hold narrow ranges
of all of them: a reader that filters on any dimension can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ratewise.llm.ranking import running_totals
from ratewise.llm.selection import content_key, whole_rows
from ratewise.llm.storage import stored

GRID_BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of coordinates) on the Hilbert curve.

    The grid has ``2**bits`` cells a side.  From the top bit down, each coordinate
    inverts the lower bits of the first one or exchanges them with its own, which
    turns the curve of every sub-cube the right way.  A Gray code across the
    coordinates then gives the index.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            is_set = (x[k] >> level) & 1 == 1
            swap = np.where(is_set, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(is_set, low, swap)
            if k:
                x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for own in x ^ turned:
            index = (index << 1) | ((own >> level) & 1)
    return index


def _level(rows: DataFrame, column: str) -> DataFrame:
    """Each value's place among the distinct values, scaled to the grid; null first.

    One row per distinct value (sources, languages), so the window is short.
    """
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col(column).asc_nulls_first())) - 1
    count = F.count("*").over(Window.partitionBy(F.lit(0)))
    return rows.select(column).distinct().select(
        column, F.floor(place * (1 << GRID_BITS) / F.greatest(count, F.lit(1 << GRID_BITS)))
        .alias(f"{column}_level"))


def hilbert_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Cut the documents into ``shards`` runs of near-equal bytes along the curve.

    One row per document: ``doc_id, content_key, size, text_crc32, curve, shard, slot``.  ``size``
    is the text's UTF-8 bytes plus one (null text: one), ``text_crc32`` is unsigned,
    and ``slot`` numbers a shard's documents from 0 in curve order.  Documents of one
    cell are ordered by id, so a cell that holds a large part of the corpus is cut like
    any other run.  Null sources and languages are levels of their own.  An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = stored(docs.select("doc_id", content_key().alias("content_key"), "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32")), "shard-facts")
    cells = facts
    for column in ("source", "lang"):
        levels = _level(facts, column).withColumnRenamed(column, "_value")
        cells = cells.join(levels, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
    length_level = F.least(F.floor(F.log2("size") * 2), F.lit((1 << GRID_BITS) - 1))

    @F.pandas_udf("long")
    def curve(source: pd.Series, lang: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([source, lang, length], axis=1), GRID_BITS))

    placed = cells.select("doc_id", "content_key", "size", "text_crc32", F.lit(1).cast("long").alias("row"),
                          curve("source_level", "lang_level", length_level).alias("curve"))
    ordered = running_totals(placed, ["curve", "doc_id", "text_crc32"], ["size", "row"])
    total = facts.agg(F.sum("size")).first()[0] or 1
    # A document belongs to the shard that its middle byte falls into.
    middle = F.col("before_size") + F.col("size") / 2
    cut = stored(ordered.withColumn("shard", F.least(
        F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")), "shard-order")
    firsts = cut.groupBy("shard").agg(F.min("before_row").alias("first"))
    return cut.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "content_key", "size", "text_crc32", "curve", "shard", (F.col("before_row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents as ``path/shard=N`` folders, sorted along the curve.

    Documents without an id are written too.  Repeated rows go to the same shard.  A column
    named ``shard`` gives way to the folder's.
    """
    places = hilbert_shards(docs, shards).groupBy("content_key").agg(F.min(F.struct("shard", "slot")).alias("place"))
    (whole_rows(docs).join(places, "content_key").repartitionByRange("place").sortWithinPartitions("place")
     .select(*[F.col("document")[c].alias(c) for c in docs.columns if c != "shard"], "place.shard")
     .write.partitionBy("shard").parquet(path))
