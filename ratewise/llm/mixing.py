"""Mixing sources to target weights by Pareto order sampling.

A source whose target exceeds its size gives every document its certain whole
copies first.  The remaining fraction is a Pareto order sample: each document has
inclusion odds of its own and a uniform random number ``u`` from a hash of its content, and
documents are ranked by ``u / (1 - u)`` over their odds.  The sample takes documents in that
order until the target is full, passing over those too long for what is left.

Only the ratio of two documents' odds matters.  In a source that fills up after a share of
its order, odds ``w`` give an inclusion probability of ``c * w / (1 + c * w)``, with the ``c`` that
makes the expected words meet the target.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratewise.llm.ranking import running_totals
from ratewise.llm.selection import content_key, whole_rows
from ratewise.llm.storage import stored

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Rows ``(source, source_size, source_rows, target)`` sharing all words by weight.

    Weights repeat over the sources in code point order, null last.  A target stops
    at ``most`` times its source's size and the others share the excess by weight.
    The table has one row per source, so its windows stay small.
    """
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("source_rows"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((place - 1) % len(weights) + 1).cast("int")))
    # Sources reach their limit in the order of size per weight.  The first source
    # that stays below its limit sets the words per weight for all after it.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") / F.col("weight"), "source")
    everything = Window.partitionBy(F.lit(0))
    limited = F.coalesce(F.sum(F.col("source_size") * most).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - limited) / F.sum("weight").over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighted.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") <= F.col("source_size") * most)
    rate = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return shared.select("source", "source_size", "source_rows", F.least(
        F.col("source_size") * most, F.coalesce(rate * F.col("weight"), F.col("source_size") * most)
    ).alias("target"))


def fuller_first(size: Column, source_size: Column, source_rows: Column) -> Column:
    """Odds that rise with a document's words and level off well above its source's mean.

    A document of mean length has half the odds of a very long one, so fragments are
    the first to stay out, while no document is certain to.
    """
    return size / (size + source_size / source_rows)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                seed: int = 11, odds: Callable[[Column, Column, Column], Column] = fuller_first) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies,
    taken, content_key``.

    ``size`` counts words (null text: none), ``copies`` is how often the mix takes
    the document and ``taken = size * copies``.  The draw depends on the documents and ``seed``
    alone, so reruns agree.  ``odds`` makes a document's relative inclusion odds from its words,
    its source's words and its source's documents with words.  A document that exceeds what is left
    of its source's target is passed over, and the Pareto order goes on until no other document of
    the source fits.  Documents without words get the certain whole copies only.  Repeated rows are drawn one by one; an empty table gives
    an empty result.
    """
    sizes = stored(docs.select("doc_id", "source", content_key().alias("content_key"), F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
        .withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    planned = _by_source(sizes, targets).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9))
        .otherwise(0).cast("long")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "content_key"), 11) + F.lit(0.5)) / float(1 << 53)
    waiting = planned.where("size > 0 and size <= rest").select(
        "row", "source", "size", F.col("rest").alias("gap"),
        ((uniform / (1 - uniform)) / odds(F.col("size"), F.col("source_size"), F.col("source_rows"))).alias("rank"))
    drawn = planned.where("false").select("row")
    # A round takes each order up to its first document that doesn't fit.  What is left is
    # then shorter than that document, so the gaps shrink fast and few rounds are needed.
    while not waiting.isEmpty():
        ordered = stored(running_totals(waiting, ["rank", "row"], ["size"], ["source"]), "mix-order")
        fits = F.col("before_size") + F.col("size") <= F.col("gap")
        drawn = drawn.unionByName(ordered.where(fits).select("row"))
        gaps = ordered.groupBy("source").agg(
            (F.first("gap") - F.sum(F.when(fits, F.col("size")).otherwise(0))).alias("gap"))
        waiting = stored(_by_source(ordered.where(~fits).select("row", "source", "size", "rank"), gaps)
                         .where("size <= gap"), "mix-waiting")
    copies = F.col("whole") + F.when(F.col("drawn"), 1).otherwise(0)
    return (planned.join(drawn.withColumn("drawn", F.lit(True)), "row", "left")
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (F.col("size") * copies).alias("taken"), "content_key"))


def _by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach the one row of each source; a null source is a source of its own."""
    named = sources.withColumnRenamed("source", "_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                    seed: int = 11) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged.

    Rows with equal id, source and text are one document, which comes as often as all of them
    are taken together.
    """
    copies = (mix_sources(docs, weights, most, seed).where("copies > 0")
              .groupBy("content_key").agg(F.sum("copies").cast("int").alias("copies")))
    return (whole_rows(docs).dropDuplicates(["content_key"]).join(copies, "content_key")
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))
