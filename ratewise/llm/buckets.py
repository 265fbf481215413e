"""Comparing the members of hash buckets without an unbounded task.

Similarity operators put candidate rows into buckets and compare rows that share
one.  Buckets with one member are dropped before any payload moves.  A bucket
above ``limit`` members is cut into blocks, and every pair of blocks becomes a
cell of its own, so each pair of members still meets in exactly one cell while
no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F


def deal_cells(rows: DataFrame, bucket: str, member: str, limit: int) -> DataFrame:
    """Add ``cell_a``, ``cell_b`` and ``block`` to the rows of buckets with company.

    In a cell with ``cell_a = cell_b`` all members meet each other; otherwise
    the members of block ``cell_a`` meet those of block ``cell_b``.
    """
    sizes = (rows.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
             .select(bucket, F.ceil(F.col("size") / limit).cast("int").alias("blocks")))
    block = F.when(F.col("blocks") == 1, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.lit("block"), member), F.col("blocks")).cast("int"))
    return (rows.join(sizes, bucket).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("cell_a", F.least("block", "other"))
            .withColumn("cell_b", F.greatest("block", "other"))
            .drop("blocks", "other"))


def map_cells(rows: DataFrame, bucket: str, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              small: int = 0, compare_small: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame] | None = None) -> DataFrame:
    """Apply ``compare`` to the rows of each cell; small cells share one task and batch.

    Cells of up to ``small`` rows go to ``compare_small`` instead, all of a batch in one call,
    with the number of each row's cell.  The cells with company grow faster than the rows
    do, so a call for each would come to cost more than its comparisons.
    """
    keys = [bucket, "cell_a", "cell_b"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            same = (batch[keys].to_numpy() == batch[keys].iloc[-1].to_numpy()).all(axis=1)
            ready = int(same.argmax())  # rows are sorted: the last cell may go on
            if ready or (waiting and not _same_cell(waiting[-1], batch, keys)):
                yield from _each(pd.concat([*waiting, batch.iloc[:ready]]), keys, compare, small, compare_small)
                waiting = []
            waiting.append(batch.iloc[ready:])
        if waiting:
            yield from _each(pd.concat(waiting), keys, compare, small, compare_small)

    return (rows.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
            .mapInPandas(run, schema))


def _same_cell(left: pd.DataFrame, right: pd.DataFrame, keys: list[str]) -> bool:
    return bool((left[keys].iloc[-1].to_numpy() == right[keys].iloc[0].to_numpy()).all())


def _each(rows: pd.DataFrame, keys: list[str], compare, small: int, compare_small) -> Iterator[pd.DataFrame]:
    values = rows[keys].to_numpy()
    cuts = np.concatenate(([0], (values[1:] != values[:-1]).any(axis=1).nonzero()[0] + 1, [len(rows)]))
    sizes = np.diff(cuts)
    large = (sizes > 1) & (sizes > small)
    found = [compare(rows.iloc[a:b]) for a, b in zip(cuts[:-1][large].tolist(), cuts[1:][large].tolist())]
    together = np.repeat((sizes > 1) & (sizes <= small), sizes)
    if together.any():
        found.append(compare_small(rows[together], np.repeat(np.arange(len(sizes)), sizes)[together]))
    found = [f for f in found if f is not None and len(f)]
    if found:
        yield pd.concat(found, ignore_index=True)
