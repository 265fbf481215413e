"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to unit length, where a high cosine means a small Euclidean
distance.  Each hash table projects them on Gaussian directions, shifts and
quantises the projections, and uses the resulting cells together as its bucket.
With the defaults a pair at cosine 0.98 shares a bucket in at least one table with
a probability above 0.999.  Members of a bucket are then compared exactly, in
double precision; a pair that meets in several tables counts in the first only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.buckets import deal_cells, map_cells
from ratewise.llm.components import connected_components, merge_labels
from ratewise.llm.storage import stored

ROW_BLOCK = 512


def _unit(vectors: list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares stay in range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _buckets(unit: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """One 64-bit bucket per vector and table."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    cells = np.floor((unit @ directions) / width + rng.random(tables * projections))
    cells = cells.astype(np.int64).view(np.uint64).reshape(len(unit), tables, projections)
    mixed = np.zeros((len(unit), tables), np.uint64)
    for p in range(projections):
        mixed = (mixed ^ cells[:, :, p]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def near_vectors(embeddings: DataFrame, threshold: float = 0.98, tables: int = 24,
                 projections: int = 16, width: float = 2.0, seed: int = 7,
                 bucket_limit: int = 8_192) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` per vector.

    Two vectors link when their labels are equal and not null, they have the same
    length, and their cosine is at least ``threshold``.  Null, empty and zero
    vectors, and vectors with null or non-finite components, link with nothing.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks that vector.
    Rows that repeat, share an id or have none are vectors of their own; one without an id
    is never ``kept``.  An empty table gives an empty result.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0), F.lit(False))
    # Equal vectors of a label are one class, keyed by a 128-bit hash of the row.
    rows = embeddings.select(
        "vec_id", "label", "embedding", usable.alias("usable"),
        F.xxhash64("label", "embedding").alias("h1"),
        F.xxhash64(F.lit("second"), "embedding", "label").alias("h2"))
    classes = stored(rows.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        F.first("label").cast("string").alias("label"),
        F.first("embedding").cast("array<double>").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    def hash_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                keys = _buckets(_unit(same["vector"].tolist()), tables, projections, width, seed)
                yield pd.DataFrame({"node": same["node"], "keys": list(keys)})

    hashed = stored(classes.select("node", "vector").mapInPandas(
        hash_rows, "node long, keys array<long>"), "vector-buckets")
    spread = hashed.select("node", F.posexplode("keys").alias("place", "key"))
    labelled = spread.join(classes.select("node", "label", F.size("vector").alias("dims")), "node")
    cells = deal_cells(labelled.select(
        "node", "place", F.xxhash64("label", "dims", "place", "key").alias("bucket")),
        "bucket", "node", bucket_limit)
    loaded = (cells.join(classes.select("node", "copies", "label", "vector"), "node")
              .join(hashed, "node"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        if cell["label"].nunique() > 1 or cell["vector"].map(len).nunique() > 1:
            parts = [compare(part) for _, part in
                     cell.groupby([cell["label"], cell["vector"].map(len)]) if len(part) > 1]
            return pd.concat(parts) if parts else None
        ids, copies = cell["node"].to_numpy(), cell["copies"].to_numpy()
        unit, keys = _unit(cell["vector"].tolist()), np.stack(cell["keys"].tolist())
        place, block = int(cell["place"].iloc[0]), cell["block"].to_numpy()
        across = cell["cell_a"].iloc[0] != cell["cell_b"].iloc[0]
        count, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(ids), ROW_BLOCK):
            near = unit[at:at + ROW_BLOCK] @ unit[at:].T >= threshold
            a, b = np.nonzero(near)
            a, b = a + at, b + at
            new = a < b
            if across:
                new &= block[a] != block[b]
            a, b = a[new], b[new]
            for earlier in range(place):  # a pair counts in the first table where it meets
                fresh = keys[a, earlier] != keys[b, earlier]
                a, b = a[fresh], b[fresh]
            count += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            count += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            labels = merge_labels(labels, a, b)
        linked = count > 0
        return pd.DataFrame({"node": ids[linked], "links": count[linked],
                             "other_id": ids[labels[linked]]})

    found = stored(map_cells(loaded, "bucket", compare,
                             "node long, links long, other_id long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found, "node", "other_id")
    grouped = stored(classes.join(counts, "node", "left").join(roots, "node", "left").select(
        "h1", "h2", "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component")), "vector-groups")
    least = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = grouped.join(least, "component").select("h1", "h2", F.lit(True).alias("usable"), "n_links", "component_id")
    return (rows.select("vec_id", "usable", "h1", "h2").join(known, ["h1", "h2", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
