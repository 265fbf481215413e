"""Near-duplicate documents by 64-bit SimHash and a Gray-order hierarchical index.

Each text becomes one fingerprint: a bit is set when more than half of the text's
word shingles have it set in their hash.  Equal fingerprints collapse to one
representative.  Distinct fingerprints within ``max_bits`` differing bits share at
least two of ``max_bits + 2`` bit blocks, so bucketing by every pair of blocks
brings all such pairs together.  Inside a bucket the fingerprints are sorted by
Gray rank, which puts similar patterns next to each other.  Upper nodes hold the
bits that all fingerprints below them share; a search adds up differences on
those shared bits from the top and leaves a whole group once the sum is too high.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.buckets import deal_cells, map_cells
from ratewise.llm.components import connected_components, merge_labels
from ratewise.llm.selection import content_key, id_text, whole_rows, with_long_ids
from ratewise.llm.storage import stored

BITS = 64
FAN_OUT = 16
QUERY_BLOCK = 256


def simhash(text: str | None, shingle: int, seed: int = 42) -> int:
    """The unsigned fingerprint of one whole text; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], seed) for a, b in
         zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
        np.uint64, len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of very long texts
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """Rows ``(doc_id, content_key, simhash)`` with the fingerprint as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(t, shingle, seed) for t in batch["text"]], np.uint64)
            yield batch[["doc_id", "content_key"]].assign(simhash=values.view(np.int64))

    return with_long_ids(docs.select(id_text(), "text", content_key().alias("content_key")).mapInPandas(
        run, "doc_id string, content_key long, simhash long"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of shared bit patterns over fingerprints in Gray order."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        self.values = values[self.order]
        # Per level, bottom up: the bits set in all, and in any, fingerprint below a node.
        levels = [(self.values, self.values)]
        while len(levels[-1][0]) > FAN_OUT:
            every, some = levels[-1]
            at = np.arange(0, len(every), FAN_OUT)
            levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
        self.patterns = [every for every, _ in levels]
        shared = [~(every ^ some) for every, some in levels]
        # A node keeps only the shared bits that its parent has not already compared.
        self.masks = [mask & ~np.repeat(up, FAN_OUT)[:len(mask)]
                      for mask, up in zip(shared, shared[1:])] + [shared[-1]]

    def groups(self, max_bits: int) -> np.ndarray:
        """For each fingerprint, the position of one member of its linked group."""
        labels = np.arange(len(self.values))
        for start in range(0, len(self.values), QUERY_BLOCK):
            query, found = self._search(start, labels, max_bits)
            labels = merge_labels(labels, query, found)
        groups = np.empty_like(labels)
        groups[self.order] = self.order[labels]
        return groups

    def _search(self, start: int, labels: np.ndarray, max_bits: int):
        stop = min(start + QUERY_BLOCK, len(self.values))
        low, high = [labels], [labels]
        for _ in self.masks[1:]:
            at = np.arange(0, len(low[-1]), FAN_OUT)
            low.append(np.minimum.reduceat(low[-1], at))
            high.append(np.maximum.reduceat(high[-1], at))
        top = len(self.masks) - 1
        nodes = np.arange(len(self.masks[top]))
        query = np.repeat(np.arange(start, stop), len(nodes))
        node = np.tile(nodes, stop - start)
        apart = np.zeros(len(node), np.uint8)
        for level in range(top, -1, -1):
            differing = (self.values[query] ^ self.patterns[level][node]) & self.masks[level][node]
            apart = apart + np.bitwise_count(differing)
            # Skip what is too far, and groups that already are one with the query.
            mine = labels[query]
            keep = (apart <= max_bits) & ~((low[level][node] == mine) & (high[level][node] == mine))
            query, node, apart = query[keep], node[keep], apart[keep]
            if level:
                width = len(self.masks[level - 1])
                query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < width
                query, node, apart = query[inside], node[inside], apart[inside]
        return query, node


def _block_keys(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Bucket keys: each pair of bit blocks with its place; near patterns share one."""
    blocks = max_bits + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(values >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:])]
    widths = [b - a for a, b in zip(cuts, cuts[1:])]
    return [((parts[i] << np.uint64(widths[j])) | parts[j]) * np.uint64(64) + np.uint64(place)
            for place, (i, j) in enumerate(combinations(range(blocks), 2))]


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, seed: int = 42,
                   bucket_limit: int = 50_000) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id, component, content_key)`` per document.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` is the smallest
    ``doc_id`` reachable over fingerprints at most ``max_bits`` (up to 8) bits
    apart.  Null and empty texts have fingerprint zero and link like any other.
    ``component`` names the group by one of its fingerprints, also where documents have
    no id or share one.  Repeated rows come back repeated; an empty table gives an empty
    result.
    """
    prints = stored(fingerprints(docs, shingle, seed), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("doc_id"))

    def bucket(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = _block_keys(batch["simhash"].to_numpy(np.int64).view(np.uint64), max_bits)
            for key in keys:
                yield batch.assign(bucket=key.view(np.int64))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        prints = cell["simhash"].to_numpy(np.int64)
        groups = GrayIndex(prints.view(np.uint64)).groups(max_bits)
        linked = groups != np.arange(len(groups))
        return pd.DataFrame({"simhash": prints[linked], "other": prints[groups[linked]]})

    def compare_small(rows: pd.DataFrame, cell: np.ndarray) -> pd.DataFrame:
        # As many fingerprints as one node holds: the index would compare them all as well.
        prints, found = rows["simhash"].to_numpy(np.int64), []
        for apart in range(1, FAN_OUT):
            one, two = prints[:-apart], prints[apart:]
            near = (cell[:-apart] == cell[apart:]) & (np.bitwise_count((one ^ two).view(np.uint64)) <= max_bits)
            found.append(pd.DataFrame({"simhash": one[near], "other": two[near]}))
        return pd.concat(found)

    rows = distinct.select("simhash").mapInPandas(bucket, "simhash long, bucket long")
    links = map_cells(deal_cells(rows, "bucket", "simhash", bucket_limit),
                      "bucket", compare, "simhash long, other long", FAN_OUT, compare_small)
    roots = connected_components(links, "simhash", "other").withColumnRenamed("node", "simhash")
    classes = distinct.join(roots, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    names = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (prints.join(classes.select("simhash", "component").join(names, "component"), "simhash")
            .select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                    "component_id", "component", "content_key"))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, one of each SimHash group: the one with the smallest ``doc_id``.

    Columns are unchanged.  Repeated rows are copies like any other, so one of them stays.
    A document without an id stays only where no other of its group has one.
    """
    kept = (simhash_groups(docs, shingle, max_bits).groupBy("component")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content_key")).alias("first"))
            .select("first.content_key"))
    return (whole_rows(docs).join(kept, "content_key", "left_semi")
            .dropDuplicates(["content_key"]).select("document.*"))
