"""Passages repeated across documents, by MinHash banding of content-defined paragraphs.

Repeated passages are often pasted into other text, so line breaks don't show where they
begin.  A paragraph here starts where the hash of three words is the smallest within
``REACH`` words on either side.  Such places depend on nearby words only, and a
passage is cut alike wherever it stands.

Every paragraph has a MinHash signature in bands.  Paragraphs that share a band are
compared by the exact Jaccard similarity of their five-word shingles, similar ones are
clustered by connected components, and neighbouring repeated paragraphs form a passage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from ratewise.llm.buckets import deal_cells, map_cells
from ratewise.llm.components import connected_components, merge_labels
from ratewise.llm.selection import content_key
from ratewise.llm.storage import shards_for, stored

REACH = 6
BLOCK_WORDS = 500_000
NO_ID = -(1 << 63)  # stands for a missing id and sorts first
ROWS = 2  # MinHash values to a band
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(2**64 - 1)


def bands_for(threshold: float, recall: float, rows: int = ROWS) -> int:
    """The bands needed to bring a pair at the threshold together with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def _mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    mixed = (values ^ np.uint64(seed * 0xD1342543DE82EF95 % 2**64)) * _ODD
    mixed ^= mixed >> np.uint64(32)
    return mixed * _ODD


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)


def paragraphs(words: np.ndarray, lengths: np.ndarray, shingle: int) -> tuple[np.ndarray, ...]:
    """Cut documents, given as word hashes, into paragraphs and hashed shingles.

    Returns each paragraph's document number, first word, words and shingles, and the
    shingles of all.  A paragraph shorter than a shingle has one, made of all its words.
    """
    # Documents stand apart by REACH empty places, so none cuts its neighbour.
    begins = np.cumsum(lengths + REACH) - lengths
    place = np.arange(len(words)) + np.repeat(np.arange(1, len(lengths) + 1) * REACH, lengths)
    spaced = np.full(len(words) + REACH * (len(lengths) + 1) + shingle, _LAST)
    spaced[place] = words
    triple = _mix(_mix(_mix(spaced[:-2]) + spaced[1:-1]) + spaced[2:])
    triple[spaced[:-2] == _LAST] = _LAST
    around = np.concatenate([np.full(REACH, _LAST), triple, np.full(REACH, _LAST)])
    least = _sliding_min(around, REACH)
    lowest = (triple < least[:len(triple)]) & (triple <= least[REACH + 1:REACH + 1 + len(triple)])
    is_start = np.zeros(len(spaced), bool)
    is_start[:len(triple)] = lowest
    is_start[begins[lengths > 0]] = True
    start = np.flatnonzero(is_start)
    document = np.searchsorted(begins, start, side="right") - 1
    stop = np.minimum(np.append(start[1:], len(spaced)), (begins + lengths)[document])
    size = stop - start

    inside = np.repeat(stop, size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
    hashed = np.zeros(len(at), np.uint64)
    for k in range(shingle):
        hashed = np.where(at + k < inside, _mix(hashed + spaced[at + k]), hashed)
    whole = (at + shingle <= inside) | (at == np.repeat(start, size))
    shingles = np.maximum(size - shingle + 1, 1)
    return document, start - begins[document], size, shingles, (hashed[whole] >> np.uint64(32)).astype("u4")


def signatures(shingles: np.ndarray, sizes: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per paragraph and band, of ``ROWS`` MinHash values each."""
    starts, wide = np.cumsum(sizes) - sizes, shingles.astype(np.uint64)
    keys = np.empty((len(sizes), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sizes), band, np.uint64)
        for row in range(ROWS):
            key = _mix(key + np.minimum.reduceat(_mix(wide, band * ROWS + row + 1), starts))
        keys[:, band] = key
    return keys


def paragraph_blocks(docs: DataFrame, shingle: int) -> DataFrame:
    """Paragraphs and shingles of about ``BLOCK_WORDS`` words of documents to a row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, keys, texts, size, local = [], [], [], 0, defaultdict(count().__next__)

        def packed() -> pd.DataFrame:
            names = np.array([xxhash.xxh3_64_intdigest(w) for w in local], np.uint64)
            lengths = np.array([len(t) for t in texts])
            document, first, words, sizes, shingles = paragraphs(names[np.concatenate(texts)], lengths, shingle)
            return pd.DataFrame({"doc_ids": [np.array(ids, "i8")[document].tobytes()],
                                 "keys": [np.array(keys, "i8")[document].tobytes()],
                                 "first": [first.astype("i4").tobytes()], "words": [words.astype("i4").tobytes()],
                                 "sizes": [sizes.astype("i4").tobytes()], "shingles": [shingles.tobytes()]})

        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["content_key"], batch["text"]):
                tokens = text.encode("utf-8", "surrogatepass").lower().split()
                if tokens:
                    ids.append(doc_id)
                    keys.append(key)
                    texts.append(np.fromiter(map(local.__getitem__, tokens), "i4", len(tokens)))
                    size += len(tokens)
                if size >= BLOCK_WORDS:
                    yield packed()
                    ids, keys, texts, size, local = [], [], [], 0, defaultdict(count().__next__)
        if ids:
            yield packed()

    rows = docs.where("text is not null").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), content_key().alias("content_key"), "text")
    return stored(rows.mapInPandas(run, "doc_ids binary, keys binary, first binary, words binary, sizes binary, shingles binary")
                  .withColumn("block", F.monotonically_increasing_id()), "paragraph-blocks")


def _block_keys(row, bands: int) -> tuple[np.ndarray, ...]:
    return np.unique(signatures(np.frombuffer(row.shingles, "u4"), np.frombuffer(row.sizes, "i4"), bands),
                     return_inverse=True, return_counts=True)


def recurring_paragraphs(blocks: DataFrame, bands: int, shards: int) -> DataFrame:
    """The paragraphs that share a band with another one, with those bands' keys.

    Each block asks the shard of a key once whether other blocks have it too, so a very
    common paragraph costs one question a block.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, _, _ = _block_keys(row, bands)
                cuts = np.searchsorted(keys, _shard_starts(shards))
                yield pd.DataFrame({"shard": range(shards), "block": row.block,
                                    "keys": [k.tobytes() for k in np.split(keys, cuts[1:])]})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, "u8") for k in rows["keys"]]
        found, uses = np.unique(np.concatenate(keys), return_counts=True)
        shared = found[uses > 1]
        return rows.drop(columns="keys").assign(
            shared=[np.packbits(np.isin(k, shared, assume_unique=True)).tobytes() for k in keys],
            size=[len(k) for k in keys])

    answers = (blocks.select("block", "sizes", "shingles").mapInPandas(ask, "shard int, block long, keys binary")
               .groupBy("shard").applyInPandas(answer, "shard int, block long, shared binary, size int")
               .groupBy("block").agg(F.collect_list(F.struct("shard", "shared", "size")).alias("answers")))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, place, uses = _block_keys(row, bands)
                shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], "u1"), count=a["size"])
                                         for a in sorted(row.answers, key=lambda a: a["shard"])]).astype(bool)
                recurs = (shared | (uses > 1))[place].reshape(-1, bands)
                chosen = np.flatnonzero(recurs.any(axis=1))
                if not len(chosen):
                    continue
                sizes, keys = np.frombuffer(row.sizes, "i4"), keys[place].reshape(-1, bands).view(np.int64)
                ends, shingles = np.cumsum(sizes), np.frombuffer(row.shingles, "u4")
                own = [np.sort(shingles[ends[i] - sizes[i]:ends[i]]).tobytes() for i in chosen]
                yield pd.DataFrame({
                    "doc_id": np.frombuffer(row.doc_ids, "i8")[chosen],
                    "content_key": np.frombuffer(row.keys, "i8")[chosen], "first": np.frombuffer(row.first, "i4")[chosen],
                    "words": np.frombuffer(row.words, "i4")[chosen], "shingles": own,
                    "bands": [keys[i][recurs[i]] for i in chosen]})

    return stored(blocks.join(answers, "block").mapInPandas(
        pick, "doc_id long, content_key long, first int, words int, shingles binary, bands array<long>"), "paragraphs")


def _shard_starts(shards: int) -> np.ndarray:
    return np.array([(i << 64) // shards for i in range(shards)], np.uint64)


def similar_groups(shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Label shingle sets so that all pairs at the Jaccard threshold share a label."""
    sets = [np.unique(s) for s in shingles]
    sizes = np.array([len(s) for s in sets])
    every, starts, labels = np.concatenate(sets), np.cumsum(sizes) - sizes, np.arange(len(sets))
    for one in range(len(sets)):
        if (labels == labels[one]).all():
            break  # each pair is linked already, directly or through others
        at = np.minimum(np.searchsorted(sets[one], every), sizes[one] - 1)
        common = np.add.reduceat(sets[one][at] == every, starts, dtype=np.int64)
        near = np.flatnonzero(common >= threshold * (sizes + sizes[one] - common) - 1e-9)
        labels = merge_labels(labels, np.full(len(near), one), near)
    return labels


def repeated_passages(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, min_words: int = 20,
                      max_gap: int = 20, recall: float = 0.995, bucket_limit: int = 2_000) -> DataFrame:
    """One row per paragraph of a passage that occurs in more than one document.

    Columns: ``doc_id``, ``first_word`` and ``words`` (the paragraph's place in the
    text's white-space words), ``passage_first_word`` and ``passage_words`` (the run of
    repeated paragraphs it belongs to), ``cluster_id`` and ``removed``.  The first
    paragraph of a cluster, by ``doc_id`` and place, stays; the others are ``removed``.
    ``content_key`` names the document where its id is missing or shared, as
    ``selection.content_key`` does; documents without an id come first.
    Rows with equal id, source and text are one document.
    Changed words may part a run by up to ``max_gap`` words.  Runs with fewer than
    ``min_words`` repeated words, such as single boilerplate sentences, are left out.
    A changed word hides the paragraph around it, so a passage with changes is found
    when about 40 of its words in a row are unchanged.
    Null and empty texts have no paragraphs; an empty table gives an empty result.
    """
    blocks = paragraph_blocks(docs, shingle)
    found = recurring_paragraphs(blocks, bands_for(threshold, recall), shards_for(blocks))
    keys = [F.xxhash64("shingles").alias("h1"), F.xxhash64(F.lit("second"), "shingles").alias("h2")]
    found = found.select("*", *keys)
    # Paragraphs with equal shingles are one class; only classes are compared.
    classes = stored(found.groupBy("h1", "h2").agg(
        F.first("shingles").alias("shingles"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "paragraph-classes")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        labels = similar_groups([np.frombuffer(s, "u4") for s in cell["shingles"]], threshold)
        nodes = cell["node"].to_numpy()
        linked = labels != np.arange(len(labels))
        return pd.DataFrame({"node": nodes[linked], "other": nodes[labels[linked]]})

    spread = classes.select("node", F.explode("bands").alias("bucket"))
    cells = deal_cells(spread, "bucket", "node", bucket_limit).join(classes.select("node", "shingles"), "node")
    roots = connected_components(map_cells(cells, "bucket", compare, "node long, other long"), "node", "other")
    named = classes.join(roots, "node", "left").select(
        "h1", "h2", F.coalesce("component", "node").alias("cluster_id"))
    placed = stored(found.select("doc_id", "content_key", "first", "words", "h1", "h2").join(named, ["h1", "h2"])
                    .select("cluster_id", "doc_id", "content_key", "first", "words").distinct(), "repeats")
    clusters = (placed.groupBy("cluster_id").agg(F.min("content_key").alias("low"), F.max("content_key").alias("high"))
                .where("low < high").select("cluster_id"))
    members = placed.join(clusters, "cluster_id")

    # Neighbours in one text form a passage: a run begins where no repeat is close before.
    text = Window.partitionBy("content_key").orderBy("first", "cluster_id")
    begins = F.coalesce(F.lag(F.col("first") + F.col("words")).over(text) + max_gap < F.col("first"), F.lit(True))
    runs = members.withColumn("run", F.sum(begins.cast("int")).over(text))
    run = Window.partitionBy("content_key", "run")
    passages = (runs.withColumn("passage_first_word", F.min("first").over(run))
                .withColumn("passage_words", F.sum("words").over(run)).where(F.col("passage_words") >= min_words))
    place = F.struct("doc_id", "content_key", "first")
    kept = members.groupBy("cluster_id").agg(F.min(place).alias("kept"))
    return passages.join(kept, "cluster_id").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("first").alias("first_word"), "words",
        "passage_first_word", "passage_words", "cluster_id",
        (place != F.col("kept")).alias("removed"), "content_key")
