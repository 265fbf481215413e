"""Document fingerprints from closed syncmers.

A window of ``KMER`` bytes is an anchor when the smallest hash among its inner
substrings of 8 bytes is the first or the last of them.  That depends on the window
alone, so the same passage has the same anchors in any text, wherever it stands.
The fingerprint keeps those whose hash falls under a limit, with their positions.  Short texts
keep at least ``LEAST`` where they have as many, and long texts never fewer than one in
``2 ** THINNEST``, so a fingerprint grows with its text and a passage of some sixty words
leaves its mark in a text of any length.

Two texts share a passage where several common anchors lie the same distance apart in both.
Anchors that agree with no other one, such as those of a stock phrase, don't count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.selection import id_text, with_long_ids

KMER, INNER = 15, 8
LEAST, THINNEST = 48, 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD
    return (mixed ^ (mixed >> np.uint64(32))) * _ODD


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 64-bit hashes of the closed syncmers of a byte string."""
    spread = KMER - INNER
    if len(data) < KMER:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = np.ndarray(len(data) - INNER + 1, "<u8", data, strides=(1,))
    hashes = _mix(inner)
    least, width = hashes, 1
    while width * 2 <= spread + 1:  # sliding minimum by doubling; the window is a power of two
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    at = np.flatnonzero((least == hashes[:len(least)]) | (least == hashes[spread:]))
    return at, _mix(hashes[at] ^ (hashes[at + spread] >> np.uint64(1)))


def fingerprint(text: str) -> bytes:
    """How often the anchors were halved, their 32-bit hashes, then their 16-bit positions.

    Of equal anchors the first one's position stays.  Positions count bytes and start again
    after 65,536, which leaves distances between them comparable.  Texts too short for an
    anchor hold one made from the whole text, and the empty text none.
    """
    data = text.encode("utf-8", "surrogatepass")
    at, hashes = anchors(data)
    if not len(at) and data:
        at, hashes = np.zeros(1, np.int64), np.frombuffer(hashlib.blake2b(data, digest_size=8).digest(), "<u8")
    tags, first = np.unique((hashes >> np.uint64(32)).astype("<u4"), return_index=True)
    halved = min(max(len(tags) // LEAST, 1).bit_length() - 1, THINNEST)
    kept = np.searchsorted(tags, 1 << 32 - halved) if halved else len(tags)
    return bytes([halved]) + tags[:kept].tobytes() + at[first[:kept]].astype("<u2").tobytes()


def likeness(first: bytes, second: bytes) -> float:
    """The share of their anchors that two texts have in common at agreeing positions, 0 to 1."""
    limit = (1 << 32 - max(first[0], second[0])) - 1
    tags, places = [], []
    for mark in (first, second):
        size = (len(mark) - 1) // 6
        every = np.frombuffer(mark, "<u4", size, 1)
        tags.append(every[every <= limit])  # what both would have kept
        places.append(np.frombuffer(mark, "<u2", size, 1 + 4 * size))
    sizes = [len(t) for t in tags]
    if not sum(sizes):
        return float(first == second)
    _, one, two = np.intersect1d(*tags, assume_unique=True, return_indices=True)
    _, agreeing = np.unique(places[0][one] - places[1][two], return_counts=True)
    return float(2 * agreeing[agreeing >= min(2, *sizes)].sum() / sum(sizes))


def with_next_document(docs: DataFrame, parts: int) -> DataFrame:
    """Deal ``(doc_id, text)`` to id ranges, each closed by the document that follows it.

    The first document of a range also goes to the range before it, as a guest, and the
    first of all to the last range, so a task sees every neighbour without a global
    window.  Documents without an id come first.
    """
    # Spread by their texts over the lowest numbers, so that they don't all meet in one range.
    without_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(-(1 << 63))
    docs = docs.select(id_text(), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", without_id).alias("place"))

    def reached(starts: list[int]):
        """How many of the ascending starts are at or before the document."""
        return F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda start: start <= F.col("place")))

    # Quantiles are rounded, so each range really starts at the smallest id found in it.
    quantiles = [i / parts for i in range(1, parts)] or [0.5]
    rough = docs.agg(F.percentile_approx("place", quantiles, 10_000)).first()[0] or []
    starts = sorted(r.start for r in docs.groupBy(reached(rough)).agg(F.min("place").alias("start")).collect()) or [0]
    first_of = F.array_position(F.array(*map(F.lit, starts)).cast("array<bigint>"), F.col("place"))
    guest = F.when(first_of > 0, F.struct(F.pmod(first_of - 2, F.lit(len(starts))).cast("int").alias("part"),
                                          F.lit(1).alias("guest")))
    seats = F.array_compact(F.array(F.struct((reached(starts) - 1).alias("part"), F.lit(0).alias("guest")), guest))
    return (docs.select("doc_id", "place", "text", F.explode(seats).alias("seat"))
            .select("doc_id", "place", "text", "seat.*")
            .repartitionById(len(starts), F.col("part"))
            .sortWithinPartitions("part", "guest", "place", "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    One row per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  The next document is the one with
    the next higher id; the last is followed by the first.  The edited text replaces the
    last ``n_chars // 2`` characters with the first as many of the next text, or all of
    it.  A null text counts as empty; repeated rows come back repeated; an empty table
    gives an empty result.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the latest own document, which waits for its neighbour
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch["doc_id"], batch["text"], batch["guest"]):
                mark = fingerprint(text)
                if last:
                    rows.append(_compare(*last, text, mark))
                last = None if guest else (doc_id, text, mark)
            yield pd.DataFrame(rows, columns=columns)

    schema = ("doc_id string, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    columns = [c.split()[0] for c in schema.split(", ")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_long_ids(with_next_document(docs, parts).mapInPandas(run, schema))


def _compare(doc_id: int, text: str, mark: bytes, following: str, next_mark: bytes) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_mark = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            mark.hex(), edited_mark.hex(), likeness(mark, edited_mark),
            likeness(mark, next_mark))
