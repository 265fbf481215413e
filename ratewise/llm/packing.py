"""Packing documents into training sequences with a grouping genetic algorithm.

Documents become pieces of at most one sequence length.  Pieces of equal length are
interchangeable, so a bin is a tuple of lengths and a solution a list of bins.  A
crossover injects whole well-filled bins of one parent into the other, drops the bins
that then use a piece twice, and places the displaced pieces by best fit.

The pieces are dealt to islands of bounded size, each evolving its own share.
Between epochs every island hands its best-filled bins to the next island, which
injects the patterns that its own pieces can fill.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.selection import id_text, with_long_ids
from ratewise.llm.storage import stored
from ratewise.llm.tokens import Tokenizer, default_ranks_path

PIECES = ("doc_id string, piece int, start long, length long, ids_crc32 long")
ISLAND_PIECES = 4_000
ELITE_BINS = 200


def token_pieces(docs: DataFrame, capacity: int, ranks_path: str | None = None, end_id: int = 0) -> DataFrame:
    """One row per piece of each document's ids, which end with ``end_id``.

    Only documents above ``capacity`` ids are cut, into full pieces after a first one
    that takes the remainder.  A null text counts as empty and is one id long.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(ranks_path or default_ranks_path())
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.packed_ids(text or "") + end
                count = len(ids) // 4
                start, stop = 0, count % capacity or min(count, capacity)
                for piece in range(-(-count // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(id_text(), "text").mapInPandas(run, PIECES)


def best_fit(lengths: Counter, capacity: int) -> list[tuple[int, ...]]:
    """Best fit, longest first: each piece goes where it leaves the least room."""
    room: dict[int, list[list[int]]] = {}
    open_rooms = 0  # bit r is set while some bin has r free places
    full = []
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            fitting = open_rooms >> length
            if fitting:
                left = length + (fitting & -fitting).bit_length() - 1
                chosen = room[left].pop()
                if not room[left]:
                    open_rooms ^= 1 << left
            else:
                left, chosen = capacity, []
            chosen.append(length)
            if left == length:
                full.append(tuple(chosen))
            else:
                room.setdefault(left - length, []).append(chosen)
                open_rooms |= 1 << (left - length)
    return full + [tuple(b) for bins in room.values() for b in bins]


def inject(base: list[tuple[int, ...]], bins: list[tuple[int, ...]], lengths: Counter,
           capacity: int, rng: np.random.Generator) -> list[tuple[int, ...]]:
    """Put ``bins`` into a solution, free of double use, and refit what they displace."""
    left, kept = Counter(lengths), []
    order = [*bins, *(base[i] for i in rng.permutation(len(base)) if sum(base[i]) > capacity - 8)]
    for candidate in order:
        need = Counter(candidate)
        if all(left[length] >= count for length, count in need.items()):
            left.subtract(need)
            kept.append(candidate)
    return kept + best_fit(+left, capacity)


def fitness(bins: list[tuple[int, ...]], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones: the mean squared fill."""
    return -len(bins), sum((sum(b) / capacity) ** 2 for b in bins)


def evolve(lengths: Counter, capacity: int, immigrants: list[tuple[int, ...]], seed: int,
           population: int = 4, generations: int = 8) -> list[tuple[int, ...]]:
    """The best bins found for one island's pieces; stops at the lower bound."""
    rng = np.random.default_rng(seed)
    least = -(-sum(length * count for length, count in lengths.items()) // capacity)
    greedy = best_fit(lengths, capacity)
    pool = [greedy] if len(greedy) == least else [greedy, *(
        inject(greedy, immigrants or _well_filled(greedy, rng), lengths, capacity, rng)
        for _ in range(population - 1))]
    for _ in range(generations):
        pool.sort(key=lambda bins: fitness(bins, capacity), reverse=True)
        if len(pool[0]) == least:
            break
        mother, father = pool[0], pool[1 + int(rng.integers(len(pool) - 1))]
        pool[-1] = inject(mother, _well_filled(father, rng), lengths, capacity, rng)
    return max(pool, key=lambda bins: fitness(bins, capacity))


def _well_filled(bins: list[tuple[int, ...]], rng: np.random.Generator) -> list[tuple[int, ...]]:
    """A random half of the fuller half of the bins."""
    best = sorted(bins, key=sum, reverse=True)[:max(1, len(bins) // 2)]
    return [b for b, take in zip(best, rng.random(len(best)) < 0.5) if take]


def pack_documents(docs: DataFrame, capacity: int = 2048, ranks_path: str | None = None,
                   seed: int = 3) -> DataFrame:
    """One row per piece, with its sequence and its place there.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  No
    sequence exceeds ``capacity`` ids and offsets have no gaps.  Null and empty texts
    are one end id long; repeated rows are packed one by one; an empty table gives an
    empty result.
    """
    pieces = stored(token_pieces(docs, capacity, ranks_path)
                    .withColumn("row", F.monotonically_increasing_id()), "pieces")
    islands = -(-pieces.count() // ISLAND_PIECES) or 1
    dealt = pieces.withColumn("island", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(islands)))
    counts = dealt.groupBy("island", "length").agg(F.count("*").alias("pieces"))

    def first_epoch(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins = evolve(Counter(dict(zip(rows["length"], rows["pieces"]))), capacity, [], seed + int(key[0]))
        elite = sorted((b for b in bins if len(b) > 1), key=sum, reverse=True)[:ELITE_BINS]
        return pd.DataFrame({"island": (key[0] + 1) % islands, "elite": [[list(b) for b in elite]]})

    elites = counts.groupBy("island").applyInPandas(first_epoch, "island long, elite array<array<long>>")

    def last_epoch(key: tuple, rows: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        immigrants = [tuple(b) for bins in guests["elite"] for b in bins]
        bins = evolve(Counter(rows["length"]), capacity, immigrants, seed + int(key[0]))
        waiting: dict[int, list[int]] = {}
        for at, length in enumerate(rows["length"].tolist()):
            waiting.setdefault(length, []).append(at)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, lengths in enumerate(bins):
            used = 0
            for length in lengths:
                at = waiting[length].pop()
                sequence[at], offset[at] = (int(key[0]) << 32) + number, used
                used += length
        return rows.drop(columns=["row", "island"]).assign(sequence_id=sequence, offset=offset)

    return with_long_ids(dealt.groupBy("island").cogroup(elites.groupBy("island")).applyInPandas(
        last_epoch, PIECES + ", sequence_id long, offset long"))
