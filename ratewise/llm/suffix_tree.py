"""Language-model scores from a probabilistic suffix tree over words.

The tree's alphabet is every frequent word by itself and, for the rest, classes of words
with the same beginning.  Contexts grow backwards one symbol at a time while they stay
frequent, and a context becomes a state only if its next-symbol distribution diverges from
that of its suffix by more than its own parameters cost.  A word is scored by the longest
state that ends before it: the smoothed chance of its symbol, times its share of the symbol.

Frequent means a fixed number of uses (fewer in small corpora), so the tree grows with the
corpus.  Counts of words, and of contexts with their next symbol, are summed in shards, and
every block of documents gets back the totals of its own.  Tasks are sent only the frequent
words and contexts themselves, at most one a level for every ``least`` words.

A context with its next symbol is one whole number, the context's place times a fixed width
plus the symbol.  Such numbers lie close together, so a block's sorted ones travel as small
steps.  The texts themselves are moved once, to where their totals are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.selection import id_text, with_long_ids
from ratewise.llm.storage import shards_for, stored

END = b"\n"  # never part of a word
BLOCK_WORDS = 1_000_000
CLASSES = 512
BLOCK = ("doc_ids array<string>, held_out binary, lengths binary, hashes binary, classes binary, words binary")
WORDS = -1  # the level of totals of single words


def _numbers(values: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(values, kind)


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes ahead of all their second ones, as high bytes repeat."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view("u1").reshape(-1, values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(values: bytes, kind: str) -> np.ndarray:
    n, size = int.from_bytes(values[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(values[4:], n * size, codec="zstd"), "u1").reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def document_blocks(docs: DataFrame, held_out) -> DataFrame:
    """Texts as packed word numbers, about ``BLOCK_WORDS`` to a row, with a local vocabulary."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, held, texts, size = [], [], [], 0
        local = defaultdict(count().__next__)

        def packed() -> pd.DataFrame:
            words = list(local)
            starts = [int.from_bytes(w[:2], "big") * 40503 % 65521 % CLASSES for w in words]
            return pd.DataFrame({
                "doc_ids": [ids], "held_out": [np.array(held, bool).tobytes()],
                "lengths": [np.array([len(t) for t in texts], "i4").tobytes()],
                "hashes": [np.array([xxhash.xxh3_64_intdigest(w) for w in words], "u8").tobytes()],
                "classes": [np.array(starts, "u2").tobytes()], "words": [_packed(np.concatenate(texts))]})

        for batch in batches:
            for doc_id, text, out in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
                tokens.append(END)
                texts.append(np.fromiter(map(local.__getitem__, tokens), "i4", len(tokens)))
                ids.append(doc_id)
                held.append(out)
                size += len(tokens)
                if size >= BLOCK_WORDS:
                    yield packed()
                    ids, held, texts, size = [], [], [], 0
                    local = defaultdict(count().__next__)
        if ids:
            yield packed()

    rows = docs.select(id_text(), "text", held_out.alias("held_out"))
    return stored(rows.mapInPandas(run, BLOCK).withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the keys by shard, and where each shard begins in it."""
    shard = (keys % keys.dtype.type(shards)).astype(np.min_scalar_type(shards))
    return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard, minlength=shards))])


def _answer(row, level: int, keys: np.ndarray, shards: int) -> np.ndarray:
    """The total uses of a block's keys, from what the shards answered to the block."""
    answers = sorted((a for a in row.answers if a["level"] == level), key=lambda a: a["shard"])
    uses = np.empty(len(keys), "i8")
    uses[_by_shard(keys, shards)[0]] = np.concatenate([_unpacked(a["uses"], "i8") for a in answers])
    return uses


def _training(row) -> np.ndarray:
    return np.repeat(~_numbers(row.held_out, bool), _numbers(row.lengths, "i4"))


def vocabulary_counts(blocks: DataFrame, least: float, shards: int) -> DataFrame:
    """Training counts of each block's words, summed over all blocks.

    Rows with a ``block`` answer that block for one shard; one more row a shard has its
    part of the vocabulary in short: the ``frequent`` words, with at least ``least`` uses,
    their ``uses``, and for each class of the others its ``distinct`` words and their ``mass`` of uses.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                hashes, classes = _numbers(row.hashes, "u8"), _numbers(row.classes, "u2")
                uses = np.bincount(_unpacked(row.words, "i4")[_training(row)], minlength=len(hashes)).astype("u4")
                order, cuts = _by_shard(hashes, shards)
                parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pd.DataFrame({
                    "shard": range(shards), "block": row.block,
                    "hashes": [hashes[p].tobytes() for p in parts],
                    "classes": [_packed(classes[p]) for p in parts],
                    "uses": [_packed(uses[p]) for p in parts]})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        every = np.concatenate([_numbers(h, "u8") for h in rows["hashes"]])
        words, first, place = np.unique(every, return_index=True, return_inverse=True)
        uses = np.bincount(place, np.concatenate([_unpacked(u, "u4") for u in rows["uses"]]), len(words)).astype("i8")
        classes = np.concatenate([_unpacked(c, "u2") for c in rows["classes"]])[first]
        frequent, rare = uses >= least, (uses > 0) & (uses < least)
        ends = np.cumsum([len(h) // 8 for h in rows["hashes"]])[:-1]
        answers = rows[["block", "shard"]].assign(uses=[_packed(u) for u in np.split(uses[place], ends)])
        short = pd.DataFrame({
            "shard": rows["shard"].iloc[:1], "uses": [_packed(uses[frequent])], "frequent": [words[frequent].tobytes()],
            "distinct": [np.bincount(classes[rare], minlength=CLASSES).astype("i8").tobytes()],
            "mass": [np.bincount(classes[rare], uses[rare], CLASSES).tobytes()]})
        return pd.concat([answers, short])[["block", "shard", "uses", "frequent", "distinct", "mass"]].astype(
            {"block": "Int64"})

    asked = blocks.mapInPandas(ask, "shard int, block long, hashes binary, classes binary, uses binary")
    return stored(asked.groupBy("shard").applyInPandas(
        answer, "block long, shard int, uses binary, frequent binary, distinct binary, mass binary"), "word-counts")


def _places(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each key stands in the sorted ``among``, or -1."""
    if not len(among):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return np.where(among[at] == keys, at, -1)


@dataclass
class Contexts:
    """The frequent contexts of one length, by sorted key."""

    keys: np.ndarray
    uses: np.ndarray
    kinds: np.ndarray | None = None  # different symbols seen next
    states: np.ndarray | None = None


@dataclass
class SuffixTree:
    """The chance of every symbol by itself, and the contexts of 1, 2, ... symbols."""

    root: np.ndarray
    shards: int
    levels: list[Contexts] = field(default_factory=list)

    @property
    def width(self) -> int:
        """At least the number of symbols, and 1 more than a multiple of the shards.

        So the keys of one context go to all shards in turn, and so do those of one symbol.
        """
        return len(self.root) + (1 - len(self.root)) % self.shards

    def steps(self, text: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each level: positions after a frequent context, and the context's place; then the
        sorted keys of context and symbol together, and which of them stands at each position.

        Each text ends with an end symbol, which also stands for what is before the next text.
        """
        at = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        positions, keys, key = np.arange(len(text)), np.arange(len(self.root)), text
        for level, contexts in enumerate(self.levels):
            ending = np.full(len(text), -1)
            ending[positions] = _places(keys, contexts.keys)[key]
            before = np.roll(ending, 1)
            positions = np.flatnonzero((before >= 0) & (at >= level))
            places = before[positions]
            keys, key = np.unique(places * self.width + text[positions], return_inverse=True)
            yield positions, places, keys, key

    def score(self, row) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray] | None]:
        """The chance of each symbol after the longest state before it.

        At the first level whose states aren't known yet it stops, and adds that level's
        positions, their contexts' places and the chances that these contexts would give.
        """
        text = _text(row)
        chance = self.root[text]
        for level, (positions, places, keys, key) in enumerate(self.steps(text, _numbers(row.lengths, "i4"))):
            contexts = self.levels[level]
            weight = contexts.kinds[places] + 1
            smoothed = ((_answer(row, level, keys, self.shards)[key] + weight * chance[positions])
                        / (contexts.uses[places] + weight))
            if contexts.states is None:
                return chance, (positions, places, smoothed)
            state = contexts.states[places]
            chance[positions[state]] = smoothed[state]
        return chance, None


def _text(row) -> np.ndarray:
    """The symbol of every word of a block."""
    return _unpacked(row.symbols, "i4")[_unpacked(row.words, "i4")]


def with_symbols(blocks: DataFrame, frequent: np.ndarray, shards: int) -> DataFrame:
    """Blocks with each word's symbol and shard in place of its longer hash and class."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            symbols, dealt = [], []
            for row in batch.itertuples():
                hashes = _numbers(row.hashes, "u8")
                at = _places(hashes, frequent)
                symbols.append(_packed(np.where(
                    at >= 0, at, len(frequent) + _numbers(row.classes, "u2").astype("i8")).astype("i4")))
                dealt.append(_packed((hashes % np.uint64(shards)).astype("u4")))
            yield batch.drop(columns=["hashes", "classes"]).assign(symbols=symbols, dealt=dealt)

    return blocks.mapInPandas(encode, "doc_ids array<string>, held_out binary, lengths binary, words binary, "
                                      "block long, symbols binary, dealt binary")


def next_symbol_counts(blocks: DataFrame, tree: SuffixTree, least: float) -> DataFrame:
    """Training counts of each block's symbols after the tree's longest contexts, summed over all blocks.

    Rows with a ``block`` answer it for one shard, in the order of its keys; one more row
    a shard has the ``keys`` with at least ``least`` uses, their ``uses``, and how many
    ``kinds`` of symbols it saw after each context.
    """
    shards, width, contexts = tree.shards, tree.width, len(tree.levels[-1].keys)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                *_, (positions, _, keys, key) = tree.steps(_text(row), _numbers(row.lengths, "i4"))
                uses = np.bincount(key[_training(row)[positions]], minlength=len(keys)).astype("u4")
                order, cuts = _by_shard(keys, shards)
                parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
                yield pd.DataFrame({
                    "shard": range(shards), "block": row.block,
                    "keys": [_packed(np.diff(keys[p] // shards, prepend=0)) for p in parts],
                    "uses": [_packed(uses[p]) for p in parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [np.cumsum(_unpacked(k, "i8")) for k in rows["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        keys = keys * shards + int(rows["shard"].iloc[0])
        uses = np.bincount(place, np.concatenate([_unpacked(u, "u4") for u in rows["uses"]]), len(keys)).astype("i8")
        ends = np.cumsum([len(k) for k in asked])[:-1]
        answers = rows[["block", "shard"]].assign(uses=[_packed(u) for u in np.split(uses[place], ends)])
        enough = uses >= least
        short = pd.DataFrame({
            "shard": rows["shard"].iloc[:1], "uses": [_packed(uses[enough])], "keys": [keys[enough].tobytes()],
            "kinds": [_packed(np.bincount(keys[uses > 0] // width, minlength=contexts))]})
        return pd.concat([answers, short])[["block", "shard", "uses", "keys", "kinds"]].astype({"block": "Int64"})

    asked = blocks.mapInPandas(ask, "shard int, block long, keys binary, uses binary")
    return stored(asked.groupBy("shard").applyInPandas(
        add, "block long, shard int, uses binary, keys binary, kinds binary"), "context-counts")


def _frequent(counts: DataFrame, column: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys with enough uses, and their uses."""
    rows = counts.where("block is null").select(column, "uses").collect()  # one a shard
    keys = np.concatenate([_numbers(r[column], kind) for r in rows] or [np.empty(0, kind)])
    uses = np.concatenate([_unpacked(r["uses"], "i8") for r in rows] or [np.empty(0, "i8")])
    order = np.argsort(keys)
    return keys[order], uses[order]


def context_sums(rows: DataFrame, contexts: int, measure: Callable) -> np.ndarray:
    """The sum over all rows of what ``measure`` gives for each context."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(contexts)
        for batch in batches:
            for row in batch.itertuples():
                sums += measure(row)
        yield pd.DataFrame({"part": range(16), "sums": [some.tobytes() for some in np.array_split(sums, 16)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(_numbers(v, "f8") for v in sorted(rows["sums"]))  # the same order of adding in every run
        return rows.iloc[:1].assign(sums=[total.tobytes()])

    schema = "part int, sums binary"
    found = sorted(rows.mapInPandas(partial, schema).groupBy("part").applyInPandas(add, schema).collect())
    return np.concatenate([_numbers(r.sums, "f8") for r in found] or [np.zeros(contexts)])


def _answers(counts: DataFrame, level: int) -> DataFrame:
    return counts.where("block is not null").select(
        "block", F.struct(F.lit(level).alias("level"), "shard", "uses").alias("answer"))


def grow_tree(blocks: DataFrame, words: DataFrame, tree: SuffixTree, seen: np.ndarray, depth: int,
              least: float) -> DataFrame:
    """Add the contexts of up to ``depth`` symbols; returns the blocks with the totals that score them."""
    keys, uses = np.flatnonzero(seen >= least), seen[seen >= least]
    answers = [_answers(words, WORDS)]
    for level in range(depth):
        tree.levels.append(Contexts(keys, uses))
        counts = next_symbol_counts(blocks, tree, least if level < depth - 1 else np.inf)
        tree.levels[-1].kinds = context_sums(
            counts.where("block is null").select("kinds"), len(keys), lambda row: _unpacked(row.kinds, "i8"))
        answers.append(_answers(counts, level))
        keys, uses = _frequent(counts, "keys", "i8")
    every = reduce(DataFrame.unionByName, answers).groupBy("block").agg(F.collect_list("answer").alias("answers"))
    texts = stored(blocks.join(every, "block"), "counted-blocks")

    for contexts in tree.levels:
        def gain(row):
            chance, (positions, places, smoothed) = tree.score(row)
            counted = _training(row)[positions]
            return np.bincount(places[counted], np.log(smoothed / chance[positions])[counted], len(contexts.keys))

        contexts.states = (context_sums(texts, len(contexts.keys), gain)
                           > contexts.kinds * np.log(contexts.uses + 1) / 2)
    return texts


def score_texts(docs: DataFrame, folds: int = 7, fold: int = 2, depth: int = 3, share: float = 1e-3,
                least: int = 1000) -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    The model learns from documents whose ``crc32`` of the id modulo ``folds`` is not
    ``fold``.  Words are lower-cased in A-Z only and split at ASCII white space; each
    text ends with one end token.  ``base_score`` takes every word by its own smoothed
    frequency, ``score`` by the suffix tree, whose contexts have ``least`` uses or, in a
    small corpus, ``share`` of all training words.  A null text counts as empty; repeated
    rows come back repeated; an empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
    blocks = document_blocks(docs, held_out)

    @F.pandas_udf("long")
    def training(held: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([int(_numbers(n, "i4")[~_numbers(h, bool)].sum()) for h, n in zip(held, lengths)], dtype="i8")

    total = blocks.agg(F.sum(training("held_out", "lengths"))).first()[0] or 0
    least = max(1.0, min(least, share * total))
    shards = shards_for(blocks, 4)
    words = vocabulary_counts(blocks, least, shards)
    frequent, uses = _frequent(words, "frequent", "u8")
    short = words.where("block is null").select("distinct", "mass").collect()  # one a shard
    distinct = sum((_numbers(r.distinct, "i8") for r in short), np.zeros(CLASSES))
    mass = sum((_numbers(r.mass, "f8") for r in short), np.zeros(CLASSES))
    places = total + len(frequent) + distinct.sum() + 1

    seen = np.concatenate([uses, mass])
    alike = np.concatenate([uses, mass + distinct]) + 1  # all uses of a symbol's words, smoothed
    kinds = np.count_nonzero(seen)
    tree = SuffixTree((seen + (kinds + 1) / len(seen)) / (total + kinds + 1), shards)
    texts = grow_tree(with_symbols(blocks, frequent, shards), words, tree, seen, depth, least)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, lengths = _unpacked(row.words, "i4"), _numbers(row.lengths, "i4")
                uses, starts = _answer(row, WORDS, _unpacked(row.dealt, "u4"), shards), np.cumsum(lengths) - lengths
                symbols = _unpacked(row.symbols, "i4")
                inside = np.where(symbols < len(frequent), 0.0, np.log10((uses + 1) / alike[symbols]))
                sums = lambda values: np.add.reduceat(values, starts)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "held_out": _numbers(row.held_out, bool), "n_tokens": lengths.astype("i8"),
                    "n_known": sums((uses > 0).astype("i8")[text]), "train_tokens": total,
                    "base_score": sums(np.log10((uses + 1) / places)[text]),
                    "score": sums(np.log10(tree.score(row)[0]) + inside[text])})

    return with_long_ids(texts.mapInPandas(score, "doc_id string, held_out boolean, n_tokens long, n_known long, "
                                                  "train_tokens long, base_score double, score double"))
