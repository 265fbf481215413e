"""Spelling variants: words one letter apart, grouped under their common form.

The words form a trie whose edges are a table.  A search state is a row ``(word, position,
node, edits)``: ``position`` letters of the word are read and ``node`` is the prefix reached
in the trie.  Level by level the states join the edges that leave their node, and each edge
reads a letter as it stands or spends the one edit.  A state that ends at a word with its
edit spent has found a neighbour.

An edit lies in one half of a word, so states start in its middle, with the first half as
their node, and a second trie of reversed words finds the edits in the first half.  No search
passes the root, where all words meet.  Every edge also carries a sketch of the endings
below it, and a state takes only edges behind which the rest of its word may exist.

Words longer than ``TRIE_LETTERS`` would need a level for every letter.  They are compared by
the hashes of what is left without each of their letters, which finds the same neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRIE_LETTERS = 40
FORWARD, BACKWARD = ">", "<"  # the first character of a path tells its trie
SKETCH = [f"endings_{i}" for i in range(4)]  # 64 bits each
NO_REST = 64 * len(SKETCH)  # marks an empty ending, which is no bit but a word's end


def word_counts(docs: DataFrame, letters: int, least: int) -> DataFrame:
    """Rows ``(word, n)``: runs of Latin letters, A-Z in lower case, with their occurrences."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    spelt = runs.where(F.length("run") >= letters).groupBy("run").agg(F.count("*").alias("n"))
    return (spelt.groupBy(F.translate("run", UPPER, LOWER).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _letter(path: str, place: Column) -> Column:
    return F.substring(path, place + 1, F.lit(1))


def _mark(path: str, place: Column) -> Column:
    """The sketch bit that stands for what follows the first ``place`` characters."""
    ending = F.substring(path, place + 1, F.length(path))
    return F.when(ending == "", NO_REST).otherwise(F.pmod(F.xxhash64(ending), F.lit(NO_REST))).cast("short")


def trie_edges(paths: DataFrame) -> DataFrame:
    """One row per edge: ``node, letter``, the sketch of its endings, and ``n`` where a word ends.

    Only the later half of each path is needed, as no search starts before the middle.
    """
    at = F.col("at")
    steps = paths.select("path", "n", F.explode(F.sequence(
        F.ceil(F.length("path") / 2).cast("int"), F.length("path") - 1)).alias("at"))
    marked = steps.select(F.substring("path", F.lit(1), at).alias("node"), _letter("path", at).alias("letter"),
                          _mark("path", at + 1).alias("mark"), "n")
    bit = F.expr("shiftleft(1L, mark % 64)")
    return marked.groupBy("node", "letter").agg(
        *[F.bit_or(F.when(F.floor(F.col("mark") / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(name)
          for i, name in enumerate(SKETCH)],
        F.max(F.when(F.col("mark") == NO_REST, F.col("n"))).alias("n")).withColumn("depth", F.length("node"))


def _may_go_on(mark: str) -> Column:
    """Whether the edge's sketch allows for the ending with this mark."""
    place = F.col(mark)
    sketch = reduce(lambda rest, i: F.when(place < 64 * (i + 1), F.col(SKETCH[i])).otherwise(rest),
                    reversed(range(len(SKETCH) - 1)), F.col(SKETCH[-1]))
    return F.when(place == NO_REST, F.col("n").isNotNull()).otherwise(F.getbit(sketch, place % 64) == 1)


def next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states that one more edge leads to, with ``n`` where the edge ends a word.

    A letter is dropped or replaced by a later one of the alphabet; the other word of a pair
    would find the opposite edit.  Of a run of one letter only the last is dropped.
    """
    at, letter, own, following = F.col("position"), F.col("letter"), F.col("own"), F.col("following")
    fresh, last = F.col("edits") == 0, F.length("path")
    ways = [  # letters read, edits spent, condition
        (1, 0, (letter == own) & F.when(fresh, at + 1 < last).otherwise(_may_go_on("rest_1"))),
        (1, 1, fresh & (letter > own) & _may_go_on("rest_1")),
        (2, 1, fresh & (own != following) & (letter == following) & _may_go_on("rest_2")),
        (2, 1, fresh & (letter == own) & (at + 2 == last) & F.col("n").isNotNull())]  # drops the last letter
    read = states.select("path", "uses", "position", "edits", "node", _letter("path", at).alias("own"),
                         _letter("path", at + 1).alias("following"),
                         *[_mark("path", at + i).alias(f"rest_{i}") for i in (1, 2)])
    taken = reduce(add, [F.when(way, 1 << i).otherwise(0) for i, (_, _, way) in enumerate(ways)])
    met = (read.join(edges, "node").select("path", "uses", "position", "edits", "node", "letter", "n",
                                           taken.alias("taken")).where("taken > 0"))
    steps = F.array(*[F.when(F.getbit("taken", F.lit(i)) == 1, F.struct(
        (at + letters).alias("position"), (F.col("edits") + edits).alias("edits")))
        for i, (letters, edits, _) in enumerate(ways)])
    return (met.select("path", "uses", F.concat("node", "letter").alias("node"), "n", F.explode(steps).alias("step"))
            .where("step is not null").select("path", "uses", "step.position", "node", "step.edits", "n"))


def trie_pairs(words: DataFrame) -> DataFrame:
    """Rows ``(word, n, near, near_n)``: each pair of ``words`` one letter apart, from one or both of them."""
    both = F.array(F.concat(F.lit(FORWARD), "word"), F.concat(F.lit(BACKWARD), F.reverse("word")))
    paths = stored(words.select(F.explode(both).alias("path"), "n"), "trie-paths")
    edges = stored(trie_edges(paths).repartition("depth", "node"), "trie-edges")
    half = F.when(F.col("path").startswith(FORWARD), F.floor((F.length("path") - 1) / 2)).otherwise(
        F.ceil((F.length("path") - 1) / 2)).cast("int") + 1
    starts = paths.select("path", F.col("n").alias("uses"), half.alias("position"),
                          F.substring("path", F.lit(1), half).alias("node"), F.lit(0).alias("edits"))
    first, last = edges.agg(F.min("depth"), F.max("depth")).first()
    done = (F.col("edits") == 1) & (F.col("position") == F.length("path"))
    pairs, reached = [], None
    for depth in range(first, last + 1) if first else ():
        states = starts.where(F.col("position") == depth)
        if reached is not None:
            states = states.unionByName(reached.where(~done).drop("n"))
        reached = stored(next_level(states, edges.where(F.col("depth") == depth)), "trie-states")
        pairs.append(reached.where(done))

    def spelt(column: str) -> Column:
        word = F.substring(column, F.lit(2), F.length(column))
        return F.when(F.col(column).startswith(FORWARD), word).otherwise(F.reverse(word))

    if not pairs:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    return reduce(DataFrame.unionByName, pairs).select(
        spelt("path").alias("word"), F.col("uses").alias("n"), spelt("node").alias("near"), F.col("n").alias("near_n"))


def long_pairs(words: DataFrame) -> DataFrame:
    """The pairs of ``trie_pairs`` for words too long for the trie, with one row per letter instead of a level."""
    multiplier = 0x9E3779B97F4A7C15
    inverse = np.uint64(pow(multiplier, -1, 1 << 64))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, word in zip(batch["name"], batch["word"]):
                letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
                powers = np.cumprod(np.full(len(letters), multiplier, np.uint64))
                before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers)])
                without = before[:-1] + (before[-1] - before[1:]) * inverse
                yield pd.DataFrame({"name": name, "length": len(letters), "place": np.arange(-1, len(letters)),
                                    "key": np.concatenate([before[-1:], without]).view(np.int64)})

    named = stored(words.select(F.xxhash64("word").alias("name"), "word", "n"), "long-words")
    keys = stored(named.mapInPandas(hashed, "name long, length int, place int, key long"), "long-word-keys")
    whole, without = keys.where("place < 0"), keys.where("place >= 0")
    other = without.select(F.col("name").alias("other"), "length", "place", "key")
    close = (without.join(other, ["length", "place", "key"]).where("name < other").select("name", "other")
             .unionByName(without.join(whole.select(F.col("name").alias("other"), (F.col("length") + 1).alias("length"),
                                                    "key"), ["length", "key"]).select("name", "other")).distinct())
    near = named.select(F.col("name").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (close.join(named, "name").join(near, "other").where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "n", "near", "near_n"))


def spelling_variants(docs: DataFrame, letters: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """One row per word of ``text`` with the more common form that it most likely misspells.

    Columns: ``word, form, root, n, n_near, form_n``.  Words are runs of Latin letters, A-Z in
    lower case, of at least ``letters`` (3 or more) letters and ``least`` occurrences ``n``.
    Words are near if one inserted, deleted or replaced letter parts them; ``n_near`` counts
    a word's near words.  Its ``form`` is the most frequent of them (of equals the first in
    code point order) if that occurs ``factor`` times as often, else null.  ``root`` follows
    the forms to the last; a word without one is its own.  Null and empty texts have no
    words; repeated rows count again; an empty table gives an empty result.
    """
    words = stored(word_counts(docs, letters, least), "words")
    size = F.length("word")
    found = stored(trie_pairs(words.where(size <= TRIE_LETTERS)).unionByName(long_pairs(words.where(size >= TRIE_LETTERS)))
                   .dropDuplicates(["word", "near"]), "near-words")
    both = found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= factor * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n")),
        "word-forms")
    # Each step doubles how far a root looks ahead; frequencies grow along a chain, so it is short.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        stepped = stored(roots.join(ahead, "root", "left"), "word-roots")
        roots = stepped.select("word", F.coalesce("ahead", "root").alias("root"))
        if stepped.where("ahead is not null").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
