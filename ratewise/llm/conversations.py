"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by user and assistant turns in
alternation, ending with the assistant.  Turns are kept, given another role or deleted, and
empty turns are inserted.  The cheapest edits are a shortest path through a graph of
(turn, role before it).  One big integer weighs a path: its high digits add up the cost, and
every turn has two low digits at a fixed place for the letters of its edits, with zeros behind
them.  So the smallest integer is the cheapest path, and the first in letter order among
equals.

Turns are handled as short rows without their texts.  A long conversation is cut into chunks;
each chunk is solved for every role that may stand before it, and a second small search links
the chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.ranking import running_totals
from ratewise.llm.storage import stored

LETTERS = "\0DIKR"  # delete, insert, keep, give another role; zero pads
DIGIT, FIELD = 3, 6  # bits of one letter, and of one turn's letters
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what stands before a turn
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # insertions behind the last turn
CHUNK_TURNS = 512


def turn_edits(initial: str, truncated: bool) -> list[tuple[int, int, int, int]]:
    """All ``(before, after, cost, letters)`` of one turn, with at most one turn inserted ahead of it."""
    edits = [(state, state, 3, "D") for state in STATES]
    for before in STATES:
        for inserted, state in [("", before), *(("I", NEXT[before, r]) for r in ROLES if (before, r) in NEXT)]:
            cost = 2 * len(inserted) + truncated
            if (state, initial) in NEXT:
                edits.append((before, NEXT[state, initial], cost, inserted + "K"))
            edits += [(before, NEXT[state, r], cost + 2, inserted + "R") for r in ROLES if (state, r) in NEXT]
    return [(before, after, cost, sum(LETTERS.index(c) << DIGIT * (1 - i) for i, c in enumerate(letters)))
            for before, after, cost, letters in edits]


EDITS = {(role, cut): turn_edits(role, cut) for role in ("s", "u", "a", "") for cut in (False, True)}


def cheapest_paths(turns: list[tuple[str, bool]], starts: Iterable[int]) -> dict[tuple[int, int], tuple[int, int]]:
    """``(cost, letters)`` of the best path from each start to each state behind the turns.

    The letters are one integer, ``FIELD`` bits a turn.
    """
    high, found = FIELD * len(turns), {}
    for start in starts:
        best = {start: 0}
        for place, turn in enumerate(turns, 1):
            reached: dict[int, int] = {}
            for before, after, cost, letters in EDITS[turn]:
                if before in best:
                    weight = best[before] + (cost << high) + (letters << high - FIELD * place)
                    if after not in reached or weight < reached[after]:
                        reached[after] = weight
            best = reached
        found |= {(start, end): (weight >> high, weight & (1 << high) - 1) for end, weight in best.items()}
    return found


def spelt(letters: int, turns: int) -> list[str]:
    """The letters of each turn of a path."""
    fields = [letters >> FIELD * i & (1 << FIELD) - 1 for i in reversed(range(turns))]
    return [(LETTERS[f >> DIGIT] + LETTERS[f & (1 << DIGIT) - 1]).replace("\0", "") for f in fields]


def link_chunks(chunks: list[dict[tuple[int, int], tuple[int, int]]]) -> tuple[int, list[tuple[int, int]]]:
    """The least cost of a whole conversation, and the ``(start, end)`` of its path in each chunk.

    ``chunks`` hold each path's cost and its rank in letter order among those from the same
    start.  Paths to different states never agree on all turns, so the order of two whole
    paths is settled where they part, and a rank stands for all letters before a chunk.
    """
    low = (1 << 2 * DIGIT) - 1  # rank of the letters before the chunk, then of those in it
    best, back = {START: 0}, []
    for paths in chunks:
        reached: dict[int, tuple[int, int]] = {}
        for (start, end), (cost, rank) in paths.items():
            if start in best:
                way = (best[start] + (cost << 2 * DIGIT) + rank, start)
                reached[end] = min(way, reached.get(end, way))
        back.append({end: start for end, (_, start) in reached.items()})
        order = sorted(weight & low for weight, _ in reached.values())
        best = {end: (weight & ~low) + (order.index(weight & low) << DIGIT) for end, (weight, _) in reached.items()}
    weight, end = min((best[end] + (2 * len(CLOSING[end]) << 2 * DIGIT), end) for end in best)
    links = []
    for starts in reversed(back):
        links.append((starts[end], end))
        end = starts[end]
    return weight >> 2 * DIGIT, links[::-1]


def edited_turns(letters: str, initial: str, state: int) -> tuple[list[str | None], int]:
    """The roles that one turn's edits leave behind, null for a role kept, and the state after them."""
    left = []
    for letter in letters.replace("D", ""):
        role = initial if letter == "K" else next(r for r in ROLES if (state, r) in NEXT)
        left.append(None if letter == "K" else ROLES[role])
        state = NEXT[state, role]
    return left, state


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` the rows of the repaired ones."""

    report: DataFrame
    turns: DataFrame


TURNS = ("array<struct<before_row long, name string, initial string, truncated boolean, doomed boolean, copies long>>")
PATHS = "array<struct<start int, end int, cost long, rank int, letters array<string>>>"


def _turn_name() -> Column:
    """A 128-bit name of a turn; repeated rows share it."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ("conv_id", "turn", "role", "text")]
    return F.concat(F.hex(F.xxhash64(*parts)), F.hex(F.xxhash64(F.lit("second"), *parts)))


def _beside(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys of which one may be null, keeping one copy of them."""
    met = left.alias("l").join(right.alias("r"), [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], how)
    return met.select("l.*", *[F.col(f"r.{c}") for c in right.columns if c not in keys])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in order, as short rows: their faults and how often they are repeated."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"), "turn", _turn_name().alias("name"),
        F.substring(role, 1, 1).alias("initial"), F.xxhash64(role, text).alias("said"),
        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("truncated"))
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn("row", F.lit(1).cast("long"))
    placed = running_totals(distinct, ["turn", "said", "name"], ["row"], ["conv_id"])
    firsts = placed.groupBy("conv_id", "said").agg(F.min("before_row").alias("first"))
    return stored(_beside(placed, firsts, ["conv_id", "said"]).withColumn("repeated", F.col("before_row") > F.col("first"))
                  .withColumn("doomed", F.col("blank") | F.col("repeated")).drop("row", "said", "first"), "turns")


def solved_chunks(ordered: DataFrame) -> DataFrame:
    """Every chunk with its turns, its best paths and how many neighbours in it break the alternation."""
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solved, broken = [], []
            for chunk, turns in zip(batch["chunk"], batch["turns"]):
                kept = [(t["initial"] if t["initial"] in ("s", "u", "a") else "", bool(t["truncated"]))
                        for t in turns if not t["doomed"]]
                paths = cheapest_paths(kept, STATES if chunk else [START])
                ranks = {start: sorted(letters for (s, _), (_, letters) in paths.items() if s == start)
                         for start, _ in paths}
                solved.append([{"start": start, "end": end, "cost": cost, "rank": ranks[start].index(letters),
                                "letters": spelt(letters, len(kept))} for (start, end), (cost, letters) in paths.items()])
                roles = [t["initial"] for t in turns]
                broken.append(sum(int(t["copies"]) - 1 for t in turns)
                              + sum(pair not in SOUND for pair in zip(roles, roles[1:])))
            yield batch.assign(paths=solved, broken=broken)

    fields = ("before_row", "name", "initial", "truncated", "doomed", "copies")
    chunks = ordered.groupBy("conv_id", F.floor(F.col("before_row") / CHUNK_TURNS).cast("int").alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"))
    return stored(chunks.mapInPandas(
        solve, f"conv_id string, chunk int, turns {TURNS}, paths {PATHS}, broken long"), "turn-chunks")


SOUND = {("s", "u"), ("u", "a"), ("a", "u")}  # neighbours that may follow each other


def linked_chunks(chunks: DataFrame) -> DataFrame:
    """Per conversation: ``cost`` of its kept turns, ``illegal`` neighbours and the ``links`` of its path."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, parts in zip(batch["conv_id"], batch["parts"]):
                cost, links = link_chunks([{(p["start"], p["end"]): (int(p["cost"]), int(p["rank"])) for p in part["paths"]}
                                           for part in parts])
                illegal = sum(int(p["broken"]) for p in parts) + sum(
                    (a["last"], b["first"]) not in SOUND for a, b in zip(parts, parts[1:]))
                rows.append((conv_id, cost, illegal, [
                    {"chunk": i, "start": start, "end": end, "closing": CLOSING[end] if i == len(links) - 1 else ""}
                    for i, (start, end) in enumerate(links)]))
            yield pd.DataFrame(rows, columns=["conv_id", "cost", "illegal", "links"])

    short = F.transform("paths", lambda p: F.struct(*[p[c].alias(c) for c in ("start", "end", "cost", "rank")]))
    parts = chunks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "chunk", F.col("turns")[0]["initial"].alias("first"), F.element_at("turns", -1)["initial"].alias("last"),
        "broken", short.alias("paths")))).alias("parts"))
    return stored(parts.mapInPandas(link, "conv_id string, cost long, illegal long, links array<struct<chunk int, "
                                          "start int, end int, closing string>>"), "turn-links")


def edited_chunks(chunks: DataFrame, linked: DataFrame) -> DataFrame:
    """Per chunk, the letters of all its edits and the turns they leave."""
    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            audits, left = [], []
            for turns, letters, state, closing in zip(batch["turns"], batch["letters"], batch["start"], batch["closing"]):
                audit, rows, own = [], [], iter(letters)
                for turn in [*turns, None]:
                    edits = closing if turn is None else "D" if turn["doomed"] else next(own)
                    roles, state = edited_turns(edits, turn and turn["initial"], state)
                    rows += [{"place": len(rows) + i, "role": role, "name": turn["name"] if turn and kind != "I" else None}
                             for i, (role, kind) in enumerate(zip(roles, edits.replace("D", "")))]
                    audit.append(edits + "D" * (int(turn["copies"]) - 1 if turn else 0))
                audits.append("".join(audit))
                left.append(rows)
            yield batch[["conv_id", "chunk"]].assign(audit=audits, left=left)

    links = linked.select("conv_id", F.inline("links"))
    path = F.filter("paths", lambda p: (p["start"] == F.col("start")) & (p["end"] == F.col("end")))[0]["letters"]
    return stored(_beside(chunks, links, ["conv_id", "chunk"]).select(
        "conv_id", "chunk", "turns", path.alias("letters"), "start", "closing").mapInPandas(
        edit, "conv_id string, chunk int, audit string, left array<struct<place int, role string, name string>>"), "edits")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the cheapest edits that make every conversation sound.

    ``turns`` has the columns ``conv_id, turn, role, text``; null roles and texts count as one
    space.  A conversation's turns are ordered by ``turn``, nulls first, and those with equal
    numbers by a hash of what they say.  The first fault of a turn counts: ``blank`` (nothing
    but white space), ``duplicate`` (same role and text earlier), ``truncated`` (ends without
    ``.``, ``!`` or ``?``).  Keeping a turn is free, a new role costs 2, deleting 3 and inserting
    2; blank and duplicate turns must go, and truncated ones cost 1 unless deleted.

    ``report`` columns: ``conv_id, gaps`` (numbers missing between the first and the last
    turn)``, blank, duplicate, truncated, illegal`` (neighbours that break the alternation)``,
    cost, audit`` (a letter per edit: D, I, K, R).  ``turns`` columns: ``conv_id, chunk, place,
    role, text``, ordered by ``chunk, place``.  Turns without a ``conv_id`` are one
    conversation; an empty table gives empty results.
    """
    ordered = ordered_turns(turns)
    chunks = solved_chunks(ordered)
    linked = linked_chunks(chunks)
    edits = edited_chunks(chunks, linked)

    copies, kept = F.col("copies"), ~F.col("blank")
    faults = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(kept, 0).otherwise(copies)).alias("blank"),
        F.sum(F.when(kept, copies - 1 + F.col("repeated").cast("int")).otherwise(0)).alias("duplicate"),
        F.sum((kept & ~F.col("repeated") & F.col("truncated")).cast("long")).alias("truncated"))
    audits = edits.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(
        F.struct("chunk", "audit"))), lambda part: part["audit"]), "").alias("audit"))
    own = turns.schema["conv_id"].dataType
    report = _beside(_beside(faults, linked.drop("links"), ["conv_id"]), audits, ["conv_id"]).select(
        F.col("conv_id").cast(own).alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal",
        (F.col("cost") + 3 * (F.col("blank") + F.col("duplicate"))).alias("cost"), "audit")

    left = edits.select("conv_id", "chunk", F.inline("left"))
    said = turns.groupBy(_turn_name().alias("name")).agg(F.first(F.struct(
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))).alias("said"))
    place = [F.col("conv_id").cast(own).alias("conv_id"), "chunk", "place"]
    repaired = left.where("name is not null").join(said, "name").select(
        *place, F.coalesce("role", "said.role").alias("role"), "said.text").unionByName(
        left.where("name is null").select(*place, "role", F.lit("").alias("text")))
    return Repair(report, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, sha256)`` over each conversation's ``role:text`` lines, joined by newlines.

    The turns stream through in order, so a long conversation needs no more memory than a short one.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conversation"], batch["line"]):
                if running is None or conversation != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(line.encode("utf-8", "surrogatepass"))
            yield pd.DataFrame(done, columns=["conversation", "sha256"])
        if running is not None:
            yield pd.DataFrame({"conversation": [current], "sha256": [running.hexdigest()]})

    own = turns.schema["conv_id"].dataType
    lines = turns.select(F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
                         "chunk", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conversation").sortWithinPartitions("conversation", "chunk", "place")
            .select("conversation", "line").mapInPandas(digest, "conversation string, sha256 string")
            .select(F.when(F.col("conversation") != "", F.substring("conversation", F.lit(2), F.length("conversation")))
                    .cast(own).alias("conv_id"), "sha256"))
