"""Repairs must equal those of a plain search over all edits."""

import hashlib
import random

import pytest

from ratewise.llm import conversations
from ratewise.llm.conversations import conversation_digests, repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
NAMES = {"u": "user", "a": "assistant"}


def insertions(paths):
    """Each path also with up to three empty turns behind it."""
    for _ in range(3):
        for state, (cost, audit, lines) in list(paths.items()):
            for role, name in NAMES.items():
                if (state, role) in NEXT:
                    way = (cost + 2, audit + "I", lines + [f"{name}:"])
                    paths[NEXT[state, role]] = min(way, paths.get(NEXT[state, role], way))
    return paths


def plain_repair(turns):
    """Faults and the cheapest edits of one ordered conversation, with texts and letters spelt out."""
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    paths = insertions({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults):
        reached = {}
        for state, (cost, audit, lines) in paths.items():
            ways = [(state, (cost + 3, audit + "D", lines))]
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if (state, role[:1]) in NEXT:
                    ways.append((NEXT[state, role[:1]], (cost, audit + "K", lines + [f"{role}:{text}"])))
                ways += [(NEXT[state, r], (cost + 2, audit + "R", lines + [f"{name}:{text}"]))
                         for r, name in NAMES.items() if (state, r) in NEXT]
            for after, way in ways:
                reached[after] = min(way, reached.get(after, way))
        paths = insertions(reached)
    cost, audit, lines = min(paths[state] for state in ("", "a") if state in paths)
    roles = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk", [512, 2])
def test_repairs_equal_a_plain_search(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk)
    rng, given = random.Random(chunk), {}
    for conversation in [*range(60), 1 << 60, None]:  # made-up turns
        given[conversation] = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                                rng.choice(["", " \n", "Yes.", "No", "Sì!"]) or f"Turn {i}{rng.choice('.,')}")
                               for i in range(rng.randint(1, 9))]
    rows = [(c, i + (i > 3), role, text, "x") for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk string"))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    found = {r.conv_id: tuple(r)[1:] + (digests.get(r.conv_id, hashlib.sha256().hexdigest()),) for r in repair.report.collect()}
    assert found == {c: (int(len(turns) > 4), *plain_repair(turns)) for c, turns in given.items()}


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repair = repair_conversations(turns)
    assert {tuple(r) for r in repair.report.collect()} == {(1, 0, 0, 1, 0, 1, 3, "KKD"), (2, 0, 1, 0, 0, 0, 3, "D")}
    assert sorted((r.conv_id, r.role, r.text) for r in repair.turns.collect()) == [
        (1, "assistant", "Hello."), (1, "user", "Hi.")]
    empty = repair_conversations(turns.limit(0))
    assert empty.report.count() == empty.turns.count() == conversation_digests(empty.turns).count() == 0
