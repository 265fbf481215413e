import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratewise.llm.buckets import map_cells
from ratewise.llm.components import connected_components
from ratewise.llm.passages import repeated_passages, similar_groups
from ratewise.llm.simhash import GrayIndex, drop_near_copies, simhash_groups
from ratewise.llm.vectors import near_vectors
from tests.llm.rows import loose_ids, odd_texts, sentence, table


def groups_of(count, linked):
    """Smallest reachable position for each position, by plain search."""
    root = list(range(count))
    changed = True
    while changed:
        changed = False
        for a in range(count):
            for b in range(count):
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (500, 500)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_gray_index_finds_the_groups_of_brute_force():
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 12), dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, *(seeds ^ flips[:, i] ^ flips[:, (i * 5 + 1) % 12] for i in range(12))]))
    found = GrayIndex(values).groups(3)
    expected = groups_of(len(values), lambda a, b: (int(values[a]) ^ int(values[b])).bit_count() <= 3)
    pairs = {(f, e) for f, e in zip(found.tolist(), expected)}
    assert len(pairs) == len(set(found.tolist())) == len(set(expected))


def test_small_cells_are_compared_together(spark):
    rows = spark.createDataFrame([(b, 0, 0, m) for b in range(50) for m in range(2 + (b == 7) * 3)] + [(99, 0, 0, 0)],
                                 "bucket long, cell_a int, cell_b int, member long").coalesce(1)
    one = lambda cell: pd.DataFrame({"cells": [1], "rows": [len(cell)]})
    many = lambda rows, cell: pd.DataFrame({"cells": [len(set(cell))], "rows": [len(rows)]})
    found = [tuple(r) for r in map_cells(rows, "bucket", one, "cells long, rows long", 4, many).collect()]
    assert (1, 5) in found and sum(cells for cells, _ in found) == 50 and sum(n for _, n in found) == 103
    assert len(found) < 20


@pytest.mark.parametrize("limit", [50_000, 3])
def test_simhash_groups_equal_brute_force(spark, limit):
    docs = table(spark, odd_texts())
    found = {r.doc_id: r for r in simhash_groups(docs, bucket_limit=limit).collect()}
    # The shingle hashes again, with Spark's own functions.
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    prints = {}
    for row in docs.select("doc_id", words.alias("words")).collect():
        size = min(3, len(row.words))
        shingles = [" ".join(row.words[i:i + size]) for i in range(len(row.words) - size + 1)] if size else []
        hashes = [r[0] % 2**64 for r in spark.createDataFrame([(s,) for s in shingles], "s string")
                  .select(F.xxhash64("s")).collect()] if shingles else []
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    # Spark lower-cases beyond A-Z, so the accented text is left out of the comparison.
    assert all(found[i].fingerprint == f"{prints[i]:016x}" for i in ids if i != 6)
    values = [int(found[i].fingerprint, 16) for i in ids]
    roots = groups_of(len(ids), lambda a, b: (values[a] ^ values[b]).bit_count() <= 3)
    assert [found[i].component_id for i in ids] == [ids[r] for r in roots]


def test_near_copies_leave_one_document_and_all_columns(spark):
    docs = table(spark, odd_texts())
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("word") == 1 and len(texts) < docs.count()
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_near_copies_without_ids_or_with_shared_ids(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 60) for _ in range(30)]
    docs = loose_ids(spark, texts)
    kept = drop_near_copies(docs.unionByName(docs))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("limit", [8_192, 4])
def test_near_vectors_equal_brute_force(spark, limit):
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2, None):
        for center in rng.standard_normal((4, 16)):
            rows += [(label, (center + rng.standard_normal(16) * 0.03).tolist()) for _ in range(6)]
            rows += [(label, center.tolist())] * 3
    rows += [(1, None), (1, []), (1, [0.0] * 16), (1, [float("nan")] * 16), (2, [None] * 16), (1, [1.0, 2.0]),
             (1, [2.0, 4.0]), (2, [float("inf")] * 16)]
    data = [(i, v, label) for i, (label, v) in enumerate(rows, 10)]
    found = {r.vec_id: r for r in near_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<float>, label int"), bucket_limit=limit).collect()}

    def linked(a, b):
        (_, x, p), (_, y, q) = data[a], data[b]
        if a == b or p is None or p != q or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.float32(x).astype(float), np.float32(y).astype(float)
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98 - 1e-12

    roots = groups_of(len(data), linked)
    for at, (vec_id, _, _) in enumerate(data):
        assert found[vec_id].n_links == sum(linked(at, b) for b in range(len(data)))
        assert found[vec_id].component_id == data[roots[at]][0]
        assert found[vec_id].kept == (roots[at] == at)


def test_similar_groups_need_the_threshold():
    sets = [np.arange(10, dtype="u4"), np.arange(1, 11, dtype="u4"), np.arange(5, 15, dtype="u4")]
    labels = similar_groups(sets, 0.8)
    assert labels[0] == labels[1] != labels[2]


def test_repeated_passages_are_found_inside_other_text(spark):
    rng = random.Random(5)
    passage, long_passage = sentence(rng, 60), sentence(rng, 120)
    near = long_passage.split()
    near[60] = "changed"
    hosts = [f"{sentence(rng, 40)} {p} {sentence(rng, 40)}" for p in (passage, passage, long_passage, " ".join(near))]
    clean = [sentence(rng, 120) for _ in range(10)]
    found = repeated_passages(table(spark, [None, "", "short", *hosts, *clean])).collect()
    assert {r.doc_id for r in found} == {4, 5, 6, 7}
    ends = {4: 100, 5: 100, 6: 160, 7: 160}
    assert all(38 <= r.first_word and r.first_word + r.words <= ends[r.doc_id] + 2 for r in found)
    assert not any(r.removed for r in found if r.doc_id == 4)
    assert all(r.removed for r in found if r.doc_id == 5)
    assert repeated_passages(table(spark, [None])).count() == 0


def test_repeated_passages_in_documents_without_an_id_of_their_own(spark):
    rng = random.Random(21)
    shared = sentence(rng, 200)
    texts = [f"{sentence(rng, 50)} {shared} {sentence(rng, 50)}" for _ in range(3)] + [sentence(rng, 300)]
    docs = table(spark, [*texts, texts[3]])
    for ids in (F.lit(None).cast("long"), F.lit(7).cast("long"), F.when(F.col("doc_id") < 3, F.col("doc_id"))):
        loose = docs.withColumn("doc_id", ids).withColumn("source", F.lit("a"))
        found = repeated_passages(loose.unionByName(loose)).collect()
        words = defaultdict(int)
        for r in found:
            words[r.content_key] += r.words
        removed = {r.content_key for r in found if r.removed}
        assert len(words) == 3 and len(removed) == 2 and all(150 < n <= 210 for n in words.values())
        assert {r.doc_id for r in found} == {r.doc_id for r in loose.collect() if shared in r.text}


def test_vectors_that_share_an_id_or_have_none_keep_their_own_links(spark):
    rows = [(1, "a", [1.0, 0.0]), (1, "a", [0.0, 1.0]), (2, "a", [0.0, 1.0]), (None, "a", [1.0, 0.001]),
            (None, "b", [1.0, 1.0]), (3, "a", [-1.0, 0.0]), (3, "a", [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")
    vectors = vectors.withColumn("copies", F.lit("x"))
    found = Counter((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors(vectors).collect())
    assert found == Counter([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False),
                             (None, 0, None, False), (3, 1, 3, True), (3, 1, 3, True)])
    assert near_vectors(vectors.limit(0)).count() == 0
