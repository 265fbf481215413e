import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as ReferenceTokenizer

from ratewise.llm import lines, suffix_tree
from ratewise.llm.hilbert import hilbert_index, hilbert_shards, write_shards
from ratewise.llm.lines import drop_repeated_lines, split_lines
from ratewise.llm.mixing import mix_sources, mixed_documents
from ratewise.llm.packing import best_fit, evolve, pack_documents
from ratewise.llm.quality import keep_good_documents, score_quality
from ratewise.llm.storage import stored
from ratewise.llm.suffix_tree import CLASSES, score_texts
from ratewise.llm.syncmers import INNER, KMER, LEAST, _mix, anchors, fingerprint, fingerprint_documents, likeness
from ratewise.llm.tokens import Tokenizer, default_ranks_path
from tests.llm.rows import loose_ids, odd_texts, sentence, table


def test_split_lines_restore_the_text_and_repeats_go(spark):
    rng = random.Random(3)
    for text in odd_texts():
        assert text is None or "".join(split_lines(text)) == text
    block = "\n".join(sentence(rng, 9) for _ in range(30))
    texts = [f"{sentence(rng, 5)}\n{block}\n{sentence(rng, 5)}" for _ in range(3)] + [None, "", "one line", "one line"]
    docs = table(spark, texts)
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert drop_repeated_lines(docs).columns == docs.columns
    assert [found[i].text for i in (1, 4, 5, 6, 7)] == [texts[i - 1] for i in (1, 4, 5, 6, 7)]
    for i in (2, 3):
        left, own = found[i].text.split("\n"), texts[i - 1].split("\n")
        assert own[0] in left and own[-1] in left and len(left) < 16 and found[i].n_chars == len(found[i].text)
    assert drop_repeated_lines(docs.drop("removed_chunks")).columns == docs.columns
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_repeated_blocks_go_wherever_they_stand(spark):
    rng = random.Random(7)
    own = lambda: sentence(rng, 6)
    blocks = {n: "\n".join(own() for _ in range(n)) for n in range(2, 11)}
    texts, expected = [], []
    for block in blocks.values():  # first at the end of a text, then inside one, then at the start
        first, before, after, last = own(), own(), own(), own()
        texts += [f"{first}\n{block}", f"{before}\n{block}\n{after}", f"{block}\n\n{last}\n"]
        expected += [texts[-3], f"{before}\n{after}", f"{last}\n"]
    line = own()
    alone = [f"{own()}\n{line}\n\n{own()}" for _ in range(2)] + ["same\nsame\nsame"]
    found = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts + alone)).collect()}
    assert [found[i] for i in range(1, len(found) + 1)] == expected + alone


def test_repeated_lines_are_found_without_copying_texts(spark, monkeypatch):
    rng, kept = random.Random(8), []
    text = "\n".join(sentence(rng, 9) for _ in range(5))
    monkeypatch.setattr(lines, "stored", lambda df, name: kept.append(df.schema) or df)
    found = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, [text] * 3)).collect()}
    assert found == {1: text, 2: "", 3: ""}
    assert kept and "string" not in {field.dataType.typeName() for schema in kept for field in schema}


def test_language_scores_match_the_base_and_beat_it(spark):
    rng = random.Random(8)
    texts = odd_texts() + [" ".join(rng.choice([("the", "red", "fox"), ("ein", "roter", "fuchs")])[i % 3]
                                    for i in range(60)) for _ in range(200)]
    texts += [" ".join(["alpha beta gamma", "delta epsilon zeta"][i % 2] for _ in range(20)) for i in range(200)]
    found = {r.doc_id: r for r in score_texts(table(spark, texts)).collect()}
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(texts, 1)}
    uses = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total, kinds = sum(uses.values()), len(uses)
    for i, ws in words.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(w in uses for w in ws), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((uses[w] + 1) / (total + kinds + 1)) for w in ws))
    held = [r for i, r in found.items() if r.held_out and i > 40]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(table(spark, [None])).count() == 1


def test_contexts_count_however_small_their_share(spark):
    rng = random.Random(9)
    pairs = [f"a{i} b{i}" for i in range(520)]  # each word is less than 0.1% of all
    found = score_texts(table(spark, [" ".join(rng.sample(pairs, 520)) for _ in range(1250)])).where("held_out").collect()
    assert found and all(r.score / r.n_tokens > -1.6 for r in found)  # -1.36 if the second word of a pair is certain


def test_language_scores_equal_a_plain_suffix_tree(spark):
    rng = random.Random(10)
    words = ["red", "fox", "ran", "far", "off", "and", "hid"]
    texts = [None, "", "red"] + [" ".join(words[(i * i + rng.randrange(2)) % 7] for i in range(rng.randint(1, 40)))
                                 for _ in range(150)] + ["fox new ran far"]
    uses, rows = defaultdict(Counter), {}
    for i, text in enumerate(texts, 1):
        rows[i] = ["\n", *(text or "").split(), "\n"]
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for at in range(1, len(rows[i])):
                for size in range(min(at, 3) + 1):
                    uses[tuple(rows[i][at - size:at])][rows[i][at]] += 1

    states = {()}

    def chance(context, word, new=False):
        if not context:
            n, kinds = uses[()].total(), len(uses[()])
            return (uses[()][word] + (kinds + 1) / (kinds + CLASSES)) / (n + kinds + 1)
        if context not in states and not new:
            return chance(context[1:], word)
        weight = len(uses[context]) + 1
        return (uses[context][word] + weight * chance(context[1:], word)) / (uses[context].total() + weight)

    for context in sorted(uses, key=len)[1:]:
        after = uses[context]
        gain = sum(n * math.log(chance(context, w, True) / chance(context[1:], w)) for w, n in after.items())
        if gain > len(after) * math.log(after.total() + 1) / 2:
            states.add(context)
    assert {len(c) for c in states} == {0, 1, 2, 3} and len(states) < len(uses)
    for r in score_texts(table(spark, texts), share=0).collect():
        row = rows[r.doc_id]
        assert r.score == pytest.approx(sum(
            math.log10(chance(tuple(row[max(at - 3, 0):at]), row[at])) for at in range(1, len(row))))


def test_language_scores_keep_little_on_disk(spark, monkeypatch):
    rng, kept = random.Random(11), []
    words = [sentence(rng, 1) + str(i) for i in range(300)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(500)]

    def sized(df, name):
        found = stored(df, name)
        kept.extend(os.path.getsize(urlparse(path).path) for path in found.inputFiles())
        return found

    monkeypatch.setattr(suffix_tree, "stored", sized)
    assert score_texts(table(spark, texts), share=0).count() == 500
    assert 0 < sum(kept) < 12 * 500 * 400  # 12 bytes a word


def test_quality_separates_held_out_labels(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) if i % 3 else "!! ".join(sentence(rng, 40).upper().split()) for i in range(1, 301)]
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(1, 301)] + [(301, None, 1)],
                                   "doc_id long, quality int, toxic int")
    found = score_quality(docs, labels).collect()
    held = [r for r in found if r.held_out and r.doc_id <= 300]
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held) > 0
    assert keep_good_documents(docs, labels).columns == docs.columns
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_a_bad_document_takes_no_other_with_it(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 40) if i % 2 else "!! ".join(sentence(rng, 40).upper().split()) for i in range(300)]
    labels = spark.createDataFrame([(i, (i - 1) % 2, 0) for i in range(1, 301)], "doc_id long, quality int, toxic int")
    learnt = table(spark, texts)
    shared = learnt.unionByName(learnt.withColumn("text", F.lit(texts[1])).limit(50))
    kept = [r.text for r in keep_good_documents(shared, labels).collect()]
    assert len(kept) == 200 and not any("!!" in t for t in kept)


def test_hilbert_neighbours_and_even_shards(spark, tmp_path):
    cells = np.array(np.unravel_index(np.arange(8**3), (8, 8, 8))).T
    places = hilbert_index(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
    docs = table(spark, odd_texts()[:6] + [sentence(random.Random(i), 30) for i in range(300)])
    found, sizes = hilbert_shards(docs, 8).collect(), Counter()
    slots = defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(found) == 306 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)
    write_shards(docs, str(tmp_path / "shards"), 8)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 306
    assert hilbert_shards(docs.limit(0)).count() == 0


def test_packing_is_complete_gapless_and_tight(spark):
    texts = odd_texts()
    reference = ReferenceTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, pieces, places = pack_documents(table(spark, texts), 512).collect(), defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts, 1):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own, at = sorted(pieces[i], key=lambda r: r.piece), 0
        for r in own:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids) and all(r.length == 512 for r in own[1:])
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= -(-sum(r.length for r in found) // 512) + 1
    assert pack_documents(table(spark, ["a"]).limit(0)).count() == 0


def test_evolution_keeps_the_pieces_and_never_needs_more_bins():
    rng = random.Random(2)
    lengths = Counter(rng.randint(30, 80) for _ in range(200))
    bins = evolve(lengths, 100, [(50, 50)], 1)
    assert Counter(length for b in bins for length in b) == lengths and max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit(lengths, 100))


def test_token_ids_equal_the_public_tokenizer():
    reference = ReferenceTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours, rng = Tokenizer(default_ranks_path()), random.Random(1)
    marks = [" ", "  ", "\n", "\t", "\r\n", "'s", "é", "7", "!", " ", "\x1c", "\0", "ab", "X", "<|endoftext|>", "日本"]
    for _ in range(400):
        text = "".join(rng.choice(marks) for _ in range(rng.randint(0, 30)))
        assert np.frombuffer(ours.packed_ids(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_fingerprints_see_the_shared_half(spark):
    texts = [t or "" for t in odd_texts()]
    found = {r.doc_id: r for r in fingerprint_documents(table(spark, odd_texts())).collect()}
    for i, text in enumerate(texts, 1):
        following, half = texts[i % len(texts)], len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprint(text).hex()
    many = [f"{i} {sentence(random.Random(i), 9)}" for i in range(60)]
    big = table(spark, many).withColumn("doc_id", F.col("doc_id") + F.lit((1 << 62) + 1))
    assert {r.doc_id for r in fingerprint_documents(big).collect()} == {r.doc_id for r in big.collect()}
    assert fingerprint_documents(loose_ids(spark, many)).count() == 60
    assert fingerprint_documents(table(spark, ["a b"]).withColumn("doc_id", F.lit(None).cast("long"))).count() == 1
    assert fingerprint_documents(big.limit(0)).count() == 0
    rng = random.Random(9)
    shared, one, other = (sentence(rng, 200) for _ in range(3))
    assert likeness(fingerprint(one), fingerprint(one)) == 1
    assert likeness(fingerprint(one), fingerprint(other)) < 0.1
    assert 0.3 < likeness(fingerprint(f"{shared} {one}"), fingerprint(f"{other} {shared}")) < 0.7


def test_anchors_are_those_windows_whose_least_inner_hash_is_at_an_edge():
    rng = random.Random(12)
    for text in ["", "short", "exactly fifteen", "a" * 40, sentence(rng, 80), "Ünï cödé " * 9]:
        data = text.encode()
        inner = [int(_mix(np.frombuffer(data[i:i + INNER], "<u8"))[0]) for i in range(len(data) - INNER + 1)]
        expected = [i for i in range(len(data) - KMER + 1)
                    if min(inner[i:i + KMER - INNER + 1]) in (inner[i], inner[i + KMER - INNER])]
        assert anchors(data)[0].tolist() == expected


def test_a_passage_leaves_its_mark_in_long_texts():
    for seed in range(60):
        rng = random.Random(seed)
        passage = sentence(rng, 60)
        one, other = (f"{sentence(rng, rng.randint(0, 5000))} {passage} {sentence(rng, 5000)}" for _ in range(2))
        assert likeness(fingerprint(one), fingerprint(other)) > 0
        assert likeness(fingerprint(one), fingerprint(sentence(rng, 5000))) == 0
        assert len(fingerprint(f"{one} {other}")) > 1.5 * len(fingerprint(one)) > 6 * LEAST
        # A short text against a long one that holds it: both are thinned alike before they are compared.
        assert 0 <= likeness(fingerprint(passage), fingerprint(one)) < 0.2
    assert likeness(fingerprint(""), fingerprint("")) == likeness(fingerprint("a b"), fingerprint("a b")) == 1
    assert likeness(fingerprint(""), fingerprint("a b")) == likeness(fingerprint("a"), fingerprint("b")) == 0


def test_mix_meets_the_targets_and_agrees_with_itself(spark):
    rng = random.Random(4)
    docs = table(spark, odd_texts()[:6] + [sentence(rng, rng.randint(1, 60)) for _ in range(600)],
                 sources=("a", "a", "a", "b", "c", None))
    found = mix_sources(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert rows == {r.doc_id: r for r in mix_sources(docs).collect()}
    sources, taken, target = {r.doc_id: r.source for r in docs.collect()}, Counter(), {}
    for i, r in rows.items():
        assert r.taken == r.size * r.copies <= 3 * r.size
        taken[sources[i]] += r.taken
        target[sources[i]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows.values()))
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows.values())
    assert mix_sources(docs.limit(0)).count() == 0
    loose = loose_ids(spark, [sentence(rng, 20) for _ in range(90)])
    assert mixed_documents(loose).count() == sum(r.copies for r in mix_sources(loose).collect())


def test_documents_are_drawn_as_often_as_their_odds_say(spark):
    # Every source is one trial with the same lengths.  Weights 3 and 1 leave half a source to draw in each.
    lengths, trials = [2, 4, 8, 12, 16, 20, 30, 40, 50, 60] * 3, 400
    rows = [(trial * 100 + at, f"s{trial:03}", " ".join([f"w{trial}x{at}"] * n))
            for trial in range(trials) for at, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mix_sources(docs, weights=(3, 1)).collect()
    drawn = Counter(r.size for r in found if r.taken > r.size * (r.target > r.source_size))
    mean, low, high = sum(lengths) / len(lengths), 0.0, 1e6
    chance = lambda n, scale: scale * n / (n + mean) / (1 + scale * n / (n + mean))
    for _ in range(100):
        middle = (low + high) / 2
        full = sum(n * chance(n, middle) for n in lengths) > sum(lengths) / 2
        low, high = (low, middle) if full else (middle, high)
    for n in set(lengths) - {2, 4, 8}:  # the shortest also fill what longer ones leave
        assert drawn[n] / (3 * trials) == pytest.approx(chance(n, low), abs=0.08)
    assert drawn[60] > drawn[30] > drawn[12]


def test_a_long_document_leaves_no_gap_in_a_small_source(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 2000)] + [sentence(rng, 10) for _ in range(100)] + [sentence(rng, 4000)]
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 102, "small").otherwise("large"))
    for seed in (1, 2, 3):
        rows = [r for r in mix_sources(docs, weights=(9, 1), seed=seed).collect() if r.doc_id < 102]
        assert 0 <= rows[0].target - sum(r.taken for r in rows) < 10
