import random
import re
from collections import Counter

import numpy as np

from ratewise.llm.rules import learn_rules, screen_documents
from tests.llm.rows import loose_ids, odd_texts, sentence, table

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    uses, covered, lines = Counter(windows), set(), [line for line in (text or "").split("\n") if re.search(WORD, line)]
    for i, window in enumerate(windows):
        if uses[window] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_ones_and_bad_documents_go(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 40) if i % 3 else "## ".join(sentence(rng, 40).split()) for i in range(1, 301)]
    texts += odd_texts() + ["a b c d e " * 3 + sentence(rng, 30), "x\ny\nx\n\n\ny\r\n" + sentence(rng, 20)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(1, 301)] + [(301, None, 1)],
                                   "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in screen_documents(docs, labels).collect()}
    for i, text in enumerate(texts, 1):
        counts, row = plain_counts(text), found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    assert all(found[i].kept == (i % 3 > 0) for i in range(1, 301))
    assert found[3].reason.startswith("symbols_per_word >")
    assert all(r.kept != r.base_failed for r in screen_documents(docs, labels.limit(0)).collect())
    assert screen_documents(docs.limit(0), labels).count() == 0
    assert screen_documents(loose_ids(spark, texts), labels).count() == len(texts)


def test_rules_combine_conditions_and_leave_good_rows():
    rng = np.random.default_rng(1)
    rows = rng.random((3_000, 3))
    bad = (rows[:, 0] > 0.7) & (rows[:, 1] <= 0.4)
    rules = learn_rules(rows, bad, ["a", "b", "c"])
    caught = np.zeros(len(rows), bool)
    for rule in rules:
        met = np.ones(len(rows), bool)
        for condition in rule:
            value = rows[:, "abc".index(condition.statistic)]
            met &= value > condition.threshold if condition.above else value <= condition.threshold
        caught |= met
    assert {c.statistic for c in rules[0]} == {"a", "b"}
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).sum() < 0.02 * bad.sum()
    assert learn_rules(rows, np.zeros(len(rows), bool), ["a", "b", "c"]) == []
