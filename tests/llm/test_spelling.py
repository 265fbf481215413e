"""Near words and their forms must equal those found by comparing all words."""

import random
import re
from collections import Counter

from ratewise.llm.spelling import spelling_variants
from tests.llm.rows import odd_texts, table


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(60)]
    words += ["a" * n for n in (7, 8, 9, 39, 40, 41, 42)] + ["ab" * 30, "ab" * 29 + "b", "ab" * 15 + "b" + "ab" * 14 + "a"]
    texts = [" ".join(w for w in rng.choices(words, k=40)) for _ in range(30)] + odd_texts()
    texts += [" ".join([common] * 60 + [common[:-1] + "z"] * 2) for common in ("wonderful", "wonderfulz")]
    texts += ["WONDERFUL-wonderfulzz3wonderfulzz"] + [" ".join(words)] * 2
    uses = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
                   for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in uses.items() if n > 1 and len(w) > 6}
    others = {w: [v for v in uses if near(w, v)] for w in uses}
    form = {w: min(vs, key=lambda v: (-uses[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in form.items() if uses[v] >= 10 * uses[w]}

    def root(word):
        return root(form[word]) if word in form else word

    found = {tuple(r) for r in spelling_variants(table(spark, texts)).collect()}
    assert found == {(w, form.get(w), root(w), n, len(others[w]), uses.get(form.get(w))) for w, n in uses.items()}
    assert any(root(w) != form[w] for w in form) or len(form) > 1


def test_tables_without_words(spark):
    assert spelling_variants(table(spark, [None, "", "one two"])).count() == 0
    assert spelling_variants(table(spark, ["a"]).limit(0)).count() == 0
