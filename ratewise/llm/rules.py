"""Quality rules: a decision list learnt from labelled documents.

Sequential covering grows one rule at a time: a conjunction of thresholds on text statistics,
extended by the condition that gains most until it covers no good document.  A third of the
sample, unseen while growing, then prunes it from the end and decides whether it stands.
What a rule covers is set aside and the next one is grown, until none stands.  The list
becomes one conditional Spark expression that anyone can read, check and change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ratewise.llm.samples import bounded_sample
from ratewise.llm.selection import content_key
from ratewise.llm.storage import stored

SPACE, SYMBOLS, MARKS = b" \t\n\v\f\r", b"#*$%&|<>", b"!?"
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_marks", "n_upper", "n_digits")
RATIOS = {  # statistic: its two counts
    "symbols_per_word": ("n_symbols", "n_words"), "marks_per_word": ("n_marks", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"), "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "distinct_share": ("n_distinct", "n_words"), "word_length": ("word_chars", "n_words"),
    "upper_share": ("n_upper", "word_chars"), "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines")}


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words lie in a window of words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    codes, kinds = ids, len(numbers)
    for step in range(1, window):
        if kinds * len(numbers) >= 1 << 63:  # number the codes anew before they overflow
            codes, kinds = np.unique(codes, return_inverse=True)[1], len(codes)
        codes, kinds = codes[:-1] * len(numbers) + ids[step:], kinds * len(numbers)
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    return int((covered.cumsum() > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text; a null text has none."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), [line for line in raw.split(b"\n") if line.strip()]
    count = lambda characters: len(raw) - len(raw.translate(None, characters))
    return (len(words), len(text) - count(SPACE), count(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(set(words)), count(MARKS), count(UPPER), count(DIGITS))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


def _conditions(rows: np.ndarray, names: list[str], steps: int) -> tuple[list[Condition], np.ndarray]:
    """All threshold conditions worth a look, halfway between two values seen, and which rows meet them."""
    found, met = [], []
    for i, name in enumerate(names):
        values = np.unique(rows[:, i])
        at = np.unique(np.searchsorted(values, np.quantile(rows[:, i], np.linspace(0, 1, steps + 1)[:-1], method="lower")))
        for threshold in (values[at[at + 1 < len(values)]] + values[at[at + 1 < len(values)] + 1]) / 2:
            above = rows[:, i] > threshold
            found += [Condition(name, True, float(threshold)), Condition(name, False, float(threshold))]
            met += [above, ~above]
    return found, np.stack(met) if met else np.empty((0, len(rows)), bool)


def learn_rules(rows: np.ndarray, bad: np.ndarray, names: list[str], least_right: float = 0.9, least_covered: int = 5,
                most_conditions: int = 4, steps: int = 64) -> list[list[Condition]]:
    """The ordered rules that reject bad rows; a row that none covers is kept.

    A rule stands if at least ``least_right`` of the unseen rows it covers are bad, and it
    covers ``least_covered`` of them or more.
    """
    conditions, met = _conditions(rows, names, steps)
    unseen = np.arange(len(rows)) % 3 == 2
    left, rules = np.ones(len(rows), bool), []
    while conditions and (left & bad & ~unseen).any():
        covered, rule = left.copy(), []
        while len(rule) < most_conditions and (covered & ~bad & ~unseen).any():
            good = met[:, covered & ~bad & ~unseen].sum(1)
            wrong = met[:, covered & bad & ~unseen].sum(1)
            before = (covered & bad & ~unseen).sum() / (covered & ~unseen).sum()
            gain = wrong * (np.log2(np.maximum(wrong, 1) / np.maximum(wrong + good, 1)) - np.log2(before))
            best = int(gain.argmax())
            if gain[best] <= 1e-9:
                break
            rule.append(best)
            covered &= met[best]
        worth = []
        for length in range(1, len(rule) + 1):
            inside = left & unseen & met[rule[:length]].all(0)
            wrong = (inside & bad).sum()
            worth.append(((2 * wrong - inside.sum()) / max(inside.sum(), 1), -length, wrong / max(inside.sum(), 1), wrong))
        if not worth:
            break
        _, length, right, wrong = max(worth)
        if right < least_right or wrong < least_covered:
            break
        rule = rule[:-length]
        rules.append([conditions[i] for i in rule])
        left &= ~met[rule].all(0)
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as a Spark expression: the number of the first rule that rejects a row, else null."""
    decision = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        covers = F.lit(True)
        for condition in rule:
            covers = covers & condition.column()
        decision = F.when(covers, number).otherwise(decision)
    return decision


def screen_documents(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """One row per document with its counts and whether it passes the quality rules.

    Columns: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, rule, reason, content_key``.  ``base_failed`` marks texts of fewer than 10 words, or
    with over 20% of them in repeated windows of 5 words.  The others are kept unless a learnt
    ``rule`` rejects them; ``reason`` spells it out.  The rules are learnt from ``labels.quality``
    of at most ``training_rows`` documents, those with the lowest hash of id and text.  Null
    labels teach nothing, of several labels for one id the highest counts, and without bad
    labels there are no rules.  A null text has no words; repeated rows come back repeated.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS, index=batch.index)
            yield pd.concat([batch[["doc_id", "content_key"]], counts], axis=1)

    own = docs.schema["doc_id"].dataType
    counted = stored(docs.select(F.col("doc_id").cast("string").alias("doc_id"), content_key().alias("content_key"), "text")
                     .mapInPandas(count, "doc_id string, content_key long, " + ", ".join(f"{c} long" for c in COUNTS)),
                     "text-counts")
    described = counted.select("*", *[F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name)
                                      for name, (a, b) in RATIOS.items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = (labels.where("quality is not null").groupBy(F.col("doc_id").cast("string").alias("doc_id"))
             .agg(F.max("quality").alias("quality")))
    sample = bounded_sample(described.where(~failed).join(known, "doc_id").select("doc_id", "content_key", *RATIOS, "quality"),
                            ["doc_id", "content_key"], training_rows)
    rules = learn_rules(sample[list(RATIOS)].to_numpy(float), sample["quality"].to_numpy() == 0, list(RATIOS)) if len(sample) else []
    reasons = F.array(*[F.lit(" and ".join(map(str, rule))) for rule in rules]).cast("array<string>")
    return (described.withColumn("base_failed", failed).withColumn("rule", F.when(~failed, verdict(rules)))
            .select(F.col("doc_id").cast(own).alias("doc_id"), *COUNTS[:5], "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
                    F.get(reasons, F.col("rule") - 1).alias("reason"), "content_key"))
