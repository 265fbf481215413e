"""Document quality as a generalised additive model with pairwise interactions.

Each text becomes a few shape statistics, binned by their quantiles.  Boosting visits
the statistics in turn; each visit fits a shallow tree to the current error and adds it
to that statistic's lookup table, so no statistic can hide behind another.  The pairs
that explain most of what remains get two-dimensional tables the same way.  A score is
a sum of table entries, one per statistic and pair, which can be read and checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ratewise.llm.samples import bounded_sample
from ratewise.llm.selection import content_key, id_text, whole_rows, with_long_ids
from ratewise.llm.storage import stored

FEATURES = ("log_bytes", "letters", "upper_case", "digits", "prose_marks", "symbols", "pipes", "exclaims",
            "non_ascii", "word_length", "distinct_words", "repeated_words", "short_words", "symbol_words",
            "words_per_line", "distinct_lines")

_CLASS = np.zeros((256, 8), bool)  # byte classes, in the order that text_shape reads them
_CLASS[ord("a"):ord("z") + 1, 0] = _CLASS[ord("A"):ord("Z") + 1, 0] = _CLASS[128:, 0] = True
_CLASS[ord("A"):ord("Z") + 1, 1] = True
_CLASS[ord("0"):ord("9") + 1, 2] = True
_CLASS[[ord(c) for c in ".,;:'\"-()?"], 3] = True
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~"], 4] = True
_CLASS[ord("|"), 5] = _CLASS[ord("!"), 6] = True
_CLASS[128:, 7] = True


def text_shape(text: str | None) -> list[float]:
    """The FEATURES of one whole text; an empty or null text is all zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    shares = (np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS) / (len(raw) - raw.count(b" "))
    lines = raw.split(b"\n")
    return [np.log(len(raw)), *shares, sum(map(len, words)) / len(words), len(set(words)) / len(words),
            sum(map(eq, words, words[1:])) / len(words), sum(len(w) < 4 for w in words) / len(words),
            sum(not w[-1:].isalnum() for w in words) / len(words),
            len(words) / len(lines), len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` adds one entry of each."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray  # feature, bin
    pairs: dict[tuple[int, int], np.ndarray]  # bin of the first, bin of the second

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + sum(self.single[i][bins[:, i]] for i in range(bins.shape[1]))
        return total + sum((table[bins[:, i], bins[:, j]] for (i, j), table in self.pairs.items()), 0.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good label for each row of features."""
        return 1 / (1 + np.exp(-self.margin(self.bins(rows))))


def _leaf(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return errors / (weights + 1.0)


def _tree(errors: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a shallow tree fitted to summed errors and weights."""
    if depth and len(errors) > 1:
        left, left_weight = np.cumsum(errors)[:-1], np.cumsum(weights)[:-1]
        right, right_weight = errors.sum() - left, weights.sum() - left_weight
        gain = left ** 2 / (left_weight + 1) + right ** 2 / (right_weight + 1)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > errors.sum() ** 2 / (weights.sum() + 1) + 1e-9:
            return np.concatenate([_tree(errors[:cut], weights[:cut], depth - 1),
                                   _tree(errors[cut:], weights[cut:], depth - 1)])
    return np.full(len(errors), _leaf(errors.sum(), weights.sum()))


def _pair_tree(errors: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut on each axis, the best of all: four leaves, and the error they explain."""
    def corners(table):
        low = table.cumsum(0).cumsum(1)[:-1, :-1]
        top, side = table.sum(1).cumsum()[:-1, None], table.sum(0).cumsum()[None, :-1]
        return low, top - low, side - low, table.sum() - top - side + low
    parts = list(zip(corners(errors), corners(weights)))
    gain = sum(e ** 2 / (w + 1) for e, w in parts)
    at = np.unravel_index(gain.argmax(), gain.shape)
    ll, lh, hl, hh = (_leaf(e[at], w[at]) for e, w in parts)
    low_row = np.arange(errors.shape[0])[:, None] <= at[0]
    low_column = np.arange(errors.shape[1])[None, :] <= at[1]
    return np.where(low_row, np.where(low_column, ll, lh), np.where(low_column, hl, hh)), float(gain[at])


def fit_additive(rows: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150,
                 pairs: int = 5, rate: float = 0.2) -> AdditiveModel:
    """Cyclic boosting of per-feature tables, then of the strongest pairs' tables."""
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, bins + 1)[1:-1])) for i in range(rows.shape[1])]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((rows.shape[1], bins)), {})
    binned = model.bins(rows)
    margin = np.full(len(rows), model.base)

    def sums(places, size):
        chance = 1 / (1 + np.exp(-margin))
        return (np.bincount(places, labels - chance, size), np.bincount(places, chance * (1 - chance), size))

    for _ in range(rounds):
        for i in range(rows.shape[1]):
            step = rate * _tree(*sums(binned[:, i], bins))
            model.single[i] += step
            margin += step[binned[:, i]]
    places = {(i, j): binned[:, i] * bins + binned[:, j] for i, j in combinations(range(rows.shape[1]), 2)}
    square = lambda pair: [s.reshape(bins, bins) for s in sums(places[pair], bins * bins)]
    strongest = sorted(places, key=lambda pair: -_pair_tree(*square(pair))[1])[:pairs]
    model.pairs = {pair: np.zeros((bins, bins)) for pair in strongest}
    for _ in range(rounds // 3):
        for pair in strongest:
            step = rate * _pair_tree(*square(pair))[0]
            model.pairs[pair] += step
            margin += step.ravel()[places[pair]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5,
                  training_rows: int = 20_000) -> DataFrame:
    """One row ``(doc_id, held_out, score, predicted, content_key)`` per document.

    ``score`` is the probability of quality label 1, from the text alone.  The model
    learns from labelled documents whose ``crc32`` of the id is not divisible by
    ``folds``; the others are ``held_out``.  At most ``training_rows`` of them are used,
    those with the lowest hash of id and text, which bounds the fit on the driver whatever the
    corpus holds.  Null labels teach nothing, and of several labels for one id the
    highest counts.  Without any labels all scores are 0.5.  Null and empty texts get
    the score of a text without words; repeated rows come back repeated.
    """
    def shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "content_key"]].assign(shape=[text_shape(t) for t in batch["text"]])

    described = stored(with_long_ids(docs.select(id_text(), "text", content_key().alias("content_key")).mapInPandas(
        shapes, "doc_id string, content_key long, shape array<double>")), "text-shapes")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    known = (labels.where("quality is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality")))
    sample = bounded_sample(described.where(~held_out).join(known, "doc_id"), ["doc_id", "content_key"], training_rows)
    model = fit_additive(np.stack(sample["shape"].tolist()), sample["quality"].to_numpy(float)
                         ) if len(sample) else None

    @F.pandas_udf("double")
    def score(shape: pd.Series) -> pd.Series:
        if model is None or not len(shape):
            return pd.Series(np.full(len(shape), 0.5))
        return pd.Series(model.score(np.stack(shape.tolist())))

    return (described.select("doc_id", "content_key", held_out.alias("held_out"), score("shape").alias("score"))
            .select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                    "content_key"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that the model doesn't reject, with their columns unchanged."""
    bad = score_quality(docs, labels, threshold).where("predicted = 0").select("content_key")
    return whole_rows(docs).join(bad, "content_key", "left_anti").select("document.*")
