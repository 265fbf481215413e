"""Small made-up document tables for the text operators' tests."""

import random

from pyspark.sql import functions as F

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, copies int, size string, row int, "
          "content_key string, document string, removed string, removed_chunks string")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def table(spark, texts, sources=("a", "b", None)):
    """Documents 1, 2, ... with these texts, and extra columns that clash with common names."""
    rows = [(i, t, None if i % 5 == 0 else "en", sources[i % len(sources)], None if t is None else len(t), i, "x", 7,
             "k", "d", "r", "c")
            for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def loose_ids(spark, texts):
    """A table where every third document has no id and the others share ids in pairs."""
    docs = table(spark, texts)
    return docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.floor(F.col("doc_id") / 3)))


def odd_texts(seed: int = 1) -> list:
    """Null, empty, blank, one-word, repeated, accented and very long texts beside ordinary ones."""
    rng = random.Random(seed)
    long_text = "\n".join(sentence(rng, 12) for _ in range(800))
    plain = ["\n".join(sentence(rng, rng.randint(3, 20)) for _ in range(rng.randint(1, 8))) for _ in range(25)]
    return [None, "", " \n\t ", "word", "word", "Ünï cödé ñandú  zwei\r\nZeilen ", long_text, long_text + " end",
            "same same same same same same same same", *plain, plain[3], plain[3], plain[4] + " more"]
