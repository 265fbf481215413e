"""One odd row must neither end a run nor change or lose another row."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as ReferenceTokenizer

from ratewise.llm.hilbert import write_shards
from ratewise.llm.lines import drop_repeated_lines
from ratewise.llm.mixing import mix_sources, mixed_documents
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import score_quality
from ratewise.llm.simhash import simhash_groups
from ratewise.llm.suffix_tree import score_texts
from ratewise.llm.syncmers import fingerprint_documents
from ratewise.llm.tokens import Tokenizer, default_ranks_path
from ratewise.session import new_work_dir
from tests.llm.rows import loose_ids, odd_texts, sentence, table

LARGE = 1_152_921_504_606_846_977  # no double holds this number


def quality(docs):
    labels = docs.sparkSession.createDataFrame([(LARGE, 1), (LARGE + 2, 0)], "doc_id long, quality int")
    return score_quality(docs, labels)


@pytest.mark.parametrize("operator", [score_texts, quality, simhash_groups, pack_documents, fingerprint_documents])
def test_large_ids_stay_right_beside_missing_ones(spark, operator):
    docs = table(spark, odd_texts()).coalesce(1).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") + LARGE))
    expected = {r.doc_id for r in docs.collect()}
    assert None in expected and {r.doc_id for r in operator(docs).collect()} == expected


def test_long_white_space_is_encoded_like_any_text(spark):
    text = "start" + " " * 1_100_000 + "\n" * 1_100_000 + "end"
    tokenizer = Tokenizer(default_ranks_path())
    ids = ReferenceTokenizer.from_file(tokenizer.vocabulary_path).encode(text, add_special_tokens=False).ids
    assert len(tokenizer.packed_ids(text)) == 4 * len(ids)
    packed = pack_documents(table(spark, ["one", text, None])).groupBy("doc_id").agg(F.sum("length")).collect()
    assert dict(map(tuple, packed))[2] == len(ids) + 1


def test_shards_hold_every_row(spark):
    texts = odd_texts()
    docs, path = loose_ids(spark, texts), f"{new_work_dir(spark, 'test-shards')}/shards"
    write_shards(docs, path, 4)
    written = spark.read.parquet(path)
    assert set(written.columns) == {*docs.columns, "shard"}
    assert Counter(r.text for r in written.collect()) == Counter(texts)


def test_a_column_named_like_the_report_stays(spark):
    docs = table(spark, odd_texts())
    assert [r.removed_chunks for r in drop_repeated_lines(docs, report=None).collect()] == ["c"] * docs.count()


def test_repeated_rows_come_as_often_as_planned(spark):
    rng = random.Random(3)
    docs = table(spark, [sentence(rng, 20) for _ in range(30)], sources=("a", "b"))
    docs = docs.unionByName(docs.where("doc_id < 9")).unionByName(docs.where("doc_id < 9"))
    planned = mix_sources(docs).agg(F.sum("copies")).first()[0]
    assert mixed_documents(docs).count() == planned > 0
