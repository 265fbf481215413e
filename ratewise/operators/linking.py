"""Linking misspelt country names to the dimension.

Names within two edits of each other share a text that both give when at most two of their
letters are left out, so a join on those texts finds nearly every name's country at once,
however many countries there are.  The others are compared with few countries too.  Each edit
changes at most two of a name's letter pairs, so a country within ``NEAR`` edits shares one of
the name's ``2 * NEAR + 1`` rarest pairs.  Only names without such a country go on: they are
compared with the countries whose length allows for a nearer match than the one found so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.text import match_form
from ratewise.session import new_work_dir

NEAR = 3
LONGEST = 40  # letters; the shortened texts of longer names would be too many
DEALS = 16


def letter_pairs(form: str) -> Column:
    """A name's distinct neighbouring letters, with marks for both ends."""
    marked = F.concat(F.lit("\x02"), form, F.lit("\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(form) + 1), lambda i: F.substring(marked, i, F.lit(2))))


def shortened(form: str, letters: int) -> Column:
    """A name and all that is left of it without one letter, or without up to ``letters`` letters."""
    texts = F.array(form)
    for _ in range(letters):
        texts = F.array_distinct(F.flatten(F.transform(texts, lambda text: F.concat(F.array(text), F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))))
    return texts


def _stored(df: DataFrame) -> DataFrame:
    """Keep a result that several steps read in a work table."""
    path = f"{new_work_dir(df.sparkSession, 'names')}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _candidates(asked: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """Join names and countries on a key with few values, each dealt to several tasks."""
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = asked.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    places = places.withColumn("deal", F.pmod(F.xxhash64("known"), F.lit(DEALS)).cast("int"))
    return asked.repartition(tasks, key, "deal").join(places.repartition(tasks, key, "deal"), [key, "deal"])


def _nearest(pairs: DataFrame) -> DataFrame:
    """Of each name's candidates the one with the fewest edits, then the first in code point order."""
    return pairs.groupBy("form").agg(F.min(F.struct(
        F.levenshtein("form", "known").alias("edits"), "known")).alias("best"))


def link_names(covid_counts: DataFrame, currency_dim: DataFrame) -> DataFrame:
    """For each case country that the dimension lacks, the country it most likely misspells.

    One row per match form: ``name_form, country, edits, rows``.  ``edits`` counts the letters to
    insert, delete or replace; ``country`` is the first spelling of the nearest country, null
    only if the dimension names none.  ``rows`` counts the case rows with this form.
    """
    known = _stored(currency_dim.where(F.col("country").isNotNull())
                    .groupBy(match_form("country").alias("form")).agg(F.min("country").alias("country")))
    # Match forms are costly, so each spelling gets its own once instead of once a row.
    spellings = covid_counts.where(F.col("country_name").isNotNull()).groupBy("country_name").agg(F.count(F.lit(1)).alias("rows"))
    unknown = _stored(spellings.groupBy(match_form("country_name").alias("form")).agg(F.sum("rows").alias("rows"))
                      .join(known, "form", "left_anti"))

    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known, left, answers = known.repartition(tasks), unknown.select("form").repartition(tasks), []
    for edits in (1, 2):
        asked = left.where(F.length("form") <= LONGEST).select("form", F.explode(shortened("form", edits)).alias("text"))
        texts = known.where(F.length("form") <= LONGEST + edits).select(
            F.col("form").alias("known"), F.explode(shortened("form", edits)).alias("text"))
        answers.append(_stored(_nearest(asked.join(texts, "text")).where(F.col("best.edits") <= edits)))
        left = _stored(left.join(answers[-1], "form", "left_anti")).repartition(tasks)
    answers.append(_search_far(left, known))
    best = answers[0].unionByName(answers[1]).unionByName(answers[2])
    return (unknown.join(best, "form", "left")
            .select("form", "rows", F.col("best.known").alias("known"), F.col("best.edits").alias("edits"))
            .join(known.withColumnRenamed("form", "known"), "known", "left")
            .select(F.col("form").alias("name_form"), "country", "edits", "rows"))


def _search_far(names: DataFrame, known: DataFrame) -> DataFrame:
    """The nearest country of each name, however far away."""
    unknown = names.withColumn("pairs", letter_pairs("form"))
    places = known.select(F.explode(letter_pairs("form")).alias("pair"), F.col("form").alias("known"))
    uses = places.groupBy("pair").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("form").orderBy(F.coalesce("uses", F.lit(0)), "pair")
    asked = (unknown.select("form", F.explode("pairs").alias("pair")).join(uses, "pair", "left").withColumn("_rank", F.row_number().over(rarest))
             .where(F.col("_rank") <= 2 * NEAR + 1))
    near = _nearest(_candidates(asked.select("form", "pair"), places, "pair"))

    # A name with few letter pairs may share none with an equally near country.
    settled = F.coalesce((F.col("best.edits") <= NEAR) & (F.size("pairs") > 2 * F.col("best.edits")), F.lit(False))
    first = _stored(unknown.join(near, "form", "left").select("form", "best", settled.alias("settled")))
    sizes = known.select(F.col("form").alias("known"), F.length("form").alias("size"))
    reach = F.coalesce("best.edits", sizes.agg(F.max("size")).scalar() + F.length("form"))
    far = _nearest(_candidates(first.where("not settled").select("form", F.explode(F.sequence(
        F.greatest(F.length("form") - reach, F.lit(0)), F.length("form") + reach)).alias("size")), sizes, "size"))
    return first.where("settled").select("form", "best").unionByName(far)
