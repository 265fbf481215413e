"""Small stored summaries per month that answer for the whole fact history.

Each summary table is partitioned by month.  A load rewrites only the months it touched, and
reports merge the summaries instead of reading the facts:

* weekly extremes, sums and counts per code merge into the weekly fluctuation ranking;
* a theta sketch of each month's codes tells which codes came and went between any two months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.calendar import month_start, week_of_year
from ratewise.functions.numeric import safe_divide
from ratewise.operators.current import current_rates
from ratewise.operators.fluctuation import rank_weeks
from ratewise.plans import store

SKETCH_SIZE = 14  # 2**14 codes are counted exactly, more within about 1%


def _facts(spark: SparkSession, fact_store: str, months: list | None) -> DataFrame:
    """The stored rates of the given months; all for ``None``.  The scan reads no other month."""
    facts = store.read_store(spark, fact_store, store.RATES)
    return facts if months is None else facts.where(F.col("month").isin(months))


def _write(summary: DataFrame, path: str) -> None:
    (summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def refresh_weekly_summary(spark: SparkSession, fact_store: str, path: str, months: list | None = None) -> None:
    """Summarise the given months of the store anew, or all of them."""
    v = F.col("value")
    rates = current_rates(_facts(spark, fact_store, months).drop("month"))
    _write(rates.groupBy("country_id", week_of_year("date").alias("week_num"), month_start("date").alias("month")).agg(
        F.max(v).alias("highest"), F.min(v).alias("lowest"), F.sum(v).alias("total"), F.count(v).alias("observations")), path)


def weekly_ranking(spark: SparkSession, path: str) -> DataFrame:
    """The weekly fluctuation ranking, merged from the stored summary."""
    merged = spark.read.parquet(path).groupBy("country_id", "week_num").agg(safe_divide(
        F.max("highest") - F.min("lowest"), F.sum("total").cast("double") / F.sum("observations")).alias("delta_coef"))
    return rank_weeks(merged)


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The codes whose place within a week differs, or that had none before."""
    def side(ranking: DataFrame, name: str) -> DataFrame:
        return ranking.select("country_id", "week_num", F.col("place").alias(f"place_{name}"),
                              F.col("delta_coef").alias(f"coef_{name}"))

    return (side(after, "after").join(side(before, "before"), ["country_id", "week_num"], "left")
            .where(~F.col("place_after").eqNullSafe(F.col("place_before")))
            .select("country_id", "week_num", "place_before", "place_after", "coef_before", "coef_after"))


def refresh_code_sketches(spark: SparkSession, fact_store: str, path: str, months: list | None = None) -> None:
    """Sketch the codes of the given months anew, or of all of them."""
    _write(_facts(spark, fact_store, months).groupBy("month").agg(
        F.theta_sketch_agg("country_id", SKETCH_SIZE).alias("codes")), path)


def codes_between_months(spark: SparkSession, path: str) -> DataFrame:
    """For every two months with rates, about how many codes the later one gained and lost."""
    sketches = spark.read.parquet(path).select(F.col("month").cast("date").alias("month"), "codes")
    first = sketches.agg(F.min("month")).scalar()
    later = sketches.where(F.col("month") > first).select(
        F.col("month").alias("to_month"), F.col("codes").alias("to_codes"),
        F.explode(F.sequence(first, F.add_months("month", -1), F.expr("interval 1 month"))).alias("from_month"))
    earlier = sketches.select(F.col("month").alias("from_month"), F.col("codes").alias("from_codes"))
    return later.join(earlier, "from_month").select(
        "from_month", "to_month", F.theta_sketch_estimate(F.theta_difference("to_codes", "from_codes")).alias("gained"),
        F.theta_sketch_estimate(F.theta_difference("from_codes", "to_codes")).alias("lost"))
