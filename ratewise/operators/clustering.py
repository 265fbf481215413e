"""Group currencies whose weekly fluctuation moves alike.

Each code becomes a vector of its weekly spread-over-mean coefficients, one
slot per (year, week) of the data's span.  Vectors are centred and scaled to
unit length, so the squared distance between two codes is ``2 - 2 r`` with
``r`` their correlation; k-means on these vectors therefore groups codes by
correlated movement, which is how pegged or linked currencies show up.
Missing weeks sit at the code's own mean.  Vectors are built with
higher-order array functions in the JVM; k-means runs on Spark ML.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.calendar import week_of_year
from ratewise.functions.numeric import safe_divide
from ratewise.session import new_work_dir

WEEK_SLOTS = 54


def movement_vectors(rates: DataFrame, key: str = "country_id") -> DataFrame:
    """One row per key: ``features`` (unit vector) and ``weeks`` (non-null weeks)."""
    v = F.col("value")
    weekly = (rates.withColumn("_slot", F.year("date") * WEEK_SLOTS + week_of_year("date"))
              .groupBy(key, "_slot")
              .agg(safe_divide(F.max(v) - F.min(v), F.sum(v).cast("double") / F.count(v))
                   .alias("_coef"))
              .where(F.col("_coef").isNotNull()))
    path = f"{new_work_dir(rates.sparkSession, 'weekly-movement')}/weekly"
    weekly.write.parquet(path)
    weekly = rates.sparkSession.read.schema(weekly.schema).parquet(path)
    # The slot range is two numbers; they are fetched once so that the
    # vector length is a constant inside the array expressions below.  The
    # weekly table (one row per key and week) is a stored work table, so the
    # fact reduction behind it runs once for the range, the vectors and k-means.
    lo, hi = weekly.agg(F.min("_slot"), F.max("_slot")).first()
    if lo is None:
        lo = hi = 0
    per_key = weekly.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_coef"))).alias("_m"),
        F.avg("_coef").alias("_mean"),
        F.count(F.lit(1)).alias("weeks"))
    dense = per_key.withColumn(
        "_x", F.transform(F.sequence(F.lit(lo), F.lit(hi)),
                          lambda s: F.coalesce(F.element_at("_m", s), F.col("_mean")) - F.col("_mean")))
    norm = F.sqrt(F.aggregate("_x", F.lit(0.0), lambda acc, x: acc + x * x))
    scaled = dense.withColumn("_norm", norm).withColumn(
        "_u", F.transform("_x", lambda x: F.when(F.col("_norm") > 0, x / F.col("_norm"))
                          .otherwise(F.lit(0.0))))
    return scaled.select(key, array_to_vector("_u").alias("features"), "weeks")


def cluster_movement(rates: DataFrame, k: int = 8, seed: int = 7,
                     key: str = "country_id") -> DataFrame:
    """Cluster label per key; codes in one cluster move alike week to week."""
    vectors = movement_vectors(rates, key)
    if vectors.isEmpty():
        return rates.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("weeks")).limit(0)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    out = model.transform(vectors)
    return out.select(key, F.col("cluster").cast("int"), F.col("weeks").cast("bigint"))
