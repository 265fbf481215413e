"""Work tables of the text operators, kept in the cluster's shared folder.

An intermediate result that several later steps read is written once as
Parquet under ``spark.checkpoint.dir``.  That cuts its lineage: an executor lost
later costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder, in any store Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared work table and return the table."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shards_for(blocks: DataFrame, most: int = 16) -> int:
    """Into how many shards to deal the keys of packed blocks, each of some megabytes of keys.

    A shard is one group in memory.  It gets at most what ``most`` blocks hold, however many there are.
    """
    return max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-blocks.count() // most))
