"""Reading the fact, dimension and document tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.schemas import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]
