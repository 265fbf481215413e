"""Staging fact rows as headerless CSV and bulk-loading them into a typed table.

The staged format: columns in fact order, no header, comma separated, LF
line ends, quotes only where needed and doubled inside, ``NULL`` for a null,
dates as ``YYYY-MM-DD`` and values as plain decimals (Spark renders a
decimal cast to text without exponent notation, e.g. ``0.000000000001``).

The loader reads with an explicit schema and ``lineSep='\\n'``; a stray
blank or carriage-return line (as left by a file reset on another system)
yields an all-empty record, which is dropped instead of loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_STAGE_SCHEMA = T.StructType([
    T.StructField("country_id", T.StringType()),
    T.StructField("value", T.DecimalType(24, 12)),
    T.StructField("date", T.DateType()),
])

CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "nullValue": "NULL",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def plain_decimal(c) -> F.Column:
    """Decimal as plain text: no exponent, trailing zeros of the scale kept."""
    return F.col(c).cast("string")


def stage_csv(rows: DataFrame, folder: str, schema: T.StructType = RATE_STAGE_SCHEMA) -> None:
    """Write ``rows`` (projected on ``schema``'s columns) as staged CSV into ``folder``."""
    out = rows.select(*[plain_decimal(f.name).alias(f.name)
                        if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                        for f in schema.fields])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def bulk_load(spark: SparkSession, folder: str, table: str,
              schema: T.StructType = RATE_STAGE_SCHEMA) -> DataFrame:
    """Load staged CSV from ``folder`` into a Parquet table at ``table``; returns it."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "PERMISSIVE").csv(folder)
    first = schema.fields[0].name
    stray = F.coalesce(F.regexp_replace(F.col(first), "[\\r ]", ""), F.lit("")) == ""
    for f in schema.fields[1:]:
        stray = stray & F.col(f.name).isNull()
    raw.where(~stray).write.mode("overwrite").parquet(table)
    return spark.read.schema(schema).parquet(table)
