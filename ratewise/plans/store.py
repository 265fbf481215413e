"""Month-partitioned fact stores with keyed upserts.

A fact store is a folder of month versions and a small version table.  Every write
puts the months it changes into a fresh ``version=...`` folder, partitioned by
``month``, and then appends one snapshot to the version table, which names the version
of every month.  Readers use the newest snapshot.  Plain Parquet has no MERGE, so an
upsert rewrites the months it touches:

1. the incoming rows are staged once, which cuts their lineage, and their distinct
   months (a few values per load) become a partition filter on the stored rows;
2. old rows of those months and the new rows are reduced to one row per key,
   newest load winning;
3. the result is written once, as a new version, and the snapshot makes it current.

A run that dies at any point leaves the last snapshot, and with it every row, as it
was; the rerun writes another version.  Reruns with the same input give the same rows.
A store has one writer at a time.  Older versions stay readable until the storage's
own retention removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.calendar import month_start
from ratewise.operators.current import newest_per_key
from ratewise.schemas import COVID_COUNTS, FX_RATES


@dataclass(frozen=True)
class FactKind:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("month", T.DateType())])


RATES = FactKind("fx_rates", FX_RATES, ("country_id", "date"), ("loaded_at", "run_id", "value"))
COUNTS = FactKind("covid_counts", COVID_COUNTS, ("country_name", "date"),
                  ("loaded_at", "run_id", "confirmed", "deaths", "recovered"))


def reduce_facts(df: DataFrame, kind: FactKind) -> DataFrame:
    """One row per key, newest load winning; all fact columns kept."""
    keep = [c for c in kind.columns if c not in kind.keys]
    out = newest_per_key(df, list(kind.keys), list(kind.order), keep)
    return out.select(*kind.columns)


def _with_month(df: DataFrame, kind: FactKind) -> DataFrame:
    return df.select(*kind.columns).withColumn("month", month_start("date"))


SNAPSHOT = "snapshot bigint, months array<struct<month date, version string>>"
SNAPSHOTS_PER_FOLDER = 100  # every snapshot names all months, so readers open the newest folder only


def month_versions(spark: SparkSession, path: str) -> dict:
    """The current version of each stored month; empty before the first write."""
    return _latest_snapshot(spark, path)[1]


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, dict]:
    location = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshots")
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [str(f.getPath()) for f in files.listStatus(location)] if files.exists(location) else []
    for folder in sorted(folders, reverse=True):
        number, months = spark.read.schema(SNAPSHOT).parquet(folder).agg(
            F.max("snapshot"), F.max_by("months", "snapshot")).first()
        if number is not None:  # a write that died may have left an empty folder
            return number, {row["month"]: row["version"] for row in months}
    return 0, {}


def _write_version(spark: SparkSession, rows: DataFrame, path: str, kind: FactKind, keep: bool,
                   emptied: list | None = None) -> None:
    """Write the months of ``rows`` as a new version and make it current.

    Range-partitioning on ``date`` first means each task writes the files of
    one or two months instead of a file into every month; the key and load columns
    behind it let a date with very many rows be split across tasks too.
    With ``keep`` the other months stay as they are, except those of ``emptied``.
    """
    version = uuid.uuid4().hex
    ranged = _with_month(rows, kind).repartitionByRange("date", *kind.keys, *kind.order)
    (ranged.write.option("partitionOverwriteMode", "static").partitionBy("month")
     .parquet(f"{path}/data/version={version}"))
    written = (spark.read.schema(kind.stored_schema).parquet(f"{path}/data/version={version}")
               .select("month").distinct().collect())
    number, months = _latest_snapshot(spark, path)
    kept = {month: name for month, name in months.items() if keep and month not in (emptied or ())}
    months = kept | {r["month"]: version for r in written}
    if None in months:
        raise ValueError("facts without a date can't be stored")
    snapshot = spark.createDataFrame([(number + 1, list(months.items()))], SNAPSHOT)
    snapshot.coalesce(1).write.mode("append").parquet(f"{path}/snapshots/{(number + 1) // SNAPSHOTS_PER_FOLDER:08d}")


def create_store(facts: DataFrame, path: str, kind: FactKind, reduce: bool = False) -> None:
    """Write ``facts`` as the store's whole content (reduced if asked)."""
    rows = reduce_facts(facts, kind) if reduce else facts
    _write_version(facts.sparkSession, rows, path, kind, keep=False)


def read_store(spark: SparkSession, path: str, kind: FactKind) -> DataFrame:
    """The stored facts, with the ``month`` partition column; empty before the first write."""
    months = month_versions(spark, path)
    if not months:
        return spark.createDataFrame([], kind.stored_schema)
    folders = [f"{path}/data/version={version}/month={month.isoformat()}" for month, version in months.items()]
    return (spark.read.schema(kind.stored_schema).option("basePath", f"{path}/data").parquet(*sorted(folders))
            .select(*kind.columns, "month"))


def upsert(spark: SparkSession, path: str, kind: FactKind, new_rows: DataFrame,
           staging: str) -> list:
    """Merge ``new_rows`` into the store, rewriting only their months.

    The rows are staged in a fresh folder under ``staging``, which calls may share.
    Returns the touched months.
    """
    staged = f"{staging}/{uuid.uuid4().hex}"
    _with_month(new_rows, kind).write.parquet(staged)
    new = spark.read.schema(kind.stored_schema).parquet(staged)
    touched = sorted(r["month"] for r in new.select("month").distinct().collect())
    if not touched:
        return []
    old = read_store(spark, path, kind).where(F.col("month").isin(touched))
    merged = reduce_facts(old.drop("month").unionByName(new.drop("month")), kind)
    _write_version(spark, merged, path, kind, keep=True)
    return touched


def months_with_repeats(spark: SparkSession, path: str, kind: FactKind) -> list:
    """Months holding more than one row for some key."""
    stored = read_store(spark, path, kind)
    per_key = stored.groupBy("month", *kind.keys).agg(F.count(F.lit(1)).alias("_n"))
    rows = per_key.where(F.col("_n") > 1).select("month").distinct().collect()
    return sorted(r["month"] for r in rows)


def reconcile(spark: SparkSession, path: str, kind: FactKind) -> list:
    """Collapse repeated loads in place; only months that change are rewritten.

    Returns the rewritten months; a second run rewrites nothing.
    """
    months = months_with_repeats(spark, path, kind)
    if not months:
        return []
    stored = read_store(spark, path, kind).where(F.col("month").isin(months))
    _write_version(spark, reduce_facts(stored.drop("month"), kind), path, kind, keep=True)
    return months


def remove_run(spark: SparkSession, path: str, kind: FactKind, run: int, removed: str) -> list:
    """Take a load run's rows out of the store; returns the rewritten months.

    The rows are kept in the table ``removed`` before the store changes, so a run that dies can
    be repeated; a rerun finds nothing left and changes nothing.  Only months that hold rows
    of the run are read whole and rewritten.
    """
    rows = read_store(spark, path, kind).where(F.col("run_id") == run)
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    rows.where(F.col("month").isin(months)).drop("month").write.mode("overwrite" if months else "append").parquet(removed)
    if months:
        touched = read_store(spark, path, kind).where(F.col("month").isin(months))
        left = touched.where(~F.col("run_id").eqNullSafe(run)).drop("month")
        _write_version(spark, left, path, kind, keep=True, emptied=months)
    return sorted(months)
