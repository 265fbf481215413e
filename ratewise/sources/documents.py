"""Landed feed documents: validation, parsing and flattening.

A rate fetch is *good* when its status is 200 and its body is a JSON object
whose ``rates`` member is an object; a case fetch is good when the body is a
JSON object with a ``results`` array.  Bodies are parsed once with
``from_json`` into variants, which keep every JSON value's type and all digits of
a number, so that numbers, quoted numbers, booleans and JSON null are told apart:

* a rate value is the JSON number or quoted decimal text, cast to
  DECIMAL(24,12) (rounded half away from zero); anything else is null;
* a count is a JSON integer or quoted integer text; anything else is null;
* a case date is the first 10 characters of ``date.iso`` read as a date,
  with no time-zone shift.

Case records are screened by name: a record is kept when its name is a
non-empty string that does not start with a decimal digit, has fewer than 50
characters and is not exactly 'Confirmed cases' (case-sensitive).  One
markup-polluted spelling is repaired.  Rejected records carry a reason, so
the audit can report them.

Parsing is a per-row expression: each document is parsed by the task that
reads it, and the parallelism comes from the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.schemas import RATE_VALUE

# Names the case feed sends polluted with wiki markup, and their repairs.
REPAIRED_NAMES = {"Varnessé{{note|a}}\n{{list|style=none": "Varnessé"}

# A record name exactly equal to this is a header row, not a country.
HEADER_NAME = "Confirmed cases"

MAX_NAME_CHARS = 50

REJECT_REASONS = ("missing", "empty", "digit", "too_long", "confirmed_cases", "bad_date")

_INTEGER_TEXT = r"^-?[0-9]+$"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _dedupe_last_wins(rates: Column) -> Column:
    """Map entries with repeated names collapsed to their last occurrence.

    JSON objects may repeat a member; the parsed map keeps every occurrence
    in document order.  When a document has no repeats (the common case) the
    entries pass through; otherwise they are sorted by (name, -position) and
    the first entry of each name is kept, which costs O(n log n) per document.
    """
    entries = F.map_entries(rates)
    tagged = F.transform(entries, lambda e, i: F.struct(
        e["key"].alias("k"), (-i).alias("o"), e["value"].alias("v")))
    ordered = F.array_sort(tagged)
    firsts = F.filter(ordered, lambda x, j: (j == 0) | (
        F.get(ordered, j - 1)["k"] != x["k"]))
    deduped = F.transform(firsts, lambda x: F.struct(x["k"].alias("key"), x["v"].alias("value")))
    no_repeats = F.size(F.array_distinct(F.map_keys(rates))) == F.size(rates)
    return F.when(no_repeats, entries).otherwise(deduped)


def _is_type(value: Column, *names: str) -> Column:
    """Whether a variant holds one of these types, whatever a decimal's digits."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0).isin(*names)


def rate_value(value: Column) -> Column:
    """JSON number or quoted decimal text to DECIMAL(24,12); else null."""
    return F.when(_is_type(value, "BIGINT", "DECIMAL", "DOUBLE", "STRING"),
                  F.try_variant_get(value, "$", RATE_VALUE.simpleString()))


def _json_object(body: str, fields: str) -> Column:
    """The body's fields if it is one whole JSON object, else null.

    The parser stops after the first value.  Inside brackets, text behind the
    object breaks the array and a second value lengthens it.
    """
    parsed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<struct<{fields}>>")
    return F.when((F.size(parsed) == 1) & F.col(body).rlike(r"\}\s*$"), parsed[0])


def fetch_ok(status: str = "status", body: str = "body") -> Column:
    return (F.col(status) == 200) & F.col(body).isNotNull()


def computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Select columns so that a later filter on one of them doesn't work them out a second time."""
    return df.select(F.inline_outer(F.array(F.struct(*columns))))


def with_rate_payload(docs: DataFrame) -> DataFrame:
    """Add ``entries`` (code and decimal rate, null unless good) and ``good`` to rate fetches.

    Filtering directly on ``good`` would copy the parse into the filter;
    callers explode ``entries`` or filter after a shuffle instead.
    """
    payload = _json_object("body", "rates: map<string, variant>")
    ok = F.coalesce(fetch_ok(), F.lit(False))
    parsed = docs.withColumn("_rates", F.when(ok, F.transform_values(
        payload["rates"], lambda _, value: rate_value(value))))
    return (parsed.withColumn("good", ok & F.col("_rates").isNotNull())
                  .withColumn("entries", _dedupe_last_wins(F.col("_rates")))
                  .drop("_rates"))


def rate_rows(docs: DataFrame) -> DataFrame:
    """One row per rates member of every good fetch, dated by the requested day.

    Fetches that are not good have null entries and give no row.  The filter on the
    key comes after the explode: one on the entries would parse each body again.
    """
    parsed = with_rate_payload(docs)
    flat = parsed.select("fetch_id", "feed", "feed_date", "fetched_at",
                         F.inline_outer("entries")).where(F.col("key").isNotNull())
    return flat.select(
        "fetch_id", "feed", F.col("key").alias("country_id"), "value",
        F.col("feed_date").alias("date"), "fetched_at")


def as_fact_rows(rows: DataFrame) -> DataFrame:
    """Parsed rate rows in the fact layout: run_id is the fetch, loaded_at its time."""
    return rows.select("country_id", "value", "date",
                       F.col("fetch_id").alias("run_id"),
                       F.col("fetched_at").alias("loaded_at"))


def _case_record(record: Column) -> Column:
    """A record's fields as text; a name that is no JSON string is null."""
    name = F.try_variant_get(record, "$.countryName", "variant")
    text = lambda path: F.try_variant_get(record, path, "string")
    return F.struct(F.when(_is_type(name, "STRING"), text("$.countryName")).alias("countryName"),
                    text("$.cases").alias("cases"), text("$.deaths").alias("deaths"),
                    text("$.recovered").alias("recovered"),
                    F.struct(text("$.date.iso").alias("iso")).alias("date"))


def with_case_payload(docs: DataFrame) -> DataFrame:
    """Add ``results`` (parsed records, null unless good) and ``good`` to case fetches."""
    payload = _json_object("body", "results: array<variant>")
    ok = F.coalesce(fetch_ok(), F.lit(False))
    parsed = docs.withColumn("results", F.when(ok, F.transform(payload["results"], _case_record)))
    return parsed.withColumn("good", ok & F.col("results").isNotNull())


def count_value(text: Column) -> Column:
    """JSON integer or quoted integer text to BIGINT; else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def name_reason(name: Column) -> Column:
    """Why a record name is rejected, or null when it is kept."""
    return (F.when(name.isNull(), F.lit("missing"))
             .when(name == "", F.lit("empty"))
             .when(name.rlike(r"^\p{Nd}"), F.lit("digit"))
             .when(F.length(name) >= MAX_NAME_CHARS, F.lit("too_long"))
             .when(name == HEADER_NAME, F.lit("confirmed_cases")))


def repaired_name(name: Column) -> Column:
    out = name
    for bad, good in REPAIRED_NAMES.items():
        out = F.when(name == bad, F.lit(good)).otherwise(out)
    return out


def case_date(iso: Column) -> Column:
    head = F.substring(iso, 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


def case_records(docs: DataFrame) -> DataFrame:
    """Every record of every good case fetch, with its screening result.

    ``reason`` is null for kept records; otherwise one of
    ``REJECT_REASONS``.  Kept records carry the repaired name.
    """
    parsed = with_case_payload(docs)
    # An inner explode would make Spark filter on the parsed array, and parse each body again for it.
    recs = parsed.select("fetch_id", "feed", "since", "fetched_at",
                         F.explode_outer("results").alias("r")).where(F.col("r").isNotNull())
    raw = F.col("r.countryName")
    day = case_date(F.col("r.date.iso"))
    reason = F.coalesce(name_reason(raw), F.when(day.isNull(), F.lit("bad_date")))
    return recs.select(
        "fetch_id", "feed", "since", "fetched_at",
        raw.alias("raw_name"),
        reason.alias("reason"),
        repaired_name(raw).alias("country_name"),
        count_value(F.col("r.cases")).alias("confirmed"),
        count_value(F.col("r.deaths")).alias("deaths"),
        count_value(F.col("r.recovered")).alias("recovered"),
        day.alias("date"))


def case_rows(docs: DataFrame) -> DataFrame:
    """Kept case records: fetch_id, country_name, counts and date."""
    return case_records(docs).where(F.col("reason").isNull()).select(
        "fetch_id", "country_name", "confirmed", "deaths", "recovered", "date", "fetched_at")


def as_count_rows(rows: DataFrame) -> DataFrame:
    """Kept case records in the fact layout."""
    return rows.select("country_name", "confirmed", "deaths", "recovered", "date",
                       F.col("fetch_id").alias("run_id"),
                       F.col("fetched_at").alias("loaded_at"))
