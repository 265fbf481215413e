"""Which fields feed documents really hold, to notice a changed feed before loads break."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.documents import fetch_ok

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
SCHEMA = "path string, type string, occurrences bigint, documents bigint, first_seen timestamp, last_seen timestamp"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def document_fields(body: str) -> Counter:
    """How often each ``(path, type)`` occurs in a document; nothing unless it is a JSON object.

    Of members with one name the last counts, as in the loads.
    """
    try:
        document = json.loads(body, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return Counter()
    found, waiting = Counter(), [("", document)] if isinstance(document, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inside = [("*" if path == "rates" else name, member) for name, member in value.items()]
        else:
            inside = [("[]", element) for element in value]
        for step, member in inside:
            below = f"{path}.{step}" if path else step
            found[below, TYPES[type(member)]] += 1
            if isinstance(member, (dict, list)):
                waiting.append((below, member))
    return found


def profile_documents(docs: DataFrame, source: str) -> DataFrame:
    """One row per path and type in the documents with status 200: ``source, path, type, occurrences,
    documents, first_seen, last_seen``.

    A path joins member names by dots; ``[]`` stands for an array's elements and ``*`` for the members
    of the top-level ``rates``.  Each batch of documents is summed up before it is shuffled.
    """
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str], tuple[int, int, dt.datetime, dt.datetime]] = {}
            for body, fetched_at in zip(batch["body"], batch["fetched_at"]):
                for field, count in document_fields(body).items():
                    uses, documents, first, last = seen.get(field, (0, 0, fetched_at, fetched_at))
                    seen[field] = uses + count, documents + 1, min(first, fetched_at), max(last, fetched_at)
            yield pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, *figures)
                                for (path, kind), figures in seen.items()],
                               columns=[part.split()[0] for part in SCHEMA.split(", ")])

    parts = docs.where(fetch_ok()).select("body", "fetched_at").mapInPandas(profile, SCHEMA)
    return parts.groupBy(F.lit(source).alias("source"), "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
