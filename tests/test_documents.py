"""Dirty feed documents: validation, value rules and name screening.

All documents below are made up for the tests, including the failed and
corrupted ones.
"""

import datetime as dt
from decimal import Decimal

from ratewise.plans import audit
from ratewise.schemas import CASE_DOCS, RATE_DOCS
from ratewise.sources.documents import case_records, case_rows, rate_rows

T0 = dt.datetime(2022, 12, 2, 5, 0, 0)
MARKUP = "Varnessé{{note|a}}\n{{list|style=none"


def rate_docs(spark, bodies):
    rows = [(i + 1, "fx-a", dt.date(2022, 12, 1) + dt.timedelta(days=i), T0, status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, RATE_DOCS)


def case_doc(spark, records, status=200):
    import json
    body = json.dumps({"results": records})
    return spark.createDataFrame([(1, "cases-a", dt.date(2022, 12, 1), T0, status, body)], CASE_DOCS)


def record(name, cases=1, deaths=0, recovered=None, iso="2020-03-05T23:30:00.000Z"):
    r = {"objectId": "x", "cases": cases, "deaths": deaths, "recovered": recovered,
         "date": {"__type": "Date", "iso": iso}}
    if name is not ...:
        r["countryName"] = name
    return r


def test_rate_values_numbers_quoted_text_exponents_and_junk(spark):
    body = ('{"base":"QRX","rates":{"USD":1,"BTC":8.6e-05,"Q":"0.25","N":null,"B":true,'
            '"O":{"x":1},"H":0.0000000000005,"S":"abc"}}')
    got = {r.country_id: r.value for r in rate_rows(rate_docs(spark, [(200, body)])).collect()}
    assert got == {"USD": Decimal("1.000000000000"), "BTC": Decimal("0.000086000000"),
                   "Q": Decimal("0.25"), "N": None, "B": None, "O": None,
                   "H": Decimal("0.000000000001"), "S": None}


def test_only_good_fetches_give_rows_and_the_requested_day_dates_them(spark):
    docs = rate_docs(spark, [
        (200, '{"timestamp":1,"rates":{"USD":1}}'),
        (200, '{"rates":{}}'),
        (200, '{"error":true,"status":400}'),
        (503, '{"error":"service unavailable"}'),
        (503, None),
        (200, '{"rates":{"USD":1,"GBP":2'),
        (200, '{"rates":[1,2]}'),
        (200, '[{"rates":{"USD":1}}]'),
    ])
    rows = rate_rows(docs).collect()
    assert [(r.country_id, r.date) for r in rows] == [("USD", dt.date(2022, 12, 1))]
    stages = {r.fetch_id: r.stage for r in audit.rate_failures(docs).collect()}
    assert stages == {3: "parse", 4: "fetch", 5: "fetch", 6: "parse", 7: "parse", 8: "parse"}


def test_a_repeated_member_keeps_its_last_occurrence(spark):
    docs = rate_docs(spark, [(200, '{"rates":{"USD":1,"GBP":2,"USD":3}}')])
    got = sorted((r.country_id, r.value) for r in rate_rows(docs).collect())
    assert got == [("GBP", Decimal("2")), ("USD", Decimal("3"))]


def test_case_names_are_screened_and_repaired(spark):
    forty_nine, fifty = "A" * 49, "B" * 50
    recs = [record("France"), record("confirmed cases"), record(forty_nine),
            record("2019 cruise"), record("Confirmed cases"), record(fifty),
            record(MARKUP), record(""), record(None), record(...), record("٣ digits")]
    docs = case_doc(spark, recs)
    kept = sorted(r.country_name for r in case_rows(docs).collect())
    assert kept == sorted(["France", "confirmed cases", forty_nine, "Varnessé"])
    reasons = {r.raw_name: r.reason for r in case_records(docs).collect()}
    assert reasons["2019 cruise"] == "digit" and reasons["٣ digits"] == "digit"
    assert reasons["Confirmed cases"] == "confirmed_cases" and reasons[fifty] == "too_long"
    assert reasons[""] == "empty" and reasons[None] == "missing"
    screened = {r.raw_name: (r.kept, r.clean_name) for r in audit.screen_names(docs).collect()}
    assert screened[MARKUP] == (True, "Varnessé") and screened[""] == (False, None)
    assert None not in screened


def test_case_counts_and_dates(spark):
    recs = [record("A", cases="None", deaths=None, recovered="12"),
            record("B", cases="7", deaths=2.5, recovered=3),
            record("C", iso="2020-03-05T23:30:00.000Z"),
            record("D", iso="not a date"),
            {"countryName": "E", "cases": 1}]
    rows = {r.country_name: r for r in case_rows(case_doc(spark, recs)).collect()}
    assert (rows["A"].confirmed, rows["A"].deaths, rows["A"].recovered) == (None, None, 12)
    assert (rows["B"].confirmed, rows["B"].deaths, rows["B"].recovered) == (7, None, 3)
    assert rows["C"].date == dt.date(2020, 3, 5)
    assert "D" not in rows and "E" not in rows
    fails = audit.case_failures(case_doc(spark, recs)).collect()
    assert [(f.stage, f.rejected) for f in fails] == [("record", 2)]


def test_long_rates_keep_every_digit_and_text_behind_the_object_spoils_it(spark):
    docs = rate_docs(spark, [(200, '{"rates":{"USD":12345678901.123456789012}}'),
                             (200, '{"rates":{"USD":1}} tail'), (200, '{"rates":{"USD":1}} {"a":1}'),
                             (200, '{"rates":{"USD":1}},{"rates":{"USD":2}}'), (200, ' {"rates":{"USD":4}} \n')])
    got = {r.fetch_id: r.value for r in rate_rows(docs).collect()}
    assert got == {1: Decimal("12345678901.123456789012"), 5: Decimal("4")}
    assert {r.fetch_id for r in audit.rate_failures(docs).collect()} == {2, 3, 4}


def test_case_names_must_be_text_and_other_elements_spoil_nothing(spark):
    records = [record("France"), record(True), record({"a": 1}), record(12), 5, "text", None]
    docs = case_doc(spark, records)
    assert [r.country_name for r in case_rows(docs).collect()] == ["France"]
    assert [r.raw_name for r in audit.screen_names(docs).collect()] == ["France"]
    assert [f.stage for f in audit.case_failures(docs).collect()] == ["record"]


def test_document_fields_follow_the_last_of_equal_names():
    from ratewise.operators.profiling import document_fields
    body = '{"a": 1, "a": [true, {"b": null}, 2.5], "rates": {"GBP": 1, "JPY": "2"}, "c": {"rates": {"x": 0}}}'
    assert document_fields(body) == {
        ("a", "array"): 1, ("a.[]", "boolean"): 1, ("a.[]", "object"): 1, ("a.[].b", "null"): 1, ("a.[]", "number"): 1,
        ("rates", "object"): 1, ("rates.*", "number"): 1, ("rates.*", "string"): 1, ("c", "object"): 1,
        ("c.rates", "object"): 1, ("c.rates.x", "number"): 1}
    assert not any(map(document_fields, ("[1]", '{"a": NaN}', '{"a": 1} x', "", "[" * 100_000)))
