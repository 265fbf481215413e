"""Charts of any code, named views, the calendar in SQL, accents, and empty tables."""

from decimal import Decimal
import datetime as dt

from ratewise.functions.text import match_form, python_match_form
from ratewise.operators.clustering import cluster_movement
from ratewise.plans import reports, views
from ratewise.schemas import FX_RATES
from tests.conftest import tables


def rates(spark, rows):
    return spark.createDataFrame(rows, "country_id string, value decimal(24,12), date date")


def test_any_single_word_charts_a_code(spark):
    day = dt.date(2022, 1, 3)
    df = rates(spark, [("ABCDE", Decimal(2), day), ("USD", Decimal(4), day)])
    values = {a: [float(r.value) for r in views.chart_series(spark, df, a).collect()]
              for a in (None, "average", "count", "ABCDE", "usd", "SELECT 7 AS value, DATE'2022-01-01' AS date")}
    assert list(values.values()) == [[3.0], [3.0], [2.0], [2.0], [4.0], [7.0]]


def test_ranking_reports_leave_their_views_and_the_calendar_finds_gaps(spark):
    folder = tables("odd")
    reports.weekly_fluctuation_report(spark, folder)
    reports.daily_fluctuation_report(spark, folder)
    reports.rates_with_active_cases_report(spark, folder)
    assert {"weekly_fluctuation", "daily_fluctuation", "rates_with_active_cases"} <= {
        t.name for t in spark.catalog.listTables()}
    facts = spark.read.schema(FX_RATES).parquet(f"{folder}/fx_rates.parquet")
    views.register_report_views(spark, facts, spark.read.parquet(f"{folder}/currency_dim.parquet"),
                                spark.read.parquet(f"{folder}/covid_counts.parquet"))
    gaps = spark.sql("SELECT date FROM calendar WHERE date >= (SELECT min(date) FROM rates) "
                     "AND date NOT IN (SELECT date FROM rates)").collect()
    want = reports.missing_dates_report(spark, folder).collect()
    assert sorted(r[0] for r in gaps) == sorted(r["date"] for r in want)


def test_accents_match_in_every_spelling(spark):
    names = {"Việt Nam": "viet nam", "İzmir": "izmir", "Curaçao ": "curacao", "Åland": "aland",
             "Łódź": "lodz", "Zürich": "zurich", "Zürich": "zurich"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r[0]: r[1] for r in df.select("name", match_form("name")).collect()} == names
    assert {n: python_match_form(n) for n in names} == names


def test_clustering_an_empty_table_gives_no_rows(spark):
    assert cluster_movement(rates(spark, [])).count() == 0
