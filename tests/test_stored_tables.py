"""Stored tables across sessions, and the jobs that merge into them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.plans import loans, portfolio, servicing, trends, vintages
from loanlens.plans.common import DATABASE_SETTING
from loanlens.sources.store import LoanDatabase
from loanlens.sources.tables import LOAN_BOOK_SCHEMA, LOAN_UPDATES_SCHEMA, write_loans_csv


def _book(spark, *rows):
    base = {"funded_amnt": 1000.0, "int_rate": 10.0, "issue_d": "Jan-2012", "term": " 36 months", "purpose": "car"}
    return spark.createDataFrame([tuple((base | r).get(f.name) for f in LOAN_BOOK_SCHEMA) for r in rows], LOAN_BOOK_SCHEMA)


def _report(update_id, loan_id, month, status, paid):
    at = dt.datetime(2015, month, 1)
    return (update_id, loan_id, at, status, paid, at.date(), at + dt.timedelta(days=2))


@pytest.fixture
def folder(spark, tmp_path):
    def write(name, loan_rows=(), reports=()):
        target = str(tmp_path / name)
        _book(spark, *loan_rows).write.parquet(f"{target}/loan_book.parquet")
        spark.createDataFrame(list(reports), LOAN_UPDATES_SCHEMA).write.parquet(f"{target}/loan_updates.parquet")
        return target

    return write


LOANS = [
    {"id": 1, "source_file": "a.csv", "loan_status": "Current", "total_pymnt": 5.0, "grade": "A"},
    {"id": 2, "source_file": "a.csv", "loan_status": "Current", "total_pymnt": 6.0, "grade": "B"},
    {"id": 2, "source_file": "b.csv", "loan_status": "Fully Paid", "total_pymnt": 9.0, "grade": "B"},
    {"id": 3, "source_file": "b.csv", "loan_status": "Current", "funded_amnt": -1.0, "grade": "C"},
]


def test_a_second_session_finds_the_tables_and_writes_the_next_version(spark):
    first = LoanDatabase(spark)
    old = first.write(spark.range(3), "numbers")
    second = LoanDatabase(spark.newSession(), first.name)
    assert second.holds("numbers") and not second.holds("letters")
    assert second.read("numbers").count() == 3
    second.write(second.read("numbers").union(second.spark.range(2)), "numbers")
    assert first.read("numbers").count() == 5 and old.count() == 3


def test_reports_read_the_stored_loans(spark, tmp_path, folder):
    data_dir, database = folder("data", LOANS), LoanDatabase(spark)
    loans.ingest_loan_extracts(spark, data_dir, database)
    session = spark.newSession()
    session.conf.set(DATABASE_SETTING, database.name)
    report = trends.monthly_mean_funded(session, str(tmp_path / "absent"))
    assert not any("loan_book" in f for f in report.inputFiles())
    want = trends.monthly_mean_funded(spark, data_dir).collect()
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in want]


def test_status_upsert_keeps_every_column_and_applies_once(spark, folder):
    database = LoanDatabase(spark)
    data_dir = folder("data", LOANS, [_report(1, 1, 3, "Fully Paid", 50.0), _report(1, 1, 3, "Fully Paid", 50.0)])
    loans.ingest_loan_extracts(spark, data_dir, database)
    before = database.read("loans")
    got = {r.id: (r.loan_status, r.total_pymnt, r.source) for r in servicing.loan_status_upsert(spark, data_dir, database).collect()}
    assert got == {1: ("Fully Paid", 50.0, "report"), 2: ("Fully Paid", 9.0, "extract"), 3: ("Current", None, "extract")}
    merged = database.read("loans")
    assert set(merged.columns) == {*before.columns, "status_as_of"}
    assert {r.id: r.grade for r in merged.collect()} == {1: "A", 2: "B", 3: "C"}
    servicing.loan_status_upsert(spark, data_dir, database)
    assert sorted(database.read("loans").collect()) == sorted(merged.collect())
    older = folder("older", LOANS, [_report(9, 1, 2, "Current", 20.0)])
    servicing.loan_status_upsert(spark, older, database)
    assert {r.id: r.loan_status for r in database.read("loans").collect()}[1] == "Fully Paid"


def test_merging_a_file_again_changes_neither_loans_nor_quarantine(spark, folder):
    database = LoanDatabase(spark)
    data_dir = folder("data", LOANS, [_report(1, 1, 3, "Fully Paid", 50.0)])
    book = _book(spark, *LOANS)
    for name in ("b.csv", "a.csv", "b.csv"):
        merged = loans.merge_extract_file(book.filter(F.col("source_file") == name), database)
    assert {r.id: (r.source_file, r.loan_status) for r in merged.collect()} == {
        1: ("a.csv", "Current"), 2: ("b.csv", "Fully Paid"), 3: ("b.csv", "Current"),
    }
    assert [(r.id, r.reason) for r in database.read("loan_quarantine").collect()] == [(3, "bad_funded_amnt")]
    servicing.loan_status_upsert(spark, data_dir, database)
    known = sorted(database.read("loans").select("id", "loan_status", "total_pymnt", "status_as_of").collect())
    loans.merge_extract_file(book.filter(F.col("source_file") == "a.csv"), database)
    assert sorted(database.read("loans").select("id", "loan_status", "total_pymnt", "status_as_of").collect()) == known


def test_a_merge_writes_its_file_only(spark, folder):
    database = LoanDatabase(spark)
    loans.ingest_loan_extracts(spark, folder("data", LOANS), database)
    stored = set(database.read("loans").inputFiles())
    news = [
        {"id": 1, "source_file": "c.csv", "loan_status": "Fully Paid", "int_rate": 0.0},
        {"id": 3, "source_file": "c.csv", "loan_status": "Current"},
    ]
    merged = loans.merge_extract_file(_book(spark, *news), database)
    files = set(merged.inputFiles())
    assert stored < files
    assert spark.read.parquet(*(files - stored)).count() == 2
    assert {r.id: (r.source_file, r.is_valid) for r in merged.collect()} == {
        1: ("c.csv", False), 2: ("b.csv", True), 3: ("c.csv", True),
    }
    assert [(r.id, r.reason) for r in database.read("loan_quarantine").collect()] == [(1, "bad_int_rate")]
    loans.merge_extract_file(_book(spark, {"id": 4, "source_file": "d.csv"}), database)
    assert merged.count() == 3 and database.read("loans").count() == 4


def test_a_late_report_rebuilds_its_own_loan(spark, folder):
    database = LoanDatabase(spark)
    reports = [_report(1, 1, 1, "Current", 1.0), _report(2, 1, 3, "Current", 3.0), _report(3, 2, 1, "Current", 1.0)]
    early = folder("early", LOANS, reports)
    first = servicing.loan_status_history(spark, early, database)
    again = servicing.loan_status_history(spark, early, database)
    assert set(again.inputFiles()) == set(first.inputFiles())
    late = folder("late", LOANS, [*reports, _report(5, 1, 2, "Default", 1.0)])
    spells = servicing.loan_status_history(spark, late, database).collect()
    assert sorted((r.loan_id, r.spell, r.loan_status, r.reports, r.is_current) for r in spells) == [
        (1, 1, "Current", 1, False), (1, 2, "Default", 1, False), (1, 3, "Current", 1, True), (2, 1, "Current", 1, True),
    ]


def test_ingest_reads_a_csv_folder(spark, tmp_path):
    csv = str(tmp_path / "csv")
    write_loans_csv(_book(spark, *LOANS[:1]).drop("source_file"), csv)
    got = loans.ingest_loan_extracts(spark, str(tmp_path / "absent"), csv=csv).collect()
    assert [(r.id, r.term, r.loan_status, r.source_file.endswith(".csv")) for r in got] == [(1, " 36 months", "Current", True)]


def test_report_run_gathers_what_the_reports_say(spark, odd):
    database = LoanDatabase(spark)
    rows = portfolio.portfolio_report_run(spark, odd, database).collect()
    got = {(r.report, r.period, r.grade, r.measure): r.value for r in rows}
    assert len(got) == len(rows)
    want = {}
    for module, name in [(trends, n) for n in portfolio.MEASURES if hasattr(trends, n)] + [(vintages, "vintage_return_report")]:
        period, measures = portfolio.MEASURES[name]
        for r in getattr(module, name)(spark, odd).collect():
            start = dt.date(r[period], 1, 1) if period == "issue_year" else r[period]
            for m in measures:
                want[name, start, r["grade"] if "grade" in r else "", m] = r[m]
    assert got.keys() == want.keys()
    assert all(got[k] == (None if v is None else pytest.approx(v, rel=1e-12)) for k, v in want.items())


def test_reports_are_written_in_order_of_time(spark, odd):
    database = LoanDatabase(spark)
    for _ in range(2):  # the second run writes the next version
        portfolio.portfolio_report_run(spark, odd, database)
    for name, (period, _) in portfolio.MEASURES.items():
        periods = [r[period] for r in database.read(name).collect()]
        assert periods and periods == sorted(periods)
