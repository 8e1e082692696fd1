"""Hand-worked cases: overlapping card periods, UTC months and moved CSV columns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.operators.audit import describe
from loanlens.operators.rates import compliance, with_posted_rate
from loanlens.plans import scores, servicing
from loanlens.sources.tables import LOAN_BOOK_SCHEMA, read_loans_csv


def test_overlapping_card_periods_give_one_row_per_loan(spark):
    day = dt.date
    card = spark.createDataFrame(
        [
            ("A1", day(2010, 1, 1), day(2012, 1, 1), 5.0),
            ("A1", day(2011, 1, 1), None, 6.0),
            ("B1", day(2011, 6, 1), None, 9.0),
        ],
        "sub_grade string, effective_from date, effective_to date, int_rate double",
    )
    loans = spark.createDataFrame(
        [(1, "A1", day(2011, 5, 1), 6.0), (2, "A1", day(2010, 5, 1), 6.0), (3, "B1", day(2011, 5, 1), 9.0), (4, "B1", day(2012, 1, 1), None)],
        "id long, sub_grade string, issue_month date, int_rate double",
    )
    rows = compliance(with_posted_rate(loans, card)).orderBy("id").collect()
    assert [(r.id, r.posted_rate, r.reason) for r in rows] == [(2, 5.0, "off_card"), (3, None, "no_posted_rate"), (4, 9.0, "missing_rate")]


def test_months_and_cut_offs_are_utc_in_every_session(spark, odd):
    reports = [servicing.monthly_collections, servicing.roll_rate_matrix, servicing.status_as_of, servicing.late_report_audit, scores.score_drift]
    zone, seen = spark.conf.get("spark.sql.session.timeZone"), {}
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            for report in reports:
                table = report(spark, odd)
                plain = table.select(*[F.unix_micros(c) if t == "timestamp" else F.round(c, 6) if t == "double" else c for c, t in table.dtypes])
                rows = sorted(map(repr, plain.toDF(*table.columns).collect()))
                assert seen.setdefault(report, rows) == rows, (report.__name__, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    values = {f.name: "7" for f in LOAN_BOOK_SCHEMA} | {"term": " 36 months", "loan_status": "Current", "open_acc": "3.0", "emp_length": "n/a"}
    names = list(values)

    def write(name, columns):
        (tmp_path / name).write_text(",".join(columns) + "\n" + ",".join(values.get(c, "extra") for c in columns) + "\n")
        return str(tmp_path / name)

    paths = [write("a.csv", names), write("b.csv", [*reversed(names), "added"])]
    first, second = read_loans_csv(spark, paths).collect()
    assert first == second
    assert (first.term, first.loan_status, first.open_acc, first.emp_length, first.id) == (" 36 months", "Current", 3, "n/a", 7)
    with pytest.raises(ValueError, match="purpose"):
        read_loans_csv(spark, write("c.csv", [n for n in names if n != "purpose"]))


def test_summary_count_is_bigint(spark):
    assert dict(describe(spark.range(9).select(F.col("id").cast("double").alias("v")), "v").dtypes)["count"] == "bigint"

