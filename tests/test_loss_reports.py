"""Loss, rescoring and repeat-borrower reports on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.operators.cohort import stacked_outcomes
from loanlens.operators.losses import expected_loss, net_loss_curve
from loanlens.operators.scoring import rank_stability

LEDGER = "entry_id long, loan_id long, booked_on date, kind string, amount double"


def ledger(spark):
    rows = [
        (1, 1, dt.date(2012, 3, 9), "charge_off", 400.0),
        (1, 1, dt.date(2012, 3, 9), "charge_off", 400.0),  # exported twice, counts once
        (2, 1, dt.date(2012, 5, 1), "recovery", 150.0),
        (3, 1, dt.date(2012, 5, 2), "fee", 50.0),
        (4, 1, dt.date(2012, 5, 3), "recovery", float("nan")),
        (5, 3, dt.date(2012, 4, 1), "charge_off", None),
    ]
    return spark.createDataFrame(rows, LEDGER)


def test_expected_loss(spark):
    cohort = spark.createDataFrame(
        [
            (1, 2012, "A", "Charged Off", 1000.0),
            (2, 2012, "A", "Fully Paid", 1000.0),
            (3, 2012, "B", "Default", 1000.0),  # no usable write-off: the loss is unknown
            (4, 2012, "C", "Fully Paid", 1000.0),  # nothing failed: no loss
            (5, 2012, None, "Charged Off", 1000.0),
        ],
        "id long, issue_year int, grade string, loan_status string, funded_amnt double",
    )
    got = {r["grade"]: tuple(r[2:]) for r in expected_loss(cohort, ledger(spark)).collect()}
    assert got == {
        "A": (2, 1, 1, 0.5, 0.4, 0.25, pytest.approx(0.2), pytest.approx(0.15)),
        "B": (1, 1, 0, 1.0, None, None, None, None),
        "C": (1, 0, 0, 0.0, None, None, 0.0, 0.0),
    }


def test_net_loss_curve_has_no_gaps(spark):
    january = dt.date(2012, 1, 1)
    loans = spark.createDataFrame(
        [(1, january, 1000.0, True), (2, january, 1000.0, True), (3, january, 500.0, False)],
        "id long, issue_month date, funded_amnt double, is_valid boolean",
    )
    rows = net_loss_curve(loans, ledger(spark)).orderBy("months_on_book").collect()
    assert [tuple(r[1:]) for r in rows] == [
        (0, 2000.0, 0.0, 0.0, 0.0),
        (1, 2000.0, 0.0, 0.0, 0.0),
        (2, 2000.0, 400.0, 0.0, 0.2),
        (3, 2000.0, 400.0, 0.0, 0.2),
        (4, 2000.0, 400.0, 100.0, 0.15),
    ]


def test_rank_stability(spark):
    def at(month):
        return dt.datetime(2015, month, 10)

    first, second = [0.1, 0.5, 0.9], [0.9, 0.5, 0.1]  # the order turns round
    rows = [(k, k, "m", at(1), p) for k, p in enumerate(first)] + [(k + 3, k, "m", at(2), p) for k, p in enumerate(second)]
    rows += [(9, 1, "m", at(3), 0.6), (10, 2, "m", at(3), None)]  # one rescore has no order
    scores = spark.createDataFrame(rows, "score_id long, loan_id long, model_name string, scored_at timestamp, prob double")
    february, march = rank_stability(scores).orderBy("rescore_month").collect()
    assert (february["rescores"], february["loans"]) == (3, 3)
    assert february["mean_change"] == pytest.approx(0)
    assert february["mean_abs_change"] == pytest.approx(1.6 / 3)
    assert february["crossed_share"] == pytest.approx(2 / 3)
    assert february["rank_correlation"] == pytest.approx(-1)
    assert march["rescores"] == 1 and march["rank_correlation"] is None


def test_stacked_outcomes(spark):
    def loan(number, member, issued, paid_until, term=" 36 months"):
        months = [dt.date(2010 + m // 12, m % 12 + 1, 1) if m is not None else None for m in (issued, paid_until)]
        return number, member, term, "Fully Paid", *months, "A", 100.0, 110.0

    loans = spark.createDataFrame(
        [
            loan(1, 7, 0, 10),
            loan(2, 7, 5, 8),  # the first one still runs
            loan(3, 7, 10, 20),  # both ended by then
            loan(4, 8, 0, None, " 60 months"),  # never paid, yet an earlier loan
            loan(5, 8, 3, 9),
            loan(6, None, 3, 9),
        ],
        "id long, member_id long, term string, loan_status string, issue_month date, last_pymnt_month date, "
        "grade string, funded_amnt double, total_pymnt double",
    )
    got = {r["position"]: r["loans"] for r in stacked_outcomes(loans).collect()}
    assert got == {"first": 1, "stacked": 1, "repeat": 2}
