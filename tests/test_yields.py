"""Yearly returns against hand-solved cases and a plain loop over every payment."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from loanlens.operators.yields import annual_returns
from loanlens.plans.common import cohort
from loanlens.plans.vintages import annualised_vintage_return, vintage_return_cube, vintage_return_report

SCHEMA = "issue_year int, grade string, issue_month date, last_pymnt_month date, installment double, funded_amnt double, total_pymnt double"


def _month(n):
    return dt.date(2010 + n // 12, n % 12 + 1, 1)


def _loan(grade, months, installment, funded, paid):
    return (2010, grade, _month(0), _month(months) if months is not None else None, installment, funded, paid)


def _rates(spark, *loans):
    return {r.grade: r for r in annual_returns(spark.createDataFrame(list(loans), SCHEMA)).collect()}


def test_solved_cases(spark):
    level = 100 / sum(1.01**-k for k in range(1, 13))
    got = _rates(
        spark,
        _loan("once", 12, None, 100.0, 110.0),
        _loan("level", 12, level, 100.0, 12 * level),
        _loan("even", 5, 10.0, 100.0, 100.0),
        _loan("half", 12, 0.0, 100.0, 50.0),
        _loan("early", 36, 60.0, 100.0, 121.0),
        _loan("nothing", None, 10.0, 100.0, 0.0),
    )
    want = {"once": 0.1, "level": 1.01**12 - 1, "even": 0.0, "half": -0.5}
    assert {g: got[g].annual_return for g in want} == pytest.approx(want, abs=1e-12)
    v = 1.0
    for _ in range(200):
        v -= (60 * v + 60 * v**2 + v**3 - 100) / (60 + 120 * v + 3 * v**2)
    assert got["early"].annual_return == pytest.approx(v**-12 - 1, rel=1e-12)
    assert got["nothing"].annual_return is None and got["nothing"].loans == 1


def test_loans_left_out(spark):
    got = _rates(
        spark,
        _loan("A", 12, None, 100.0, 110.0),
        _loan("A", None, 5.0, 100.0, 20.0),
        _loan("A", 0, 5.0, 100.0, 20.0),
        _loan("A", 3, 5.0, 0.0, 20.0),
        _loan("A", 3, 5.0, 100.0, -1.0),
        _loan("A", 3, 5.0, 100.0, None),
        _loan(None, 12, None, 100.0, 110.0),
        _loan("B", 12, None, 1e6, 0.01),
    )
    assert set(got) == {"A", "B"} and got["A"].loans == 1
    assert -1 <= got["B"].annual_return < -0.999


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_payment_discounts_to_what_was_lent(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    flows, lent = defaultdict(lambda: defaultdict(float)), defaultdict(float)
    for r in cohort(spark, data_dir, keep=["installment"]).collect():
        if r.grade is None or not (r.funded_amnt or 0) > 0 or r.total_pymnt is None or r.total_pymnt < 0:
            continue
        last = r.last_pymnt_month and (r.last_pymnt_month.year - r.issue_month.year) * 12 + r.last_pymnt_month.month - r.issue_month.month
        if r.total_pymnt and (last is None or last < 1):
            continue
        key, left = (r.issue_year, r.grade), r.total_pymnt
        lent[key] += r.funded_amnt
        for k in range(1, (last or 1) if left else 1):
            part = min(left, max(r.installment or 0, 0))
            flows[key][k] += part
            left -= part
        flows[key][last or 1] += left
    rows = annualised_vintage_return(spark, data_dir).collect()
    assert {(r.issue_year, r.grade) for r in rows} == set(lent)
    for r in rows:
        key = (r.issue_year, r.grade)
        assert r.funded == pytest.approx(lent[key])
        if r.annual_return is None:
            assert r.paid == 0
            continue
        assert (r.annual_return > 0) == (r.paid > r.funded)
        if r.annual_return < -0.999:
            continue  # too close to -1 for a double to tell the payments' worth
        worth = sum(x * (1 + r.annual_return) ** (-k / 12) for k, x in flows[key].items())
        assert worth == pytest.approx(lent[key], rel=1e-9)


def test_cube_agrees_with_the_vintage_report(spark, odd):
    cube = vintage_return_cube(spark, odd).collect()
    total = next(r for r in cube if r.split_by == "")
    assert len({r.split_by for r in cube}) == 16
    for split in {r.split_by for r in cube}:
        assert sum(r.loans for r in cube if r.split_by == split) == total.loans
    got = {(r.issue_year, r.grade): r for r in cube if r.split_by == "issue_year,grade" and r.grade is not None}
    want = {(r.issue_year, r.grade): r for r in vintage_return_report(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        for c in ("weighted_return", "mean_return", "charge_off_rate"):
            assert r[c] == pytest.approx(want[k][c], abs=1e-12)
