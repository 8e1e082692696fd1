"""Forecasts, open-loan scores, lift intervals and monotone bins against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators import binning, outlook
from loanlens.operators.intervals import lift_intervals, poisson_counts
from loanlens.operators.losses import reconcile
from loanlens.plans import models, scores, servicing
from loanlens.sources.store import LoanDatabase
from loanlens.sources.tables import read_loan_book


def test_forecast_matches_matrix_powers(spark, sf001):
    panel = servicing.loan_monthly_panel(spark, sf001).toPandas().sort_values(["loan_id", "month"])
    grades = read_loan_book(spark, sf001).select("id", "grade").distinct().toPandas().set_index("id")["grade"].dropna()
    panel["grade"] = panel["loan_id"].map(grades)
    panel["next"] = panel.groupby("loan_id")["loan_status"].shift(-1)
    start = servicing.loan_status_upsert(spark, sf001).toPandas()
    start["grade"] = start["id"].map(grades)
    got = servicing.loan_status_forecast(spark, sf001).toPandas()
    assert np.allclose(got.groupby(["grade", "months_ahead"])["share"].sum(), 1)
    for grade in ("A", "G"):
        steps = panel[panel["grade"] == grade].dropna(subset=["next"])
        now = start[start["grade"] == grade]["loan_status"].value_counts()
        names = sorted({*steps["loan_status"], *steps["next"], *now.index})
        matrix = pd.crosstab(steps["loan_status"], steps["next"]).reindex(index=names, columns=names, fill_value=0).to_numpy(float)
        matrix += np.diag(matrix.sum(1) == 0)
        matrix /= matrix.sum(1, keepdims=True)
        for ahead in (0, 1, 12):
            want = now.reindex(names, fill_value=0).to_numpy() @ np.linalg.matrix_power(matrix, ahead)
            own = got[(got["grade"] == grade) & (got["months_ahead"] == ahead)].set_index("loan_status")["expected_loans"]
            assert np.allclose(own.reindex(names, fill_value=0), want)


def test_statuses_without_steps_keep_their_loans(spark):
    panel = spark.createDataFrame([(1, dt.date(2020, m, 1), s) for m, s in ((1, "Current"), (2, "Late"), (3, "Current"))], "loan_id long, month date, loan_status string")
    loans = spark.createDataFrame([(1, "A", "Current"), (2, "A", "Gone"), (3, "B", "Late"), (4, None, "Late"), (5, "B", None)], "id long, grade string, loan_status string")
    got = outlook.forecast_statuses(outlook.status_rates(panel, loans), loans, horizon=1).collect()
    assert {(r.grade, r.months_ahead, r.loan_status, r.expected_loans, r.share) for r in got} == {
        ("A", 0, "Current", 1.0, 0.5), ("A", 0, "Gone", 1.0, 0.5), ("A", 1, "Late", 1.0, 0.5), ("A", 1, "Gone", 1.0, 0.5),
        ("B", 0, "Late", 1.0, 1.0), ("B", 1, "Late", 1.0, 1.0),
    }


def test_payoff_curve_by_hand(spark):
    def loan(status, months, paid=1.0):
        return ("A", " 36 months", status, dt.date(2010, 1, 1), months is not None and dt.date(2010, 1 + months, 1) or None, paid)

    rows = [loan("Fully Paid", 1), loan("Current", 1), loan("Charged Off", 3), loan("Current", None, 0.0), loan("Current", None), loan("X Status:Fully Paid", 3)]
    table = spark.createDataFrame(rows, "grade string, term string, loan_status string, issue_month date, last_pymnt_month date, total_pymnt double")
    got = [tuple(r)[1:] for r in outlook.payoff_curve(table).orderBy("month").collect()]
    assert got == [(0, 5, 0, 0, 1.0, 0.0, 0.0), (1, 4, 1, 0, 0.75, 0.25, 0.0), (2, 2, 0, 0, 0.75, 0.25, 0.0), (3, 2, 1, 1, 0.0, 0.625, 0.375)]


def test_every_ledger_rule(spark):
    loans = spark.createDataFrame(
        [(1, "Charged Off", 100.0), (2, "Fully Paid", 100.0), (3, None, 100.0), (4, "Charged Off", 100.0), (5, "Current", 9.0), (6, "Charged Off", None)],
        "id long, loan_status string, funded_amnt double",
    )
    entries = [(2, "charge_off", 5.0), (3, "charge_off", 5.0), (4, "charge_off", 100.004), (4, "recovery", 120.0), (4, "fee", 5.0), (6, "charge_off", 1e6), (7, "charge_off", None), (8, "charge_off", 200.0)]
    ledger = spark.createDataFrame([(k, *e) for k, e in enumerate(entries)] * 2, "entry_id long, loan_id long, kind string, amount double")
    got = {(r.loan_id, r.issue) for r in reconcile(loans, ledger).collect()}
    assert got == {(1, "missing_write_off"), (2, "paid_and_written_off"), (3, "status_behind"), (4, "above_written_off"), (7, "unknown_loan"), (8, "unknown_loan")}


def test_open_loans_do_not_change_each_others_scores(spark, sf001, tmp_path):
    database = LoanDatabase(spark)
    got = {r.id: r.prob for r in models.open_loan_scores(spark, sf001, database).collect()}
    buys = {r.id for r in database.read("buy_list").collect()}
    assert buys == {k for k, p in got.items() if p > 0.8} and all(0 < p < 1 for p in got.values())
    book = read_loan_book(spark, sf001)
    fewer = book.filter(~(F.col("loan_status").isin(models.OPEN_STATUSES) & (F.col("id") % 2 == 0)))
    fewer.write.parquet(str(tmp_path / "loan_book.parquet"))
    rest = {r.id: r.prob for r in models.open_loan_scores(spark, str(tmp_path)).collect()}
    assert rest and set(rest) < set(got)
    assert all(p == pytest.approx(got[k], rel=1e-6) for k, p in rest.items())


def test_poisson_counts():
    counts = poisson_counts(np.arange(2000), 500, 1)
    shares = np.bincount(counts.ravel(), minlength=6)[:6] / counts.size
    assert shares == pytest.approx([math.exp(-1) / math.factorial(k) for k in range(6)], abs=2e-3)
    assert abs(np.corrcoef(counts[:, 0], counts[:, 1])[0, 1]) < 0.08 and abs(np.corrcoef(counts[0], counts[1])[0, 1]) < 0.16
    assert (poisson_counts(np.arange(5, 9), 500, 1) == counts[5:9]).all()


def test_intervals_match_a_plain_bootstrap_in_any_division(spark):
    rng = np.random.default_rng(8)
    prob, returns = rng.uniform(0.4, 1, 600).round(2), rng.normal(0.05, 0.3, 600)
    rows = [(i, "m", float(p), float(r)) for i, (p, r) in enumerate(zip(prob, returns))] + [(9999, "m", 0.99, None), (1, "one", 0.6, 0.5)]
    table = spark.createDataFrame(rows, "id long, model_name string, prob double, return double")
    got = {(r.model_name, r.threshold): (r.low, r.high) for r in lift_intervals(table.repartition(3)).collect()}
    again = {(r.model_name, r.threshold): (r.low, r.high) for r in lift_intervals(table.repartition(7, "prob")).collect()}
    assert got == again
    draws = rng.poisson(1, (20_000, 600))
    for t in (0.5, 0.9):
        chosen = prob > t
        lifts = draws[:, chosen] @ returns[chosen] / draws[:, chosen].sum(1) - draws @ returns / draws.sum(1)
        low, high = got["m", t]
        assert 0.01 < (lifts < low).mean() < 0.05 and 0.01 < (lifts > high).mean() < 0.05
    assert got["one", 0.5] == (0.0, 0.0) and ("one", 0.6) not in got


def test_interval_report_keeps_every_threshold(spark, odd):
    rows = scores.threshold_lift_intervals(spark, odd, replicates=200).collect()
    want = {r.threshold: r.lift for r in scores.score_backtest(spark, odd).collect()}
    assert {r.threshold: r.lift for r in rows if r.model_name == "repay_v1"} == pytest.approx(want)
    assert all((r.low is None) == (r.selected == 0) for r in rows)


def test_merged_bins_are_the_closest_monotone_rates():
    rng = random.Random(3)
    for _ in range(60):
        n = [rng.randint(1, 6) for _ in range(6)]
        good = [rng.randint(0, k) for k in n]
        for rising in (True, False):
            places, explained = binning.merge_until_monotone(n, good, rising)
            best = -1
            for cut in itertools.product([0, 1], repeat=5):
                label = [0, *itertools.accumulate(cut)]
                sums = [(sum(x for x, b in zip(n, label) if b == k), sum(x for x, b in zip(good, label) if b == k)) for k in range(label[-1] + 1)]
                rates = [g / m for m, g in sums]
                if rates == sorted(rates, reverse=not rising):
                    best = max(best, sum(g * g / m for m, g in sums))
            assert float(explained) == pytest.approx(best)
            rates = [sum(g for g, p in zip(good, places) if p == k) / sum(m for m, p in zip(n, places) if p == k) for k in range(places[-1] + 1)]
            assert all(a < b if rising else a > b for a, b in itertools.pairwise(rates))


def test_woe_bins_match_pandas(spark, odd):
    rows = models.woe_bins(spark, odd).toPandas()
    loans = models.FT.encode(models._rows(spark, odd)).select("good_loan", *models.FT.CONTINUOUS).toPandas()
    everyone = math.log((loans["good_loan"].sum() + 0.5) / ((1 - loans["good_loan"]).sum() + 0.5))
    for feature, own in rows.groupby("feature"):
        value = loans[feature]
        start = (20 * (value.rank(method="min") - 1) // len(value)).astype(int)
        assert own["loans"].sum() == len(value) and own["repaid_rate"].is_monotonic_increasing | own["repaid_rate"].is_monotonic_decreasing
        for r in own.itertuples():
            inside = loans[(value >= r.low) & (value <= r.high)]
            good = inside["good_loan"].sum()
            assert (len(inside), good / len(inside)) == pytest.approx((r.loans, r.repaid_rate))
            assert r.woe == pytest.approx(math.log((good + 0.5) / (len(inside) - good + 0.5)) - everyone)
            assert set(start[inside.index]).isdisjoint(start.drop(inside.index))
