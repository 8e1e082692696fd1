"""Operators on small hand-built tables with known answers, including awkward rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loanlens.functions import columns as C
from loanlens.operators import audit as A
from loanlens.operators import cohort as CO
from loanlens.operators import features as FT
from loanlens.operators import loans as L
from loanlens.operators import ranking as R
from loanlens.operators import scoring as S
from loanlens.operators import trends as T
from loanlens.sources.tables import LOAN_BOOK_SCHEMA


def test_parse_month(spark):
    rows = [("Dec-2011",), ("DEC-2011",), (" dec-2011\t",), ("2011-12-17",), ("junk",), (None,), ("2011-13-01",), ("Dec-11",)]
    df = spark.createDataFrame(rows, "s string").select(C.parse_month("s").alias("m"))
    got = [r.m for r in df.collect()]
    d = dt.date(2011, 12, 1)
    assert got == [d, d, d, d, None, None, None, None]


def test_canonical_status(spark):
    rows = [("fully paid ",), ("CHARGED OFF",), (" Current",), ("something else ",), (None,)]
    got = [r.s for r in spark.createDataFrame(rows, "x string").select(C.canonical_status("x").alias("s")).collect()]
    assert got == ["Fully Paid", "Charged Off", "Current", "something else", None]


def test_differs_counts_null_as_different(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (None, 1.0), (None, None)], "a double, b double")
    assert [r.d for r in df.select(C.differs("a", "b").alias("d")).collect()] == [False, True, True, True]


def test_loan_return_zero_funding_is_null(spark):
    df = spark.createDataFrame([(1200.0, 1000.0), (5.0, 0.0), (None, 10.0)], "p double, f double")
    got = [r.r for r in df.select(C.loan_return("p", "f").alias("r")).collect()]
    assert got[0] == pytest.approx(0.2) and got[1] is None and got[2] is None


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "funded_amnt double")


def test_describe_and_quartiles(spark):
    out = A.describe(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None]), "funded_amnt").first()
    assert out["count"] == 5 and out["mean"] == pytest.approx(22.0)
    assert out["stddev"] == pytest.approx(43.617657, abs=1e-6)
    assert (out.q1, out.median, out.q3) == (2.0, 3.0, 4.0)
    q = A.describe(_values(spark, [1.0, 2.0, 3.0, 10.0]), "funded_amnt").first()
    assert (q.q1, q.median, q.q3) == pytest.approx((1.75, 2.5, 4.75))


def test_exact_quantiles_match_numpy_under_any_partitioning(spark):
    import numpy as np

    values = [float((i * 7919) % 1000) / 7.0 for i in range(3000)] + [5.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = np.quantile(np.array(values), [0.1, 0.25, 0.5, 0.9])
    for parts in (1, 7):
        got = R.exact_quantiles(df.repartition(parts), "v", [0.1, 0.25, 0.5, 0.9]).first()
        assert [got[f"q{i}"] for i in range(4)] == pytest.approx(list(want), rel=1e-12)


def test_box_stats(spark):
    out = A.box_stats(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None]), "funded_amnt").first()
    assert (out.lower_fence, out.upper_fence) == (-1.0, 7.0)
    assert (out.lower_whisker, out.upper_whisker, out.outliers) == (1.0, 4.0, 1)


def test_histogram_edges(spark):
    rows = A.histogram(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None]), ["funded_amnt"]).orderBy("bin").collect()
    assert len(rows) == 20
    assert rows[0].rows == 4 and rows[19].rows == 1 and sum(r.rows for r in rows) == 5
    assert sum(1 for r in rows if r.rows == 0) == 18
    const = A.histogram(_values(spark, [3.0, 3.0]), ["funded_amnt"]).orderBy("bin").collect()
    assert const[0].lower == 2.5 and const[-1].upper == pytest.approx(3.5) and sum(r.rows for r in const) == 2


def test_population_deviation_for_scaling(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "annual_inc double")
    stats = FT.scaling_stats(df, ["annual_inc"]).first()
    assert stats["_sd_annual_inc"] == pytest.approx(39.012818, abs=1e-6)


# Made-up raw loan rows for the tests; ids, amounts and statuses are invented.
def _book(spark, rows):
    base = {f.name: None for f in LOAN_BOOK_SCHEMA.fields}
    full = []
    for r in rows:
        d = dict(base)
        d.update(r)
        full.append(tuple(d[f.name] for f in LOAN_BOOK_SCHEMA.fields))
    return spark.createDataFrame(full, LOAN_BOOK_SCHEMA)


def _dirty(spark):
    good = dict(term=" 36 months", loan_status="Fully Paid", issue_d="Jan-2011", last_pymnt_d="Jan-2013",
                funded_amnt=1000.0, loan_amnt=1000.0, int_rate=10.0, total_pymnt=1100.0, grade="A",
                source_file="extract_2011q1.csv")
    rows = [
        dict(good, id=1), dict(good, id=1), dict(good, id=1, source_file="extract_2019q3.csv", loan_status="Charged Off"),
        dict(good, id=2, funded_amnt=None),
        dict(good, id=3, funded_amnt=-1.0),
        dict(good, id=4, funded_amnt=0.0),
        dict(good, id=5, int_rate=None),
        dict(good, id=6, int_rate=0.0),
        dict(good, id=7, term="36 months"),
        dict(good, id=8, issue_d="2013-01-01"),
        dict(good, id=9, loan_status="Current"),
        dict(good, id=10, last_pymnt_d=None),
        dict(good, id=11, funded_amnt=float("nan")),
    ]
    return _book(spark, rows)


def test_quality_audit_on_dirty_rows(spark):
    out = A.quality_audit(_dirty(spark)).first()
    assert out.rows == 13 and out.duplicate_ids == 1
    assert out.funded_null == 2 and out.funded_negative == 1
    assert out.rate_null == 1 and out.rate_nonpositive == 1
    assert out.term_36 == 12 and out.term_60 == 0
    # null, -1, 0 and NaN all differ from the applied 1000
    assert out.funded_mismatch_rate == pytest.approx(4 / 13)


def test_current_loans_and_quarantine(spark):
    loans = L.current_loans(_dirty(spark))
    by_id = {r.id: r for r in loans.collect()}
    assert len(by_id) == 11
    assert by_id[1].loan_status == "Charged Off" and by_id[1].source_file == "extract_2019q3.csv"
    assert by_id[11].funded_amnt is None
    assert not by_id[2].is_valid and not by_id[3].is_valid and by_id[4].is_valid
    bad = {(r.id, r.reason) for r in L.quarantine(loans.filter(~F.col("is_valid"))).collect()}
    assert bad == {(2, "bad_funded_amnt"), (3, "bad_funded_amnt"), (5, "bad_int_rate"), (6, "bad_int_rate"), (11, "bad_funded_amnt")}


def test_cohort_rules(spark):
    loans = L.current_loans(_dirty(spark))
    cohort = {r.id: r for r in CO.matured_cohort(loans).collect()}
    assert 7 not in cohort and 8 not in cohort and 9 not in cohort
    assert cohort[4]["return"] is None
    summary = CO.cohort_summary(CO.matured_cohort(loans)).first()
    assert summary.charge_off_rate + summary.good_loan_ratio == pytest.approx(1.0)
    payoff = CO.matured_cohort(loans).filter("id = 10").first()
    assert payoff.length_days is None


def test_sparse_columns_keep_exactly_ninety_percent(spark):
    # Ten made-up rows: column a filled 9 times, b 8 times.
    rows = [(i, 1 if i < 9 else None, 1 if i < 8 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, a int, b int")
    assert A.kept_columns(df, 0.9) == ["id", "a"]


def test_feature_filters_and_dummies(spark):
    rows = [
        (1, "n/a", "RENT", "B", 9, 0), (2, None, "OWN", "A", 10, 1), (3, "11 years", "NONE", "C", None, None),
        (4, "5 years", "OTHER", "D", 3, 2), (5, "10+ years", None, "G", 12, 0),
    ]
    df = spark.createDataFrame(rows, "id long, emp_length string, home_ownership string, grade string, open_acc int, delinq_2yrs int")
    df = df.withColumns({"annual_inc": F.lit(50000.0), "revol_bal": F.lit(10.0), "funded_amnt": F.lit(1000.0),
                         "total_pymnt": F.lit(1100.0), "return": F.lit(0.1)})
    kept = {r.id: r for r in FT.encode(FT.model_rows(df)).collect()}
    assert set(kept) == {2, 5}
    assert kept[2].open_acc_b == 1 and kept[2].delinq_2yrs_b == 1 and kept[2].home_own == 1
    assert (kept[2].emp_4_6, kept[2].emp_7_9, kept[2].emp_10_plus) == (0, 0, 0)
    assert kept[5].emp_10_plus == 1 and kept[5].grade_G == 1 and kept[5].home_rent == 0


# Made-up scored loans: label, score, amounts and fold.
SCORED = [
    (1, 1, 0.9, 1000.0, 1200.0, 0),
    (2, 1, 0.8, 2000.0, 2200.0, 1),
    (3, 0, 0.8, 1000.0, 500.0, 0),
    (4, 1, 0.6, 4000.0, 4600.0, 1),
    (5, 0, 0.5, 1000.0, 250.0, 1),
    (6, 1, 0.3, 1000.0, 1300.0, 0),
    (7, 0, 0.4, 2000.0, 0.0, 0),
]


@pytest.fixture
def scored(spark):
    df = spark.createDataFrame(SCORED, "id long, good_loan int, prob double, funded_amnt double, total_pymnt double, fold int")
    return df.withColumns(
        {
            "model_name": F.lit("m"),
            "predicted": C.flag(F.col("prob") > 0.5),
            "return": C.loan_return("total_pymnt", "funded_amnt"),
        }
    )


def test_confusion_accuracy_report(scored):
    cells = {(r.actual, r.predicted): r.loans for r in S.confusion(scored).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 3}
    assert S.accuracy(scored).first().accuracy == pytest.approx(5 / 7)
    rep = {r.label: r for r in S.classification_report(scored).collect()}
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["0"].recall == pytest.approx(2 / 3)
    assert rep["1"].f1 == pytest.approx(3 / 4) and rep["weighted avg"].support == 7


def test_auc_and_roc(scored):
    auc = S.roc_auc(scored).first()
    assert auc.auc_label == pytest.approx(0.708333, abs=1e-6) and auc.auc_score == pytest.approx(0.625)
    assert S.approx_roc_auc(scored).first().auc == pytest.approx(0.625)
    pts = S.roc_curve(scored).orderBy("point").collect()
    fp_tp = [(round(r.fpr * 3), round(r.tpr * 4)) for r in pts]
    assert fp_tp == [(0, 0), (0, 1), (1, 2), (1, 3), (3, 3), (3, 4)]
    assert pts[0].threshold is None


def test_selection_and_lifts(scored):
    sel = S.selection_return(scored, 0.8).first()
    assert sel.mean_return_all == pytest.approx(-0.214286, abs=1e-6)
    assert sel.weighted_return_all == pytest.approx(-0.1625)
    assert sel.selected == 1 and sel.mean_return_selected == pytest.approx(0.2)
    lifts = {(r.fold, r.threshold): r for r in S.threshold_returns(scored, ["fold"]).collect()}
    assert lifts[(0, 0.5)].lift == pytest.approx(0.1) and lifts[(1, 0.5)].lift == pytest.approx(0.291667, abs=1e-6)
    assert lifts[(0, 0.8)].lift == pytest.approx(0.45) and lifts[(1, 0.8)].mean_return_selected is None
    nulled = S.threshold_returns(scored, ["fold"]).withColumn("lift", F.when(F.col("selected") > 0, F.col("lift")))
    mean = {r.threshold: r for r in S.mean_lift(nulled, "fold").collect()}
    assert mean[0.5].mean_lift == pytest.approx(0.195833, abs=1e-6)
    assert mean[0.8].mean_lift is None and mean[0.8].mean_lift_usable == pytest.approx(0.45)


def test_calibration_band_edges(spark):
    df = spark.createDataFrame([(0.3,), (0.7,), (0.6,), (1.0,), (0.0,), (0.1,), (0.2999999,)], "prob double")
    got = [r.b for r in df.select(S.band_of(F.col("prob")).alias("b")).collect()]
    assert got == [3, 7, 6, 9, 0, 1, 2]


# Made-up monthly volumes with one month missing.
def _volume(spark):
    months = [dt.date(2010 + (i // 12), i % 12 + 1, 1) for i in range(14)]
    rows = [(m, i + 1) for i, m in enumerate(months) if m != dt.date(2010, 6, 1)]
    return spark.createDataFrame(rows, "issue_month date, loans long")


def test_growth_by_rows_and_calendar(spark):
    out = {r.issue_month: r for r in T.growth(_volume(spark)).collect()}
    feb = out[dt.date(2011, 2, 1)]
    assert feb.growth_rows == pytest.approx(13.0) and feb.growth_calendar == pytest.approx(6.0)
    assert out[dt.date(2010, 1, 1)].growth_rows is None


def test_annual_share_skips_missing_grades(spark):
    # Made-up loans: January A and B, February A twice.
    rows = [(dt.date(2010, 1, 1), "A", 10.0), (dt.date(2010, 1, 1), "B", 12.0), (dt.date(2010, 2, 1), "A", 9.0), (dt.date(2010, 2, 1), "A", 9.5)]
    loans = spark.createDataFrame(rows, "issue_month date, grade string, int_rate double")
    mix = T.grade_mix(loans)
    annual = {r.grade: r.mean_share for r in T.annual_share(mix).collect()}
    assert annual == {"A": pytest.approx(0.75), "B": pytest.approx(0.5)}
    feb = T.share_matrix(mix).filter(F.col("issue_month") == dt.date(2010, 2, 1)).first()
    assert feb.A == 1.0 and feb.B is None
    bands = mix.filter(F.col("issue_month") == dt.date(2010, 1, 1)).orderBy("grade").collect()
    assert bands[0].band_low == 0.0 and bands[-1].band_high == pytest.approx(1.0)


def test_running_totals_across_ranges(spark):
    rows = [(g, float(v), 1) for g in ("a", "b") for v in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, n long").repartition(5)
    out = R.running_totals(df, ["g"], "v", ["n"], ranges=8).collect()
    assert all(r.cum_n == int(r.v) + 1 for r in out)
    desc = R.running_totals(df, ["g"], "v", ["n"], descending=True, ranges=8).collect()
    assert all(r.cum_n == 500 - int(r.v) for r in desc)


def test_chi2_survival():
    from loanlens.operators.models import chi2_sf

    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(0.0, 3) == 1.0
    assert math.isclose(chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)
