"""Laws the reports must obey on the real tables, and equalities between jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators import loans as L
from loanlens.plans import audit, borrowers, loans, scores, servicing, trends, vintages
from loanlens.sources.tables import read_loan_book, read_loans_csv, write_loans_csv


@pytest.fixture(scope="module")
def d001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def dodd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_monthly_shares_sum_to_one(spark, dodd):
    mix = trends.grade_mix_report(spark, dodd).toPandas()
    sums = mix.groupby("issue_month").share.sum()
    assert np.allclose(sums, 1.0)
    top = mix.groupby("issue_month").band_high.max()
    assert np.allclose(top, 1.0)


def test_histogram_counts_sum_to_values(spark, dodd):
    hist = audit.amount_rate_histogram(spark, dodd).toPandas()
    rng = audit.amount_rate_range(spark, dodd).toPandas().set_index("column_name")
    for col, grp in hist.groupby("column_name"):
        assert grp.rows.sum() == rng.loc[col, "count"] and len(grp) == 20


def test_extract_report_current_sums_to_loans(spark, dodd):
    rep = loans.extract_file_report(spark, dodd).toPandas()
    ids = read_loan_book(spark, dodd).select("id").distinct().count()
    assert rep.current.sum() == ids


def test_complete_rows_brute_force(spark, dodd):
    got = audit.complete_loan_rows(spark, dodd).toPandas()
    raw = pd.read_parquet(os.path.join(dodd, "loan_book.parquet"))
    keep = [c for c in raw.columns if raw[c].notna().sum() >= 0.9 * len(raw)]
    want = raw[raw[keep].notna().all(axis=1)][["id", "source_file"]].drop_duplicates()
    assert len(got) == len(want)
    assert set(map(tuple, got[["id", "source_file"]].to_numpy())) == set(map(tuple, want.to_numpy()))
    assert (got.kept_columns == len(keep)).all()


def test_results_do_not_depend_on_partitioning(spark, d001):
    from loanlens.operators import cohort as CO

    base = L.current_loans(read_loan_book(spark, d001))
    a = CO.vintage_returns(CO.matured_cohort(base)).toPandas().sort_values(["issue_year", "grade"]).reset_index(drop=True)
    b = CO.vintage_returns(CO.matured_cohort(L.current_loans(read_loan_book(spark, d001).repartition(13)))).toPandas()
    b = b.sort_values(["issue_year", "grade"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)


def test_roc_points_never_decrease(spark, d001):
    roc = scores.score_roc_curve(spark, d001).toPandas()
    for _, grp in roc.groupby("model_name"):
        grp = grp.sort_values("point")
        assert (grp.fpr.diff().dropna() >= 0).all() and (grp.tpr.diff().dropna() >= 0).all()
        assert grp.fpr.iloc[-1] == pytest.approx(1.0) and grp.tpr.iloc[-1] == pytest.approx(1.0)


def test_approx_auc_within_one_percent(spark, d001):
    exact = scores.score_roc_auc(spark, d001).toPandas().set_index("model_name")
    approx = scores.approx_score_auc(spark, d001).toPandas().set_index("model_name")
    for m in approx.index:
        assert abs(approx.loc[m, "auc"] / exact.loc[m, "auc_score"] - 1) < 0.01


def test_auc_by_vintage_brute_force(spark, d001):
    got = scores.score_auc_by_vintage(spark, d001).toPandas()
    scored = scores._scored(spark, d001).select("model_name", "issue_year", "good_loan", "prob").toPandas()
    for (m, y), grp in scored.groupby(["model_name", "issue_year"]):
        pos = grp[grp.good_loan == 1].prob.to_numpy()
        neg = grp[grp.good_loan == 0].prob.to_numpy()
        row = got[(got.model_name == m) & (got.issue_year == y)].iloc[0]
        if len(pos) and len(neg):
            want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
            assert row.auc_score == pytest.approx(want)
        else:
            assert pd.isna(row.auc_score)
    means = got[got.issue_year.isna()].set_index("model_name")
    yearly = got[got.issue_year.notna()].groupby("model_name").auc_score.mean()
    assert np.allclose(means.loc[yearly.index, "auc_score"], yearly)


def test_classification_report_brute_force(spark, d001):
    rep = scores.score_classification_report(spark, d001).toPandas()
    scored = scores._scored(spark, d001).select("model_name", "good_loan", "predicted").toPandas()
    for m, grp in scored.groupby("model_name"):
        for c in (0, 1):
            tp = ((grp.predicted == c) & (grp.good_loan == c)).sum()
            prec = tp / max((grp.predicted == c).sum(), 1)
            rec = tp / max((grp.good_loan == c).sum(), 1)
            row = rep[(rep.model_name == m) & (rep.label == str(c))].iloc[0]
            assert row.precision == pytest.approx(prec) and row.recall == pytest.approx(rec)


def test_score_drift_psi_brute_force(spark, d001):
    got = scores.score_drift(spark, d001).toPandas()
    raw = pd.read_parquet(os.path.join(d001, "loan_scores.parquet"))
    raw = raw[raw.prob.notna()].copy()
    raw["month"] = raw.scored_at.dt.tz_convert("UTC").dt.tz_localize(None).dt.to_period("M").dt.to_timestamp()
    raw["band"] = np.minimum((raw.prob * 10).apply(np.floor).astype(int), 9)
    for m, grp in raw.groupby("model_name"):
        months = sorted(grp.month.unique())
        share = {mo: grp[grp.month == mo].band.value_counts(normalize=True).reindex(range(10), fill_value=0).clip(lower=1e-4) for mo in months}
        rows = got[got.model_name == m].copy()
        rows["score_month"] = pd.to_datetime(rows.score_month)
        rows = rows.set_index("score_month")
        assert pd.isna(rows.loc[months[0], "psi"])
        for prev, cur in list(zip(months, months[1:]))[:20]:
            p, q = share[cur], share[prev]
            assert rows.loc[cur, "psi"] == pytest.approx(float(((p - q) * np.log(p / q)).sum()), rel=1e-9)


def test_approx_sketches_within_bounds(spark, d001):
    est = borrowers.approx_distinct_borrowers(spark, d001).toPandas()
    raw = L.current_loans(read_loan_book(spark, d001), ["member_id", "issue_month", "addr_state"]).filter(
        "issue_month is not null and member_id is not null"
    ).withColumn("issue_year", F.year("issue_month"))
    exact = raw.groupBy("issue_year", "addr_state").agg(F.count_distinct("member_id").alias("n")).toPandas()
    m = est.merge(exact, on=["issue_year", "addr_state"], how="outer")
    assert len(m) == len(est) == len(exact)
    assert (abs(m.borrowers / m.n - 1) <= 0.02).mean() > 0.95 and (m.borrowers <= m.loans).all()
    q = borrowers.approx_funded_quantiles(spark, d001).toPandas()
    for _, grp in q.groupby("grade", dropna=False):
        assert grp.sort_values("q").value.is_monotonic_increasing and len(grp) == 9


def test_incremental_merge_equals_full_load(spark, dodd):
    full = loans.ingest_loan_extracts(spark, dodd).select(
        "id", "source_file", "loan_status", "total_pymnt", "last_pymnt_month", "is_valid"
    ).toPandas().sort_values("id").reset_index(drop=True)
    inc = loans.incremental_extract_merge(spark, dodd).toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(full, inc)


def test_history_rebuild_equals_full_build(spark, dodd):
    from loanlens.operators import servicing as V

    rebuilt = servicing.loan_status_history(spark, dodd).toPandas()
    direct = V.status_spells(servicing._reports(spark, dodd)).toPandas()
    key = ["loan_id", "spell"]
    a = rebuilt.sort_values(key).reset_index(drop=True)
    b = direct[a.columns].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_status_as_of_late_cutoff_equals_latest(spark, dodd):
    late = servicing.status_as_of(spark, dodd, "2100-01-01 00:00:00").select("loan_id", "loan_status", "as_of")
    from loanlens.operators import servicing as V

    latest = V.latest_report(servicing._reports(spark, dodd)).select("loan_id", "loan_status", "as_of")
    a = late.toPandas().sort_values("loan_id").reset_index(drop=True)
    b = latest.toPandas().sort_values("loan_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_collections_sum_to_last_totals(spark, dodd):
    from loanlens.operators import servicing as V

    col = servicing.monthly_collections(spark, dodd).agg(F.sum("collected")).first()[0]
    last = V.latest_report(servicing._reports(spark, dodd)).agg(F.sum("total_pymnt")).first()[0]
    assert col == pytest.approx(last, rel=1e-9)


def test_charge_off_curve_never_falls(spark, d001):
    curve = servicing.cumulative_charge_off_curve(spark, d001).toPandas()
    for _, grp in curve.groupby("issue_quarter"):
        assert grp.sort_values("months_on_book").rate.is_monotonic_increasing


def test_employer_titles_are_normalised(spark, dodd):
    top = borrowers.employer_title_counts(spark, dodd).toPandas()
    assert top.title.str.strip().eq(top.title).all() and top.title.str.lower().eq(top.title).all()
    assert top["rank"].tolist() == list(range(1, len(top) + 1))


def test_unicode_titles_fold_case(spark):
    from loanlens.operators.borrowers import normalised_titles

    # Made-up employer titles.
    rows = [("  Straße  Bau ",), ("STRASSE bau",), ("Nurse",), ("",), (None,)]
    df = spark.createDataFrame(rows, "emp_title string")
    got = sorted(r.title for r in normalised_titles(df).collect())
    assert got == ["nurse", "strasse bau", "strasse bau"]


def test_csv_round_trip_keeps_values(spark, tmp_path):
    from loanlens.sources.tables import LOAN_BOOK_SCHEMA

    # Made-up rows with a quoted comma, a doubled quote, a newline and 'n/a'.
    base = {f.name: None for f in LOAN_BOOK_SCHEMA.fields}
    rows = [
        dict(base, id=1, term=" 36 months", emp_title='Smith, "Jr"', emp_length="n/a", desc="line one\nline two",
             open_acc=3, source_file="extract_2011q1.csv"),
        dict(base, id=2, term=" 60 months", emp_title="Nurse", emp_length="10+ years", open_acc=12,
             source_file="extract_2011q1.csv"),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in LOAN_BOOK_SCHEMA.fields) for r in rows], LOAN_BOOK_SCHEMA)
    target = str(tmp_path / "extract")
    write_loans_csv(df, target)
    back = read_loans_csv(spark, target, multi_line=True).orderBy("id").collect()
    assert back[0].term == " 36 months" and back[0].emp_title == 'Smith, "Jr"'
    assert back[0].desc == "line one\nline two" and back[0].emp_length == "n/a" and back[0].open_acc == 3
    assert back[1].term == " 60 months" and back[1].open_acc == 12
