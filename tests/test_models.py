"""Model jobs against an independent NumPy Newton solve of the same objectives."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as FT
from loanlens.operators import models as M
from loanlens.plans import models as P


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return P.feature_table(spark, data_dir).toPandas().sort_values("id").reset_index(drop=True)


def newton(x, y, w, lam):
    """Minimise 0.5 lam |b|^2 + sum w_i logloss_i."""
    b = np.zeros(x.shape[1])
    h = None
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-x @ b))
        g = x.T @ (w * (p - y)) + lam * b
        h = (x * (w * p * (1 - p))[:, None]).T @ x + lam * np.eye(x.shape[1])
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-14:
            break
    return b, h


def _design(df, cols):
    return np.column_stack([df[cols].to_numpy(dtype=float), np.ones(len(df))])


def test_logit_matches_newton(spark, data_dir, features):
    table = P.logit_coefficients(spark, data_dir).toPandas().set_index("term")
    terms = [t for t in M.LOGIT_TERMS if (features[t] != 0).any()]
    y = features.good_loan.to_numpy(dtype=float)
    b, h = newton(_design(features, terms), y, np.ones(len(y)), 0.0)
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    assert np.allclose(table.loc[terms + ["const"], "coef"].to_numpy(), b, atol=1e-8)
    assert np.allclose(table.loc[terms + ["const"], "std_err"].to_numpy(), se, rtol=1e-6)
    z = table["coef"] / table["std_err"]
    assert np.allclose(table["z"], z)
    assert ((table.p_value >= 0) & (table.p_value <= 1)).all()
    stats = P.logit_fit_statistics(spark, data_dir).first()
    p = 1.0 / (1.0 + np.exp(-_design(features, terms) @ b))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert stats.log_likelihood == pytest.approx(ll, abs=1e-8)
    assert stats.df_model == len(terms) and stats.rows == len(y)
    assert stats.aic == pytest.approx(-2 * ll + 2 * (len(terms) + 1))


def test_grade_only_logit_is_log_odds_ratio(spark, data_dir):
    feats = P.feature_table(spark, data_dir)
    table, _ = M.fit_logit(spark, feats, ["grade_B"])
    pdf = feats.filter("grade_B = 1 or (grade_C + grade_D + grade_E + grade_F + grade_G = 0)").toPandas()
    a = pdf[(pdf.grade_B == 0)]
    bb = pdf[(pdf.grade_B == 1)]
    odds = lambda d: d.good_loan.sum() / (len(d) - d.good_loan.sum())
    sub = spark.createDataFrame(pdf)
    t2, _ = M.fit_logit(spark, sub, ["grade_B"])
    coef = t2.filter("term = 'grade_B'").first().coef
    assert coef == pytest.approx(np.log(odds(bb) / odds(a)), abs=1e-8)
    assert table.count() == 2


def test_classifier_matches_newton(spark, data_dir, features):
    coefs = P.classifier_coefficients(spark, data_dir).toPandas().set_index("term")
    y = features.good_loan.to_numpy(dtype=float)
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    b, _ = newton(_design(features, M.HOLDOUT_FEATURES), y, w, 1.0)
    assert np.allclose(coefs.loc[M.HOLDOUT_FEATURES + ["const"], "coef"].to_numpy(), b, atol=1e-5)


def test_scores_follow_coefficients(spark, data_dir, features):
    coefs = P.classifier_coefficients(spark, data_dir).toPandas().set_index("term")["coef"]
    scores = P.classifier_scores(spark, data_dir).toPandas().sort_values("id").reset_index(drop=True)
    lin = features[M.HOLDOUT_FEATURES].to_numpy(dtype=float) @ coefs[M.HOLDOUT_FEATURES].to_numpy() + coefs["const"]
    prob = 1 / (1 + np.exp(-lin))
    assert np.allclose(scores.prob, prob, atol=1e-12)
    assert ((scores.prob > 0.5).astype(int) == scores.prediction).all()


def test_feature_elimination_keeps_all_when_fewer_than_keep(spark, data_dir, features):
    out = P.feature_elimination(spark, data_dir).toPandas().set_index("feature")
    assert out.eliminated_round.isna().all()
    y = features.good_loan.to_numpy(dtype=float)
    b, _ = newton(_design(features, M.LOGIT_TERMS), y, np.ones(len(y)), 1.0)
    assert np.allclose(out.loc[M.LOGIT_TERMS, "coef"].to_numpy(), b[:-1], atol=1e-5)


def test_feature_elimination_drops_smallest(spark, data_dir, features):
    rows, final = M.eliminate_features(P.feature_table(spark, data_dir), M.HOLDOUT_FEATURES, keep=8)
    dropped = [f for f, r, _ in rows if r is not None]
    assert len(dropped) == 2 and len(final) == 9


def test_split_and_folds_are_exact_and_stable(spark, data_dir):
    feats = P.feature_table(spark, data_dir).select("id")
    n = feats.count()
    split = FT.train_test_split(feats).toPandas()
    assert split.is_test.sum() == -(-n // 5)
    again = FT.train_test_split(feats.repartition(3)).toPandas()
    assert split.sort_values("id").is_test.tolist() == again.sort_values("id").is_test.tolist()
    folds = FT.assign_folds(feats, 10).toPandas()
    sizes = folds.fold.value_counts()
    assert sizes.max() - sizes.min() <= 1 and set(sizes.index) == set(range(10))
    assert folds.id.is_unique and len(folds) == n
    other = FT.assign_folds(feats.repartition(4), 10).toPandas()
    assert folds.sort_values("id").fold.tolist() == other.sort_values("id").fold.tolist()


def test_balanced_weights_sum_to_rows(spark, data_dir):
    w = P.balanced_weights(spark, data_dir).toPandas()
    n = w.rows.sum()
    assert np.allclose(w.rows * w.weight, n / 2)


def test_out_of_fold_scores_each_loan_once(spark, data_dir):
    oof = P.out_of_fold_scores(spark, data_dir).toPandas()
    feats = P.feature_table(spark, data_dir).count()
    assert len(oof) == feats and oof.id.is_unique
    assert oof.prob.between(0, 1).all()
    bt = P.repayment_model_backtest(spark, data_dir).toPandas()
    assert len(bt) == 9 and (bt.folds == 10).all()
    assert bt.mean_auc_score.between(0.5, 1).all()
