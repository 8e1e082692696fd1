"""Model reports against figures worked out in pandas from the scored loans themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import features, models
from loanlens.plans import models as reports
from tests.helpers import sf_dir


@pytest.fixture(scope="module")
def holdout(spark):
    """Feature-table loans with their split and the score of a classifier fitted on the training part."""
    split = features.train_test_split(reports.feature_table(spark, sf_dir("sf0.01")))
    fitted = models.fit_classifier(split.filter(~F.col("is_test")), models.HOLDOUT_FEATURES)
    return models.score(split, fitted).toPandas()


def area(loans):
    """Chance that a good loan scores above a bad one, ties counting half."""
    rank, good = loans["prob"].rank(), loans["good_loan"] == 1
    n, m = good.sum(), (~good).sum()
    return (rank[good].sum() - n * (n + 1) / 2) / (n * m)


def test_training_means(spark, holdout):
    row = reports.training_means(spark, sf_dir("sf0.01")).first()
    train = holdout[~holdout["is_test"]]
    assert row["rows"] == len(train)
    want = [train[c].mean() for c in ("good_loan", "return", "funded_amnt", "total_pymnt")]
    assert list(row[1:]) == pytest.approx(want)


def test_holdout_evaluation(spark, holdout):
    got = {(r["metric"], r["label"]): r["value"] for r in reports.holdout_evaluation(spark, sf_dir("sf0.01")).collect()}
    test = holdout[holdout["is_test"]]
    called, good = test["prediction"] == 1, test["good_loan"] == 1
    assert got["accuracy", "all"] == pytest.approx((called == good).mean())
    for a in (0, 1):
        for p in (0, 1):
            assert got["confusion", f"actual={a},predicted={p}"] == ((good == a) & (called == p)).sum()
    assert got["auc", "score"] == pytest.approx(area(test))
    assert got["auc", "label"] == pytest.approx((called[good].mean() + (~called[~good]).mean()) / 2)
    with_return = test[test["return"].notna()]
    picked = with_return[with_return["prob"] > 0.8]
    assert got["selection", "loans"] == len(with_return)
    assert got["selection", "selected"] == len(picked)
    assert got["selection", "mean_return_all"] == pytest.approx(with_return["return"].mean())


def test_training_roc_curve_has_the_area_of_its_ranks(spark, holdout):
    curve = reports.holdout_training_roc_curve(spark, sf_dir("sf0.01")).toPandas().sort_values("point")
    assert (curve["fpr"].iloc[0], curve["tpr"].iloc[0]) == (0, 0)
    assert (curve["fpr"].iloc[-1], curve["tpr"].iloc[-1]) == (1, 1)
    assert np.trapezoid(curve["tpr"], curve["fpr"]) == pytest.approx(area(holdout[~holdout["is_test"]]))


def test_fold_threshold_lift(spark):
    scored = reports.out_of_fold_scores(spark, sf_dir("sf0.01")).toPandas()
    scored = scored[scored["return"].notna()]
    rows = reports.fold_threshold_lift(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == 9 * scored["fold"].nunique()
    for r in rows:
        fold = scored[scored["fold"] == r["fold"]]
        picked = fold[fold["prob"] > r["threshold"]]
        assert (r["loans"], r["selected"]) == (len(fold), len(picked))
        if len(picked):
            assert r["lift"] == pytest.approx(picked["return"].mean() - fold["return"].mean())
        else:
            assert r["lift"] is None
