"""Repayment models on Spark MLlib.

- ``fit_logit``: unweighted, unpenalised maximum-likelihood logit with
  standard errors (``GeneralizedLinearRegression``, binomial family, IRLS;
  one distributed pass per iteration).
- ``fit_classifier``: L2-penalised logistic regression whose objective is
  ``0.5 |b|^2 + C sum(w_i loss_i)`` with the intercept penalised like every
  other coefficient (``LogisticRegression``, L-BFGS).

MLlib never penalises its own intercept, and it pins the coefficient of a
constant column to 0. So the classifier fits without an intercept, adds a
``const`` column of ones, and on about half of the rows (chosen by a hash of
the id) negates every feature, the ones included, and flips the label. The
log loss of such a row is unchanged, and the ones column is no longer
constant. MLlib's objective ``(1 / sum w) sum(w_i loss_i) + regParam / 2 |b|^2``
equals the target one divided by ``C sum w`` when ``regParam = 1 / (C sum w)``.

Only coefficients come back to the driver; scoring is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import flag
from loanlens.sources.store import materialize

# Terms of the inference logit, without the intercept.
LOGIT_TERMS = [
    "open_acc_b",
    "grade_B", "grade_C", "grade_D", "grade_E", "grade_F", "grade_G",
    "annual_inc_z", "revol_pct_z", "fund_pct_z", "delinq_2yrs_b",
    "emp_4_6", "emp_7_9", "emp_10_plus", "home_own", "home_rent",
]

# Features of the hold-out classifier.
HOLDOUT_FEATURES = [
    "grade_B", "grade_C", "grade_D", "grade_E", "grade_F", "grade_G",
    "fund_pct_z", "revol_pct_z", "open_acc_b", "annual_inc_z",
]

# Features of the cross-validated classifier.
CV_FEATURES = [
    "grade_B", "grade_C", "grade_D", "grade_E", "grade_F", "grade_G",
    "funded_amnt_z", "revol_pct_z", "open_acc_b", "annual_inc_z",
]

CONST = "const"
_Z95 = 1.959963984540054


def _normal_sf2(z: float) -> float:
    """Two-sided normal tail probability."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-squared distribution with k degrees of freedom."""
    if x <= 0:
        return 1.0
    a, xx = k / 2.0, x / 2.0
    gln = math.lgamma(a)
    if xx < a + 1.0:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= xx / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-xx + a * math.log(xx) - gln))
    tiny = 1e-300
    b = xx + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-xx + a * math.log(xx) - gln) * h


def nonzero_terms(rows: DataFrame, terms: Sequence[str]) -> list[str]:
    """Terms whose column is not all zero (one aggregate row to the driver)."""
    row = rows.agg(*[F.max(F.abs(F.col(t))).alias(t) for t in terms]).first()
    return [t for t in terms if row[t] is not None and row[t] != 0]


def fit_logit(spark: SparkSession, rows: DataFrame, terms: Sequence[str], label: str = "good_loan"):
    """Unweighted MLE logit. Returns (coefficient table, fit statistics table)."""
    used = nonzero_terms(rows, terms)
    data = VectorAssembler(inputCols=used, outputCol="_x").transform(rows).select(
        F.col(label).cast("double").alias("_y"), "_x"
    )
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_x", labelCol="_y", maxIter=100, tol=1e-12, regParam=0.0
    )
    model = glr.fit(data)
    s = model.summary
    coefs = list(model.coefficients) + [model.intercept]
    names = used + [CONST]
    ses = list(s.coefficientStandardErrors)
    records = []
    for name, b, se in zip(names, coefs, ses):
        z = b / se if se else float("nan")
        records.append((name, float(b), float(se), float(z), _normal_sf2(z), float(b - _Z95 * se), float(b + _Z95 * se)))
    table = spark.createDataFrame(
        records, "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"
    )
    n = int(s.numInstances)
    k = len(used)
    ll = -s.deviance / 2.0
    ll0 = -s.nullDeviance / 2.0
    llr = 2.0 * (ll - ll0)
    stats = spark.createDataFrame(
        [
            (
                n, k, n - k - 1, ll, ll0, 1.0 - ll / ll0 if ll0 else None,
                -2.0 * ll + 2.0 * (k + 1), -2.0 * ll + (k + 1) * math.log(n), llr, chi2_sf(llr, k),
            )
        ],
        "rows bigint, df_model int, df_resid bigint, log_likelihood double, null_log_likelihood double, "
        "pseudo_r2 double, aic double, bic double, llr double, llr_p_value double",
    )
    return table, stats


def _flip_half(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Negate features (and the ones column) and flip the label on hash-chosen rows."""
    flip = (F.xxhash64(F.lit("flip"), F.col("id")) % 2) == 0
    sign = F.when(flip, F.lit(-1.0)).otherwise(F.lit(1.0))
    cols = {f: F.col(f).cast("double") * sign for f in features}
    cols[CONST] = sign
    cols["_y"] = F.when(flip, F.lit(1.0) - F.col(label).cast("double")).otherwise(F.col(label).cast("double"))
    return rows.withColumns(cols)


def class_counts(rows: DataFrame, label: str = "good_loan", by: str | None = None) -> dict:
    """Rows per class (optionally per ``by`` group) from one small aggregate."""
    keys = [by, label] if by else [label]
    out: dict = {}
    for r in rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect():
        out[(r[by], int(r[label])) if by else int(r[label])] = int(r["n"])
    return out


def fit_classifier(
    rows: DataFrame,
    features: Sequence[str],
    label: str = "good_loan",
    C: float = 1.0,
    balanced: bool = True,
    max_iter: int = 500,
    tol: float = 1e-10,
    counts: dict[int, int] | None = None,
) -> dict[str, float]:
    """L2 logistic regression with penalised intercept; returns {term: coefficient}.

    With ``balanced`` each class carries half the total weight: a row of a
    class with ``m`` of the ``n`` rows weighs ``n / (2 m)``. ``counts``
    gives the class sizes when the caller already has them.
    """
    counts = counts if counts is not None else class_counts(rows, label)
    n = sum(counts.values())
    if balanced:
        weight = F.lit(0.0)
        for cls, m in counts.items():
            weight = F.when(F.col(label) == F.lit(cls), F.lit(n / (2.0 * m))).otherwise(weight)
        total = float(n)
    else:
        weight = F.lit(1.0)
        total = float(n)
    prepared = _flip_half(rows.withColumn("_w", weight), features, label)
    data = VectorAssembler(inputCols=[*features, CONST], outputCol="_x").transform(prepared).select("_x", "_y", "_w")
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol="_y",
        weightCol="_w",
        fitIntercept=False,
        standardization=False,
        elasticNetParam=0.0,
        regParam=1.0 / (C * total),
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(data)
    values = [float(v) for v in model.coefficients]
    return dict(zip([*features, CONST], values))


def coefficient_table(spark: SparkSession, coefs: dict[str, float]) -> DataFrame:
    return spark.createDataFrame([(k, float(v)) for k, v in coefs.items()], "term string, coef double")


def score(rows: DataFrame, coefs: dict[str, float], cutoff: float = 0.5) -> DataFrame:
    """Add ``prob`` (logistic of the linear score) and ``prediction`` (prob > cutoff)."""
    linear = F.lit(float(coefs.get(CONST, 0.0)))
    for name, value in coefs.items():
        if name != CONST:
            linear = linear + F.lit(float(value)) * F.col(name).cast("double")
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    return rows.withColumn("prob", prob).withColumn("prediction", flag(F.col("prob") > F.lit(cutoff)))


def eliminate_features(
    rows: DataFrame, candidates: Sequence[str], keep: int = 20, label: str = "good_loan", C: float = 1.0
) -> tuple[list[tuple[str, int | None, float | None]], dict[str, float]]:
    """Recursive elimination with an unweighted L2 logit until ``keep`` features remain.

    Returns (feature, eliminated_round, final coefficient) per candidate.
    """
    remaining = list(candidates)
    eliminated: dict[str, int] = {}
    round_no = 0
    coefs = fit_classifier(rows, remaining, label, C=C, balanced=False)
    while len(remaining) > keep:
        round_no += 1
        weakest = min(remaining, key=lambda f: (abs(coefs[f]), f))
        eliminated[weakest] = round_no
        remaining.remove(weakest)
        coefs = fit_classifier(rows, remaining, label, C=C, balanced=False)
    out = [(f, eliminated.get(f), coefs.get(f) if f in remaining else None) for f in candidates]
    return out, coefs


def score_by_group(rows: DataFrame, models: dict[int, dict[str, float]], group: str, cutoff: float = 0.5) -> DataFrame:
    """Score each row with the coefficients of its group, in one pass.

    The coefficients form a small table (one row per group) that is
    broadcast and joined on the group column.
    """
    spark = rows.sparkSession
    terms = sorted({t for m in models.values() for t in m})
    table = spark.createDataFrame(
        [(int(g), *[float(m.get(t, 0.0)) for t in terms]) for g, m in models.items()],
        ", ".join([f"{group} int"] + [f"`_c_{t}` double" for t in terms]),
    )
    joined = rows.join(F.broadcast(table), group, "inner")
    linear = F.lit(0.0)
    for t in terms:
        x = F.lit(1.0) if t == CONST else F.col(t).cast("double")
        linear = linear + F.col(f"_c_{t}") * x
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
    return (
        joined.withColumn("prob", prob)
        .withColumn("prediction", flag(F.col("prob") > F.lit(cutoff)))
        .drop(*[f"_c_{t}" for t in terms])
    )


def out_of_fold(
    folded: DataFrame, features: Sequence[str], k: int = 10, label: str = "good_loan", parallelism: int = 5
) -> DataFrame:
    """Score each row with a balanced classifier fitted on the other folds.

    ``folded`` is read once per fold fit, so it is first written to the
    session's shared workspace: the fits read those files, and a lost
    executor costs a re-read, not a rerun of the lineage. The fits are
    independent jobs and run ``parallelism`` at a time, as MLlib's
    cross-validator does; the scoring is one pass.
    """

    cached = materialize(folded, "folded")
    per_fold = class_counts(cached, label, by="fold")
    classes = {c for _, c in per_fold}

    def fit(fold: int) -> dict[str, float]:
        counts = {c: sum(n for (f, cc), n in per_fold.items() if cc == c and f != fold) for c in classes}
        return fit_classifier(cached.filter(F.col("fold") != fold), features, label, counts=counts)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = dict(zip(range(k), pool.map(fit, range(k))))
    return score_by_group(cached, models, "fold")
