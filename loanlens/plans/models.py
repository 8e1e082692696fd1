"""Borrower features, repayment models and their back-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import features as FT
from loanlens.operators import models as M
from loanlens.operators import scoring as S
from loanlens.operators.binning import monotone_bins
from loanlens.operators.cohort import COHORT_TERM
from loanlens.plans.common import LOANS_CTE_SQL, cohort, loans
from loanlens.sources.store import LoanDatabase, materialize

# Statuses of loans that are still being paid.
OPEN_STATUSES = ["Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)"]

# Number of features recursive elimination keeps.
KEEP_FEATURES = 20

# Cross-validation folds of the back-test.
FOLDS = 10


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.model_rows(cohort(spark, data_dir, keep=FT.FEATURE_SOURCE_COLUMNS))


def _features(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """The feature table, written to the database so model fits read files, not lineage."""
    database = database or LoanDatabase(spark)
    table = FT.feature_table(cohort(spark, data_dir, keep=FT.FEATURE_SOURCE_COLUMNS))
    return database.write(table, "features")


def feature_table(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Model-ready matured loans: label, flags, dummies, ratios and standardised amounts.

    The table is written to the database and returned as written.
    """
    return _features(spark, data_dir, database)


_ROWS = """,
fr AS (
  SELECT c.*, l.annual_inc, l.revol_bal, l.open_acc, l.delinq_2yrs
  FROM cohort c JOIN loans_v l USING (id)
  WHERE coalesce(c.home_ownership NOT IN ('NONE', 'OTHER'), TRUE)
    AND coalesce(c.emp_length <> 'n/a', TRUE)
    AND l.annual_inc IS NOT NULL AND l.revol_bal IS NOT NULL AND c.funded_amnt IS NOT NULL
    AND c.total_pymnt IS NOT NULL AND c.return IS NOT NULL AND l.annual_inc <> 0
),
enc AS (
  SELECT *, revol_bal / annual_inc AS revol_pct, funded_amnt / annual_inc AS fund_pct FROM fr
),
st AS (
  SELECT count(*) AS n,
    avg(annual_inc) AS m1, stddev_pop(annual_inc) AS s1, avg(revol_bal) AS m2, stddev_pop(revol_bal) AS s2,
    avg(funded_amnt) AS m3, stddev_pop(funded_amnt) AS s3, avg(revol_pct) AS m4, stddev_pop(revol_pct) AS s4,
    avg(fund_pct) AS m5, stddev_pop(fund_pct) AS s5
  FROM enc
)
"""

FEATURE_TABLE_SQL = LOANS_CTE_SQL + _ROWS + """
SELECT id, good_loan,
  CASE WHEN open_acc >= 10 THEN 1 ELSE 0 END AS open_acc_b,
  CASE WHEN delinq_2yrs > 0 THEN 1 ELSE 0 END AS delinq_2yrs_b,
  CASE WHEN emp_length IN ('4 years', '5 years', '6 years') THEN 1 ELSE 0 END AS emp_4_6,
  CASE WHEN emp_length IN ('7 years', '8 years', '9 years') THEN 1 ELSE 0 END AS emp_7_9,
  CASE WHEN emp_length = '10+ years' THEN 1 ELSE 0 END AS emp_10_plus,
  CASE WHEN home_ownership = 'OWN' THEN 1 ELSE 0 END AS home_own,
  CASE WHEN home_ownership = 'RENT' THEN 1 ELSE 0 END AS home_rent,
  CASE WHEN grade = 'B' THEN 1 ELSE 0 END AS grade_B,
  CASE WHEN grade = 'C' THEN 1 ELSE 0 END AS grade_C,
  CASE WHEN grade = 'D' THEN 1 ELSE 0 END AS grade_D,
  CASE WHEN grade = 'E' THEN 1 ELSE 0 END AS grade_E,
  CASE WHEN grade = 'F' THEN 1 ELSE 0 END AS grade_F,
  CASE WHEN grade = 'G' THEN 1 ELSE 0 END AS grade_G,
  CASE WHEN s1 = 0 THEN 0.0 ELSE (annual_inc - m1) / s1 END AS annual_inc_z,
  CASE WHEN s2 = 0 THEN 0.0 ELSE (revol_bal - m2) / s2 END AS revol_bal_z,
  CASE WHEN s3 = 0 THEN 0.0 ELSE (funded_amnt - m3) / s3 END AS funded_amnt_z,
  CASE WHEN s4 = 0 THEN 0.0 ELSE (revol_pct - m4) / s4 END AS revol_pct_z,
  CASE WHEN s5 = 0 THEN 0.0 ELSE (fund_pct - m5) / s5 END AS fund_pct_z,
  return, total_pymnt, funded_amnt
FROM enc CROSS JOIN st
"""


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each encoded category in text order, with the baseline marked."""
    return FT.category_levels(_rows(spark, data_dir))


CATEGORY_LEVELS_SQL = LOANS_CTE_SQL + _ROWS + """,
p AS (
  SELECT 'emp_group' AS category, CASE
    WHEN emp_length IN ('< 1 year', '1 year', '2 years', '3 years') THEN '0-3 year'
    WHEN emp_length IN ('4 years', '5 years', '6 years') THEN '4-6 year'
    WHEN emp_length IN ('7 years', '8 years', '9 years') THEN '7-9 year'
    WHEN emp_length = '10+ years' THEN '10+ years' END AS level FROM fr
  UNION ALL SELECT 'home_ownership', home_ownership FROM fr
  UNION ALL SELECT 'grade', grade FROM fr
)
SELECT category, level, CAST(row_number() OVER (PARTITION BY category ORDER BY level) AS INTEGER) AS position,
  row_number() OVER (PARTITION BY category ORDER BY level) = 1 AS is_baseline, count(*) AS loans
FROM p WHERE level IS NOT NULL GROUP BY category, level
"""


def scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each continuous model input."""
    return FT.scaling_table(FT.scaling_stats(FT.encode(_rows(spark, data_dir))))


SCALING_STATISTICS_SQL = LOANS_CTE_SQL + _ROWS + """
SELECT 'annual_inc' AS feature, n AS rows, m1 AS mean, s1 AS stddev_pop FROM st
UNION ALL SELECT 'revol_bal', n, m2, s2 FROM st
UNION ALL SELECT 'funded_amnt', n, m3, s3 FROM st
UNION ALL SELECT 'revol_pct', n, m4, s4 FROM st
UNION ALL SELECT 'fund_pct', n, m5, s5 FROM st
"""


def woe_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone bins of every continuous model input, with their weight of evidence."""
    encoded = FT.encode(_rows(spark, data_dir)).select("good_loan", *FT.CONTINUOUS)
    return monotone_bins(materialize(encoded, "continuous-inputs"), FT.CONTINUOUS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the feature table with an exact test size."""
    return FT.train_test_split(_features(spark, data_dir).select("id")).select("id", "is_test")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weight per repayment class over the feature table."""
    return FT.balanced_weights(_features(spark, data_dir).select("good_loan"))


BALANCED_WEIGHTS_SQL = LOANS_CTE_SQL + _ROWS + """
SELECT good_loan, count(*) AS rows, sum(count(*)) OVER () * 1.0 / (2 * count(*)) AS weight
FROM fr GROUP BY good_loan
"""


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten repeatable, shuffled folds of near-equal size over the feature table."""
    return FT.assign_folds(_features(spark, data_dir).select("id"), FOLDS).select("id", "fold")


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted MLE logit of full repayment: coefficients, errors, z, p and intervals."""
    table, _ = M.fit_logit(spark, _features(spark, data_dir), M.LOGIT_TERMS)
    return table


def logit_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihoods, pseudo R-squared, AIC, BIC and LR test of the repayment logit."""
    _, stats = M.fit_logit(spark, _features(spark, data_dir), M.LOGIT_TERMS)
    return stats


def _classifier(spark: SparkSession, features: DataFrame) -> dict[str, float]:
    return M.fit_classifier(features, M.HOLDOUT_FEATURES)


def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 classifier on the ten hold-out features."""
    return M.coefficient_table(spark, _classifier(spark, _features(spark, data_dir)))


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature-table loan scored by the fitted classifier."""
    features = _features(spark, data_dir)
    scored = M.score(features, _classifier(spark, features))
    return scored.select("id", "good_loan", "return", "prob", "prediction")


def open_loan_scores(
    spark: SparkSession, data_dir: str, database: LoanDatabase | None = None, buy_above: float = 0.8
) -> DataFrame:
    """Probability of full repayment of every open 36-month loan, by the classifier of finished ones.

    Scaling figures and coefficients come from the finished loans alone and are
    written as the tables ``scaler`` and ``classifier``; no open loan thus
    changes another one's score. The scores are written as ``open_loan_scores``,
    and those above ``buy_above`` as ``buy_list``.
    """
    database = database or LoanDatabase(spark)
    encoded = materialize(FT.encode(_rows(spark, data_dir)), "encoded-features")
    scaler = database.write(FT.scaling_stats(encoded), "scaler")
    fitted = _classifier(spark, FT.standardise(encoded, scaler))
    database.write(M.coefficient_table(spark, fitted), "classifier")
    columns = ["term", "loan_status", "grade", "funded_amnt", "int_rate", "is_valid", *FT.FEATURE_SOURCE_COLUMNS]
    still_open = loans(spark, data_dir, columns).filter(
        F.col("is_valid") & (F.col("term") == COHORT_TERM) & F.col("loan_status").isin(OPEN_STATUSES)
    )
    scored = M.score(FT.standardise(FT.encode(FT.scorable_rows(still_open)), scaler), fitted)
    written = database.write(scored.select("id", "grade", "loan_status", "funded_amnt", "int_rate", "prob"), "open_loan_scores")
    database.write(written.filter(F.col("prob") > buy_above), "buy_list")
    return written


def feature_elimination(spark: SparkSession, data_dir: str, keep: int = KEEP_FEATURES) -> DataFrame:
    """Recursive feature elimination with an unweighted L2 logit down to ``keep`` features."""
    rows, _ = M.eliminate_features(_features(spark, data_dir), M.LOGIT_TERMS, keep)
    return spark.createDataFrame(rows, "feature string, eliminated_round int, coef double")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    return FT.train_test_split(features)


def training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split means of the label (the base repayment rate), return, amounts and payments."""
    split = _split(spark, data_dir)
    return split.filter(~F.col("is_test")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("good_loan").cast("double")).alias("base_rate"),
        F.avg("return").alias("mean_return"),
        F.avg("funded_amnt").alias("mean_funded_amnt"),
        F.avg("total_pymnt").alias("mean_total_pymnt"),
    )


def _holdout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, float]]:
    # fitted and then scored: written once so both read the same files
    split = materialize(_split(spark, data_dir), "split")
    coefs = M.fit_classifier(split.filter(~F.col("is_test")), M.HOLDOUT_FEATURES)
    scored = M.score(split, coefs).withColumns(
        {"predicted": F.col("prediction"), "model_name": F.lit("holdout_classifier")}
    )
    return scored, coefs


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, confusion matrix, per-class report, AUC and selection return on test loans.

    One long table: ``metric``, ``label`` and ``value``.
    """
    scored, _ = _holdout(spark, data_dir)
    test = scored.filter(F.col("is_test"))
    by = ["model_name"]
    acc = S.accuracy(test, by).select(F.lit("accuracy").alias("metric"), F.lit("all").alias("label"), F.col("accuracy").alias("value"))
    conf = S.confusion(test, by).select(
        F.lit("confusion").alias("metric"),
        F.concat(F.lit("actual="), F.col("actual").cast("string"), F.lit(",predicted="), F.col("predicted").cast("string")).alias("label"),
        F.col("loans").cast("double").alias("value"),
    )
    report = S.classification_report(test, by)
    rep = report.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col("label"), F.col(m).cast("double").alias("value"))
                    for m in ("precision", "recall", "f1", "support")
                ]
            )
        ).alias("e")
    ).select("e.*")
    auc = S.roc_auc(test, by).select(
        F.explode(
            F.array(
                F.struct(F.lit("auc").alias("metric"), F.lit("score").alias("label"), F.col("auc_score").alias("value")),
                F.struct(F.lit("auc").alias("metric"), F.lit("label").alias("label"), F.col("auc_label").alias("value")),
            )
        ).alias("e")
    ).select("e.*")
    sel = S.selection_return(test, 0.8, by).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("selection").alias("metric"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
                    for c in (
                        "loans", "selected", "mean_return_all", "mean_return_selected",
                        "weighted_return_all", "weighted_return_selected",
                    )
                ]
            )
        ).alias("e")
    ).select("e.*")
    return acc.unionByName(conf).unionByName(rep).unionByName(auc).unionByName(sel)


def holdout_training_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the hold-out classifier drawn on its own training loans."""
    scored, _ = _holdout(spark, data_dir)
    return S.roc_curve(scored.filter(~F.col("is_test"))).drop("model_name")


def _oof(spark: SparkSession, data_dir: str) -> DataFrame:
    folded = FT.assign_folds(_features(spark, data_dir), FOLDS)
    return M.out_of_fold(folded, M.CV_FEATURES, FOLDS)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan scored by a balanced classifier trained on the other nine folds."""
    return _oof(spark, data_dir).select(
        "id", "fold", "good_loan", "return", "funded_amnt", "total_pymnt", "prob", "prediction"
    )


def fold_threshold_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and threshold: mean and weighted return lift of loans scored above it."""
    scored = _oof(spark, data_dir)
    out = S.threshold_returns(scored, ["fold"])
    return out.select(
        "fold", "threshold", "loans", "selected",
        F.when(F.col("selected") > 0, F.col("lift")).alias("lift"),
        F.when(F.col("selected") > 0, F.col("weighted_lift")).alias("weighted_lift"),
    )


def repayment_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold back-test: mean fold AUC and mean return lift per threshold.

    One row per threshold; the fold AUCs (from scores and from hard calls)
    repeat on every row.
    """
    scored = materialize(_oof(spark, data_dir).withColumn("predicted", F.col("prediction")), "oof_scores")
    lifts = S.threshold_returns(scored, ["fold"]).withColumns(
        {
            "lift": F.when(F.col("selected") > 0, F.col("lift")),
            "weighted_lift": F.when(F.col("selected") > 0, F.col("weighted_lift")),
        }
    )
    per_threshold = S.mean_lift(lifts, "fold")
    aucs = S.roc_auc(scored, ["fold"]).agg(
        F.avg("auc_score").alias("mean_auc_score"), F.avg("auc_label").alias("mean_auc_label")
    )
    # aucs is one global row
    a = aucs.first()
    return per_threshold.withColumns(
        {c: F.lit(a[c]).cast("double") for c in aucs.columns}
    ).withColumnRenamed("groups", "folds").withColumnRenamed(
        "usable_groups", "usable_folds"
    )
