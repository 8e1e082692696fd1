"""Evaluating the repayment scores bought from outside models on the matured cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import nan_to_null
from loanlens.operators import scoring as S
from loanlens.operators.intervals import lift_intervals
from loanlens.plans.common import LOANS_CTE_SQL, cohort
from loanlens.sources.store import materialize
from loanlens.sources.tables import read_loan_scores

# Model whose score the per-threshold back-tests evaluate by default.
DEFAULT_MODEL = "repay_v1"


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_loan_scores(spark, data_dir).withColumn("prob", nan_to_null("prob"))
    return S.latest_scores(scores)


def _scored(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    latest = _latest(spark, data_dir)
    if model is not None:
        latest = latest.filter(F.col("model_name") == F.lit(model))
    return S.scored_cohort(cohort(spark, data_dir), latest)


_SCORED = """,
latest AS (
  SELECT loan_id, model_name, prob FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM loan_scores WHERE prob IS NOT NULL AND NOT isnan(prob)
  ) WHERE rn = 1
),
scored AS (
  SELECT c.*, l.model_name, l.prob, CASE WHEN l.prob > 0.5 THEN 1 ELSE 0 END AS predicted
  FROM cohort c JOIN latest l ON l.loan_id = c.id
)
"""
SCORED_CTE_SQL = LOANS_CTE_SQL + _SCORED


def latest_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current score of every scored loan under each model, with its first score and count."""
    return _latest(spark, data_dir)


LATEST_LOAN_SCORES_SQL = """
SELECT l.loan_id, l.model_name, l.score_id, l.scored_at, l.prob, f.prob AS first_prob, n.scores
FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id, model_name ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM loan_scores WHERE prob IS NOT NULL
) l
JOIN (
  SELECT *, row_number() OVER (PARTITION BY loan_id, model_name ORDER BY scored_at, score_id) AS rn
  FROM loan_scores WHERE prob IS NOT NULL
) f ON f.loan_id = l.loan_id AND f.model_name = l.model_name AND f.rn = 1
JOIN (SELECT loan_id, model_name, count(*) AS scores FROM loan_scores GROUP BY 1, 2) n
  ON n.loan_id = l.loan_id AND n.model_name = l.model_name
WHERE l.rn = 1
"""


def score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct repay-or-not calls of each outside score (call at 0.5)."""
    return S.accuracy(_scored(spark, data_dir))


SCORE_ACCURACY_SQL = SCORED_CTE_SQL + """
SELECT model_name, count(*) AS loans, avg(CASE WHEN predicted = good_loan THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model_name
"""


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted counts per outside score, zero cells included."""
    return S.confusion(_scored(spark, data_dir))


SCORE_CONFUSION_MATRIX_SQL = SCORED_CTE_SQL + """
SELECT m.model_name, a.actual, p.predicted,
  count(s.id) AS loans
FROM (SELECT DISTINCT model_name FROM scored) m
CROSS JOIN (VALUES (0), (1)) a(actual)
CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN scored s ON s.model_name = m.model_name AND s.good_loan = a.actual AND s.predicted = p.predicted
GROUP BY 1, 2, 3
"""


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class per outside score, and weighted mean."""
    return S.classification_report(_scored(spark, data_dir))


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each outside score, and the hard-call version."""
    return S.roc_auc(_scored(spark, data_dir))


_AUC = """,
c AS (
  SELECT model_name, prob, count(*) FILTER (WHERE good_loan = 1) AS pos, count(*) FILTER (WHERE good_loan = 0) AS neg
  FROM scored GROUP BY 1, 2
),
r AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY prob
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
),
a AS (
  SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
    sum(pos * (below + 0.5 * neg)) AS pairs FROM r GROUP BY 1
),
h AS (
  SELECT model_name,
    (count(*) FILTER (WHERE good_loan = 1 AND predicted = 1) * 1.0 / nullif(count(*) FILTER (WHERE good_loan = 1), 0)
     + count(*) FILTER (WHERE good_loan = 0 AND predicted = 0) * 1.0 / nullif(count(*) FILTER (WHERE good_loan = 0), 0)) / 2
     AS auc_label
  FROM scored GROUP BY 1
)
"""

SCORE_ROC_AUC_SQL = SCORED_CTE_SQL + _AUC + """
SELECT a.model_name, positives, negatives,
  CASE WHEN positives * negatives > 0 THEN pairs / (positives * negatives) END AS auc_score,
  CASE WHEN positives * negatives > 0 THEN auc_label END AS auc_label
FROM a JOIN h USING (model_name)
"""


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC of each outside score from fixed-width score bins."""
    return S.approx_roc_auc(_scored(spark, data_dir))


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of each outside score, collinear interior points removed."""
    return S.roc_curve(_scored(spark, data_dir))


SCORE_ROC_CURVE_SQL = SCORED_CTE_SQL + """,
c AS (
  SELECT model_name, prob, count(*) FILTER (WHERE good_loan = 1) AS pos, count(*) FILTER (WHERE good_loan = 0) AS neg
  FROM scored GROUP BY 1, 2
),
t AS (SELECT model_name, sum(pos) AS P, sum(neg) AS N, count(*) AS K FROM c GROUP BY 1 HAVING sum(pos) > 0 AND sum(neg) > 0),
r AS (
  SELECT c.*, t.P, t.N, t.K,
    sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
    row_number() OVER (PARTITION BY c.model_name ORDER BY prob DESC) AS rk,
    lead(pos) OVER (PARTITION BY c.model_name ORDER BY prob DESC) AS npos,
    lead(neg) OVER (PARTITION BY c.model_name ORDER BY prob DESC) AS nneg
  FROM c JOIN t USING (model_name)
  WINDOW w AS (PARTITION BY c.model_name ORDER BY prob DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
k AS (SELECT * FROM r WHERE NOT (rk > 1 AND rk < K AND pos = npos AND neg = nneg))
SELECT model_name, CAST(row_number() OVER (PARTITION BY model_name ORDER BY prob DESC) AS INTEGER) AS point,
  prob AS threshold, cn * 1.0 / N AS fpr, cp * 1.0 / P AS tpr
FROM k
UNION ALL
SELECT model_name, 0, NULL, 0.0, 0.0 FROM t
"""


def score_selection_return(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Mean and weighted return of loans each outside score rates above 0.8, against all."""
    return S.selection_return(_scored(spark, data_dir), threshold)


SCORE_SELECTION_RETURN_SQL = SCORED_CTE_SQL + """
SELECT model_name, count(*) AS loans, count(*) FILTER (WHERE prob > 0.8) AS selected,
  avg(return) AS mean_return_all, avg(return) FILTER (WHERE prob > 0.8) AS mean_return_selected,
  sum(total_pymnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL)
    / nullif(sum(funded_amnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL), 0) - 1
    AS weighted_return_all,
  sum(total_pymnt) FILTER (WHERE prob > 0.8 AND total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL)
    / nullif(sum(funded_amnt) FILTER (WHERE prob > 0.8 AND total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL), 0) - 1
    AS weighted_return_selected
FROM scored WHERE return IS NOT NULL GROUP BY model_name
"""


def score_auc_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each outside score within each issue year, and its mean across years."""
    scored = _scored(spark, data_dir)
    yearly = S.roc_auc(scored, ["model_name", "issue_year"]).select(
        "model_name", "issue_year", (F.col("positives") + F.col("negatives")).alias("loans"), "auc_score", "auc_label"
    )
    means = yearly.groupBy("model_name").agg(
        F.lit(None).cast("int").alias("issue_year"),
        F.sum("loans").alias("loans"),
        F.avg("auc_score").alias("auc_score"),
        F.avg("auc_label").alias("auc_label"),
    )
    return yearly.unionByName(means)


def threshold_lift_by_vintage(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per issue year and threshold: return lift of loans the score rates above it."""
    lifts = S.threshold_returns(_scored(spark, data_dir, model), ["issue_year"])
    return lifts.select(
        "issue_year", "threshold", "loans", "selected",
        F.when(F.col("selected") > 0, F.col("lift")).alias("lift"),
        F.when(F.col("selected") > 0, F.col("weighted_lift")).alias("weighted_lift"),
    )


_LIFTS = """,
th AS (SELECT * FROM (VALUES (0.5), (0.55), (0.6), (0.65), (0.7), (0.75), (0.8), (0.85), (0.9)) v(t)),
u AS (SELECT * FROM scored WHERE model_name = 'repay_v1' AND return IS NOT NULL),
y AS (
  SELECT issue_year, count(*) AS loans, avg(return) AS m_all,
    sum(total_pymnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL)
      / nullif(sum(funded_amnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL), 0) - 1 AS w_all
  FROM u GROUP BY 1
),
s AS (
  SELECT u.issue_year, CAST(th.t AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE)) AS selected,
    avg(u.return) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE)) AS m_sel,
    sum(u.total_pymnt) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE) AND u.total_pymnt IS NOT NULL AND u.funded_amnt IS NOT NULL)
      / nullif(sum(u.funded_amnt) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE) AND u.total_pymnt IS NOT NULL AND u.funded_amnt IS NOT NULL), 0) - 1 AS w_sel
  FROM u CROSS JOIN th GROUP BY 1, 2
),
lifts AS (
  SELECT s.issue_year, s.threshold, y.loans, s.selected,
    CASE WHEN s.selected > 0 THEN s.m_sel - y.m_all END AS lift,
    CASE WHEN s.selected > 0 THEN s.w_sel - y.w_all END AS weighted_lift
  FROM s JOIN y USING (issue_year)
)
"""

THRESHOLD_LIFT_BY_VINTAGE_SQL = SCORED_CTE_SQL + _LIFTS + "SELECT * FROM lifts\n"


def mean_threshold_lift(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per threshold: mean lift across issue years, null when any year selects nothing."""
    return S.mean_lift(threshold_lift_by_vintage(spark, data_dir, model), "issue_year")


MEAN_THRESHOLD_LIFT_SQL = SCORED_CTE_SQL + _LIFTS + """
SELECT threshold, count(*) AS groups, count(lift) AS usable_groups,
  CASE WHEN count(lift) = count(*) THEN avg(lift) END AS mean_lift,
  avg(lift) AS mean_lift_usable,
  CASE WHEN count(weighted_lift) = count(*) THEN avg(weighted_lift) END AS mean_weighted_lift
FROM lifts GROUP BY threshold
"""


def score_backtest(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Per threshold: mean and weighted return of loans scored above it, against all."""
    scored = _scored(spark, data_dir, model).withColumn("_all", F.lit(1))
    out = S.threshold_returns(scored, ["_all"])
    return out.select(
        "threshold", "selected", "mean_return_all", "mean_return_selected", "lift",
        "weighted_return_all", "weighted_return_selected", "weighted_lift",
    )


SCORE_BACKTEST_SQL = SCORED_CTE_SQL + """,
th AS (SELECT * FROM (VALUES (0.5), (0.55), (0.6), (0.65), (0.7), (0.75), (0.8), (0.85), (0.9)) v(t)),
u AS (SELECT * FROM scored WHERE model_name = 'repay_v1' AND return IS NOT NULL),
a AS (
  SELECT avg(return) AS m_all,
    sum(total_pymnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL)
      / nullif(sum(funded_amnt) FILTER (WHERE total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL), 0) - 1 AS w_all
  FROM u
),
s AS (
  SELECT CAST(th.t AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE)) AS selected,
    avg(u.return) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE)) AS m_sel,
    sum(u.total_pymnt) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE) AND u.total_pymnt IS NOT NULL AND u.funded_amnt IS NOT NULL)
      / nullif(sum(u.funded_amnt) FILTER (WHERE u.prob > CAST(th.t AS DOUBLE) AND u.total_pymnt IS NOT NULL AND u.funded_amnt IS NOT NULL), 0) - 1 AS w_sel
  FROM th LEFT JOIN u ON TRUE GROUP BY 1
)
SELECT threshold, selected, m_all AS mean_return_all, m_sel AS mean_return_selected, m_sel - m_all AS lift,
  w_all AS weighted_return_all, w_sel AS weighted_return_selected, w_sel - w_all AS weighted_lift
FROM s CROSS JOIN a
"""


def threshold_lift_intervals(spark: SparkSession, data_dir: str, replicates: int = 1000) -> DataFrame:
    """Return lift of each outside score per threshold, with its 95% bootstrap interval."""
    scored = materialize(_scored(spark, data_dir).select("id", "model_name", "prob", "return", "total_pymnt", "funded_amnt"), "scored-loans")
    lifts = S.threshold_returns(scored, ["model_name"]).select("model_name", "threshold", "selected", "lift")
    return lifts.join(lift_intervals(scored, replicates=replicates), ["model_name", "threshold"], "left")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed repayment in ten probability bands, per outside score."""
    return S.calibration(_scored(spark, data_dir))


SCORE_CALIBRATION_SQL = SCORED_CTE_SQL + """
SELECT model_name, band, count(*) AS loans, avg(prob) AS mean_prob, avg(good_loan * 1.0) AS repaid_rate,
  avg(good_loan * 1.0) - avg(prob) AS gap, avg(return) AS mean_return
FROM (
  SELECT *, CAST(least(greatest(
    CASE WHEN prob < floor(prob * 10) / 10.0 THEN floor(prob * 10) - 1
         WHEN prob >= (floor(prob * 10) + 1) / 10.0 THEN floor(prob * 10) + 1
         ELSE floor(prob * 10) END, 0), 9) AS INTEGER) AS band
  FROM scored
) GROUP BY model_name, band
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly score counts, distribution and stability index per outside model."""
    scores = read_loan_scores(spark, data_dir).withColumn("prob", nan_to_null("prob"))
    return S.drift(scores)


def score_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far rescored loans moved, and whether they kept their order, per model and month."""
    return S.rank_stability(read_loan_scores(spark, data_dir).withColumn("prob", nan_to_null("prob")))


SCORE_RANK_STABILITY_SQL = """
WITH r AS (
  SELECT model_name, loan_id, prob, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS rescore_month,
    lag(prob) OVER (PARTITION BY loan_id, model_name ORDER BY scored_at, score_id) AS old
  FROM loan_scores WHERE prob IS NOT NULL AND NOT isnan(prob)
),
k AS (
  SELECT *,
    rank() OVER (PARTITION BY model_name, rescore_month ORDER BY old)
      + (count(*) OVER (PARTITION BY model_name, rescore_month, old) - 1) / 2.0 AS a,
    rank() OVER (PARTITION BY model_name, rescore_month ORDER BY prob)
      + (count(*) OVER (PARTITION BY model_name, rescore_month, prob) - 1) / 2.0 AS b
  FROM r WHERE old IS NOT NULL
)
SELECT model_name, rescore_month, count(*) AS rescores, count(DISTINCT loan_id) AS loans, avg(prob - old) AS mean_change,
  avg(abs(prob - old)) AS mean_abs_change, avg(CASE WHEN (prob > 0.8) <> (old > 0.8) THEN 1.0 ELSE 0.0 END) AS crossed_share,
  CASE WHEN count(DISTINCT old) > 1 AND count(DISTINCT prob) > 1 THEN corr(a, b) END AS rank_correlation
FROM k GROUP BY 1, 2
"""


def score_swap_set(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """What switching from the first outside score to the second would change."""
    return S.swap_set(cohort(spark, data_dir), _latest(spark, data_dir), "repay_v1", "repay_v2", threshold)


SCORE_SWAP_SET_SQL = SCORED_CTE_SQL + """,
b AS (
  SELECT v1.*, v1.prob > 0.8 AS a1, v2.prob > 0.8 AS a2
  FROM scored v1 JOIN scored v2 ON v1.id = v2.id AND v1.model_name = 'repay_v1' AND v2.model_name = 'repay_v2'
)
SELECT x.a AS v1_accepts, y.a AS v2_accepts, count(id) AS loans,
  avg(CASE WHEN loan_status = 'Fully Paid' THEN 0.0 WHEN id IS NOT NULL THEN 1.0 END) AS charge_off_rate,
  avg(return) AS mean_return,
  sum(total_pymnt) FILTER (WHERE return IS NOT NULL) / nullif(sum(funded_amnt) FILTER (WHERE return IS NOT NULL), 0) - 1
    AS weighted_return
FROM (VALUES (FALSE), (TRUE)) x(a) CROSS JOIN (VALUES (FALSE), (TRUE)) y(a)
LEFT JOIN b ON a1 = x.a AND a2 = y.a GROUP BY 1, 2
"""
