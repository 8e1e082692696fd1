"""What finished 36-month loans returned: by vintage, grade, state, purpose
and borrower traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.operators import cohort as C
from loanlens.operators import outlook, yields
from loanlens.plans.common import LOANS_CTE_SQL, cohort, loans
from loanlens.sources.store import LoanDatabase


def matured_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matured-cohort loan with its return, repayment flag and payoff days."""
    return cohort(spark, data_dir).select(
        "id", "issue_year", "grade", "loan_status", "funded_amnt", "total_pymnt",
        "return", "good_loan", "length_days",
    )


MATURED_COHORT_SQL = LOANS_CTE_SQL + """
SELECT id, issue_year, grade, loan_status, funded_amnt, total_pymnt, return, good_loan, length_days
FROM cohort
"""


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the matured cohort in one row."""
    return C.cohort_summary(cohort(spark, data_dir))


COHORT_SUMMARY_SQL = LOANS_CTE_SQL + """
SELECT count(*) AS loans,
  avg(return) AS mean_return,
  avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS charge_off_rate,
  avg(CASE WHEN loan_status = 'Fully Paid' THEN 1.0 ELSE 0.0 END) AS good_loan_ratio,
  avg(CASE WHEN loan_status = 'Fully Paid' THEN length_days END) AS mean_payoff_days,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)
    / nullif(sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END), 0) - 1
    AS weighted_return
FROM cohort
"""


def vintage_return_report(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Weighted and mean return and charge-off rate per issue year and grade.

    The result is written as the ``vintages`` table of the database and read
    back from there.
    """
    database = database or LoanDatabase(spark)
    report = C.vintage_returns(cohort(spark, data_dir)).coalesce(1)
    return database.write(report, "vintages")


VINTAGE_RETURN_REPORT_SQL = LOANS_CTE_SQL + """
SELECT issue_year, grade, count(*) AS loans,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END) AS funded,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END) AS paid,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)
    / nullif(sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END), 0) - 1
    AS weighted_return,
  avg(return) AS mean_return,
  avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS charge_off_rate
FROM cohort WHERE grade IS NOT NULL
GROUP BY issue_year, grade
"""


def vintage_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue year by grade (A to G) table of capital-weighted return."""
    return C.vintage_matrix(cohort(spark, data_dir), weighted=True)


def _matrix_sql(value: str) -> str:
    cols = ",\n  ".join(
        f"{value.format(g=g)} AS {g}" for g in "ABCDEFG"
    )
    return LOANS_CTE_SQL + f"SELECT issue_year,\n  {cols}\nFROM cohort GROUP BY issue_year\n"


VINTAGE_RETURN_MATRIX_SQL = _matrix_sql(
    "sum(CASE WHEN grade = '{g}' AND total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)"
    " / nullif(sum(CASE WHEN grade = '{g}' AND total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL"
    " THEN funded_amnt END), 0) - 1"
)


def vintage_mean_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue year by grade (A to G) table of unweighted mean per-loan return."""
    return C.vintage_matrix(cohort(spark, data_dir), weighted=False)


VINTAGE_MEAN_RETURN_MATRIX_SQL = _matrix_sql("avg(CASE WHEN grade = '{g}' THEN return END)")


def vintage_return_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted return and charge-off rate per borrower state and issue year."""
    out = C.outcomes_by(cohort(spark, data_dir, keep=["addr_state"]), ["addr_state", "issue_year"])
    return out.select("addr_state", "issue_year", "loans", "weighted_return", "charge_off_rate")


VINTAGE_RETURN_BY_STATE_SQL = LOANS_CTE_SQL + """
SELECT addr_state, issue_year, count(*) AS loans,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)
    / nullif(sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END), 0) - 1
    AS weighted_return,
  avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS charge_off_rate
FROM cohort GROUP BY addr_state, issue_year
"""


def purpose_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stated purpose: loans, weighted and mean return, charge-off rate, rank by loans.

    The ranking window runs over the aggregated purposes (a handful of
    rows), never over loans.
    """
    out = C.outcomes_by(cohort(spark, data_dir, keep=["purpose"]), ["purpose"])
    rank = F.row_number().over(Window.orderBy(F.desc("loans"), F.asc_nulls_last("purpose")))
    return out.withColumn("rank", rank)


PURPOSE_OUTCOMES_SQL = LOANS_CTE_SQL + """
SELECT *, CAST(row_number() OVER (ORDER BY loans DESC, purpose ASC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT purpose, count(*) AS loans,
    sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)
      / nullif(sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END), 0) - 1
      AS weighted_return,
    avg(return) AS mean_return,
    avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS charge_off_rate
  FROM cohort GROUP BY purpose
)
"""


def employment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment and return by grouped employment length and home ownership."""
    return C.employment_outcomes(cohort(spark, data_dir, keep=["emp_length", "home_ownership"]))


EMPLOYMENT_OUTCOMES_SQL = LOANS_CTE_SQL + """
SELECT emp_group, home_ownership, count(*) AS loans,
  avg(good_loan * 1.0) AS good_rate, avg(return) AS mean_return
FROM (
  SELECT *, CASE
    WHEN emp_length IN ('< 1 year', '1 year', '2 years', '3 years') THEN '0-3 year'
    WHEN emp_length IN ('4 years', '5 years', '6 years') THEN '4-6 year'
    WHEN emp_length IN ('7 years', '8 years', '9 years') THEN '7-9 year'
    WHEN emp_length = '10+ years' THEN '10+ years' END AS emp_group
  FROM cohort
) GROUP BY emp_group, home_ownership
"""


def payoff_time_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast fully paid cohort loans of each grade were repaid."""
    return C.payoff_time(cohort(spark, data_dir))


PAYOFF_TIME_BY_GRADE_SQL = LOANS_CTE_SQL + """
SELECT grade, count(*) AS loans, avg(length_days) AS mean_days,
  min(length_days) AS min_days, max(length_days) AS max_days,
  avg(CASE WHEN last_pymnt_month < issue_month + INTERVAL 24 MONTH THEN 1.0 ELSE 0.0 END) AS early_share
FROM cohort WHERE loan_status = 'Fully Paid' AND length_days IS NOT NULL
GROUP BY grade
"""


def stacked_loan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether loans taken while an earlier one was still being paid turn out worse."""
    return C.stacked_outcomes(loans(spark, data_dir, [*C.COHORT_SOURCE_COLUMNS, "member_id"]))


STACKED_LOAN_OUTCOMES_SQL = LOANS_CTE_SQL + """,
p AS (
  SELECT c.id, CASE WHEN count(e.id) = 0 THEN 'first'
    WHEN count(*) FILTER (WHERE e.last_pymnt_month > c.issue_month) > 0 THEN 'stacked' ELSE 'repeat' END AS position
  FROM cohort c JOIN loans l ON l.id = c.id LEFT JOIN loans e ON e.member_id = l.member_id AND e.issue_month < c.issue_month
  WHERE l.member_id IS NOT NULL GROUP BY c.id
)
SELECT grade, position, count(*) AS loans, avg(CASE WHEN loan_status = 'Fully Paid' THEN 0.0 ELSE 1.0 END) AS charge_off_rate,
  avg(return) AS mean_return,
  sum(total_pymnt) FILTER (WHERE return IS NOT NULL) / nullif(sum(funded_amnt) FILTER (WHERE return IS NOT NULL), 0) - 1
    AS weighted_return
FROM cohort JOIN p USING (id) WHERE grade IS NOT NULL GROUP BY 1, 2
"""


def annualised_vintage_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly rate of return per issue year and grade, so loans repaid early and late compare fairly."""
    return yields.annual_returns(cohort(spark, data_dir, keep=["installment"]))


def vintage_return_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns by issue year, grade, purpose and state in every combination, with all subtotals."""
    return C.returns_cube(cohort(spark, data_dir, keep=["purpose", "addr_state"]))


_CUBE_KEYS = ["issue_year", "grade", "purpose", "addr_state"]

VINTAGE_RETURN_CUBE_SQL = LOANS_CTE_SQL + "SELECT concat_ws(','" + "".join(
    f", CASE WHEN grouping({k}) = 0 THEN '{k}' END" for k in _CUBE_KEYS
) + """) AS split_by, issue_year, grade, purpose, addr_state, count(*) AS loans,
  sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN total_pymnt END)
    / nullif(sum(CASE WHEN total_pymnt IS NOT NULL AND funded_amnt IS NOT NULL THEN funded_amnt END), 0) - 1
    AS weighted_return,
  avg(return) AS mean_return,
  avg(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS charge_off_rate
FROM cohort GROUP BY CUBE (issue_year, grade, purpose, addr_state)
"""


def payoff_and_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grade's 36-month loans open, paid off and failed by months since issue."""
    return outlook.payoff_curve(
        loans(spark, data_dir, ["term", "grade", "loan_status", "issue_month", "last_pymnt_month", "total_pymnt"])
    )


PAYOFF_AND_LOSS_CURVE_SQL = LOANS_CTE_SQL + """,
t AS (
  SELECT grade, loan_status LIKE '%Fully Paid' AS p, loan_status LIKE '%Charged Off' OR loan_status = 'Default' AS f,
    CASE WHEN last_pymnt_month IS NULL AND total_pymnt = 0 THEN 0 ELSE date_diff('month', issue_month, last_pymnt_month) END AS m
  FROM loans_v WHERE term = ' 36 months' AND issue_month IS NOT NULL AND grade IS NOT NULL AND loan_status IS NOT NULL
),
g AS (SELECT grade, unnest(range(0, max(m) + 1)) AS month FROM t WHERE m >= 0 GROUP BY grade),
c AS (
  SELECT g.grade, g.month, count(*) AS at_risk, count(*) FILTER (WHERE m = month AND p) AS paid, count(*) FILTER (WHERE m = month AND f) AS failed
  FROM g JOIN t ON t.grade = g.grade AND m >= month GROUP BY 1, 2
),
o AS (SELECT *, product(1 - (paid + failed) / at_risk) OVER (PARTITION BY grade ORDER BY month) AS open_share FROM c),
b AS (SELECT *, coalesce(lag(open_share) OVER (PARTITION BY grade ORDER BY month), 1) / at_risk AS w FROM o)
SELECT grade, CAST(month AS INTEGER) AS month, at_risk, paid, failed, open_share,
  sum(w * paid) OVER (PARTITION BY grade ORDER BY month) AS paid_share, sum(w * failed) OVER (PARTITION BY grade ORDER BY month) AS failed_share
FROM b
"""
