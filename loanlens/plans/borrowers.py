"""Borrower exposure, employer titles, rate-card checks and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import borrowers as B
from loanlens.operators import rates as R
from loanlens.plans.common import LOANS_CTE_SQL, loans
from loanlens.sources.tables import read_rate_card

# Deciles reported by the approximate quantile job.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: loans, amounts lent and received, open and bad loans, states."""
    cols = ["member_id", "funded_amnt", "total_pymnt", "loan_status", "issue_month", "addr_state"]
    return B.exposure(loans(spark, data_dir, cols))


BORROWER_EXPOSURE_SQL = LOANS_CTE_SQL + """
SELECT member_id, count(*) AS loans, sum(funded_amnt) AS funded, sum(total_pymnt) AS paid,
  count(*) FILTER (WHERE loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')) AS open_loans,
  count(*) FILTER (WHERE loan_status LIKE '%Charged Off' OR loan_status = 'Default') AS bad_loans,
  min(issue_month) AS first_issue, max(issue_month) AS last_issue, count(DISTINCT addr_state) AS states
FROM loans_v WHERE member_id IS NOT NULL GROUP BY member_id
"""


def employer_title_counts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most common employer titles after normalising case and white space."""
    return B.top_titles(B.normalised_titles(loans(spark, data_dir, ["emp_title"])), k)


EMPLOYER_TITLE_COUNTS_SQL = LOANS_CTE_SQL + """
SELECT title, loans, CAST(rank AS INTEGER) AS rank FROM (
  SELECT title, count(*) AS loans, row_number() OVER (ORDER BY count(*) DESC, title) AS rank
  FROM (
    SELECT lower(regexp_replace(regexp_replace(emp_title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS title
    FROM loans_v
  ) WHERE title IS NOT NULL AND title <> '' GROUP BY title
) WHERE rank <= 100
"""


def approx_funded_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of funded amount per grade (rank error within 1%)."""
    return B.approx_quantiles(loans(spark, data_dir, ["grade", "funded_amnt"]), "funded_amnt", "grade", DECILES)


def approx_distinct_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct borrowers per issue year and state (about 2% error)."""
    base = loans(spark, data_dir, ["issue_month", "member_id", "addr_state"]).filter(
        F.col("issue_month").isNotNull() & F.col("member_id").isNotNull()
    )
    return B.approx_distinct(
        base.withColumn("issue_year", F.year("issue_month")), ["issue_year", "addr_state"], "member_id"
    )


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    base = loans(spark, data_dir, ["sub_grade", "issue_month", "int_rate"])
    return R.with_posted_rate(base, read_rate_card(spark, data_dir))


def rate_card_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose rate disagrees with the posted rate of their sub-grade and month."""
    return R.compliance(_priced(spark, data_dir))


_PRICED = """
priced AS (
  SELECT l.id, l.sub_grade, l.issue_month, l.int_rate, c.int_rate AS posted_rate
  FROM loans_v l LEFT JOIN rate_card c
    ON c.sub_grade = l.sub_grade AND c.effective_from <= l.issue_month
   AND (c.effective_to IS NULL OR l.issue_month < c.effective_to)
  WHERE l.issue_month IS NOT NULL AND l.sub_grade IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c.effective_from DESC NULLS LAST, c.int_rate DESC) = 1
)
"""

RATE_CARD_COMPLIANCE_SQL = LOANS_CTE_SQL + "," + _PRICED + """
SELECT * FROM (
  SELECT id, sub_grade, issue_month, int_rate, posted_rate,
    CASE WHEN posted_rate IS NULL THEN 'no_posted_rate'
         WHEN int_rate IS NULL THEN 'missing_rate'
         WHEN abs(int_rate - posted_rate) > 0.005 THEN 'off_card' END AS reason
  FROM priced
) WHERE reason IS NOT NULL
"""


def rate_spread_by_subgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sub-grade and issue year: charged rate against the posted rate."""
    return R.spread(_priced(spark, data_dir))


RATE_SPREAD_BY_SUBGRADE_SQL = LOANS_CTE_SQL + "," + _PRICED + """
SELECT sub_grade, CAST(year(issue_month) AS INTEGER) AS issue_year, count(*) AS loans,
  avg(int_rate) AS mean_rate, avg(posted_rate) AS mean_posted, avg(int_rate - posted_rate) AS mean_spread,
  count(*) FILTER (WHERE abs(int_rate - posted_rate) > 0.005) AS off_card
FROM priced WHERE int_rate IS NOT NULL AND posted_rate IS NOT NULL
GROUP BY 1, 2
"""
