"""Volume, purpose, interest-rate and grade-mix trends over issue months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import trends as T
from loanlens.plans.common import LOANS_CTE_SQL, loans

# Purposes charted by the purpose trend, unless the caller gives others.
TREND_PURPOSES = ("credit_card", "debt_consolidation", "home_improvement", "major_purchase", "other")


def _purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.monthly_category_counts(loans(spark, data_dir, ["issue_month", "purpose"]), "purpose")


def monthly_mean_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean funded amount of the loans issued in each month."""
    return T.monthly_mean(loans(spark, data_dir, ["issue_month", "funded_amnt"]), "funded_amnt", "mean_funded")


MONTHLY_MEAN_FUNDED_SQL = LOANS_CTE_SQL + """
SELECT issue_month, count(*) AS loans, avg(funded_amnt) AS mean_funded
FROM loans_v WHERE issue_month IS NOT NULL GROUP BY issue_month
"""


def monthly_purpose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per issue month and purpose."""
    return _purpose_counts(spark, data_dir)


_PURPOSE_COUNTS = """
pc AS (
  SELECT issue_month, purpose, count(*) AS loans FROM loans_v
  WHERE issue_month IS NOT NULL AND purpose IS NOT NULL GROUP BY issue_month, purpose
)
"""

MONTHLY_PURPOSE_COUNTS_SQL = LOANS_CTE_SQL + "," + _PURPOSE_COUNTS + "SELECT * FROM pc"


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans issued per month, counting loans that state a purpose."""
    return T.monthly_volume(_purpose_counts(spark, data_dir))


MONTHLY_VOLUME_SQL = LOANS_CTE_SQL + "," + _PURPOSE_COUNTS + """
SELECT issue_month, CAST(sum(loans) AS BIGINT) AS loans FROM pc GROUP BY issue_month
"""


def purpose_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per purpose over the whole period, ranked from most to least common."""
    return T.ranked_totals(_purpose_counts(spark, data_dir), "purpose")


PURPOSE_TOTALS_SQL = LOANS_CTE_SQL + "," + _PURPOSE_COUNTS + """
SELECT purpose, loans, CAST(row_number() OVER (ORDER BY loans DESC, purpose) AS INTEGER) AS rank
FROM (SELECT purpose, CAST(sum(loans) AS BIGINT) AS loans FROM pc GROUP BY purpose)
"""


def purpose_trend(spark: SparkSession, data_dir: str, purposes: Sequence[str] = TREND_PURPOSES) -> DataFrame:
    """Monthly counts for the listed purposes, for a trend chart."""
    return T.category_trend(_purpose_counts(spark, data_dir), purposes, "purpose")


PURPOSE_TREND_SQL = LOANS_CTE_SQL + "," + _PURPOSE_COUNTS + """
SELECT * FROM pc WHERE purpose IN ('credit_card', 'debt_consolidation', 'home_improvement', 'major_purchase', 'other')
"""


def volume_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of monthly volume, by row position and by calendar month."""
    return T.growth(T.monthly_volume(_purpose_counts(spark, data_dir)), 12)


VOLUME_GROWTH_YOY_SQL = LOANS_CTE_SQL + "," + _PURPOSE_COUNTS + """,
v AS (SELECT issue_month, CAST(sum(loans) AS BIGINT) AS loans FROM pc GROUP BY issue_month)
SELECT v.issue_month, v.loans,
  v.loans * 1.0 / lag(v.loans, 12) OVER (ORDER BY v.issue_month) - 1 AS growth_rows,
  v.loans * 1.0 / p.loans - 1 AS growth_calendar
FROM v LEFT JOIN v p ON p.issue_month + INTERVAL 12 MONTH = v.issue_month
"""


def _mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.grade_mix(loans(spark, data_dir, ["issue_month", "grade", "int_rate"]))


def grade_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue month and grade: loans, mean rate, share and stacked band A to G."""
    return _mix(spark, data_dir)


_GRADE_MIX = """
cells AS (
  SELECT issue_month, grade, count(*) AS loans, avg(int_rate) AS mean_int_rate FROM loans_v
  WHERE issue_month IS NOT NULL AND grade IS NOT NULL GROUP BY issue_month, grade
),
sh AS (SELECT *, loans * 1.0 / sum(loans) OVER (PARTITION BY issue_month) AS share FROM cells),
mix AS (
  SELECT *, coalesce(sum(share) OVER (PARTITION BY issue_month ORDER BY grade
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS band_low
  FROM sh
)
"""

GRADE_MIX_REPORT_SQL = LOANS_CTE_SQL + "," + _GRADE_MIX + """
SELECT issue_month, grade, loans, mean_int_rate, share, band_low, band_low + share AS band_high FROM mix
"""


def annual_grade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue year and grade: mean monthly share over the months the grade occurs."""
    return T.annual_share(_mix(spark, data_dir))


ANNUAL_GRADE_SHARE_SQL = LOANS_CTE_SQL + "," + _GRADE_MIX + """
SELECT CAST(year(issue_month) AS INTEGER) AS issue_year, grade, avg(share) AS mean_share, count(*) AS months
FROM mix GROUP BY 1, 2
"""


def grade_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by grade (A to G) table of each grade's share of the month's loans."""
    return T.share_matrix(_mix(spark, data_dir))


GRADE_SHARE_MATRIX_SQL = LOANS_CTE_SQL + "," + _GRADE_MIX + "SELECT issue_month,\n" + ",\n".join(
    f"  max(CASE WHEN grade = '{g}' THEN share END) AS {g}" for g in "ABCDEFG"
) + "\nFROM mix GROUP BY issue_month\n"
