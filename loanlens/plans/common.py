"""Shared inputs of the report jobs: the loans, the matured cohort, and the
DuckDB text of both, used by the SQL statements that check the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators.cohort import COHORT_SOURCE_COLUMNS, matured_cohort
from loanlens.operators.loans import current_loans
from loanlens.sources.tables import read_loan_book

# Session setting that names a database whose loans table the reports read.
DATABASE_SETTING = "spark.loanlens.database"


def loans(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """The typed current loans, reading only the columns named (plus id, source_file).

    They come from the database that the session names in
    ``spark.loanlens.database``; where it names none, they are built from the
    extract rows of ``data_dir``.
    """
    database = spark.conf.get(DATABASE_SETTING, None)
    if not database:
        return current_loans(read_loan_book(spark, data_dir), columns)
    return spark.table(f"{database}.loans").select(*dict.fromkeys(["id", "source_file", *columns]))


def cohort(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """The matured cohort, carrying further loan columns ``keep``."""
    base = loans(spark, data_dir, list(dict.fromkeys([*COHORT_SOURCE_COLUMNS, *keep])))
    return matured_cohort(base, keep=keep)


# DuckDB text: month of 'Mon-YYYY' (any case) or ISO text, after trimming.
def _duck_month(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[A-Za-z]{{3}}-[0-9]{{4}}') "
        f"AND list_position({months}, lower(substr({t}, 1, 3))) > 0 "
        f"THEN make_date(CAST(substr({t}, 5, 4) AS INTEGER), "
        f"CAST(list_position({months}, lower(substr({t}, 1, 3))) AS INTEGER), 1) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(date_trunc('month', try_cast({t} AS DATE)) AS DATE) END)"
    )


def _duck_num(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


# DuckDB common table expressions defining `loans` (current typed row per id)
# and `cohort` (the matured cohort), prefixed to the checking statements.
LOANS_CTE_SQL = f"""
WITH picked AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file DESC) AS _rn
    FROM loan_book
  ) WHERE _rn = 1
),
loans AS (
  SELECT id, member_id,
    {_duck_num('loan_amnt')} AS loan_amnt,
    {_duck_num('funded_amnt')} AS funded_amnt,
    term,
    {_duck_num('int_rate')} AS int_rate,
    grade, sub_grade, emp_title, issue_d,
    {_duck_month('issue_d')} AS issue_month,
    {_duck_month('last_pymnt_d')} AS last_pymnt_month,
    loan_status, purpose,
    {_duck_num('total_pymnt')} AS total_pymnt,
    {_duck_num('annual_inc')} AS annual_inc,
    emp_length, home_ownership, open_acc, delinq_2yrs,
    {_duck_num('revol_bal')} AS revol_bal,
    addr_state, source_file
  FROM picked
),
loans_v AS (
  SELECT *,
    (issue_month IS NOT NULL AND funded_amnt IS NOT NULL AND funded_amnt >= 0
     AND int_rate IS NOT NULL AND int_rate > 0) AS is_valid
  FROM loans
),
cohort AS (
  SELECT id, CAST(year(issue_month) AS INTEGER) AS issue_year, grade, loan_status,
    funded_amnt, total_pymnt,
    CASE WHEN funded_amnt = 0 THEN NULL ELSE total_pymnt / funded_amnt - 1 END AS return,
    CASE WHEN loan_status = 'Fully Paid' THEN 1 ELSE 0 END AS good_loan,
    CAST(date_diff('day', issue_month, last_pymnt_month) AS INTEGER) AS length_days,
    issue_month, last_pymnt_month, addr_state, purpose, emp_length, home_ownership
  FROM loans_v
  WHERE term = ' 36 months'
    AND loan_status IN ('Fully Paid', 'Charged Off', 'Default')
    AND issue_month < DATE '2013-01-01'
)
"""
