"""Loss reports: what charged-off loans cost after recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import losses as L
from loanlens.plans.common import LOANS_CTE_SQL, cohort, loans
from loanlens.plans.servicing import LOAN_STATUS_UPSERT_SQL, reported_loans
from loanlens.sources.store import LoanDatabase
from loanlens.sources.tables import read_loss_ledger

_LEDGER = """,
ledger AS (
  SELECT DISTINCT entry_id, loan_id, booked_on, kind, amount FROM loss_ledger
  WHERE amount IS NOT NULL AND NOT isnan(amount) AND kind IN ('charge_off', 'recovery', 'fee')
)
"""


def expected_loss_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected loss per issue year and grade of the matured cohort, before and after recoveries."""
    return L.expected_loss(cohort(spark, data_dir), read_loss_ledger(spark, data_dir))


EXPECTED_LOSS_BY_GRADE_SQL = LOANS_CTE_SQL + _LEDGER + """,
p AS (
  SELECT loan_id, sum(amount) FILTER (WHERE kind = 'charge_off') AS wo,
    coalesce(sum(amount) FILTER (WHERE kind = 'recovery'), 0) - coalesce(sum(amount) FILTER (WHERE kind = 'fee'), 0) AS rec
  FROM ledger GROUP BY 1
),
c AS (
  SELECT cohort.*, wo, rec, loan_status <> 'Fully Paid' AS bad,
    loan_status <> 'Fully Paid' AND wo IS NOT NULL AND coalesce(funded_amnt > 0, FALSE) AS m
  FROM cohort LEFT JOIN p ON loan_id = id WHERE grade IS NOT NULL
),
g AS (
  SELECT issue_year, grade, count(*) AS loans, count(*) FILTER (WHERE bad) AS failed, count(*) FILTER (WHERE m) AS measured,
    count(*) FILTER (WHERE bad) / CAST(count(*) AS DOUBLE) AS charge_off_rate,
    sum(wo) FILTER (WHERE m) / nullif(sum(funded_amnt) FILTER (WHERE m), 0) AS unpaid_share,
    sum(rec) FILTER (WHERE m) / nullif(sum(wo) FILTER (WHERE m), 0) AS recovery_rate
  FROM c GROUP BY 1, 2
)
SELECT *, CASE WHEN failed = 0 THEN 0 ELSE charge_off_rate * unpaid_share END AS expected_loss,
  CASE WHEN failed = 0 THEN 0 ELSE charge_off_rate * unpaid_share * (1 - recovery_rate) END AS net_expected_loss
FROM g
"""


def net_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative dollars written off and recovered per issue quarter by months on book."""
    base = loans(spark, data_dir, ["issue_month", "funded_amnt", "is_valid"])
    return L.net_loss_curve(base, read_loss_ledger(spark, data_dir))


NET_LOSS_CURVE_SQL = LOANS_CTE_SQL + _LEDGER + """,
v AS (SELECT id, issue_month, CAST(date_trunc('quarter', issue_month) AS DATE) AS q, funded_amnt FROM loans_v WHERE is_valid),
e AS (SELECT q, date_diff('month', issue_month, booked_on) AS mob, kind, amount FROM ledger JOIN v ON loan_id = id),
s AS (SELECT q, unnest(range(0, max(mob) + 1)) AS mob FROM e WHERE mob >= 0 GROUP BY q),
t AS (
  SELECT s.q, s.mob, coalesce(sum(amount) FILTER (WHERE kind = 'charge_off'), 0) AS wo,
    coalesce(sum(amount) FILTER (WHERE kind = 'recovery'), 0) - coalesce(sum(amount) FILTER (WHERE kind = 'fee'), 0) AS rec
  FROM s LEFT JOIN e ON e.q = s.q AND e.mob >= 0 AND e.mob <= s.mob GROUP BY 1, 2
)
SELECT q AS issue_quarter, CAST(mob AS INTEGER) AS months_on_book, funded, wo AS written_off, rec AS recovered,
  (wo - rec) / nullif(funded, 0) AS net_loss_rate
FROM t JOIN (SELECT q, sum(funded_amnt) AS funded FROM v GROUP BY 1) USING (q)
"""


def loss_ledger_reconciliation(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Loans that the ledger and the servicing feed tell differently of, written as ``ledger_differences``."""
    differences = L.reconcile(reported_loans(spark, data_dir, ["funded_amnt"]), read_loss_ledger(spark, data_dir))
    return (database or LoanDatabase(spark)).write(differences, "ledger_differences")


LOSS_LEDGER_RECONCILIATION_SQL = f"""
WITH s AS ({LOAN_STATUS_UPSERT_SQL}),
f AS (SELECT id, arg_max(CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END, source_file) AS funded FROM
  (SELECT id, source_file, coalesce(funded_amnt, 'nan') AS funded_amnt FROM loan_book) GROUP BY id),
e AS (SELECT DISTINCT entry_id, loan_id, kind, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM loss_ledger),
b AS (
  SELECT loan_id, sum(amount) FILTER (WHERE kind = 'charge_off') AS wo,
    coalesce(sum(amount) FILTER (WHERE kind = 'recovery'), 0) - coalesce(sum(amount) FILTER (WHERE kind = 'fee'), 0) AS rec
  FROM e GROUP BY loan_id
),
j AS (
  SELECT coalesce(s.id, b.loan_id) AS loan_id, s.id IS NOT NULL AS known, s.loan_status, f.funded AS funded_amnt, wo AS written_off,
    coalesce(rec, 0) AS recovered, coalesce(s.loan_status LIKE '%Charged Off', FALSE) AS bad, coalesce(s.loan_status LIKE '%Fully Paid', FALSE) AS good
  FROM s LEFT JOIN f ON f.id = s.id FULL JOIN b ON b.loan_id = s.id
),
r AS (
  SELECT *, 'missing_write_off' AS issue FROM j WHERE known AND bad AND written_off IS NULL
  UNION ALL SELECT *, 'paid_and_written_off' FROM j WHERE known AND good AND written_off IS NOT NULL
  UNION ALL SELECT *, 'status_behind' FROM j WHERE known AND NOT bad AND NOT good AND written_off IS NOT NULL
  UNION ALL SELECT *, 'unknown_loan' FROM j WHERE NOT known
  UNION ALL SELECT *, 'above_funded' FROM j WHERE round(written_off, 2) > round(funded_amnt, 2)
  UNION ALL SELECT *, 'above_written_off' FROM j WHERE round(recovered, 2) > round(written_off, 2)
)
SELECT loan_id, issue, loan_status, funded_amnt, written_off, recovered FROM r
"""
