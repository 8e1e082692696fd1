"""Streaming jobs over the servicing feed, run to completion on what has arrived.

Each job gets its own workspace (checkpoint and output table) in the shared
folder. Pass a ``workspace`` with a fixed name to resume a job after a stop.
The batch equivalents in ``loanlens.plans.servicing`` compute the same
results and serve as their checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.store import LoanDatabase
from loanlens.streaming import jobs as J
from loanlens.streaming.feed import StreamWorkspace, update_stream


def _ws(spark: SparkSession, job: str, workspace: StreamWorkspace | None) -> StreamWorkspace:
    return workspace or StreamWorkspace.fresh(spark, job)


def loan_status_stream(spark: SparkSession, data_dir: str, workspace: StreamWorkspace | None = None) -> DataFrame:
    """Each loan's latest reported status, kept by a restartable streaming job.

    The final state is also written as the ``loan_status_state`` table.
    """
    ws = _ws(spark, "loan_status_stream", workspace)
    state = J.latest_status(update_stream(spark, data_dir), ws)
    return LoanDatabase(spark).write(state, "loan_status_state")


def status_count_stream(spark: SparkSession, data_dir: str, workspace: StreamWorkspace | None = None) -> DataFrame:
    """Distinct loans, reports and late reports per report month and status, streamed."""
    return J.status_counts(update_stream(spark, data_dir), _ws(spark, "status_count_stream", workspace))


def approx_active_loans_stream(
    spark: SparkSession, data_dir: str, workspace: StreamWorkspace | None = None
) -> DataFrame:
    """Reports and sketch-estimated distinct loans per report month, streamed."""
    return J.active_loans(update_stream(spark, data_dir), _ws(spark, "approx_active_loans_stream", workspace))


def delinquency_alert_stream(
    spark: SparkSession, data_dir: str, workspace: StreamWorkspace | None = None
) -> DataFrame:
    """Alerts for loans entering a late, default or charged-off status, streamed."""
    return J.delinquency_alerts(update_stream(spark, data_dir), _ws(spark, "delinquency_alert_stream", workspace))


def _servicing_sql():
    from loanlens.plans.servicing import REPORTS_CTE_SQL, _canonical_sql, _month_sql

    return REPORTS_CTE_SQL, _canonical_sql, _month_sql


_REPORTS, _CANON, _MONTH = _servicing_sql()

LOAN_STATUS_STREAM_SQL = _REPORTS + """
SELECT o.loan_id, o.loan_status, o.total_pymnt, o.last_pymnt_d, o.as_of, n.reports
FROM ordered o JOIN (SELECT loan_id, count(*) AS reports FROM reports GROUP BY 1) n USING (loan_id)
WHERE o._last = 1
"""

STATUS_COUNT_STREAM_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT update_id, loan_id, as_of, received_at, {_CANON('loan_status')} AS loan_status,
      row_number() OVER (PARTITION BY update_id) AS c
    FROM loan_updates
  ) WHERE c = 1 AND loan_status IS NOT NULL
)
SELECT {_MONTH('as_of')} AS report_month, loan_status, count(DISTINCT loan_id) AS loans, count(*) AS reports,
  count(*) FILTER (WHERE received_at > as_of + INTERVAL 720 HOUR) AS late_reports
FROM d GROUP BY 1, 2
"""

DELINQUENCY_ALERT_STREAM_SQL = _REPORTS + """
SELECT update_id, loan_id, as_of, loan_status, prev_status FROM ordered
WHERE loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default', 'Charged Off')
  AND (prev_status IS NULL OR prev_status NOT IN
    ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default', 'Charged Off'))
"""
