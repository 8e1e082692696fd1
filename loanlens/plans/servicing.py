"""Batch jobs over the monthly servicing feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import BAD_STATUSES, CLOSED_STATUSES, KNOWN_STATUSES, PAID_OFF_STATUSES
from loanlens.operators import outlook as O
from loanlens.operators import servicing as V
from loanlens.operators.loans import current_loans
from loanlens.plans.common import LOANS_CTE_SQL, loans
from loanlens.plans.loans import STORED_COLUMNS
from loanlens.sources.store import LoanDatabase, materialize
from loanlens.sources.tables import read_loan_book, read_loan_updates

# Point in time of the as-of view, unless the caller gives another.
DEFAULT_CUTOFF = "2019-01-01 00:00:00"


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.usable_reports(read_loan_updates(spark, data_dir))


def _canonical_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    cases = " ".join(f"WHEN '{s.lower()}' THEN '{s}'" for s in KNOWN_STATUSES)
    return f"(CASE lower({t}) {cases} ELSE {t} END)"


def _month_sql(col: str) -> str:
    return f"CAST(date_trunc('month', timezone('UTC', {col})) AS DATE)"


# DuckDB: usable, deduplicated reports in report order.
REPORTS_CTE_SQL = f"""
WITH reports AS (
  SELECT * FROM (
    SELECT update_id, loan_id, as_of, {_canonical_sql('loan_status')} AS loan_status,
      CASE WHEN isnan(total_pymnt) THEN NULL ELSE total_pymnt END AS total_pymnt, last_pymnt_d, received_at,
      row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS _c
    FROM loan_updates
  ) WHERE _c = 1 AND loan_status IS NOT NULL AND total_pymnt IS NOT NULL
),
ordered AS (
  SELECT *,
    lag(loan_status) OVER (PARTITION BY loan_id ORDER BY as_of, received_at, update_id) AS prev_status,
    lag(total_pymnt) OVER (PARTITION BY loan_id ORDER BY as_of, received_at, update_id) AS prev_total_pymnt,
    row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC, received_at DESC, update_id DESC) AS _last
  FROM reports
)
"""


def loan_status_upsert(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Merge the servicing reports into the loans table: latest status, payments, payment month.

    The database's loans table, or the loans of ``data_dir`` where it has none
    yet, is written with all its columns as the next version; applying the same
    reports again yields the same table. Returns each loan's status and where
    it comes from.
    """
    database = database or LoanDatabase(spark)
    if database.holds("loans"):
        base = database.read("loans")
    else:
        base = current_loans(read_loan_book(spark, data_dir), STORED_COLUMNS)
    merged = database.write(V.upsert_status(base, _reports(spark, data_dir)), "loans")
    source = F.when(F.col("status_as_of").isNotNull(), "report").otherwise("extract")
    return merged.select(
        "id", "loan_status", "total_pymnt", "last_pymnt_month", "status_as_of", source.alias("source")
    )


LOAN_STATUS_UPSERT_SQL = LOANS_CTE_SQL + "," + REPORTS_CTE_SQL.replace("WITH ", "", 1) + """
SELECT l.id,
  CASE WHEN r.loan_id IS NOT NULL THEN r.loan_status ELSE l.loan_status END AS loan_status,
  CASE WHEN r.loan_id IS NOT NULL THEN r.total_pymnt ELSE l.total_pymnt END AS total_pymnt,
  CASE WHEN r.loan_id IS NOT NULL THEN CAST(date_trunc('month', r.last_pymnt_d) AS DATE) ELSE l.last_pymnt_month END
    AS last_pymnt_month,
  r.as_of AS status_as_of,
  CASE WHEN r.loan_id IS NOT NULL THEN 'report' ELSE 'extract' END AS source
FROM loans_v l LEFT JOIN (SELECT * FROM ordered WHERE _last = 1) r ON r.loan_id = l.id
"""


def reported_loans(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """The loans with their latest reported status and payments, and further ``columns``."""
    known = loans(spark, data_dir, ["loan_status", "total_pymnt", "last_pymnt_month", *columns])
    return V.upsert_status(known, _reports(spark, data_dir))


def loan_status_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 12, database: LoanDatabase | None = None
) -> DataFrame:
    """Expected loans per grade and status in each of the next ``horizon`` months.

    The monthly rates behind the forecast are written as ``status_rates``, the
    forecast as ``status_forecast``.
    """
    database = database or LoanDatabase(spark)
    graded = loans(spark, data_dir, ["grade"])
    rates = database.write(O.status_rates(V.monthly_panel(_reports(spark, data_dir)), graded), "status_rates")
    return database.write(O.forecast_statuses(rates, reported_loans(spark, data_dir, ["grade"]), horizon), "status_forecast")


def loan_status_history(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Spells of unchanged servicing status per loan, kept as the history table.

    The first run works out every loan's spells. Later runs do so for the loans
    that have got new reports, take all others from the stored table, and write
    the next version; without new reports the table stays as it is.
    """
    database = database or LoanDatabase(spark)
    reports = _reports(spark, data_dir)
    if not database.holds("status_history"):
        return database.write(V.status_spells(reports), "status_history")
    history = database.read("status_history")
    touched = materialize(V.loans_with_new_reports(history, reports), "touched-loans")
    if touched.isEmpty():
        return history
    return database.write(V.rebuild_spells(history, reports, touched), "status_history")


LOAN_STATUS_HISTORY_SQL = REPORTS_CTE_SQL + """,
m AS (
  SELECT *, sum(CASE WHEN prev_status IS NULL OR prev_status <> loan_status THEN 1 ELSE 0 END)
    OVER (PARTITION BY loan_id ORDER BY as_of, received_at, update_id ROWS UNBOUNDED PRECEDING) AS spell
  FROM ordered
),
s AS (
  SELECT loan_id, CAST(spell AS INTEGER) AS spell, min(loan_status) AS loan_status, min(as_of) AS valid_from,
    count(*) AS reports,
    arg_max(total_pymnt, (as_of, received_at, update_id)) AS last_total_pymnt
  FROM m GROUP BY loan_id, spell
)
SELECT loan_id, spell, loan_status, valid_from,
  lead(valid_from) OVER (PARTITION BY loan_id ORDER BY spell) AS valid_to, reports, last_total_pymnt,
  lead(valid_from) OVER (PARTITION BY loan_id ORDER BY spell) IS NULL AS is_current
FROM s
"""


def status_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each loan's status as known at ``cutoff``, ignoring reports that arrived later."""
    latest = V.latest_report(V.known_at(_reports(spark, data_dir), cutoff))
    return latest.select("loan_id", "loan_status", "total_pymnt", "last_pymnt_d", "as_of", "received_at")


STATUS_AS_OF_SQL = REPORTS_CTE_SQL + f"""
SELECT loan_id, loan_status, total_pymnt, last_pymnt_d, as_of, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC, received_at DESC, update_id DESC) AS k
  FROM reports WHERE as_of <= TIMESTAMPTZ '{DEFAULT_CUTOFF}+00' AND received_at <= TIMESTAMPTZ '{DEFAULT_CUTOFF}+00'
) WHERE k = 1
"""


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly transitions between consecutive reports' statuses, with shares."""
    return V.roll_rates(_reports(spark, data_dir))


ROLL_RATE_MATRIX_SQL = REPORTS_CTE_SQL + f"""
SELECT report_month, from_status, to_status, transitions,
  transitions * 1.0 / sum(transitions) OVER (PARTITION BY report_month, from_status) AS share
FROM (
  SELECT {_month_sql('as_of')} AS report_month, prev_status AS from_status, loan_status AS to_status,
    count(*) AS transitions
  FROM ordered WHERE prev_status IS NOT NULL GROUP BY 1, 2, 3
)
"""


def delinquency_transition_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each grade's late loans cure or charge off: status transitions per grade."""
    return V.grade_transitions(loans(spark, data_dir, ["grade"]), _reports(spark, data_dir))


DELINQUENCY_TRANSITION_BY_GRADE_SQL = LOANS_CTE_SQL + "," + REPORTS_CTE_SQL.replace("WITH ", "", 1) + """,
moves AS (
  SELECT loan_id, prev_status, loan_status, epoch_us(as_of)
    - lag(epoch_us(as_of)) OVER (PARTITION BY loan_id ORDER BY as_of, received_at, update_id) AS us
  FROM ordered
)
SELECT grade, prev_status AS from_status, m.loan_status AS to_status, count(*) AS transitions,
  count(DISTINCT loan_id) AS loans, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY grade, prev_status) AS share,
  avg(us) / 86400e6 AS mean_days
FROM moves m JOIN loans l ON l.id = m.loan_id WHERE prev_status IS NOT NULL AND grade IS NOT NULL GROUP BY 1, 2, 3
"""


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed health per arrival month: messages, copies, late and out-of-order reports."""
    return V.feed_health(read_loan_updates(spark, data_dir))


LATE_REPORT_AUDIT_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY update_id) AS c FROM loan_updates) WHERE c = 1
),
f AS (
  SELECT d.*, received_at > as_of + INTERVAL 720 HOUR AS late,
    coalesce(max(as_of) OVER (PARTITION BY loan_id ORDER BY epoch_us(received_at)
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > as_of, FALSE) AS ooo
  FROM d
),
m AS (SELECT {_month_sql('received_at')} AS arrival_month, count(*) AS messages FROM loan_updates GROUP BY 1),
u AS (
  SELECT {_month_sql('received_at')} AS arrival_month, count(*) AS updates,
    count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE ooo) AS out_of_order
  FROM f GROUP BY 1
)
SELECT m.arrival_month, messages, updates, messages - updates AS redelivered, late, out_of_order
FROM m JOIN u USING (arrival_month)
"""


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash collected per report month from rises in total payments between reports."""
    return V.collections(_reports(spark, data_dir))


MONTHLY_COLLECTIONS_SQL = REPORTS_CTE_SQL + f"""
SELECT {_month_sql('as_of')} AS report_month, count(*) AS reports, count(DISTINCT loan_id) AS loans,
  sum(total_pymnt - coalesce(prev_total_pymnt, 0.0)) AS collected
FROM ordered GROUP BY 1
"""


def loan_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense month-by-month status panel per loan, carrying the last report forward."""
    return V.monthly_panel(_reports(spark, data_dir))


LOAN_MONTHLY_PANEL_SQL = REPORTS_CTE_SQL + f""",
pm AS (
  SELECT loan_id, {_month_sql('as_of')} AS month,
    arg_max(loan_status, (as_of, received_at, update_id)) AS loan_status,
    arg_max(total_pymnt, (as_of, received_at, update_id)) AS total_pymnt
  FROM reports GROUP BY 1, 2
),
sp AS (SELECT loan_id, min(month) AS lo, max(month) AS hi FROM pm GROUP BY 1),
dense AS (
  SELECT loan_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM sp
)
SELECT d.loan_id, d.month,
  last_value(p.loan_status IGNORE NULLS) OVER w AS loan_status,
  last_value(p.total_pymnt IGNORE NULLS) OVER w AS total_pymnt,
  p.loan_id IS NOT NULL AS reported
FROM dense d LEFT JOIN pm p ON p.loan_id = d.loan_id AND p.month = d.month
WINDOW w AS (PARTITION BY d.loan_id ORDER BY d.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def cumulative_charge_off_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative charged-off share of each issue quarter's loans by months on book."""
    base = loans(spark, data_dir, ["issue_month", "is_valid"])
    return V.charge_off_curve(base, _reports(spark, data_dir))


CUMULATIVE_CHARGE_OFF_CURVE_SQL = LOANS_CTE_SQL + "," + REPORTS_CTE_SQL.replace("WITH ", "", 1) + f""",
vintage AS (
  SELECT id AS loan_id, issue_month, CAST(date_trunc('quarter', issue_month) AS DATE) AS issue_quarter
  FROM loans_v WHERE is_valid
),
placed AS (
  SELECT * FROM (
    SELECT v.issue_quarter, r.loan_id, r.loan_status,
      CAST((year(r.as_of) - year(v.issue_month)) * 12 + (month(r.as_of) - month(v.issue_month)) AS INTEGER) AS mob
    FROM reports r JOIN vintage v USING (loan_id)
  ) WHERE mob >= 0
),
fails AS (
  SELECT issue_quarter, fail_mob AS mob, count(*) AS n FROM (
    SELECT issue_quarter, loan_id, min(mob) AS fail_mob
    FROM placed WHERE loan_status IN ({", ".join(f"'{s}'" for s in BAD_STATUSES)}) GROUP BY 1, 2
  ) GROUP BY 1, 2
),
sizes AS (SELECT issue_quarter, count(*) AS loans FROM vintage GROUP BY 1),
reach AS (SELECT issue_quarter, max(mob) AS max_mob FROM placed GROUP BY 1),
spine AS (SELECT issue_quarter, unnest(range(0, max_mob + 1)) AS mob FROM reach),
curve AS (
  SELECT s.issue_quarter, s.mob, z.loans,
    sum(coalesce(f.n, 0)) OVER (PARTITION BY s.issue_quarter ORDER BY s.mob
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failed
  FROM spine s JOIN sizes z USING (issue_quarter) LEFT JOIN fails f USING (issue_quarter, mob)
)
SELECT issue_quarter, CAST(mob AS INTEGER) AS months_on_book, loans, CAST(failed AS BIGINT) AS failed,
  failed / CAST(loans AS DOUBLE) AS rate
FROM curve
"""


def prepayment_speed_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly prepayment speed (SMM and annualised CPR) of each issue quarter by months on book."""
    base = loans(spark, data_dir, ["issue_month", "term", "is_valid"])
    return V.prepayment_curve(base, _reports(spark, data_dir))


PREPAYMENT_SPEED_BY_VINTAGE_SQL = LOANS_CTE_SQL + "," + REPORTS_CTE_SQL.replace("WITH ", "", 1) + f""",
vintage AS (
  SELECT id AS loan_id, issue_month, CAST(date_trunc('quarter', issue_month) AS DATE) AS issue_quarter,
    TRY_CAST(NULLIF(regexp_extract(term, '([0-9]+)', 1), '') AS INTEGER) AS term_months
  FROM loans_v WHERE is_valid
),
placed AS (
  SELECT * FROM (
    SELECT v.issue_quarter, r.loan_id, v.term_months, r.loan_status, r.as_of, r.received_at, r.update_id,
      CAST((year(r.as_of) - year(v.issue_month)) * 12 + (month(r.as_of) - month(v.issue_month)) AS INTEGER) AS mob
    FROM reports r JOIN vintage v USING (loan_id)
  ) WHERE mob >= 0
),
first_close AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY as_of, received_at, update_id) AS _rn
    FROM placed WHERE loan_status IN ({", ".join(f"'{s}'" for s in CLOSED_STATUSES)})
  ) WHERE _rn = 1
),
exits AS (
  SELECT issue_quarter, mob, count(*) AS closed_n,
    count(*) FILTER (WHERE loan_status IN ({", ".join(f"'{s}'" for s in PAID_OFF_STATUSES)}) AND mob < term_months)
      AS prepaid_n
  FROM first_close GROUP BY 1, 2
),
sizes AS (SELECT issue_quarter, count(*) AS loans FROM vintage GROUP BY 1),
reach AS (SELECT issue_quarter, max(mob) AS max_mob FROM placed GROUP BY 1),
spine AS (SELECT issue_quarter, unnest(range(0, max_mob + 1)) AS mob FROM reach),
curve AS (
  SELECT s.issue_quarter, s.mob, z.loans, coalesce(e.closed_n, 0) AS closed_n, coalesce(e.prepaid_n, 0) AS prepaid
  FROM spine s JOIN sizes z USING (issue_quarter) LEFT JOIN exits e USING (issue_quarter, mob)
),
opened AS (
  SELECT *, loans - coalesce(sum(closed_n) OVER (PARTITION BY issue_quarter ORDER BY mob
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS open_loans
  FROM curve
)
SELECT issue_quarter, CAST(mob AS INTEGER) AS months_on_book, CAST(open_loans AS BIGINT) AS open_loans,
  CAST(prepaid AS BIGINT) AS prepaid,
  CASE WHEN open_loans > 0 THEN prepaid / CAST(open_loans AS DOUBLE) END AS smm,
  1 - pow(1 - CASE WHEN open_loans > 0 THEN prepaid / CAST(open_loans AS DOUBLE) END, 12) AS cpr
FROM opened
"""
