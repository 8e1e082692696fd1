"""Loading extract files into the typed loans table, and reports on the files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import extracts as X
from loanlens.operators.loans import (
    LOAN_COLUMNS,
    QUARANTINE_COLUMNS,
    current_loans,
    latest_rows,
    quarantine,
    raw_columns_for,
    type_loans,
)
from loanlens.plans.common import LOANS_CTE_SQL
from loanlens.sources.store import LoanDatabase, materialize
from loanlens.sources.tables import read_loan_book, read_loans_csv, table_path


# Columns of the stored loans table: the typed ones and the raw text that reports and the quarantine show.
STORED_COLUMNS = [*LOAN_COLUMNS, "issue_d", "emp_title"]


def ingest_loan_extracts(
    spark: SparkSession, data_dir: str, database: LoanDatabase | None = None, csv: str | Sequence[str] | None = None
) -> DataFrame:
    """Type and validate every loan, keep its current row, write loans and quarantine.

    The extract rows are the ``loan_book`` of ``data_dir`` or, where given, the
    headed CSV files of ``csv``. The typed loans table (invalid loans included,
    flagged by ``is_valid``) and the quarantine table of broken rules are
    written next to each other in the database; the job returns the loans table as
    written. The result depends only on the input rows, so a re-run writes the
    same table.
    """
    book = read_loans_csv(spark, csv) if csv else read_loan_book(spark, data_dir)
    return _write_loans(database or LoanDatabase(spark), current_loans(book, STORED_COLUMNS)).select(*LOAN_COLUMNS)


def _write_loans(database: LoanDatabase, loans: DataFrame) -> DataFrame:
    written = database.write(loans, "loans")
    database.write(quarantine(written), "loan_quarantine")
    return written


INGEST_LOAN_EXTRACTS_SQL = LOANS_CTE_SQL + """
SELECT id, member_id, loan_amnt, funded_amnt, term, int_rate, grade, sub_grade, issue_month,
  last_pymnt_month, loan_status, purpose, total_pymnt, annual_inc, emp_length, home_ownership,
  open_acc, delinq_2yrs, revol_bal, addr_state, source_file, is_valid
FROM loans_v
"""


def load_csv_extracts(spark: SparkSession, csv: str | Sequence[str], data_dir: str) -> DataFrame:
    """Write the records of headed CSV extracts as the ``loan_book`` table of ``data_dir``.

    ``csv`` names files or folders; each file's values go under the columns that
    its own header names. The table must not exist yet. Every report, and
    ``ingest_loan_extracts``, can then read ``data_dir``.
    """
    read_loans_csv(spark, csv).write.mode("errorifexists").parquet(table_path(data_dir, "loan_book"))
    return read_loan_book(spark, data_dir)


def invalid_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: one row per invalid loan and broken rule, with the raw values."""
    cols = ["issue_d", "funded_amnt", "int_rate", "issue_month"]
    loans = current_loans(read_loan_book(spark, data_dir), cols)
    return quarantine(loans.filter(~F.col("is_valid")))


INVALID_LOAN_ROWS_SQL = LOANS_CTE_SQL + """
SELECT id, 'bad_issue_month' AS reason, issue_d, funded_amnt, int_rate, source_file FROM loans_v WHERE issue_month IS NULL
UNION ALL
SELECT id, 'bad_funded_amnt', issue_d, funded_amnt, int_rate, source_file FROM loans_v WHERE funded_amnt IS NULL OR funded_amnt < 0
UNION ALL
SELECT id, 'bad_int_rate', issue_d, funded_amnt, int_rate, source_file FROM loans_v WHERE int_rate IS NULL OR int_rate <= 0
"""


def extract_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: rows, loans, repeats, loans listed again later, current loans."""
    return X.file_report(read_loan_book(spark, data_dir).select("id", "source_file"))


EXTRACT_FILE_REPORT_SQL = """
WITH per AS (SELECT id, source_file, count(*) AS n FROM loan_book GROUP BY id, source_file),
m AS (SELECT *, max(source_file) OVER (PARTITION BY id) AS last_file FROM per)
SELECT source_file, sum(n) AS rows, count(*) AS loans, sum(n) - count(*) AS repeated_rows,
  count(*) FILTER (WHERE source_file < last_file) AS superseded,
  count(*) - count(*) FILTER (WHERE source_file < last_file) AS current
FROM m GROUP BY source_file
"""


def relisted_loan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans listed again in a later file: first and last status and payments."""
    book = read_loan_book(spark, data_dir).select("id", "source_file", "loan_status", "total_pymnt")
    return X.relisted_changes(book)


RELISTED_LOAN_CHANGES_SQL = """
WITH per AS (
  SELECT id, source_file, max(loan_status) AS loan_status,
    max(CASE WHEN isnan(total_pymnt) THEN NULL ELSE total_pymnt END) AS total_pymnt
  FROM loan_book GROUP BY id, source_file
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file) AS a,
    row_number() OVER (PARTITION BY id ORDER BY source_file DESC) AS z,
    count(*) OVER (PARTITION BY id) AS files
  FROM per
)
SELECT f.id, f.files, f.source_file AS first_file, l.source_file AS last_file,
  f.loan_status AS first_status, l.loan_status AS last_status,
  f.total_pymnt AS first_total_pymnt, l.total_pymnt AS last_total_pymnt,
  f.loan_status IS DISTINCT FROM l.loan_status AS status_changed
FROM r f JOIN r l ON f.id = l.id AND f.a = 1 AND l.z = 1
WHERE f.files >= 2
"""


def merge_extract_file(file_rows: DataFrame, database: LoanDatabase) -> DataFrame:
    """Upsert the raw rows of one extract file into the database's loans table.

    The rows are typed, validated and written beside the stored loans; readers
    of the table and of its quarantine see both merged by id. A merge thus
    writes as much as the file holds, however large the table is. A file merged
    twice leaves both as they were. Files that wait together can be merged in
    one call: the later file's row of a loan wins.
    """
    listed = type_loans(latest_rows(file_rows.select(*raw_columns_for(STORED_COLUMNS))))
    if not database.holds("loans"):
        return _write_loans(database, listed)
    merged = database.add(listed, "loans", X.merged_listings)
    database.define("loan_quarantine", f"SELECT {', '.join(QUARANTINE_COLUMNS)} FROM {database.name}.loans")
    return merged


def _arrival_order(files: list[str | None]) -> list[str | None]:
    """A fixed shuffled arrival order, with every third file delivered twice."""
    order = sorted(files, key=lambda f: hashlib.sha256((f or "").encode()).hexdigest())
    return order + order[::3]


def incremental_extract_merge(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Merge every extract file one at a time, in shuffled order with repeats.

    The raw rows are written once with a folder per file, so each merge reads
    its own file only. The file names (one small row per file) are the only
    thing brought to the driver. After the last file the merged table is
    written whole, with its quarantine; it equals a full load of all files.
    """
    database = database or LoanDatabase(spark)
    book = read_loan_book(spark, data_dir).select(*raw_columns_for(STORED_COLUMNS))
    keyed = book.withColumn("file_key", F.xxhash64("source_file"))
    by_file = materialize(keyed.hint("rebalance", "file_key"), "extract-files", partition_by="file_key")
    files = [r.source_file for r in by_file.select("source_file").distinct().collect()]
    loans = current_loans(book.limit(0), STORED_COLUMNS)
    for name in _arrival_order(files):
        of_file = (F.col("file_key") == F.xxhash64(F.lit(name))) & F.col("source_file").eqNullSafe(F.lit(name))
        loans = merge_extract_file(by_file.filter(of_file), database)
    return _write_loans(database, loans).select("id", "source_file", "loan_status", "total_pymnt", "last_pymnt_month", "is_valid")


INCREMENTAL_EXTRACT_MERGE_SQL = LOANS_CTE_SQL + """
SELECT id, source_file, loan_status, total_pymnt, last_pymnt_month, is_valid FROM loans_v
"""
