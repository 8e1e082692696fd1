"""From raw extract rows to one typed, validated row per loan.

A loan is listed at most once per extract file, but a file can be loaded
twice (exact repeats) and a later file can list the loan again with a newer
status. The current row of a loan is the one from the file whose name sorts
last. It is picked with one aggregate, ``max(struct(source_file, ...))`` per
id, which Spark combines map-side before the shuffle: a key repeated in a
third of all rows still shrinks to one row per map task, where a
``row_number`` window would send all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import nan_to_null, parse_month

# Columns of the typed loans table, in order.
LOAN_COLUMNS = [
    "id",
    "member_id",
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "grade",
    "sub_grade",
    "issue_month",
    "last_pymnt_month",
    "loan_status",
    "purpose",
    "total_pymnt",
    "annual_inc",
    "emp_length",
    "home_ownership",
    "open_acc",
    "delinq_2yrs",
    "revol_bal",
    "addr_state",
    "source_file",
    "is_valid",
]

# Derived columns and the raw columns they come from.
_DERIVED_FROM = {
    "issue_month": ["issue_d"],
    "last_pymnt_month": ["last_pymnt_d"],
    "is_valid": ["issue_d", "funded_amnt", "int_rate"],
}

# Validation rules: reason and the condition that breaks it.
_RULES = {
    "bad_issue_month": "issue_month IS NULL",
    "bad_funded_amnt": "funded_amnt IS NULL OR funded_amnt < 0",
    "bad_int_rate": "int_rate IS NULL OR int_rate <= 0",
}

# The quarantine's columns over the loans: one row per broken rule, with the raw values that broke it.
_REASONS = ", ".join(f"CASE WHEN {broken} THEN '{reason}' END" for reason, broken in _RULES.items())
QUARANTINE_COLUMNS = [
    "id",
    f"explode(filter(array({_REASONS}), r -> r IS NOT NULL)) AS reason",
    "issue_d",
    "funded_amnt",
    "int_rate",
    "source_file",
]


def raw_columns_for(columns: Iterable[str]) -> list[str]:
    """Raw loan_book columns needed to produce the given loan columns."""
    needed: list[str] = []
    for c in columns:
        for raw in _DERIVED_FROM.get(c, [c]):
            if raw not in needed:
                needed.append(raw)
    return needed


def latest_rows(book: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per id: the row of the greatest source_file; exact repeats collapse.

    Only ``columns`` (raw loan_book names) are carried, so the scan reads no
    more than the caller needs.
    """
    cols = [c for c in (columns or book.columns) if c not in ("id", "source_file")]
    picked = book.groupBy("id").agg(F.max(F.struct("source_file", *cols)).alias("_row"))
    return picked.select("id", "_row.source_file", *[F.col(f"_row.{c}").alias(c) for c in cols])


def type_loans(rows: DataFrame) -> DataFrame:
    """Parse months, turn NaN into null and add ``is_valid`` where the inputs exist."""
    out = rows
    doubles = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if doubles:
        out = out.withColumns({c: nan_to_null(c) for c in doubles})
    derived = {}
    if "issue_d" in rows.columns:
        derived["issue_month"] = parse_month("issue_d")
    if "last_pymnt_d" in rows.columns:
        derived["last_pymnt_month"] = parse_month("last_pymnt_d")
    if derived:
        out = out.withColumns(derived)
    if all(c in out.columns for c in ("issue_month", "funded_amnt", "int_rate")):
        out = out.withColumn("is_valid", ~F.expr(" OR ".join(_RULES.values())))
    return out


def current_loans(book: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The loans: one typed current row per id.

    ``columns`` names the loan columns the caller needs (``LOAN_COLUMNS``
    names, plus any raw loan_book column); ``id`` and ``source_file`` are
    always present. Raw ``issue_d`` and ``last_pymnt_d`` are kept next to the
    parsed months when they are read.
    """
    wanted = list(columns) if columns is not None else LOAN_COLUMNS + ["issue_d", "emp_title"]
    raw = raw_columns_for(wanted)
    return type_loans(latest_rows(book.select("id", "source_file", *[c for c in raw if c not in ("id", "source_file")]), raw))


def quarantine(loans: DataFrame) -> DataFrame:
    """One row per invalid loan and broken rule, with the raw values that broke it."""
    return loans.selectExpr(*QUARANTINE_COLUMNS)
