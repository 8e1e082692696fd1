"""How extract files relate: load reports, relisted loans and incremental merges.

All of these first reduce the raw rows to one row per (id, source_file)
with a partial aggregate, which collapses a file loaded twice map-side, and
only then look across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import nan_to_null


def listings(book: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (id, source_file) with its repeat count ``rows`` and chosen columns."""
    cols = [c for c in (columns or []) if c not in ("id", "source_file")]
    aggs = [F.count(F.lit(1)).alias("rows")]
    if cols:
        aggs.append(F.max(F.struct(*cols)).alias("_row"))
    out = book.groupBy("id", "source_file").agg(*aggs)
    if cols:
        out = out.select("id", "source_file", "rows", *[F.col(f"_row.{c}").alias(c) for c in cols])
    return out


def file_report(book: DataFrame) -> DataFrame:
    """Per extract file: rows, loans, repeated rows, loans superseded by a later file, current loans."""
    per = listings(book)
    # the newest file per loan is a partial aggregate; joining it back keeps a much-relisted id off one window task
    newest = per.groupBy("id").agg(F.max("source_file").alias("_last"))
    marked = per.join(newest, "id", "inner").withColumn("superseded", F.col("source_file") < F.col("_last"))
    return (
        marked.groupBy("source_file")
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("loans"),
            F.count_if("superseded").alias("superseded"),
        )
        .select(
            "source_file",
            "rows",
            "loans",
            (F.col("rows") - F.col("loans")).alias("repeated_rows"),
            "superseded",
            (F.col("loans") - F.col("superseded")).alias("current"),
        )
    )


def relisted_changes(book: DataFrame) -> DataFrame:
    """Loans listed in two or more files: first and last listing and whether the status changed."""
    per = listings(book, ["loan_status", "total_pymnt"]).withColumn("total_pymnt", nan_to_null("total_pymnt"))
    row = F.struct("source_file", "loan_status", "total_pymnt")
    per_loan = per.groupBy("id").agg(
        F.count(F.lit(1)).alias("files"), F.min(row).alias("first"), F.max(row).alias("last")
    )
    return per_loan.filter(F.col("files") >= 2).select(
        "id",
        "files",
        F.col("first.source_file").alias("first_file"),
        F.col("last.source_file").alias("last_file"),
        F.col("first.loan_status").alias("first_status"),
        F.col("last.loan_status").alias("last_status"),
        F.col("first.total_pymnt").alias("first_total_pymnt"),
        F.col("last.total_pymnt").alias("last_total_pymnt"),
        (~F.col("first.loan_status").eqNullSafe(F.col("last.loan_status"))).alias("status_changed"),
    )


def merged_listings(table: DataFrame, listed: DataFrame, stored: str, added: str) -> str:
    """SQL that merges typed extract rows into the loans table by id.

    ``stored`` and ``added`` name the two in SQL, with the columns of ``table``
    and ``listed``; ``_turn`` numbers the merges of ``added``. A row replaces
    the stored row of its id when its file sorts equal or later; rows of an
    earlier file are ignored. Merging the same file again, or files in another
    order, gives the same table. What a servicing report said of a loan
    (``status_as_of`` is set) outlives a newer listing.
    """
    columns = [*table.columns, *(c for c in listed.columns if c not in table.columns)]

    def rows(have: list[str], turn: str, source: str) -> str:
        return f"SELECT {', '.join(c if c in have else f'NULL AS {c}' for c in columns)}, {turn} FROM {source}"

    picked = ", ".join(["source_file", "_turn", *(c for c in columns if c not in ("id", "source_file"))])
    aggs = [f"max(struct({picked})) AS _row"]
    values = {c: f"_row.{c}" for c in columns if c != "id"}
    if "status_as_of" in columns:
        reported = ["status_as_of", "loan_status", "total_pymnt", "last_pymnt_month"]
        aggs.append(f"max(CASE WHEN status_as_of IS NOT NULL THEN struct({', '.join(reported)}) END) AS _report")
        values |= {c: f"CASE WHEN _report IS NOT NULL THEN _report.{c} ELSE _row.{c} END" for c in reported}
    both = f"{rows(table.columns, '0 AS _turn', stored)} UNION ALL {rows(listed.columns, '_turn', added)}"
    return f"""
SELECT id, {', '.join(f'{v} AS {c}' for c, v in values.items())}
FROM (SELECT id, {', '.join(aggs)} FROM ({both}) GROUP BY id)
"""
