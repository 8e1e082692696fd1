"""Explicit schemas and readers for the loan-marketplace tables.

Every reader passes its schema to Spark, so no job pays for schema inference
and a drifting extract fails loudly instead of changing types silently.
Double columns are read as stored; NaN is turned into null by the operators
that need it (see ``loanlens.functions.columns.nan_to_null``).
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAN_BOOK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("loan_amnt", T.DoubleType()),
        T.StructField("funded_amnt", T.DoubleType()),
        T.StructField("funded_amnt_inv", T.DoubleType()),
        T.StructField("term", T.StringType()),
        T.StructField("int_rate", T.DoubleType()),
        T.StructField("installment", T.DoubleType()),
        T.StructField("grade", T.StringType()),
        T.StructField("sub_grade", T.StringType()),
        T.StructField("emp_title", T.StringType()),
        T.StructField("emp_length", T.StringType()),
        T.StructField("home_ownership", T.StringType()),
        T.StructField("annual_inc", T.DoubleType()),
        T.StructField("verification_status", T.StringType()),
        T.StructField("issue_d", T.StringType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("purpose", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("addr_state", T.StringType()),
        T.StructField("dti", T.DoubleType()),
        T.StructField("delinq_2yrs", T.IntegerType()),
        T.StructField("open_acc", T.IntegerType()),
        T.StructField("revol_bal", T.DoubleType()),
        T.StructField("total_pymnt", T.DoubleType()),
        T.StructField("last_pymnt_d", T.StringType()),
        T.StructField("mths_since_last_delinq", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LOAN_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("loan_status", T.StringType()),
        T.StructField("total_pymnt", T.DoubleType()),
        T.StructField("last_pymnt_d", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOAN_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

RATE_CARD_SCHEMA = T.StructType(
    [
        T.StructField("sub_grade", T.StringType()),
        T.StructField("effective_from", T.DateType()),
        T.StructField("effective_to", T.DateType()),
        T.StructField("int_rate", T.DoubleType()),
    ]
)

LOSS_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("loan_id", T.LongType()),
        T.StructField("booked_on", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan extract rows, one per loan per extract file, repeats included."""
    return _read(spark, data_dir, "loan_book", LOAN_BOOK_SCHEMA)


def read_loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly servicing reports in arrival order, redeliveries included."""
    return _read(spark, data_dir, "loan_updates", LOAN_UPDATES_SCHEMA)


def read_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment scores bought from outside models."""
    return _read(spark, data_dir, "loan_scores", LOAN_SCORES_SCHEMA)


def read_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted interest rate per sub-grade and validity period."""
    return _read(spark, data_dir, "rate_card", RATE_CARD_SCHEMA)


def read_loss_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-offs, recoveries and collection fees of failed loans, repeated exports included."""
    return _read(spark, data_dir, "loss_ledger", LOSS_LEDGER_SCHEMA)


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``paths`` by the columns that their first line names.

    One short row per file comes to the driver. A header must not hold a line
    break. Empty files have no columns and are left out.
    """
    lines = spark.read.text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    firsts = lines.filter("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for r in firsts.orderBy("file").collect():
        names = next(csv.reader([r["header"].removeprefix("\ufeff").rstrip("\r")]), [])
        if names:
            files.setdefault(tuple(names), []).append(unquote(r["file"]))
    return files


def read_loans_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read headed CSV loan extracts with the loan_book schema, each column by its name.

    Every file is read under its own header: files of one folder may order
    their columns differently or carry further ones, which are left out. A
    file that lacks a column raises ``ValueError`` with the names of both, but
    for ``source_file``, which is then the file's name. Text keeps every
    character (``' 36 months'``, ``n/a``, quoted line breaks), an empty field is
    null, NaN becomes null, and counts written as ``3.0`` become whole numbers.
    ``multi_line=False`` lets Spark split large files, for extracts without
    line breaks inside a value.
    """
    extracts = []
    for names, files in csv_headers(spark, [paths] if isinstance(paths, str) else paths).items():
        missing = [f.name for f in LOAN_BOOK_SCHEMA if f.name not in names and f.name != "source_file"]
        if missing:
            raise ValueError(f"{files[0]} lacks the columns {', '.join(missing)}")
        raw = (
            spark.read.schema(T.StructType([T.StructField(f"_{k}", T.StringType()) for k in range(len(names))]))
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "")
            .csv(files)
        )
        columns = {name: F.col(f"_{names.index(name)}") for name in names}
        columns.setdefault("source_file", F.col("_metadata.file_name"))
        extracts.append(raw.select(*[_typed(columns[f.name], f.dataType).alias(f.name) for f in LOAN_BOOK_SCHEMA]))
    if not extracts:
        return spark.createDataFrame([], LOAN_BOOK_SCHEMA)
    return reduce(DataFrame.union, extracts)


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DoubleType):
        return F.nanvl(text.try_cast("double"), F.lit(None).cast("double"))
    return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))


def write_loans_csv(df: DataFrame, path: str) -> None:
    """Write loan rows as headed CSV without trimming leading spaces.

    ``path`` must not exist yet; the writer never replaces existing files.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
