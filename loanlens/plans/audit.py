"""Audit of the raw loan rows: schema, fill rates, validity, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import audit as A
from loanlens.sources.tables import LOAN_BOOK_SCHEMA, read_loan_book

# The sparse-column cut keeps columns filled in at least this share of rows.
MIN_FILL = 0.9


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: its type, non-null count and the total row count."""
    return A.column_fill(read_loan_book(spark, data_dir)).drop("position")


def _per_column_sql(select: str) -> str:
    parts = []
    for f in LOAN_BOOK_SCHEMA.fields:
        present = f'(CASE WHEN isnan("{f.name}") THEN NULL ELSE "{f.name}" END)' if f.dataType.simpleString() == "double" else f'"{f.name}"'
        parts.append(select.format(name=f.name, type=f.dataType.simpleString(), present=present))
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _per_column_sql(
    "SELECT '{name}' AS column_name, '{type}' AS data_type, count({present}) AS non_null, count(*) AS rows FROM loan_book"
)


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which raw columns are filled in at least 90% of rows and survive the cut."""
    return A.sparse_columns(read_loan_book(spark, data_dir), MIN_FILL).drop("position")


SPARSE_COLUMN_REPORT_SQL = f"""
SELECT column_name, non_null, non_null * 1.0 / rows AS fill_rate, non_null >= {MIN_FILL} * rows AS kept
FROM (
{_per_column_sql("SELECT '{name}' AS column_name, count({present}) AS non_null, count(*) AS rows FROM loan_book")}
)
"""


def complete_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (id, source_file) rows left after the sparse-column and incomplete-row cuts.

    The kept columns are found by one counting job first; the cut itself is
    a filter and a distinct on the two key columns.
    """
    from pyspark.sql import functions as F

    book = read_loan_book(spark, data_dir)
    keep = A.kept_columns(book, MIN_FILL)
    return A.complete_rows(book, keep).withColumn("kept_columns", F.lit(len(keep)).cast("int"))


def funded_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of funded amount."""
    return A.describe(read_loan_book(spark, data_dir), "funded_amnt")


_FUNDED = "(CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END)"

FUNDED_AMOUNT_SUMMARY_SQL = f"""
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT {_FUNDED} AS v FROM loan_book) WHERE v IS NOT NULL
"""


def loan_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loan status values (exact text, null included) with row counts."""
    return A.value_counts(read_loan_book(spark, data_dir).select("loan_status"), "loan_status")


LOAN_STATUS_VALUES_SQL = "SELECT loan_status, count(*) AS rows FROM loan_book GROUP BY loan_status"


def amount_rate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max and mean of funded amount and interest rate."""
    return A.range_and_mean(read_loan_book(spark, data_dir), ["funded_amnt", "int_rate"])


AMOUNT_RATE_RANGE_SQL = """
SELECT 'funded_amnt' AS column_name, count(v) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean
FROM (SELECT CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS v FROM loan_book)
UNION ALL
SELECT 'int_rate', count(v), min(v), max(v), avg(v)
FROM (SELECT CASE WHEN isnan(int_rate) THEN NULL ELSE int_rate END AS v FROM loan_book)
"""


def funded_amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of funded amount: quartiles, fences, whiskers, outliers."""
    return A.box_stats(read_loan_book(spark, data_dir), "funded_amnt")


FUNDED_AMOUNT_BOXPLOT_SQL = f"""
WITH v AS (SELECT {_FUNDED} AS v FROM loan_book WHERE {_FUNDED} IS NOT NULL),
q AS (
  SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v
),
f AS (
  SELECT q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM q
)
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
  (SELECT min(v) FROM v WHERE v >= lower_fence) AS lower_whisker,
  (SELECT max(v) FROM v WHERE v <= upper_fence) AS upper_whisker,
  (SELECT count(*) FROM v WHERE v < lower_fence OR v > upper_fence) AS outliers
FROM f
"""


def amount_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bin counts for funded amount and for interest rate."""
    return A.histogram(read_loan_book(spark, data_dir), ["funded_amnt", "int_rate"], bins=20)


AMOUNT_RATE_HISTOGRAM_SQL = """
WITH vals AS (
  SELECT 'funded_amnt' AS column_name, CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS v FROM loan_book
  UNION ALL
  SELECT 'int_rate', CASE WHEN isnan(int_rate) THEN NULL ELSE int_rate END FROM loan_book
),
b0 AS (SELECT column_name, min(v) AS lo0, max(v) AS hi0 FROM vals WHERE v IS NOT NULL GROUP BY column_name),
b AS (
  SELECT column_name,
    CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
    CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b0
),
bins AS (
  SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 20) AS lower,
    lo + bin * ((hi - lo) / 20) AS upper, hi
  FROM b, range(1, 21) t(bin)
)
SELECT bins.column_name, bins.bin, bins.lower, bins.upper,
  count(vals.v) AS rows
FROM bins LEFT JOIN vals ON vals.column_name = bins.column_name
  AND vals.v >= bins.lower AND (vals.v < bins.upper OR (bins.bin = 20 AND vals.v <= bins.hi))
GROUP BY bins.column_name, bins.bin, bins.lower, bins.upper
"""


def loan_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality report of the raw rows, all counters from one scan."""
    book = read_loan_book(spark, data_dir).select("id", "funded_amnt", "loan_amnt", "int_rate", "term")
    return A.quality_audit(book)


LOAN_QUALITY_AUDIT_SQL = """
WITH b AS (
  SELECT id, term,
    CASE WHEN isnan(funded_amnt) THEN NULL ELSE funded_amnt END AS f,
    CASE WHEN isnan(loan_amnt) THEN NULL ELSE loan_amnt END AS l,
    CASE WHEN isnan(int_rate) THEN NULL ELSE int_rate END AS r
  FROM loan_book
)
SELECT count(*) AS rows,
  (SELECT count(*) FROM (SELECT id FROM loan_book GROUP BY id HAVING count(*) > 1)) AS duplicate_ids,
  count(*) FILTER (WHERE f IS NULL) AS funded_null,
  count(*) FILTER (WHERE f < 0) AS funded_negative,
  count(*) FILTER (WHERE r IS NULL) AS rate_null,
  count(*) FILTER (WHERE r <= 0) AS rate_nonpositive,
  count(*) FILTER (WHERE term = ' 36 months') AS term_36,
  count(*) FILTER (WHERE term = ' 60 months') AS term_60,
  count(*) FILTER (WHERE f IS NULL OR l IS NULL OR f <> l) * 1.0 / count(*) AS funded_mismatch_rate,
  count(*) FILTER (WHERE f < l) * 1.0 / count(*) AS funded_short_rate
FROM b
"""
