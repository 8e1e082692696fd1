"""Volume, purpose, rate and grade mix over issue months.

Every report starts with one partial-plus-final aggregate over the loans,
which reduces them to a table bounded by months x categories. The windows
(monthly shares, stacked bands, year-over-year lags) then run on that small
table only, never on loan rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import GRADES


def monthly_mean(loans: DataFrame, value: str = "funded_amnt", alias: str = "mean_funded") -> DataFrame:
    """Loans and mean of ``value`` (named ``alias``) per issue month."""
    return (
        loans.filter(F.col("issue_month").isNotNull())
        .groupBy("issue_month")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg(value).alias(alias))
    )


def monthly_category_counts(loans: DataFrame, category: str = "purpose") -> DataFrame:
    """Loans per issue month and category; missing months or categories are left out."""
    return (
        loans.filter(F.col("issue_month").isNotNull() & F.col(category).isNotNull())
        .groupBy("issue_month", category)
        .agg(F.count(F.lit(1)).alias("loans"))
    )


def monthly_volume(counts: DataFrame) -> DataFrame:
    """Monthly counts summed over categories."""
    return counts.groupBy("issue_month").agg(F.sum("loans").alias("loans"))


def ranked_totals(counts: DataFrame, category: str = "purpose") -> DataFrame:
    """Totals per category, ranked by loans (ties by text) without gaps."""
    totals = counts.groupBy(category).agg(F.sum("loans").alias("loans"))
    # one row per category
    rank = F.row_number().over(Window.orderBy(F.desc("loans"), F.asc_nulls_last(category)))
    return totals.withColumn("rank", rank)


def category_trend(counts: DataFrame, values: Sequence[str], category: str = "purpose") -> DataFrame:
    """Monthly counts restricted to the listed categories (exact text)."""
    return counts.filter(F.col(category).isin(list(values)))


def growth(volume: DataFrame, periods: int = 12) -> DataFrame:
    """Growth against the row ``periods`` positions earlier and the same month a year earlier."""
    w = Window.orderBy("issue_month")
    # the month as a number, so a range frame can reach exactly twelve calendar months back
    month_number = F.year("issue_month") * 12 + F.month("issue_month")
    year_before = Window.orderBy(month_number).rangeBetween(-12, -12)
    # one row per month: the windows hold months, not loans
    return volume.select(
        "issue_month",
        "loans",
        (F.try_divide(F.col("loans").cast("double"), F.lag("loans", periods).over(w)) - F.lit(1.0)).alias(
            "growth_rows"
        ),
        (F.try_divide(F.col("loans").cast("double"), F.sum("loans").over(year_before).cast("double")) - F.lit(1.0)).alias(
            "growth_calendar"
        ),
    )


def grade_mix(loans: DataFrame) -> DataFrame:
    """Per month and grade: loans, mean rate, share of the month and stacked band."""
    cells = (
        loans.filter(F.col("issue_month").isNotNull() & F.col("grade").isNotNull())
        .groupBy("issue_month", "grade")
        .agg(F.count(F.lit(1)).alias("loans"), F.avg("int_rate").alias("mean_int_rate"))
    )
    month = Window.partitionBy("issue_month")
    before = month.orderBy("grade").rowsBetween(Window.unboundedPreceding, -1)
    shared = cells.withColumn("share", F.col("loans") / F.sum("loans").over(month))
    banded = shared.withColumn("band_low", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
    return banded.withColumn("band_high", F.col("band_low") + F.col("share"))


def annual_share(mix: DataFrame) -> DataFrame:
    """Mean monthly share per issue year and grade, over months where the grade occurs."""
    return mix.groupBy(F.year("issue_month").alias("issue_year"), "grade").agg(
        F.avg("share").alias("mean_share"), F.count(F.lit(1)).alias("months")
    )


def share_matrix(mix: DataFrame, levels: Sequence[str] = tuple(GRADES)) -> DataFrame:
    """Month by grade table of shares; an absent grade gives null."""
    return mix.groupBy("issue_month").pivot("grade", list(levels)).agg(F.first("share"))
