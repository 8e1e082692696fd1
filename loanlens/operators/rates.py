"""Checking charged interest rates against the posted rate card.

The card is folded into one row per sub-grade that lists its periods, a table
of a few dozen rows whatever the number of loans. Every loan looks its period up
in the list; Spark broadcasts the table where its size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rate difference (percentage points) tolerated before a loan is off the card.
RATE_TOLERANCE = 0.005


def with_posted_rate(loans: DataFrame, card: DataFrame) -> DataFrame:
    """Loans with non-null issue month and sub-grade, with the posted rate (null if none).

    Where periods of a sub-grade overlap, the one that began last counts.
    """
    period = F.struct("effective_from", F.col("int_rate").alias("posted_rate"), "effective_to")
    periods = card.groupBy("sub_grade").agg(F.collect_list(period).alias("_periods"))
    month = F.col("issue_month")
    valid = F.filter(
        "_periods",
        lambda p: (p["effective_from"] <= month) & (p["effective_to"].isNull() | (month < p["effective_to"])),
    )
    base = loans.filter(month.isNotNull() & F.col("sub_grade").isNotNull())
    return (
        base.join(periods, "sub_grade", "left")
        .withColumn("posted_rate", F.array_max(valid)["posted_rate"])
        .drop("_periods")
    )


def compliance(priced: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Loans that break the card: no posted rate, missing rate, or off the card."""
    reason = (
        F.when(F.col("posted_rate").isNull(), F.lit("no_posted_rate"))
        .when(F.col("int_rate").isNull(), F.lit("missing_rate"))
        .when(F.abs(F.col("int_rate") - F.col("posted_rate")) > F.lit(tolerance), F.lit("off_card"))
    )
    return priced.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "id", "sub_grade", "issue_month", "int_rate", "posted_rate", "reason"
    )


def spread(priced: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Per sub-grade and issue year: charged against posted rate."""
    both = priced.filter(F.col("int_rate").isNotNull() & F.col("posted_rate").isNotNull())
    diff = F.col("int_rate") - F.col("posted_rate")
    return both.groupBy("sub_grade", F.year("issue_month").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("int_rate").alias("mean_rate"),
        F.avg("posted_rate").alias("mean_posted"),
        F.avg(diff).alias("mean_spread"),
        F.count_if(F.abs(diff) > F.lit(tolerance)).alias("off_card"),
    )
