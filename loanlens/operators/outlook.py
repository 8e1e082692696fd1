"""Where loans are heading: status forecasts, and how soon loans are paid off or fail."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.yields import months_between


def status_rates(panel: DataFrame, loans: DataFrame) -> DataFrame:
    """Share of each grade's loans that go from one status to another within a month.

    ``panel`` has one row per loan and month without gaps. Steps are counted
    per loan first, so a loan brings a few rows into the join with its grade.
    """
    following = F.lead("loan_status").over(Window.partitionBy("loan_id").orderBy("month"))
    per_loan = (
        panel.select(F.col("loan_id").alias("id"), F.col("loan_status").alias("from_status"), following.alias("to_status"))
        .filter(F.col("to_status").isNotNull())
        .groupBy("id", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    graded = loans.filter(F.col("grade").isNotNull()).select("id", "grade")
    steps = per_loan.join(graded, "id").groupBy("grade", "from_status", "to_status").agg(F.sum("_n").alias("steps"))
    return steps.withColumn("rate", F.col("steps") / F.sum("steps").over(Window.partitionBy("grade", "from_status")))


def forecast_statuses(rates: DataFrame, loans: DataFrame, horizon: int = 12) -> DataFrame:
    """Expected loans per grade and status for each of the next ``horizon`` months.

    Month 0 counts the loans that have a grade and a status. Each further month
    applies ``rates``; a status that no loan of the grade has left yet keeps
    its loans. A grade's statuses are few, so its whole forecast is one group.
    """
    start = loans.filter(F.col("grade").isNotNull() & F.col("loan_status").isNotNull())
    # The alias tells the column from that of ``rates``, which may come from the same table.
    start = start.groupBy(F.col("grade").alias("grade"), "loan_status").agg(F.count(F.lit(1)).alias("loans"))

    def ahead(moves: pd.DataFrame, now: pd.DataFrame) -> pd.DataFrame:
        statuses = sorted({*now["loan_status"], *moves["from_status"], *moves["to_status"]})
        place = {s: k for k, s in enumerate(statuses)}
        step, expected = np.zeros((len(statuses), len(statuses))), np.zeros(len(statuses))
        step[moves["from_status"].map(place).astype(int), moves["to_status"].map(place).astype(int)] = moves["rate"]
        step[np.diag_indices(len(statuses))] += step.sum(1) == 0
        expected[now["loan_status"].map(place).astype(int)] = now["loans"]
        rows, total = [], expected.sum()
        for month in range(horizon + 1 if total else 0):
            rows += [(now["grade"].iloc[0], month, s, x, x / total) for s, x in zip(statuses, expected) if x > 0]
            expected = expected @ step
        return pd.DataFrame(rows, columns=["grade", "months_ahead", "loan_status", "expected_loans", "share"])

    return (
        rates.groupBy("grade")
        .cogroup(start.groupBy("grade"))
        .applyInPandas(ahead, "grade string, months_ahead int, loan_status string, expected_loans double, share double")
    )


def _ended() -> tuple[Column, Column]:
    status = F.col("loan_status")
    return status.endswith("Fully Paid"), status.endswith("Charged Off") | (status == "Default")


def payoff_curve(loans: DataFrame, term: str = " 36 months") -> DataFrame:
    """Share of each grade's loans that are open, paid off and failed by months since issue.

    An unfinished loan counts as long as it was followed: it is at risk up to
    its last payment month and then leaves without having ended. Loans of
    another term, without issue month, grade or status, or without a payment
    month (unless nothing was paid) are left out.
    """
    paid, failed = _ended()
    unpaid = F.col("last_pymnt_month").isNull() & (F.col("total_pymnt") == 0)
    ends = (
        loans.filter((F.col("term") == term) & F.col("issue_month").isNotNull() & F.col("grade").isNotNull() & F.col("loan_status").isNotNull())
        .withColumn("month", F.when(unpaid, 0).otherwise(months_between("issue_month", "last_pymnt_month")))
        .filter("month >= 0")
        .groupBy("grade", "month")
        .agg(F.count(F.lit(1)).alias("_loans"), F.count_if(paid).alias("paid"), F.count_if(failed).alias("failed"))
    )
    # From here on one row per grade and month.
    by_grade = ends.groupBy("grade").agg(F.max("month").alias("_last"), F.collect_list(F.struct("month", "_loans", "paid", "failed")).alias("_ends"))
    months = by_grade.select("grade", F.explode(F.sequence(F.lit(0), "_last")).alias("month"))
    counts = months.join(by_grade.select("grade", F.inline("_ends")), ["grade", "month"], "left").na.fill(0)
    order = Window.partitionBy("grade").orderBy("month")
    left, so_far = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("_loans").over(left))
    staying = F.product(1 - (F.col("paid") + F.col("failed")) / F.col("at_risk")).over(so_far)
    before = F.coalesce(F.lag("open_share").over(order), F.lit(1.0))
    shares = at_risk.withColumn("open_share", staying).withColumn("_before", before)
    return shares.select(
        "grade",
        "month",
        "at_risk",
        "paid",
        "failed",
        "open_share",
        *[F.sum(F.col("_before") * F.col(c) / F.col("at_risk")).over(so_far).alias(f"{c}_share") for c in ("paid", "failed")],
    )
