"""Yearly rates of return from the payments of a group of loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.sources.store import materialize

# Halvings of the search range: more than a double has digits.
HALVINGS = 120


def months_between(start: str, end: str) -> Column:
    """Calendar months from one date column to another."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def repayment_steps(loans: DataFrame) -> DataFrame:
    """Each loan's payments as changes of a monthly amount, and one final payment.

    From the month after issue a loan pays its ``installment`` for as long as
    ``total_pymnt`` reaches; the rest comes in ``last_pymnt_month``, or sooner
    where it is less than an installment. A row says that from ``month`` (after
    issue) on the loan pays ``change`` more a month, and ``once`` in that month
    alone. Three rows describe a loan however long it runs.
    """
    months = F.greatest(F.coalesce(months_between("issue_month", "last_pymnt_month"), F.lit(1)), F.lit(1)).cast("long")
    step = F.greatest(F.coalesce("installment", F.lit(0.0)), F.lit(0.0))
    full = F.when(step > 0, F.least(months - 1, F.floor(F.try_divide("total_pymnt", step)))).otherwise(F.lit(0).cast("long"))
    rest_at = F.when((step > 0) & (full < months - 1), full + 1).otherwise(months)

    def event(month: Column, change: Column, once: Column) -> Column:
        return F.struct(month.cast("long").alias("month"), change.alias("change"), once.alias("once"))

    none = F.lit(0.0)
    steps = F.array(
        event(F.lit(1), F.when(full > 0, step).otherwise(none), none),
        event(full + 1, F.when(full > 0, -step).otherwise(none), none),
        event(rest_at, none, F.col("total_pymnt") - full * step),
    )
    return loans.select("*", F.explode(steps).alias("_step")).select(*loans.columns, "_step.*")


def discount_factor(flows: Column, paid: Column, lent: Column) -> Column:
    """The ``v`` for which ``sum(flows[k] * v ** (k + 1))`` is ``lent``; null where nothing was paid.

    The sum only rises with ``v``, so halving a range that holds the solution
    finds it. It lies below 1 exactly when more was paid than lent.
    """

    def worth(v: Column) -> Column:
        return F.aggregate(F.reverse(flows), F.lit(0.0), lambda later, flow: (later + flow) * v)

    def halve(at: Column, _: Column) -> Column:
        middle = (at["low"] + at["high"]) / 2
        over = worth(middle) >= lent
        return F.struct(F.when(over, at["low"]).otherwise(middle).alias("low"), F.when(over, middle).otherwise(at["high"]).alias("high"))

    gained = paid > lent
    start = F.struct(
        F.when(gained, 0.0).otherwise(1.0).alias("low"),
        F.when(gained, 1.0).otherwise(F.try_divide(lent, paid)).alias("high"),
    )
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve)
    return F.when(paid > 0, F.when(gained, found["low"]).otherwise(found["high"]))


def annual_returns(cohort: DataFrame) -> DataFrame:
    """Yearly rate of return per issue year and grade, as if all loans of a row were lent in one month.

    Loans need a grade, a funded amount above 0 and payments of 0 or more;
    those that paid something must have a last payment month after issue. A row
    whose loans paid nothing has no rate.
    """
    dated = F.col("last_pymnt_month") > F.last_day("issue_month")
    used = cohort.filter(
        F.col("grade").isNotNull()
        & (F.col("funded_amnt") > 0)
        & ((F.col("total_pymnt") == 0) | ((F.col("total_pymnt") > 0) & dated))
    ).select("issue_year", "grade", "issue_month", "last_pymnt_month", "installment", "funded_amnt", "total_pymnt")
    keys = ["issue_year", "grade"]
    cells = materialize(
        repayment_steps(used).groupBy(*keys, "month").agg(F.sum("change").alias("change"), F.sum("once").alias("once")), "repayment-steps"
    )
    totals = used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("funded_amnt").alias("funded"), F.sum("total_pymnt").alias("paid")
    )
    spine = cells.groupBy(*keys).agg(F.max("month").alias("_last"))
    months = spine.select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), "_last")).alias("month"))
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    level = F.coalesce(F.sum("change").over(so_far), F.lit(0.0))
    flows = (
        months.join(cells, [*keys, "month"], "left")
        .select(*keys, "month", (level + F.coalesce("once", F.lit(0.0))).alias("flow"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("month", "flow"))).alias("flows"))
    )
    factor = discount_factor(F.col("flows.flow"), F.col("paid"), F.col("funded"))
    return totals.join(flows, keys).select(
        *keys, "loans", "funded", "paid", (F.pow(factor, F.lit(-12.0)) - 1).alias("annual_return")
    )
