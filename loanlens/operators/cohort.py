"""The matured cohort and what its loans returned.

The matured cohort is the finished 36-month loans issued before 2013: term
exactly ``' 36 months'`` (the leading space is part of the value), a final
status of Fully Paid, Charged Off or Default, and an issue month before
2013-01-01. Every return, charge-off rate and model in the package works on
it. All reports here are one shuffle: a partial aggregate per map task, then
a final aggregate on the small grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import (
    BAD_STATUSES,
    COHORT_STATUSES,
    GRADES,
    emp_group,
    flag,
    loan_return,
)
from loanlens.operators.sequences import with_prior_max

COHORT_TERM = " 36 months"
COHORT_ISSUED_BEFORE = "2013-01-01"

# Loan columns the cohort is built from.
COHORT_SOURCE_COLUMNS = [
    "id",
    "term",
    "loan_status",
    "issue_month",
    "last_pymnt_month",
    "grade",
    "funded_amnt",
    "total_pymnt",
]


def matured_cohort(
    loans: DataFrame,
    term: str = COHORT_TERM,
    statuses: Sequence[str] = tuple(COHORT_STATUSES),
    issued_before: str = COHORT_ISSUED_BEFORE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cohort loans with ``return``, ``good_loan``, ``length_days`` and ``issue_year``.

    ``keep`` carries further loan columns (for example ``addr_state``).
    """
    cohort = loans.filter(
        (F.col("term") == F.lit(term))
        & F.col("loan_status").isin(list(statuses))
        & (F.col("issue_month") < F.lit(issued_before).cast("date"))
    )
    return cohort.select(
        "id",
        F.year("issue_month").alias("issue_year"),
        "grade",
        "loan_status",
        "funded_amnt",
        "total_pymnt",
        loan_return("total_pymnt", "funded_amnt").alias("return"),
        flag(F.col("loan_status") == F.lit("Fully Paid")).alias("good_loan"),
        F.datediff("last_pymnt_month", "issue_month").alias("length_days"),
        *[c for c in ("issue_month", "last_pymnt_month", *keep) if c not in ("issue_year",)],
    )


def both_present(a: str = "total_pymnt", b: str = "funded_amnt") -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def weighted_return(ok: Column | None = None) -> Column:
    """Capital-weighted return ``sum(paid) / sum(funded) - 1`` over loans with both amounts, or those that are ``ok``."""
    ok = both_present() if ok is None else ok
    paid = F.sum(F.when(ok, F.col("total_pymnt")))
    funded = F.sum(F.when(ok, F.col("funded_amnt")))
    return F.try_divide(paid, funded) - F.lit(1.0)


def charge_off_rate() -> Column:
    return F.avg(flag(F.col("loan_status").isin(BAD_STATUSES)).cast("double"))


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Size, mean and weighted return, charge-off and good-loan rates, payoff days."""
    fully_paid = F.col("loan_status") == F.lit("Fully Paid")
    return cohort.agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("return").alias("mean_return"),
        charge_off_rate().alias("charge_off_rate"),
        F.avg(flag(fully_paid).cast("double")).alias("good_loan_ratio"),
        F.avg(F.when(fully_paid, F.col("length_days").cast("double"))).alias("mean_payoff_days"),
        weighted_return().alias("weighted_return"),
    )


def vintage_returns(cohort: DataFrame) -> DataFrame:
    """Per issue year and grade: loans, funded, paid, weighted and mean return, charge-offs."""
    ok = both_present()
    funded = F.sum(F.when(ok, F.col("funded_amnt")))
    paid = F.sum(F.when(ok, F.col("total_pymnt")))
    return (
        cohort.filter(F.col("grade").isNotNull())
        .groupBy("issue_year", "grade")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            funded.alias("funded"),
            paid.alias("paid"),
            (F.try_divide(paid, funded) - F.lit(1.0)).alias("weighted_return"),
            F.avg("return").alias("mean_return"),
            charge_off_rate().alias("charge_off_rate"),
        )
    )


def vintage_matrix(cohort: DataFrame, weighted: bool = True, levels: Sequence[str] = tuple(GRADES)) -> DataFrame:
    """Issue year by grade table of weighted (or mean) return, one column per level.

    The levels are given, so the pivot needs no discovery job and every
    column exists even when a grade is absent.
    """
    value = weighted_return() if weighted else F.avg("return")
    return cohort.groupBy("issue_year").pivot("grade", list(levels)).agg(value)


def outcomes_by(cohort: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Loans, weighted and mean return and charge-off rate per group (null keys kept)."""
    return cohort.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        weighted_return().alias("weighted_return"),
        F.avg("return").alias("mean_return"),
        charge_off_rate().alias("charge_off_rate"),
    )


def returns_cube(cohort: DataFrame, keys: Sequence[str] = ("issue_year", "grade", "purpose", "addr_state")) -> DataFrame:
    """:func:`outcomes_by` for every subset of ``keys`` at once, subtotals and grand total included.

    ``split_by`` names the subset, so a subtotal (its other keys are null) can
    be told from the group of loans that lack a value. The finest groups are
    built first and all others from their sums, so the loans are read once and
    never multiplied.
    """
    measured = both_present()
    cells = cohort.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(measured, F.col("total_pymnt"))).alias("_paid"),
        F.sum(F.when(measured, F.col("funded_amnt"))).alias("_funded"),
        F.sum("return").alias("_return"),
        F.count("return").alias("_returned"),
        F.count_if(F.col("loan_status").isin(BAD_STATUSES)).alias("_bad"),
    )
    names = F.concat_ws(",", *[F.when(F.grouping(k) == 0, F.lit(k)) for k in keys])
    loans = F.sum("loans")
    return cells.cube(*keys).agg(
        names.alias("split_by"),
        loans.alias("loans"),
        (F.try_divide(F.sum("_paid"), F.sum("_funded")) - 1).alias("weighted_return"),
        F.try_divide(F.sum("_return"), F.sum("_returned")).alias("mean_return"),
        (F.sum("_bad") / loans).alias("charge_off_rate"),
    ).select("split_by", *keys, "loans", "weighted_return", "mean_return", "charge_off_rate")


def returned_outcomes() -> list[Column]:
    """Loans, charge-off rate, and mean and weighted return of those that have a return."""
    return [
        F.count(F.lit(1)).alias("loans"),
        charge_off_rate().alias("charge_off_rate"),
        F.avg("return").alias("mean_return"),
        weighted_return(F.col("return").isNotNull()).alias("weighted_return"),
    ]


def employment_outcomes(cohort: DataFrame) -> DataFrame:
    """Good-loan rate and mean return per employment group and home ownership."""
    return (
        cohort.withColumn("emp_group", emp_group("emp_length"))
        .groupBy("emp_group", "home_ownership")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg(F.col("good_loan").cast("double")).alias("good_rate"),
            F.avg("return").alias("mean_return"),
        )
    )


def payoff_time(cohort: DataFrame, early_months: int = 24) -> DataFrame:
    """Per grade: fully paid loans' mean, min and max days to payoff and early share."""
    paid = cohort.filter((F.col("loan_status") == F.lit("Fully Paid")) & F.col("length_days").isNotNull())
    early = F.col("last_pymnt_month") < F.add_months("issue_month", early_months)
    return paid.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.col("length_days").cast("double")).alias("mean_days"),
        F.min("length_days").alias("min_days"),
        F.max("length_days").alias("max_days"),
        F.avg(flag(early).cast("double")).alias("early_share"),
    )


def stacked_outcomes(loans: DataFrame) -> DataFrame:
    """Outcomes per grade of first loans, loans taken while an earlier one was being paid, and later repeats."""
    dated = loans.filter(F.col("member_id").isNotNull() & F.col("issue_month").isNotNull())
    # a loan without payments was over when it began, so it still counts as an earlier loan
    dated = dated.withColumn("_paid_until", F.coalesce("last_pymnt_month", "issue_month"))
    month = F.year("issue_month") * 12 + F.month("issue_month")
    placed = with_prior_max(dated, "member_id", F.col("issue_month"), month, "_paid_until", "_earlier")
    position = F.when(F.col("_earlier").isNull(), "first").when(F.col("_earlier") > F.col("issue_month"), "stacked").otherwise("repeat")
    cohort = matured_cohort(placed.withColumn("position", position), keep=["position"]).filter(F.col("grade").isNotNull())
    return cohort.groupBy("grade", "position").agg(*returned_outcomes())
