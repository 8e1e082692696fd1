"""One run of the portfolio reports from a loans table that is stored once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import cohort as C
from loanlens.operators import trends as T
from loanlens.plans.loans import ingest_loan_extracts
from loanlens.sources.store import LoanDatabase

# Each report's period column and the measures that the run gathers.
MEASURES = {
    "monthly_volume": ("issue_month", ["loans"]),
    "monthly_mean_funded": ("issue_month", ["mean_funded"]),
    "volume_growth_yoy": ("issue_month", ["growth_calendar"]),
    "grade_mix_report": ("issue_month", ["mean_int_rate", "share"]),
    "vintage_return_report": ("issue_year", ["weighted_return", "mean_return", "charge_off_rate"]),
}


def portfolio_reports(loans: DataFrame) -> dict[str, DataFrame]:
    """The reports of a run, by name, all taken from the typed ``loans``."""
    volume = T.monthly_volume(T.monthly_category_counts(loans))
    return {
        "monthly_volume": volume,
        "monthly_mean_funded": T.monthly_mean(loans),
        "volume_growth_yoy": T.growth(volume),
        "grade_mix_report": T.grade_mix(loans),
        "vintage_return_report": C.vintage_returns(C.matured_cohort(loans)),
    }


def by_period(report: DataFrame, period: str) -> DataFrame:
    """Rows in ascending order of ``period``, then of grade; a missing period comes last."""
    ties = [F.asc_nulls_last(c) for c in ("grade",) if c in report.columns]
    return report.orderBy(F.asc_nulls_last(period), *ties)


def _long(report: DataFrame, name: str, period: str, measures: list[str]) -> DataFrame:
    start = F.make_date(period, F.lit(1), F.lit(1)) if period == "issue_year" else F.col(period)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    grade = F.col("grade") if "grade" in report.columns else F.lit("")
    return report.select(F.lit(name).alias("report"), start.alias("period"), grade.alias("grade"), F.inline(pairs))


def portfolio_report_run(spark: SparkSession, data_dir: str, database: LoanDatabase | None = None) -> DataFrame:
    """Store the loans once, write every report from them in order of time, and gather the figures.

    The loans and each report become tables of ``database``, by default a new
    one; a later run on the same database writes their next versions. Returns
    one row per report, period, grade and measure; ``grade`` is empty in
    reports without one.
    """
    database = database or LoanDatabase(spark)
    ingest_loan_extracts(spark, data_dir, database)
    written = {
        name: database.write(by_period(report, MEASURES[name][0]), name)
        for name, report in portfolio_reports(database.read("loans")).items()
    }
    return reduce(DataFrame.union, [_long(report, name, *MEASURES[name]) for name, report in written.items()])
