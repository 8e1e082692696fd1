"""Borrower-level views: exposure, employer titles and approximate sketches."""

from __future__ import annotations

import sys

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import normalise_space

# Python workers may not have this package installed: ship the module's
# functions by value with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPEN_STATUSES = ["Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)"]


def exposure(loans: DataFrame) -> DataFrame:
    """Per borrower: loans, amounts lent and received, open and bad loans, issue span, states.

    Counts and sums combine map-side. The distinct-state count is planned by
    Spark as a (member, state) pre-aggregation, so a borrower with very many
    loans still spreads over many tasks.
    """
    status = F.col("loan_status")
    bad = status.endswith("Charged Off") | (status == F.lit("Default"))
    return (
        loans.filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("funded_amnt").alias("funded"),
            F.sum("total_pymnt").alias("paid"),
            F.count_if(status.isin(OPEN_STATUSES)).alias("open_loans"),
            F.count_if(bad).alias("bad_loans"),
            F.min("issue_month").alias("first_issue"),
            F.max("issue_month").alias("last_issue"),
            F.count_distinct("addr_state").alias("states"),
        )
    )


@F.pandas_udf(T.StringType())
def _casefold(titles: pd.Series) -> pd.Series:
    return titles.str.casefold()


def normalised_titles(loans: DataFrame, column: str = "emp_title") -> DataFrame:
    """Titles stripped, with inner white space collapsed and full Unicode case folding.

    Plain ASCII titles (nearly all) are lower-cased on the JVM; only titles
    with other characters go through the vectorised Python case folding, so
    the slow path costs in proportion to the rare rows.
    """
    spaced = loans.select(normalise_space(column).alias("title")).filter(
        F.col("title").isNotNull() & (F.col("title") != F.lit(""))
    )
    ascii_only = F.col("title").rlike(r"^[\x00-\x7F]*$")
    plain = spaced.filter(ascii_only).select(F.lower("title").alias("title"))
    other = spaced.filter(~ascii_only).select(_casefold("title").alias("title"))
    return plain.unionByName(other)


def top_titles(titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most common titles, ties broken by text, ranked 1 to k.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k merged on
    one task, which holds k rows per partition, never the whole table.
    """
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("loans"))
    top = counts.orderBy(F.desc("loans"), F.asc("title")).limit(k)
    # at most k rows
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("loans"), F.asc("title"))))


def approx_quantiles(
    loans: DataFrame, value: str, group: str, probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with rank error at most 1 / accuracy of the group."""
    arr = F.percentile_approx(F.col(value), list(probs), accuracy)
    per = loans.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("loans"), arr.alias("_values")
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    return per.select(
        group,
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("e"),
        "loans",
    ).select(group, F.col("e.q").alias("q"), "loans", F.col("e.value").alias("value"))


def approx_distinct(loans: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.008) -> DataFrame:
    """Exact row count and HyperLogLog++ distinct estimate of ``value`` per group.

    The sketch state per group is fixed (a few ten kilobytes at this
    precision) and merges map-side. The estimate is capped at the row count.
    """
    return (
        loans.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("loans"), F.approx_count_distinct(value, rsd).alias("_est"))
        .withColumn("borrowers", F.least(F.col("_est"), F.col("loans")).cast("double"))
        .drop("_est")
    )
