"""Bins of continuous model inputs in which the repayment rate only rises or only falls."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.ranking import running_totals


def merge_until_monotone(loans: Sequence[int], repaid: Sequence[int], rising: bool) -> tuple[list[int], Fraction]:
    """Merge neighbouring bins until their repayment rates rise (or fall) from bin to bin.

    Returns each bin's merged bin, numbered from 0, and how much of the spread
    in repayment the merged bins explain. No other monotone sequence of rates
    lies closer to the loans.
    """
    merged: list[list[int]] = []
    for n, good in zip(loans, repaid):
        merged.append([n, good, 1])
        while len(merged) > 1:
            (n0, good0, _), (n1, good1, _) = merged[-2:]
            if (good0 * n1 < good1 * n0) if rising else (good0 * n1 > good1 * n0):
                break
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last)]
    places = [k for k, (_, _, bins) in enumerate(merged) for _ in range(bins)]
    return places, sum(Fraction(good * good, n) for n, good, _ in merged)


def monotone_bins(rows: DataFrame, features: Sequence[str], label: str = "good_loan", bins: int = 20) -> DataFrame:
    """Final bins of each feature with their repayment rate and weight of evidence.

    Values are first dealt to ``bins`` bins of about equal size, equal values
    together, by exact ranks that no single task works out. Of the rising and
    the falling merge the one closer to the loans is kept; if both are as close,
    the rising one. Missing values are left out.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    long = rows.select(F.col(label).alias("_good"), F.inline(pairs)).filter("value is not null")
    values = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("loans"), F.sum("_good").alias("repaid"))
    sizes = values.groupBy("feature").agg(F.sum("loans").alias("_all"))
    smaller = F.col("cum_loans") - F.col("loans")
    starting = (
        running_totals(values, ["feature"], "value", ["loans"])
        .join(sizes, "feature")
        .groupBy("feature", F.floor(bins * smaller / F.col("_all")).alias("start"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("loans").alias("loans"), F.sum("repaid").alias("repaid"))
    )

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("start")
        counts = frame["loans"].tolist(), frame["repaid"].tolist()
        rising, falling = (merge_until_monotone(*counts, rising=r) for r in (True, False))
        frame["bin"] = [k + 1 for k in (falling if falling[1] > rising[1] else rising)[0]]
        ends = {"low": ("low", "min"), "high": ("high", "max"), "loans": ("loans", "sum"), "repaid": ("repaid", "sum")}
        return frame.groupby(["feature", "bin"], as_index=False).agg(**ends)

    # At most ``bins`` rows per feature.
    final = starting.groupBy("feature").applyInPandas(merge, "feature string, bin int, low double, high double, loans bigint, repaid bigint")
    totals = values.groupBy("feature").agg(F.sum("loans").alias("_loans"), F.sum("repaid").alias("_repaid"))

    def odds(loans: str, repaid: str) -> Column:
        return F.ln((F.col(repaid) + 0.5) / (F.col(loans) - F.col(repaid) + 0.5))

    return final.join(totals, "feature").select(
        "feature",
        "bin",
        "low",
        "high",
        "loans",
        (F.col("repaid") / F.col("loans")).alias("repaid_rate"),
        (odds("loans", "repaid") - odds("_loans", "_repaid")).alias("woe"),
    )
