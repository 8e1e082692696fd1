"""Bootstrap intervals of the return lift that a score's selection brings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.scoring import THRESHOLDS

# Returns are summed as whole multiples of this, so any order gives the same sum.
UNIT = 2.0**-30
ROWS = 2048


def poisson_counts(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How often each key's row counts in each replicate: Poisson numbers of mean 1.

    They follow from key, replicate and seed alone, so a row counts alike
    wherever it lies. One row per key, one column per replicate.
    """
    with np.errstate(over="ignore"):
        mixed = keys.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        mixed = mixed + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03) + np.uint64(seed)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    uniform = (mixed >> np.uint64(11)).astype(float) * 2.0**-53
    shares = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 18)]))
    counts = np.zeros(uniform.shape, np.int64)
    for share in shares:
        counts += uniform >= share
    return counts


def lift_intervals(
    scored: DataFrame,
    thresholds: Sequence[float] = tuple(THRESHOLDS),
    replicates: int = 1000,
    seed: int = 42,
    tails: tuple[float, float] = (0.025, 0.975),
) -> DataFrame:
    """``low`` and ``high`` of each model's return lift per threshold.

    In a replicate every loan with a return counts a random number of times,
    and the lift is the mean return of the loans scored above the threshold
    less that of all. All replicates are summed in one pass: a partition
    returns one sum per model, score band and replicate, however many loans it
    has. Replicates in which no selected loan counts are skipped; a threshold
    that no loan passes has no row.
    """
    bounds = np.array(sorted(thresholds))

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for start in range(0, len(frame), ROWS):
                part = frame.iloc[start : start + ROWS]
                counts = poisson_counts(part["key"].to_numpy(), replicates, seed)
                units = np.round(part["return"].to_numpy() / UNIT).astype(np.int64)
                band = np.searchsorted(bounds, part["prob"].to_numpy(), "left")
                for model, rows in part.groupby("model_name").indices.items():
                    total = totals.setdefault(model, np.zeros((2, len(bounds) + 1, replicates), np.int64))
                    for b in np.unique(band[rows]):
                        own = rows[band[rows] == b]
                        total[0, b] += counts[own].sum(0)
                        total[1, b] += units[own] @ counts[own]
        for model, (n, returns) in totals.items():
            b, replicate = np.indices(n.shape)
            yield pd.DataFrame(
                {"model_name": model, "band": b.ravel(), "replicate": replicate.ravel(), "n": n.ravel(), "units": returns.ravel()}
            )

    used = scored.filter(F.col("return").isNotNull()).select("model_name", F.xxhash64("id").alias("key"), "prob", "return")
    parts = used.mapInPandas(sums, "model_name string, band int, replicate int, n bigint, units bigint")
    exact = F.col("units").cast("decimal(38,0)")
    aggregates = [F.sum("n").alias("n"), F.sum(exact).alias("units")]
    for k in range(len(bounds)):
        above = F.col("band") > k
        aggregates += [F.sum(F.when(above, F.col("n"))).alias(f"_n{k}"), F.sum(F.when(above, exact)).alias(f"_u{k}")]

    def mean(units: str, n: str) -> Column:
        return F.try_divide(F.col(units).cast("double"), F.col(n).cast("double")) * UNIT

    # One row per model and replicate.
    drawn = parts.groupBy("model_name", "replicate").agg(*aggregates)
    lifts = F.array(
        *[F.struct(F.lit(float(t)).alias("threshold"), (mean(f"_u{k}", f"_n{k}") - mean("units", "n")).alias("lift")) for k, t in enumerate(bounds)]
    )
    spread = drawn.select("model_name", F.inline(lifts)).filter(F.col("lift").isNotNull())
    return spread.groupBy("model_name", "threshold").agg(
        F.percentile("lift", F.lit(tails[0])).alias("low"), F.percentile("lift", F.lit(tails[1])).alias("high")
    )
