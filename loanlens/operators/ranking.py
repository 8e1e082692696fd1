"""Running totals, exact ranks and exact quantiles without a global window.

A window ordered over a whole table with no partition key runs in one task.
These helpers split the ordered domain into ranges instead:

1. Split each group's ordering values into ``buckets`` ranges at
   approximate quantiles (``percentile_approx``, one small row per group).
2. Total each (group, range) - a table of at most groups x buckets rows.
3. Prefix-sum those totals with a window over that small table, and attach
   the offsets to the rows with a broadcast join whose size is bounded by
   groups x buckets.
4. Run the ordered window inside each (group, range) partition only.

Every task holds about 1 / buckets of a group, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of ordered ranges per group; tasks scale as rows / RANGES.
DEFAULT_RANGES = 64
_ACCURACY = 10000


def _range_bounds(df: DataFrame, groups: Sequence[str], order: str, ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    agg = F.percentile_approx(F.col(order), probs, _ACCURACY).alias("_bounds")
    if groups:
        return df.groupBy(*groups).agg(agg)
    return df.agg(agg)


def with_range(df: DataFrame, groups: Sequence[str], order: str, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``_range``: the ordered range (0 .. ranges-1) of each row within its group."""
    bounds = _range_bounds(df, groups, order, ranges)
    # bounds has one row per group: groups x (ranges - 1) doubles in total.
    if groups:
        joined = df.join(F.broadcast(bounds), list(groups), "inner")
    else:
        joined = df.withColumn("_bounds", F.lit(bounds.first()["_bounds"]).cast("array<double>"))
    v = F.col(order)
    return joined.withColumn("_range", F.size(F.filter(F.col("_bounds"), lambda b: b < v))).drop("_bounds")


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
    tie_breaker: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of each column in ``sums``) in order.

    Rows are ordered by ``order`` (then ``tie_breaker``) within ``groups``;
    with ``descending`` the running sum accumulates from the largest value.
    Rows that tie on every ordering column must not exist.
    """
    groups = list(groups)
    ranged = with_range(df, groups, order, ranges)
    if descending:
        ranged = ranged.withColumn("_range", F.lit(ranges - 1) - F.col("_range"))
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    w_tot = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_range", *[F.coalesce(F.sum(f"_tot_{c}").over(w_tot), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    # offsets has at most groups x ranges rows.
    joined = ranged.join(F.broadcast(offsets), [*groups, "_range"], "inner")
    key = [F.desc(order) if descending else F.asc(order)] + [
        F.desc(t) if descending else F.asc(t) for t in tie_breaker
    ]
    w = Window.partitionBy(*groups, "_range").orderBy(*key).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(w) for c in sums}).drop(
        "_range", *[f"_off_{c}" for c in sums]
    )


def exact_rank(
    df: DataFrame, order: str, groups: Sequence[str] = (), ranges: int = DEFAULT_RANGES, tie_breaker: Sequence[str] = ()
) -> DataFrame:
    """Add ``_rank``: the 0-based position of each row in ``order`` within ``groups``."""
    with_one = df.withColumn("_one", F.lit(1))
    out = running_totals(with_one, groups, order, ["_one"], ranges=ranges, tie_breaker=tie_breaker)
    return out.withColumn("_rank", F.col("cum__one") - 1).drop("_one", "cum__one")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles by linear interpolation at position p (n - 1) of the sorted values.

    Values are first reduced to (value, count) pairs, so ties cost nothing,
    then placed by a range-bucketed running count. Nulls are skipped.
    Returns one row per group with ``n`` and one column per probability.
    """
    groups = list(groups)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, groups, value, ["_n"])
    sizes = counts.groupBy(*groups).agg(F.sum("_n").alias("n"))
    # one row per group
    if groups:
        placed = ranked.join(F.broadcast(sizes), groups, "inner")
    else:
        placed = ranked.withColumn("n", F.lit(sizes.first()["n"]).cast("bigint"))
    aggs: list[Column] = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.min(F.when(F.col("cum__n") > lo, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("cum__n") > hi, F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo).alias(f"_fr{i}"))
    picked = placed.groupBy(*groups).agg(*aggs)
    return picked.select(
        *groups,
        "n",
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(names[i])
            for i in range(len(probs))
        ],
    )
