"""Quality audit and distribution statistics of the raw loan rows.

Every statistic counts the raw rows as given, repeats included. Counters
that belong together share one scan (a single ``agg`` with one conditional
count per rule) instead of one job per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.columns import differs, nan_to_null
from loanlens.operators.ranking import exact_quantiles
from loanlens.sources.store import materialize


def _present(df: DataFrame, c: str) -> F.Column:
    """Non-null test that also treats NaN as missing in floating columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c).isNotNull()
    return F.col(c).isNotNull()


def column_fill(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type, non-null count and total rows (one scan)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_present(df, c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
                F.lit(i).alias("position"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), F.col("_rows").alias("rows")).select(
        "e.column_name", "e.data_type", "e.non_null", "rows", "e.position"
    )


def sparse_columns(df: DataFrame, min_fill: float = 0.9) -> DataFrame:
    """Per column: non-null count, fill rate and whether it reaches ``min_fill``."""
    fill = column_fill(df)
    return fill.select(
        "column_name",
        "non_null",
        F.try_divide(F.col("non_null").cast("double"), F.col("rows").cast("double")).alias("fill_rate"),
        (F.col("non_null").cast("double") >= F.lit(min_fill) * F.col("rows").cast("double")).alias("kept"),
        "position",
    )


def kept_columns(df: DataFrame, min_fill: float = 0.9) -> list[str]:
    """Names of the columns that survive the sparse-column cut, in table order.

    The answer decides the output schema, so it comes to the driver: one row
    per column, never any loan rows.
    """
    rows = sparse_columns(df, min_fill).filter("kept").select("column_name", "position").collect()
    return [r.column_name for r in sorted(rows, key=lambda r: r.position)]


def complete_rows(df: DataFrame, keep: Sequence[str], keys: Sequence[str] = ("id", "source_file")) -> DataFrame:
    """Distinct key rows with no missing value in any of the ``keep`` columns."""
    complete = None
    for c in keep:
        cond = _present(df, c)
        complete = cond if complete is None else (complete & cond)
    filtered = df.filter(complete) if complete is not None else df
    return filtered.select(*keys).distinct()


def quality_audit(book: DataFrame) -> DataFrame:
    """Row count, repeated ids, invalid amounts and rates, term counts and mismatch shares.

    One scan: rows are first combined per id (keeping the per-rule counts),
    then summed, so the repeated-id count needs no second pass.
    """
    funded = nan_to_null("funded_amnt")
    loan = nan_to_null("loan_amnt")
    rate = nan_to_null("int_rate")
    per_id = book.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(funded.isNull()).alias("funded_null"),
        F.count_if(funded < 0).alias("funded_negative"),
        F.count_if(rate.isNull()).alias("rate_null"),
        F.count_if(rate <= 0).alias("rate_nonpositive"),
        F.count_if(F.col("term") == F.lit(" 36 months")).alias("term_36"),
        F.count_if(F.col("term") == F.lit(" 60 months")).alias("term_60"),
        F.count_if(differs(funded, loan)).alias("mismatch"),
        F.count_if(funded.isNotNull() & loan.isNotNull() & (funded < loan)).alias("short"),
    )
    total = F.sum("n")
    return per_id.agg(
        total.alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_ids"),
        *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ("funded_null", "funded_negative", "rate_null", "rate_nonpositive", "term_36", "term_60")
        ],
        F.try_divide(F.sum("mismatch").cast("double"), total.cast("double")).alias("funded_mismatch_rate"),
        F.try_divide(F.sum("short").cast("double"), total.cast("double")).alias("funded_short_rate"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value (exact text), null included."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def range_and_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: count, min, max and mean of its non-null values, in one scan."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(c)
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
            F.avg(v).alias(f"_m{i}"),
        ]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("count"),
                F.col(f"_lo{i}").alias("min"),
                F.col(f"_hi{i}").alias("max"),
                F.col(f"_m{i}").alias("mean"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.explode(entries).alias("e")).select("e.*")


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max."""
    v = nan_to_null(column)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    moments = values.agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(values, "v", [0.25, 0.5, 0.75], names=["q1", "median", "q3"])
    # a global aggregate is one row; its values ride along as literals
    m = moments.first()
    return quartiles.select(
        F.lit(m["count"]).cast("bigint").alias("count"),
        F.lit(m["mean"]).cast("double").alias("mean"),
        F.lit(m["stddev"]).cast("double").alias("stddev"),
        F.lit(m["min"]).cast("double").alias("min"),
        "q1",
        "median",
        "q3",
        F.lit(m["max"]).cast("double").alias("max"),
    )


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of a column."""
    v = nan_to_null(column)
    values = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(values, "v", [0.25, 0.5, 0.75], names=["q1", "median", "q3"]).select(
        "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )
    q = q.withColumns(
        {
            "lower_fence": F.col("q1") - F.lit(whisker) * F.col("iqr"),
            "upper_fence": F.col("q3") + F.lit(whisker) * F.col("iqr"),
        }
    )
    # q is one global row; its values ride along as literals
    row = q.first()
    placed = values.withColumns({c: F.lit(row[c]).cast("double") for c in q.columns})
    inside_low = F.col("v") >= F.col("lower_fence")
    inside_high = F.col("v") <= F.col("upper_fence")
    return placed.groupBy("q1", "median", "q3", "iqr", "lower_fence", "upper_fence").agg(
        F.min(F.when(inside_low, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside_high, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside_low | ~inside_high).alias("outliers"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts from min to max for each column; empty bins give 0.

    A row's bin follows the stated edges exactly: lower <= v < upper with
    lower = lo + (bin - 1) w, the last bin also taking the maximum. A
    constant column is widened to lo - 0.5 .. hi + 0.5.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(c).alias("v")) for c in columns])
        ).alias("e")
    ).select("e.column_name", "e.v").filter(F.col("v").isNotNull())
    bounds = long.groupBy("column_name").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    bounds = bounds.select(
        "column_name",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # bounds: one row per measured column, written once since the binning and the spine both read it
    bounds = materialize(bounds, "histogram_bounds")

    def lower(b):
        return F.col("lo") + (b - F.lit(1)).cast("double") * F.col("w")

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    placed = long.join(F.broadcast(bounds), "column_name").withColumn("b0", guess)
    fixed = F.when(F.col("v") < lower(F.col("b0")), F.col("b0") - 1).when(
        (F.col("b0") < bins) & (F.col("v") >= lower(F.col("b0") + 1)), F.col("b0") + 1
    ).otherwise(F.col("b0"))
    counts = placed.withColumn("bin", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))).groupBy(
        "column_name", "bin"
    ).agg(F.count(F.lit(1)).alias("rows"))
    spine = bounds.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return (
        spine.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            lower(F.col("bin")).alias("lower"),
            (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        )
    )
