"""The model-ready feature table and the samplers over it.

The table is built in the order that decides which loans survive: flags,
category filters, dummies, the incomplete-row cut, ratios, then scaling.
Levels are fixed in code (grades A to G, the employment groups, the
home-ownership levels the models use), so dummy coding needs no level
discovery job. Scaling needs one aggregate (a single row of means and
deviations) that is broadcast back.

Splits and folds hash the loan id with a salt and rank the hashes exactly,
so they depend neither on row order nor on partitioning, and their sizes
are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import emp_group, flag, loan_return
from loanlens.operators.ranking import exact_rank

# Unscaled continuous inputs and the standardised columns made from them.
CONTINUOUS = ["annual_inc", "revol_bal", "funded_amnt", "revol_pct", "fund_pct"]

# Dummy columns: name, source column and the values that set it.
DUMMIES = [
    ("emp_4_6", "emp_length", ["4 years", "5 years", "6 years"]),
    ("emp_7_9", "emp_length", ["7 years", "8 years", "9 years"]),
    ("emp_10_plus", "emp_length", ["10+ years"]),
    ("home_own", "home_ownership", ["OWN"]),
    ("home_rent", "home_ownership", ["RENT"]),
    ("grade_B", "grade", ["B"]),
    ("grade_C", "grade", ["C"]),
    ("grade_D", "grade", ["D"]),
    ("grade_E", "grade", ["E"]),
    ("grade_F", "grade", ["F"]),
    ("grade_G", "grade", ["G"]),
]

FEATURE_COLUMNS = (
    ["id", "good_loan", "open_acc_b", "delinq_2yrs_b"]
    + [d[0] for d in DUMMIES]
    + [f"{c}_z" for c in CONTINUOUS]
    + ["return", "total_pymnt", "funded_amnt"]
)

# Loan columns the feature table is built from, besides the cohort's own.
FEATURE_SOURCE_COLUMNS = ["home_ownership", "emp_length", "annual_inc", "revol_bal", "open_acc", "delinq_2yrs"]

# Categories the models encode.
CATEGORIES = ["emp_group", "home_ownership", "grade"]

SPLIT_SALT = "split:44"
FOLD_SALT = "fold:10"


def scorable_rows(loans: DataFrame) -> DataFrame:
    """Loans whose features can be made: known income and balance, no excluded category."""
    excluded_home = F.coalesce(F.col("home_ownership").isin("NONE", "OTHER"), F.lit(False))
    excluded_emp = F.coalesce(F.col("emp_length") == F.lit("n/a"), F.lit(False))
    complete = F.col("revol_bal").isNotNull() & F.col("annual_inc").isNotNull() & (F.col("annual_inc") != 0)
    return loans.filter(~excluded_home & ~excluded_emp & complete)


def model_rows(cohort: DataFrame) -> DataFrame:
    """Cohort rows that survive the feature filters, before dummy coding."""
    finished = F.col("funded_amnt").isNotNull() & F.col("total_pymnt").isNotNull() & F.col("return").isNotNull()
    return scorable_rows(cohort).filter(finished)


def encode(rows: DataFrame) -> DataFrame:
    """Flags, dummies and income ratios (unscaled)."""
    derived = {
        "open_acc_b": flag(F.col("open_acc") >= 10),
        "delinq_2yrs_b": flag(F.col("delinq_2yrs") > 0),
        "revol_pct": F.try_divide(F.col("revol_bal"), F.col("annual_inc")),
        "fund_pct": F.try_divide(F.col("funded_amnt"), F.col("annual_inc")),
    }
    for name, source, values in DUMMIES:
        derived[name] = flag(F.col(source).isin(values))
    return rows.withColumns(derived)


def scaling_stats(encoded: DataFrame, columns: Sequence[str] = tuple(CONTINUOUS)) -> DataFrame:
    """One row: n, and mean and population deviation of each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    return encoded.agg(*aggs)


def scaling_table(stats: DataFrame, columns: Sequence[str] = tuple(CONTINUOUS)) -> DataFrame:
    """Scaling statistics as one row per feature."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col("_rows").alias("rows"),
                F.col(f"_mean_{c}").alias("mean"),
                F.col(f"_sd_{c}").alias("stddev_pop"),
            )
            for c in columns
        ]
    )
    return stats.select(F.explode(entries).alias("e")).select("e.*")


def standardise(encoded: DataFrame, stats: DataFrame, columns: Sequence[str] = tuple(CONTINUOUS)) -> DataFrame:
    """Add ``<c>_z = (c - mean) / population deviation``, 0 when the deviation is 0."""
    # stats is one global row, fitted once; its values are applied as literals
    row = stats.first()
    joined = encoded.withColumns({c: F.lit(row[c]).cast("double") for c in stats.columns})
    z = {
        f"{c}_z": F.when(F.col(f"_sd_{c}") == 0, F.lit(0.0)).otherwise(
            (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")
        )
        for c in columns
    }
    return joined.withColumns(z)


def feature_table(cohort: DataFrame) -> DataFrame:
    """The model-ready table (``FEATURE_COLUMNS``) from cohort rows carrying the source columns."""
    encoded = encode(model_rows(cohort))
    return standardise(encoded, scaling_stats(encoded)).select(*FEATURE_COLUMNS)


def category_levels(rows: DataFrame) -> DataFrame:
    """Distinct non-null levels per category in text order; position 1 is the baseline."""
    pairs = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("emp_group").alias("category"), emp_group("emp_length").alias("level")),
                F.struct(F.lit("home_ownership").alias("category"), F.col("home_ownership").alias("level")),
                F.struct(F.lit("grade").alias("category"), F.col("grade").alias("level")),
            )
        ).alias("e")
    ).select("e.*")
    counts = pairs.filter(F.col("level").isNotNull()).groupBy("category", "level").agg(
        F.count(F.lit(1)).alias("loans")
    )
    # one row per level: a handful per category
    position = F.row_number().over(Window.partitionBy("category").orderBy("level"))
    return counts.withColumn("position", position).select(
        "category", "level", "position", (F.col("position") == 1).alias("is_baseline"), "loans"
    )


def _hash_order(salt: str) -> F.Column:
    return F.xxhash64(F.lit(salt), F.col("id"))


def train_test_split(features: DataFrame, test_size: float = 0.2, salt: str = SPLIT_SALT) -> DataFrame:
    """``is_test`` on exactly ceil(test_size x n) rows, chosen by a salted hash of the id."""
    keyed = features.withColumn("_h", _hash_order(salt))
    ranked = exact_rank(keyed, "_h", tie_breaker=["id"])
    n = features.count()
    cut = F.ceil(F.lit(test_size) * F.lit(n) - F.lit(1e-9))
    return ranked.withColumn("is_test", F.col("_rank") < cut).drop("_h", "_rank")


def assign_folds(features: DataFrame, k: int = 10, salt: str = FOLD_SALT) -> DataFrame:
    """``fold`` in 0..k-1 from the exact rank of a salted hash of the id; sizes differ by at most one."""
    keyed = features.withColumn("_h", _hash_order(salt))
    ranked = exact_rank(keyed, "_h", tie_breaker=["id"])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_h", "_rank")


def balanced_weights(rows: DataFrame, label: str = "good_loan") -> DataFrame:
    """Per class: rows and the weight n / (2 x rows), so each class carries half the weight."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    # at most two rows
    return counts.withColumn("weight", n.cast("double") / (F.lit(2.0) * F.col("rows").cast("double")))
