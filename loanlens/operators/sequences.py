"""Per-key sequence windows that stay split when one key holds much of the data.

``lag`` or a running sum over ``Window.partitionBy(key)`` puts every row of a
key in one task, so a key holding a third of the table stalls the job. These
helpers window each (key, bucket) instead, where the bucket is the leading
ordering column (a loan's reporting month, say), and carry values from one
bucket to the next through a table with one row per (key, bucket). A key's
row count there is bounded by its number of buckets (calendar months), not by
its number of rows.

The local window and the per-bucket table share the (key, bucket)
partitioning, so the only extra shuffle is of that narrow per-bucket table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_lag(
    df: DataFrame, key: str, bucket: str, order: Sequence[str], cols: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``<prefix><c>``: the value of ``c`` in the previous row of the same key in ``order``.

    ``bucket`` must be the first column of ``order`` (or coarser and monotone
    in it), so every row of an earlier bucket comes before every row of a
    later one. Rows of a key that tie on every ``order`` column must not exist.
    """
    order = list(order)
    w = Window.partitionBy(key, bucket).orderBy(*order)
    local = df.withColumns(
        {**{f"{prefix}{c}": F.lag(c).over(w) for c in cols}, "_seq_first": F.row_number().over(w) == 1}
    )
    last = local.groupBy(key, bucket).agg(F.max(F.struct(*order, *cols)).alias("_seq_last"))
    # one row per (key, bucket): a key's rows here are bounded by its buckets
    carried = last.select(
        key, bucket, F.lag("_seq_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_seq_carry")
    )
    joined = local.join(carried, [key, bucket], "inner")
    return joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_seq_first"), F.col(f"_seq_carry.{c}")).otherwise(F.col(f"{prefix}{c}"))
            for c in cols
        }
    ).drop("_seq_first", "_seq_carry")


def with_prior_max(
    df: DataFrame, key: str, bucket: Column, order: Column, col: str, name: str
) -> DataFrame:
    """Add ``name``: the largest ``col`` among rows of the same key with a strictly smaller ``order``.

    ``order`` is a numeric expression; ``bucket`` an expression monotone in it.
    Null where no earlier row exists.
    """
    b = df.withColumns({"_seq_b": bucket, "_seq_o": order})
    w = Window.partitionBy(key, "_seq_b").orderBy("_seq_o").rangeBetween(Window.unboundedPreceding, -1)
    local = b.withColumn(name, F.max(col).over(w))
    highs = local.groupBy(key, "_seq_b").agg(F.max(col).alias("_seq_hi"))
    before = Window.partitionBy(key).orderBy("_seq_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = highs.select(key, "_seq_b", F.max("_seq_hi").over(before).alias("_seq_prior"))
    joined = local.join(carried, [key, "_seq_b"], "inner")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("_seq_prior"))).drop("_seq_b", "_seq_o", "_seq_prior")
