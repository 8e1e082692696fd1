"""Groups of rows that must meet, dealt out as shards of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(members: DataFrame, size: int) -> DataFrame:
    """Assign the items of every key to shards so that any two of them meet.

    ``members`` has distinct pairs of ``key`` and ``item``; keys with a single
    item are left out. A key of up to ``size`` items is one shard. A larger one
    is split into parts, and every two parts share a shard of their own, so a
    shard holds about ``2 * size`` items at most. Returns ``shard`` and ``item``.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (
        members.join(sizes, "key")
        .withColumn("parts", F.ceil(F.col("n") / size))
        .withColumn("part", F.pmod(F.xxhash64("item", F.lit("part")), F.col("parts")))
        .withColumn("other", other)
        .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("shard"), "item")
    )


def whole_shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from a stream sorted by ``shard``, no shard cut in two."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            table = pa.Table.from_batches(held)
            shard = table["shard"].to_numpy()
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut:
                yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), table.num_rows - cut
    if n:
        yield pa.Table.from_batches(held)
