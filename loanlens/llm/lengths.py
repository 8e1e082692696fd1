"""Token counts of a corpus as an exact length histogram.

Documents are grouped by encoded length. Sums from the longest length down
answer, for every context limit at once, how many documents and tokens there
are, where a quantile lies and how many tokens survive truncation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tokens import encode, ranks_path
from loanlens.sources.store import materialize


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = [len(encode(t.as_py(), path)) for t in batch.column("text")]
        yield pa.record_batch([pa.array(lengths, pa.int64())], ["n_tokens"])


def length_histogram(docs: DataFrame, tokenizer: str | None = None, block: int = 4096) -> DataFrame:
    """One row per encoded length that occurs in ``docs``.

    ``n_tokens`` and ``n_docs``; then over documents at least that long,
    ``docs_from`` and ``tokens_from``; then ``truncated_tokens``, the corpus
    total when every document is cut to ``n_tokens``; and ``quantile``, the
    share of documents no longer than that. A null or empty text has length
    zero. Repeated rows count each. An empty table gives no rows.

    Suffix sums run in blocks of ``block`` lengths and then over the blocks'
    totals, so no task gets every length.
    """
    lengths = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_count, path=tokenizer or ranks_path()), "n_tokens bigint"
    )
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    return summed_lengths(materialize(counts, "length-counts"), block)


def summed_lengths(counts: DataFrame, block: int = 4096) -> DataFrame:
    """The histogram's sums from a table of ``n_tokens`` and ``n_docs``."""
    inner = Window.partitionBy("_block").orderBy(F.desc("n_tokens"))
    held = counts.withColumns(
        {"_block": F.floor(F.col("n_tokens") / block), "_tokens": F.col("n_tokens") * F.col("n_docs")}
    ).withColumns(
        {
            "_docs_in": F.sum("n_docs").over(inner),
            "_tokens_in": F.sum("_tokens").over(inner),
            "_last": F.lead("n_tokens").over(inner).isNull(),
        }
    )
    longer = Window.partitionBy(F.lit(0)).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    blocks = held.filter("_last").select(
        "_block",
        F.coalesce(F.sum("_docs_in").over(longer), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("_tokens_in").over(longer), F.lit(0)).alias("_tokens_above"),
        F.sum("_docs_in").over(every).alias("_docs_all"),
        F.sum("_tokens_in").over(every).alias("_tokens_all"),
    )
    docs_from, tokens_from = F.col("_docs_in") + F.col("_docs_above"), F.col("_tokens_in") + F.col("_tokens_above")
    return held.join(blocks, "_block").select(
        "n_tokens",
        "n_docs",
        docs_from.alias("docs_from"),
        tokens_from.alias("tokens_from"),
        (F.col("_tokens_all") - tokens_from + docs_from * F.col("n_tokens")).alias("truncated_tokens"),
        ((F.col("_docs_all") - docs_from + F.col("n_docs")) / F.col("_docs_all")).alias("quantile"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> dict[float, int | None]:
    """Smallest length that at least each share of the documents does not exceed."""
    found = histogram.agg(
        *[F.min(F.when(F.col("quantile") >= q, F.col("n_tokens"))).alias(str(k)) for k, q in enumerate(shares)]
    ).first()
    return dict(zip(shares, found))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Corpus tokens left when every document is cut to each limit."""
    totals = [F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs")) for limit in limits]
    return dict(zip(limits, (t or 0 for t in histogram.agg(*totals).first())))
