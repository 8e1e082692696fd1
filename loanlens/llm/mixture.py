"""Mixing sources to target weights over a domain - language - source tree.

A budget of tokens is shared out from the root. A node that cannot use its
share passes the rest to its siblings, and only what all of them together
cannot use goes back to the level above. Each leaf then takes whole passes
over its documents and a prefix of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.tokens import with_token_counts
from loanlens.sources.store import materialize

LEVELS = ("domain", "lang", "source")


def _weight(weights: Mapping[tuple[str, ...], float], path: Sequence[str]) -> Column:
    """Weight of a tree node by its path; nodes not listed weigh one."""
    out = F.lit(1.0)
    for key, value in weights.items():
        if len(key) == len(path):
            match = F.lit(True)
            for column, part in zip(path, key):
                match = match & F.col(column).eqNullSafe(F.lit(part))
            out = F.when(match, F.lit(float(value))).otherwise(out)
    return out


def match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on ``keys``, where null matches null; the right side's keys are dropped."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    condition = F.lit(True)
    for k in keys:
        condition = condition & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(right, condition).drop(*[f"_right_{k}" for k in keys])


def leaf_budgets(
    leaves: DataFrame, budget: float, weights: Mapping[tuple[str, ...], float], levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Share ``budget`` among ``leaves`` (the levels and ``capacity``), adding ``budget``.

    Children of a node are filled in proportion to their weights, none beyond
    what its subtree can hold: taken by capacity per weight, each is filled as
    long as its part of what is left covers its capacity, and the others share
    the rest. Leaves below a weight of zero are left out.
    """
    paths = [list(levels[: depth + 1]) for depth in range(len(levels))]
    for path in paths:
        leaves = leaves.filter(_weight(weights, path) > 0)
    everything = Window.partitionBy(F.lit(0))
    tree = leaves.withColumn("budget", F.least(F.lit(float(budget)), F.sum("capacity").over(everything)))
    for path in paths:
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)])).orderBy(F.col("_holds") / F.col("_weight"), *path)
        so_far = siblings.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        from_here = siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        part = (F.col("_given") - F.sum("_holds").over(so_far) + F.col("_holds")) / F.sum("_weight").over(from_here)
        nodes = (
            tree.groupBy(*path)
            .agg(F.first("budget").alias("_given"), F.sum("capacity").alias("_holds"))
            .withColumn("_weight", _weight(weights, path))
            .withColumn("_part", part)
            .withColumn("_part", F.when(F.col("_part") * F.col("_weight") < F.col("_holds"), F.col("_part")))
            .withColumn("_part", F.first("_part", ignorenulls=True).over(so_far))
            .select(*path, F.coalesce(F.col("_part") * F.col("_weight"), F.col("_holds")).alias("_share"))
        )
        tree = match(tree, nodes, path).withColumn("budget", F.col("_share")).drop("_share")
    return tree


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """Choose documents so that the tree's leaves meet their target weights.

    Returns one row per chosen document and pass: ``doc_id``, the three
    levels, ``epoch`` (from 0) and ``n_tokens``. See :func:`choose` for the
    ``options`` and for how documents are chosen.
    """
    return choose(docs, **options).drop("_text")


def choose(
    docs: DataFrame,
    budget_share: float = 1.0,
    weights: Mapping[tuple[str, ...], float] | None = None,
    domain: Column | None = None,
    max_epochs: int = 4,
    seed: int = 42,
    bucket: int = 10_000,
    tokenizer: str | None = None,
) -> DataFrame:
    """The rows of :func:`mix_sources` with a checksum of each text, ``_text``.

    ``budget_share`` is the size of the mixture against the corpus, both in
    tokens of the rank file ``tokenizer``; ``domain`` derives the top level
    from other columns.

    In every pass documents come in an order of their own, drawn from ``seed``.
    The last pass of a leaf ends with the document that reaches the budget.
    Null levels form leaves of their own; documents without a token are never
    needed and not chosen. Repeated rows are documents each, drawn together;
    documents of one id, or without one, are told apart by their texts.
    A leaf's running total is taken in buckets of about ``bucket`` documents,
    then over the buckets, so a leaf may hold any share of the corpus.
    """
    domain = F.lit("all") if domain is None else domain
    texts = docs.select("doc_id", domain.alias("domain"), "lang", "source", _text_hash().alias("_text"), "text")
    sized = materialize(with_token_counts(texts, tokenizer).filter("n_tokens > 0"), "document-lengths")
    leaves = materialize(
        sized.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("_held"), F.count("*").alias("_docs")), "mixture-leaves"
    )
    total = leaves.agg(F.coalesce(F.sum("_held"), F.lit(0))).first()[0]
    budgets = leaf_budgets(
        leaves.withColumn("capacity", F.col("_held") * float(max_epochs)), total * budget_share, weights or {}
    )
    budgets = budgets.withColumn("_budget", F.round("budget").cast("long")).filter("_budget > 0")
    budgets = materialize(
        budgets.select(
            *LEVELS,
            "_docs",
            F.expr("_budget div _held").alias("_whole"),
            (F.col("_budget") % F.col("_held")).alias("_part"),
        ),
        "mixture-budgets",
    )
    chosen = match(sized, budgets, LEVELS)
    columns = ["doc_id", *LEVELS, "epoch", "n_tokens", "_text"]
    whole = chosen.filter("_whole > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_whole") - 1)))

    # A draw's place among all 64-bit numbers gives its bucket, so buckets lie in drawing order.
    place = F.col("_draw") / 2.0**64 + 0.5
    last = (
        chosen.filter("_part > 0")
        .withColumn("epoch", F.col("_whole"))
        .withColumn("_draw", F.xxhash64("doc_id", "_text", "epoch", F.lit(seed)))
        .withColumn("_bucket", F.floor(place * F.ceil(F.col("_docs") / bucket)))
    )
    before = Window.partitionBy(*LEVELS).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        last.groupBy(*LEVELS, "_bucket")
        .agg(F.sum("n_tokens").alias("_in"))
        .withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0)))
    )
    # Only smaller draws count, so repeated rows all start at the same place.
    within = Window.partitionBy(*LEVELS, "_bucket").orderBy("_draw").rangeBetween(Window.unboundedPreceding, -1)
    prefix = (
        match(last, buckets, [*LEVELS, "_bucket"])
        .filter("_before < _part")
        .withColumn("_at", F.col("_before") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .filter("_at < _part")
    )
    return whole.select(*columns).union(prefix.select(*columns))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`mix_sources` chooses, once per pass, with the columns of ``docs``.

    A document is known by its id, text, language and source, so documents
    without an id each keep their own number of passes.
    """
    keys = ["doc_id", "lang", "source", "_text"]
    passes = choose(docs, **options).groupBy(*keys).agg(F.count_distinct("epoch").alias("_passes"))
    rows = docs.select(F.struct("*").alias("_row"), "doc_id", "lang", "source", _text_hash().alias("_text"))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_passes")))
    return match(rows, passes, keys).select("_row", copies).select("_row.*")
