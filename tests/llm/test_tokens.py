"""Length totals, mixtures and training order against direct counts and round trips."""

import os
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loanlens.llm.lengths import length_histogram, length_quantiles, summed_lengths, truncated_totals
from loanlens.llm.mixture import leaf_budgets, mix_sources, mixed_documents
from loanlens.llm import queries
from loanlens.llm.shards import sequence_files, slots, training_order, write_shards
from loanlens.llm.tokens import END_OF_TEXT, encode, encoding, ranks_path


def test_histogram_answers_every_limit(documents, odd_texts):
    sizes = [len(encode(t, ranks_path())) for t in odd_texts]
    table = length_histogram(documents(odd_texts), block=16)
    rows = {r.n_tokens: r for r in table.collect()}
    assert {k: r.n_docs for k, r in rows.items()} == Counter(sizes)
    for size, r in rows.items():
        assert r.docs_from == sum(s >= size for s in sizes)
        assert r.tokens_from == sum(s for s in sizes if s >= size)
        assert r.truncated_tokens == sum(min(s, size) for s in sizes)
        assert r.quantile == pytest.approx(np.mean(np.array(sizes) <= size))
    assert truncated_totals(table, [0, 5, 700, 10**9]) == {k: sum(min(s, k) for s in sizes) for k in (0, 5, 700, 10**9)}
    assert length_quantiles(table, [0.5])[0.5] == sorted(sizes)[(len(sizes) + 1) // 2 - 1]
    assert length_histogram(documents([])).count() == 0


def test_sums_over_many_blocks(spark):
    counts = spark.range(0, 5000).selectExpr("id * 7 as n_tokens", "id % 3 + 1 as n_docs")
    rows = summed_lengths(counts, block=100).orderBy("n_tokens").collect()
    size, docs = np.arange(5000) * 7, np.arange(5000) % 3 + 1
    assert [r.docs_from for r in rows] == np.cumsum(docs[::-1])[::-1].tolist()
    assert [r.tokens_from for r in rows] == np.cumsum((docs * size)[::-1])[::-1].tolist()


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = [("web", "en", "a", 10.0), ("web", "en", "b", 500.0), ("web", "de", "c", 500.0), ("books", "en", "d", 40.0), ("books", None, "e", 500.0), ("off", "en", "f", 99.0)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double")
    weights = {("web",): 3, ("books",): 1, ("off",): 0, ("books", "en"): 4}
    got = {r.source: r.budget for r in leaf_budgets(table, 400, weights).collect()}
    assert got == pytest.approx({"a": 10, "b": 140, "c": 150, "d": 40, "e": 60})
    full = {r.source: r.budget for r in leaf_budgets(table, 10_000, weights).collect()}
    assert full == pytest.approx({"a": 10, "b": 500, "c": 500, "d": 40, "e": 500})


def spark_hash(*values, seed=42):
    """What ``xxhash64`` gives for the values: each is hashed with the hash before it as seed."""
    for value in values:
        data = value.encode() if isinstance(value, str) else value
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - 2**64 if seed >= 2**63 else seed


def plain_mixture(docs, budget, max_epochs=4, seed=42):
    """Passes per document when two leaves of equal weight share ``budget``, in plain Python."""
    held = Counter()
    for _, _, source, n in docs:
        held[source] += n
    small, large = sorted(held, key=held.get)
    first = min(budget / 2, held[small] * max_epochs)
    out = Counter()
    for source, share in ((small, first), (large, min(budget - first, held[large] * max_epochs))):
        whole, part = divmod(round(share), held[source])
        own = [d for d in docs if d[2] == source and d[3]]
        long = lambda x: struct.pack("<q", x)
        draw = lambda d: spark_hash(long(d[0]), long(spark_hash(d[1])), long(whole), struct.pack("<i", seed))
        at = 0
        for d in sorted(own, key=draw):
            out[d[0]] = whole + (at < part)
            at += d[3]
    return +out


@pytest.mark.parametrize("share", [0.05, 0.2, 0.7, 1.0])
def test_mixture_equals_a_plain_selection_in_tokens(documents, share):
    big = [(i, "naïve words " * (i % 9 + 1)) for i in range(600)]
    small = [(1000 + i, "unbelievable " * 5) for i in range(20)] + [(2000, None), (2001, "")]
    docs = documents(big, source="big").union(documents(small, source="small"))
    sized = [(i, t or "", s, len(encode(t, ranks_path()))) for s, own in (("big", big), ("small", small)) for i, t in own]
    rows = mix_sources(docs, budget_share=share, bucket=50).collect()
    assert Counter(r.doc_id for r in rows) == plain_mixture(sized, share * sum(d[3] for d in sized))
    assert {(r.doc_id, r.n_tokens) for r in rows} <= {(d[0], d[3]) for d in sized}
    assert mixed_documents(docs, budget_share=share, bucket=50).count() == len(rows)


def test_mixture_keeps_repeated_rows_together_and_the_caller_s_columns(documents):
    texts = [(None, f"text {i} of many") for i in range(40)] + [(7, "the same row")] * 30 + [(7, "another text")]
    docs = documents(texts).withColumn("_passes", F.lit("mine")).withColumn("n_tokens", F.lit("also mine"))
    chosen = mix_sources(docs, budget_share=0.5).collect()
    mixed = mixed_documents(docs, budget_share=0.5)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert len(rows) == len(chosen) and {(r._passes, r.n_tokens) for r in rows} == {("mine", "also mine")}
    counts = Counter(r.text for r in rows)
    assert counts.pop("the same row", 0) in (0, 30) and set(counts.values()) == {1}
    assert mix_sources(documents([])).count() == 0 and mixed_documents(documents([])).count() == 0


def test_slots_are_a_permutation():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        places = slots(np.arange(n), n, 42)
        assert sorted(places.tolist()) == list(range(n))
    assert (slots(np.arange(1000), 1000, 1) != slots(np.arange(1000), 1000, 2)).mean() > 0.9


def test_every_text_comes_back_from_the_shards(documents, odd_texts, tmp_path):
    texts = [*odd_texts, *[f"text number {i} " * (i % 7) for i in range(300)]]
    order = training_order(documents(texts).repartition(3), length=64, shard_size=100)
    rows = order.collect()
    assert [r.slot for r in sorted(rows, key=lambda r: r.slot)] == list(range(len(rows)))
    assert {len(r.tokens) for r in rows} == {128}
    tokens = {r.slot: np.frombuffer(r.tokens, np.uint16)[: r.n_tokens] for r in rows}
    stream = np.concatenate([tokens[int(s)] for s in slots(np.arange(len(rows)), len(rows), 42)])
    decode, parts = encoding(ranks_path()).decode, np.split(stream, np.flatnonzero(stream == END_OF_TEXT) + 1)
    assert sorted(decode(p[:-1].tolist()) for p in parts if len(p)) == sorted(t for t in texts if t)

    files = write_shards(order, f"file://{tmp_path}/out").collect()
    assert sum(f.rows for f in files) == len(rows)
    for r in rows[::17]:
        with open(tmp_path / "out" / f"shard-{r.shard:08d}.bin", "rb") as shard:
            shard.seek(r.row * 128)
            assert shard.read(128) == bytes(r.tokens)
    assert training_order(documents([])).count() == 0


def test_files_hold_ranges_of_slots(documents, tmp_path):
    docs = documents([f"text number {i} " * (i % 7) for i in range(300)])
    want = {r.slot: bytes(r.tokens) for r in training_order(docs, length=16, shard_size=50).collect()}
    rows = sequence_files(docs, f"file://{tmp_path}/out", length=16, shard_size=50).collect()
    assert sorted(r.slot for r in rows) == sorted(want)
    for r in rows:
        assert (r.shard, r.row) == divmod(r.slot, 50)
        with open(r.path, "rb") as shard:
            shard.seek(r.row * 32)
            assert shard.read(32) == want[r.slot]
    order = training_order(docs, length=16, shard_size=50)
    parts = order.selectExpr("spark_partition_id() as part", "shard").distinct().collect()
    assert all(p.part == p.shard for p in parts)
    few = training_order(docs, length=16, shard_size=50, max_partitions=3)
    assert {r.slot: bytes(r.tokens) for r in few.collect()} == want
    parts = few.selectExpr("spark_partition_id() as part", "shard").distinct().collect()
    assert len({p.part for p in parts}) <= 3 < len(parts)


def test_query_writes_its_sequences(spark, sf001):
    files = queries.training_sequences(spark, sf001).groupBy("path").count().collect()
    assert files and all(os.path.getsize(f.path) == f["count"] * 4096 for f in files)
