"""Near-duplicate documents by SimHash, found with Burkhard-Keller trees.

Documents are reduced to 64-bit fingerprints, equal fingerprints to one. Any
two fingerprints within the radius agree on some of their bit blocks, so they
meet in a shard keyed by those blocks. Each shard's tree hangs every child on
the edge labelled with its Hamming distance to the parent, and a search
follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.sharding import deal, whole_shards
from loanlens.sources.store import materialize

SEED = 42
BITS = 64


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    total = np.zeros(BITS, np.int64)
    for part in range(0, n, 65_536):
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8), bitorder="little")
        total += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the fingerprint of each text as a signed 64-bit number."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_fingerprints, shingle=shingle), f"doc_id {kind}, fingerprint bigint"
    )


def tree_links(shard: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``radius`` of each other, shard by shard.

    ``shard`` tells which tree each fingerprint belongs to; equal values lie
    together. The trees of all shards grow and are searched level by level.
    What hangs within the radius of a parent is linked to it, and a search
    that has joined the parent skips those subtrees: they are one group
    already. So a dense group gives few links, yet no group is split.
    """
    n = len(prints)
    first = np.r_[True, shard[1:] != shard[:-1]]
    root = np.flatnonzero(first)[np.cumsum(first) - 1]
    parent, edge, anchor = np.full(n, -1), np.zeros(n, np.int64), np.arange(n)
    items = np.flatnonzero(~first)
    node = root[items]
    while len(items):
        far = np.bitwise_count(prints[items] ^ prints[node]).astype(np.int64)
        near = (far <= radius) & (anchor[items] == items)
        anchor[items[near]] = node[near]
        slot = node * (BITS + 1) + far
        order = np.argsort(slot, kind="stable")
        items, node, far, slot = items[order], node[order], far[order], slot[order]
        first = np.r_[True, slot[1:] != slot[:-1]]
        parent[items[first]], edge[items[first]] = node[first], far[first]
        below = items[first][np.cumsum(first) - 1]
        items, node = items[~first], below[~first]
    child = np.flatnonzero(parent >= 0)
    child = child[np.argsort(parent[child] * (BITS + 1) + edge[child])]
    slots = parent[child] * (BITS + 1) + edge[child]

    found = []
    query, node = np.arange(n), root
    while len(query):
        far = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
        hit = (far <= radius) & (query != node)
        found.append(np.unique(query[hit] * n + anchor[node[hit]]))
        low = np.where(far <= radius, radius + 1, far - radius)
        a = np.searchsorted(slots, node * (BITS + 1) + low, "left")
        b = np.searchsorted(slots, node * (BITS + 1) + np.minimum(far + radius, BITS), "right")
        width = np.maximum(b - a, 0)
        at = np.repeat(a - (np.cumsum(width) - width), width) + np.arange(width.sum())
        query, node = np.repeat(query, width), child[at]
        later = node < query  # a later fingerprint searches for the earlier ones
        query, node = query[later], node[later]
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // max(n, 1), pairs % max(n, 1)


def _search_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for table in whole_shards(batches, 50_000):
        prints = table["item"].to_numpy()
        a, b = tree_links(table["shard"].to_numpy(), prints.view(np.uint64), radius)
        yield pa.record_batch([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])


def _block_keys(prints: Column, radius: int, agree: int = 2) -> Column:
    """Keys of a fingerprint: each way to pick ``agree`` of its bit blocks, with their bits.

    Two fingerprints that differ in at most ``radius`` bits agree on at least
    ``agree`` of ``radius + agree`` blocks, so they share a key.
    """
    cuts = np.linspace(0, BITS, radius + agree + 1).round().astype(int)
    masks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    keys = []
    for number, blocks in enumerate(combinations(masks, agree)):
        mask = sum(blocks)
        keys.append(F.xxhash64(F.lit(number), prints.bitwiseAND(F.lit(mask - (1 << BITS) * (mask >> (BITS - 1))))))
    return F.array(*keys)


def near_links(prints: DataFrame, radius: int, tree_size: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``print`` within ``radius`` bits."""
    keyed = prints.select(F.explode(_block_keys(F.col("print"), radius)).alias("key"), F.col("print").alias("item"))
    return (
        deal(keyed, tree_size)
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_search_shards, radius=radius), "a bigint, b bigint")
    )


def simhash_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint every document and group those linked by near fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links of at most ``radius`` bits.
    One row per row of ``docs``. A null, empty or blank text has fingerprint
    zero and is linked like any other. A null id counts for no group's
    smallest; a group without any id has a null one. Other columns of
    ``docs`` are not read.
    """
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    firsts = marked.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first"))
    firsts = materialize(firsts, "distinct-fingerprints")
    groups = connected_components(near_links(firsts, radius))
    labelled = firsts.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group")
    )
    smallest = labelled.groupBy("group").agg(F.min("first").alias("component_id"))
    ids = labelled.join(smallest, "group").select("print", "component_id")
    return marked.join(ids, marked["fingerprint"] == ids["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep of every near-duplicate group the document with the smallest id.

    Rows that repeat an id count as one document. Documents without an id
    cannot be named as copies and stay.
    """
    copies = simhash_groups(docs, shingle, radius).filter("doc_id != component_id").select("doc_id").distinct()
    no_id = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (
        docs.withColumn("_no_id", no_id)
        .join(copies, "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "_no_id"])
        .select(*[docs[c] for c in docs.columns])
    )
