"""Fuzzy line deduplication: MinHash candidates, exact Jaccard, one line kept per group.

Lines are compared as sets of character shingles. MinHash bands bring similar
lines together with high recall, their true similarity decides, and connected
lines form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.sharding import deal, whole_shards
from loanlens.sources.store import materialize

SHINGLE = 7
BANDS = 10
ROWS = 4
PAD = "\0" * (SHINGLE - 1)
_FACTORS = np.random.default_rng(42).integers(0, 2**32, (BANDS, ROWS), dtype=np.uint32) | np.uint32(1)


def _grams(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``SHINGLE`` characters in the joined lines, and each line's padded length.

    A line has one run from each of its characters on; ``PAD`` fills the last ones.
    """
    sizes = np.fromiter(map(len, lines), np.int64, len(lines)) + len(PAD)
    chars = np.frombuffer((PAD.join(lines) + PAD).encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = np.zeros(len(chars) - len(PAD), np.uint64)
    for k in range(SHINGLE):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + chars[k : k + len(grams)]
        grams ^= grams >> np.uint64(32)
    return grams, sizes


def shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """Each line's distinct shingles as sorted hashes of 40 bits, all lines worked out at once."""
    if not lines:
        return []
    grams, sizes = _grams(lines)
    number = np.repeat(np.arange(len(lines), dtype=np.uint64), sizes - len(PAD))
    inside = np.arange(len(number)) + number.astype(np.int64) * len(PAD)
    # The product carries the last character's bits upwards.
    hashes = (grams[inside] * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(24)
    keys = np.sort((number << np.uint64(40)) | hashes)
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    starts = np.searchsorted(keys, np.arange(1, len(lines), dtype=np.uint64) << np.uint64(40))
    return np.split(keys & np.uint64(2**40 - 1), starts)


def band_keys(lines: list[str]) -> np.ndarray:
    """One row of MinHash band keys per line; lines that share a key are candidates."""
    grams, sizes = _grams(lines)
    ends = np.cumsum(sizes)
    grams = np.append(grams.astype(np.uint32), np.uint32(0))
    spans = np.column_stack([ends - sizes, ends - len(PAD)]).ravel()
    keys = np.empty((len(lines), BANDS), np.uint64)
    mixed = np.empty_like(grams)
    for band, factors in enumerate(_FACTORS):
        key = np.full(len(lines), band, np.uint64)
        for factor in factors:
            np.multiply(grams, factor, out=mixed)  # an odd factor reorders all 32-bit numbers
            key = (key ^ np.minimum.reduceat(mixed, spans)[::2]) * np.uint64(0xD1B54A32D192ED03)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], chars: int = 60_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = batch.column("line").to_pylist()
        cuts = np.flatnonzero(np.diff(np.cumsum([len(x) for x in lines]) // chars)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lines)]):
            if a < b:
                keys = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(lines[a:b]).ravel()), BANDS)
                yield pa.record_batch([batch.column("item").slice(a, b - a), keys.cast(pa.list_(pa.int64()))], ["item", "keys"])


def similar_pairs(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar shingle sets that join all sets linked by similarity; joined ones are not compared again."""
    group, pairs = np.arange(len(sets)), []
    for i in range(len(sets)):
        for j in (np.flatnonzero(group[i + 1 :] != group[i]) + i + 1).tolist():
            a, b = sets[i], sets[j]
            if group[i] != group[j] and min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                merged = np.concatenate([a, b])
                merged.sort(kind="stable")
                both = np.count_nonzero(merged[1:] == merged[:-1])
                if both >= threshold * (len(a) + len(b) - both):
                    pairs.append((i, j))
                    group[group == group[j]] = group[i]
    return pairs


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for table in whole_shards(batches, 5_000):
        shard, items = table["shard"].to_numpy(), table["item"].to_numpy()
        _, first, own = np.unique(items, return_index=True, return_inverse=True)
        sets = shingle_sets(table["line"].take(pa.array(first)).to_pylist())
        sets = [sets[k] for k in own]
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]).tolist()
        pairs = [(a + i, a + j) for a, b in zip(starts, [*starts[1:], len(sets)]) for i, j in similar_pairs(sets[a:b], threshold)]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        yield pa.record_batch([pa.array(items[a]), pa.array(items[b])], ["a", "b"])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with a word, in lower case with single spaces, their number and checksum."""
    for batch in batches:
        rows, numbers, lines = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            for number, line in enumerate(text.split("\n")):
                if line := " ".join(line.lower().split()):
                    rows.append(row)
                    numbers.append(number)
                    lines.append(line)
        items = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
        ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
        yield pa.record_batch(
            [ids, pa.array(numbers, pa.int32()), pa.array(items), pa.array(lines, pa.string())],
            ["doc_id", "line_no", "item", "line"],
        )


def different_shards(members: DataFrame) -> DataFrame:
    """One ``shard`` of every set of items: alike lines meet in many bands, but need one comparison."""
    item = F.col("item")
    sets = members.groupBy("shard").agg(
        F.bit_xor(F.xxhash64(item)).alias("mix"), F.min(item).alias("low"), F.max(item).alias("high"), F.count("*").alias("n")
    )
    return sets.groupBy("mix", "low", "high", "n").agg(F.min("shard").alias("shard")).select("shard")


def fuzzy_line_groups(docs: DataFrame, threshold: float = 0.8, shard_size: int = 2000) -> DataFrame:
    """Group the lines of all documents whose shingle sets are alike.

    Returns one row per line with a word: ``doc_id``, ``line`` (its number in
    the text, from 0), ``group`` and ``kept``, true for the first line of each
    group by document and number. Lines equal but for case and white space are
    in one group; others are linked at a Jaccard similarity of ``threshold``
    or more, directly or over other lines.

    Two lines at a similarity of 0.8 become candidates with a chance of 99.5
    percent, more similar ones nearly always. Null and empty texts have no
    lines. Rows that repeat a document's id share the fate of their lines with
    it: a line is kept in all of them or in none. A null id sorts first. Other
    columns of ``docs`` are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = materialize(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .filter("text is not null")
        .mapInArrow(_split, f"doc_id {kind}, line_no int, item bigint, line string"),
        "lines",
        compression="zstd",
    )
    keys = (
        lines.select("item", "line")
        .mapInArrow(_signatures, "item bigint, keys array<bigint>")
        .groupBy("item")
        .agg(F.first("keys").alias("keys"))
        .select("item", F.explode("keys").alias("key"))
    )
    members = materialize(deal(keys, shard_size), "line-candidates")
    members = members.join(different_shards(members), "shard", "left_semi")
    texts = lines.join(members.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.min("line").alias("line"))
    links = (
        members.join(texts, "item")
        .select("shard", "item", "line")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_verify, threshold=threshold), "a bigint, b bigint")
    )
    groups = connected_components(links)
    grouped = lines.select("doc_id", "line_no", "item").join(groups, F.col("item") == F.col("node"), "left")
    grouped = materialize(
        grouped.select("doc_id", F.col("line_no").alias("line"), F.coalesce("component", "item").alias("group")), "grouped-lines"
    )
    firsts = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    place = F.struct("doc_id", "line")
    return grouped.join(firsts, "group").select("doc_id", "line", "group", place.eqNullSafe(F.col("first")).alias("kept"))


def drop_fuzzy_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with every line removed that a group's first line already stands for."""
    cut = fuzzy_line_groups(docs, threshold).filter("not kept").groupBy("doc_id").agg(F.collect_set("line").alias("_cut"))
    kept = F.expr(
        "transform(array(split(text, '\\n')), x -> array_join(transform("
        "array_except(sequence(0, size(x) - 1), _cut), i -> x[i]), '\\n'))[0]"
    )
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept)
    return docs.join(cut, "doc_id", "left").withColumn("text", text).select(*docs.columns)
