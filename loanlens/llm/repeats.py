"""Removal of long repeated byte strings across a corpus, by a Burrows-Wheeler transform.

Every string of the minimum length is filed under the rarest-looking short
piece inside it, so equal strings are filed alike wherever they stand. Pieces
seen once cannot belong to a repeat and go. Of equal fragments around a piece
one stands for all, and these are dealt into shards by piece. In a shard, suffix intervals are extended backward
one byte at a time, which finds common prefixes by increasing length and
stops at the minimum: what is still in one interval is equal. A piece in more
differing fragments than a task should hold is split down to its single
strings, which are told apart by a checksum in a sorted stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.sharding import whole_shards
from loanlens.sources.store import materialize

PIECE = 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``PIECE`` bytes from each position on."""
    value, parts, width = (text.astype(np.uint64) + np.uint64(1)) * _FACTOR, {}, 1
    while True:
        parts[width] = value
        if 2 * width > PIECE:
            break
        value = (value[:-width] ^ (value[:-width] >> np.uint64(31))) * _FACTOR + value[width:]
        width *= 2
    rest = PIECE - width
    value = (value[:-rest] ^ (value[:-rest] >> np.uint64(31))) * _FACTOR + parts[rest][width:]
    return value ^ (value >> np.uint64(32))


def file_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts filed under one piece: the piece's hash, first start, number of starts."""
    hashes = _piece_hashes(text)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - PIECE + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return hashes[at[first]].view(np.int64), first, np.diff(np.r_[first, len(at)])


def _file_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch.column("text")):
            buffer = text.as_buffer()
            if buffer is None or len(buffer) < length:
                continue
            keys, starts, sizes = file_strings(np.frombuffer(buffer, np.uint8), length)
            view = memoryview(buffer)
            around = zip(starts.tolist(), (starts + sizes + length - 1).tolist())
            contents = np.fromiter((xxhash.xxh64_intdigest(view[a:b]) for a, b in around), np.uint64, len(starts))
            ids = batch.column("doc_id").take(pa.array(np.full(len(keys), row)))
            yield pa.record_batch(
                [pa.array(keys), pa.array(contents.view(np.int64)), ids, pa.array(starts), pa.array(sizes.astype(np.int32))],
                ["shard", "content", "doc_id", "start", "size"],
            )


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows whose piece occurs again, and tell copies from first fragments.

    The stream is sorted by piece, content, document and start. Of fragments
    with equal content the first stands for all; the others repeat it from end
    to end (``again``). Pieces that occur once are dropped.
    """
    held, done = None, 0  # the last row waits for its successor; the one before it is kept to compare with
    for batch in chain(batches, [None]):
        if batch is None and held is None:
            return
        table = pa.Table.from_batches([*(held.to_batches() if held else []), *([batch] if batch is not None else [])])
        n = table.num_rows
        if batch is not None and n < 2:
            held = table if n else None
            continue
        shard, content, start = (table[c].to_numpy() for c in ("shard", "content", "start"))
        same = shard[1:] == shard[:-1]
        copy = np.r_[False, same & (content[1:] == content[:-1])]
        ids = table["doc_id"].combine_chunks()
        row_again = np.r_[False, pc.equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False) & (start[1:] == start[:-1])]
        keep = (np.r_[False, same] | np.r_[same, False]) & ~(copy & row_again)
        keep[:done] = False
        if batch is not None:
            keep[-1] = False
        yield from table.append_column("again", pa.array(copy)).filter(pa.array(keep)).drop(["content"]).to_batches()
        held, done = table.slice(n - 2).combine_chunks(), 1


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes or more, and each suffix's place in it."""
    # The first four bytes are a rank already.
    ahead = np.r_[text, np.zeros(3, np.uint8)].astype(np.uint64)
    rank, width = np.zeros(len(text), np.uint64), 4
    for k in range(width):
        rank = rank << np.uint64(8) | ahead[k : k + len(text)]
    while True:
        key = rank << np.uint64(32)
        key[:-width] |= rank[width:]
        order = np.argsort(key)
        width *= 2
        if width >= depth:
            break
        key = key[order]
        rank[order] = np.cumsum(np.r_[1, key[1:] != key[:-1]]).astype(np.uint64)
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    return order, place


def equal_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``text`` a number that equal strings of ``length`` bytes share.

    Works on the transform: ``next_`` leads from a suffix to the one without
    its first byte. An interval of suffixes that share a prefix is split where
    their next suffixes lay in different intervals one step before, so step
    ``k`` finds the common prefixes of exactly ``k`` bytes. The text is to end
    with ``length`` bytes that no wanted string reaches into.
    """
    order, place = suffix_order(text, length)
    next_ = place[np.minimum(order + 1, len(text) - 1)].astype(np.int32)
    first = text[order]
    split = np.r_[True, first[1:] != first[:-1]]
    undecided = np.flatnonzero(~split)
    this, before = next_[undecided], next_[undecided - 1]
    for _ in range(length - 1):
        interval = np.cumsum(split, dtype=np.int32)
        together = interval[this] == interval[before]
        if not together.all():
            split[undecided[~together]] = True
            undecided, this, before = undecided[together], this[together], before[together]
    return np.cumsum(split)[place]


def _find_repeats(batches: Iterator[pa.RecordBatch], length: int, part: int = 2_000) -> Iterator[pa.RecordBatch]:
    """Ranges of strings that start earlier in another fragment of their shard.

    About ``part`` fragments go through the transform together: its arrays are
    read in random order and should stay in the processor's cache.
    """
    slices = (batch.slice(a, part) for batch in batches for a in range(0, batch.num_rows, part))
    for table in whole_shards(slices, part):
        texts, begin = table["text"].to_pylist(), table["start"].to_numpy()
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.cumsum(sizes) - sizes
        equal = equal_prefixes(np.frombuffer(b"".join([*texts, bytes(length)]), np.uint8), length)
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        group = equal[at[owner] + offset]
        start = begin[owner] + offset
        # Documents in order of their ids, so that the earliest of equal strings comes first.
        ids = table["doc_id"].combine_chunks()
        by_id = ids.dictionary_encode()
        rank = np.argsort(np.argsort(by_id.dictionary.to_numpy(zero_copy_only=False)))[by_id.indices.to_numpy()]
        order = np.lexsort((start, rank[owner], group))
        repeated = np.zeros(len(order), bool)
        now, before = order[1:], order[:-1]
        same_place = (rank[owner[now]] == rank[owner[before]]) & (start[now] == start[before])  # a repeated row
        repeated[now] = (group[now] == group[before]) & ~same_place
        edge = np.diff(np.r_[0, repeated.astype(np.int8), 0])
        new = np.flatnonzero(np.r_[False, owner[1:] != owner[:-1]] & repeated & np.r_[False, repeated[:-1]])
        first = np.union1d(np.flatnonzero(edge == 1), new)
        last = np.union1d(np.flatnonzero(edge == -1), new) - 1
        if len(first):
            columns = [ids.take(pa.array(owner[first])), pa.array(start[first]), pa.array(start[last] + length)]
            yield pa.record_batch(columns, ["doc_id", "start", "stop"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zip_ = zstandard.ZstdCompressor().compress
    for batch in batches:
        packed = [zip_(t.as_buffer()) if t.is_valid else None for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed text, half the size of what a shuffle would write of it."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _pack, f"doc_id {kind}, packed binary"
    )


def unpacked(packed: pa.BinaryScalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(packed.as_py()) if packed.is_valid else b""


def _fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            text, filed = unpacked(batch.column("packed")[row]), batch.column("filed")[row].values
            shard, start, size = (filed.field(k).to_numpy() for k in range(3))
            for a in range(0, len(start), 50_000):
                part = slice(a, a + 50_000)
                texts = [text[s : s + n + length - 1] for s, n in zip(start[part].tolist(), size[part].tolist())]
                ids = pa.array([batch.column("doc_id")[row].as_py()] * len(texts), batch.schema.field("doc_id").type)
                yield pa.record_batch(
                    [pa.array(shard[part]), ids, pa.array(start[part]), pa.array(texts, pa.binary())],
                    ["shard", "doc_id", "start", "text"],
                )


def _single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of the fragments by itself, with its checksum as ``content``."""
    for batch in _fragments(batches, length):
        for a in range(0, batch.num_rows, 1_000):
            part = batch.slice(a, 1_000)
            views = [memoryview(text.as_buffer()) for text in part.column("text")]
            counts = np.fromiter((len(v) - length + 1 for v in views), np.int64, len(views))
            contents = (xxhash.xxh64_intdigest(v[i : i + length]) for v, n in zip(views, counts.tolist()) for i in range(n))
            owner = np.repeat(np.arange(len(views)), counts)
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.record_batch(
                [
                    part.column("shard").take(pa.array(owner)),
                    pa.array(np.fromiter(contents, np.uint64, len(owner)).view(np.int64)),
                    part.column("doc_id").take(pa.array(owner)),
                    pa.array(part.column("start").to_numpy()[owner] + offset),
                    pa.array(np.ones(len(owner), np.int32)),
                ],
                ["shard", "content", "doc_id", "start", "size"],
            )


def by_shard_size(fragments: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Fragments whose shard has 2 to ``most`` of them, and those of larger shards."""
    sizes = fragments.groupBy("shard").count()
    few, many = sizes.filter(f"count > 1 and count <= {most}"), sizes.filter(f"count > {most}")
    return fragments.join(few, "shard", "left_semi"), fragments.join(many, "shard", "left_semi")


def repeated_strings(docs: DataFrame, length: int = 100, most: int = 2_000) -> DataFrame:
    """Byte ranges ``doc_id, start, stop`` covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Ranges may overlap or touch. A piece in more than ``most`` differing
    fragments does not go through the transform: its strings are compared one
    by one, so no task holds more than a few times ``most`` fragments.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter("doc_id is not null")
    place = f"doc_id {kind}, start bigint, size int"
    filed = (
        texts.mapInArrow(partial(_file_texts, length=length), f"shard bigint, content bigint, {place}")
        .repartition("shard")
        .sortWithinPartitions("shard", "content", "doc_id", "start")
        .mapInArrow(_sift, f"shard bigint, {place}, again boolean")
    )
    filed = materialize(filed, "repeated-pieces")
    copies = filed.filter("again").select("doc_id", "start", (F.col("start") + F.col("size") + length - 1).alias("stop"))
    firsts = filed.filter("not again")
    # A piece that stands in equal fragments only has nothing left to compare.
    bounded, large = by_shard_size(firsts, most)

    def with_texts(fragments: DataFrame) -> DataFrame:
        per_doc = fragments.groupBy("doc_id").agg(F.collect_set(F.struct("shard", "start", "size")).alias("filed"))
        return packed_texts(texts).join(per_doc, "doc_id")

    found = (
        with_texts(bounded)
        .mapInArrow(partial(_fragments, length=length), f"shard bigint, doc_id {kind}, start bigint, text binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_find_repeats, length=length), f"doc_id {kind}, start bigint, stop bigint")
    )
    singles = (
        with_texts(large)
        .mapInArrow(partial(_single_strings, length=length), f"shard bigint, content bigint, {place}")
        .repartition("shard", "content")
        .sortWithinPartitions("shard", "content", "doc_id", "start")
        .mapInArrow(_sift, f"shard bigint, {place}, again boolean")
        .filter("again")
        .select("doc_id", "start", (F.col("start") + length).alias("stop"))
    )
    return copies.union(found).union(singles)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for packed, cuts in zip(batch.column("packed"), batch.column("cuts")):
            text, parts, at, n = unpacked(packed), [], 0, 0
            if cuts.is_valid:
                start, stop = (cuts.values.field(k).to_numpy() for k in range(2))
                order = np.argsort(start, kind="stable")
                start, stop = start[order], np.maximum.accumulate(stop[order])
                first = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]])
                n = len(first)
                for a, b in zip(start[first].tolist(), stop[np.r_[first[1:] - 1, len(stop) - 1]].tolist()):
                    parts.append(text[at:a])
                    at = b
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        sizes = [len(k) + r for k, r in zip(kept, removed)]
        yield pa.record_batch(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)], pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = 100, most: int = 2_000) -> DataFrame:
    """Cut from every text the bytes covered by an earlier string of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the bytes left; a cut may part a character. Repeats are
    judged on the texts as they came and never reach across documents.

    A null text counts as empty. Texts shorter than ``length`` stay whole. An
    id names one text: rows that repeat both are the same document, and all
    are returned cut alike. A document without an id has no place in the order
    and stays whole. Other columns of ``docs`` are not read. ``most`` is that of
    :func:`repeated_strings` and does not change the result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    cuts = repeated_strings(docs, length, most).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))
    return (
        packed_texts(docs)
        .join(cuts, "doc_id", "left")
        .mapInArrow(_cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )
