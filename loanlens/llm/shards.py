"""Training-order output of token ids as fixed-stride shards.

Texts are encoded, joined by end-of-text tokens and cut into sequences of one
length. A keyed permutation gives every sequence its place in the training
order, so the order needs no sort of random numbers and can be worked out
again from the key. Sequences are dealt to ranges of places; each range is a
shard in which sequence ``k`` lies at ``k`` times the stride.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.tokens import END_OF_TEXT, encode, ranks_path
from loanlens.sources.store import materialize, workspace_root

ROUNDS = 4
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of the sequences ``index`` in a permutation of ``0 .. n-1`` chosen by ``key``.

    A Feistel network permutes the numbers of the smallest even bit width that
    holds ``n``; a result of ``n`` or more goes through it again until it
    falls below.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def mix(x: np.ndarray, number: int) -> np.ndarray:
        x = x + np.uint64((key * 0x9E3779B97F4A7C15 + number * 0xD1B54A32D192ED03) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    out = np.array(index, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for number in range(ROUNDS):
            left, right = right, left ^ (mix(right, number) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def _halves(tokens: np.ndarray) -> list[pa.Array]:
    """Low and high bytes of every row, compressed apart: smaller than the two in turns."""
    zip_ = zstandard.ZstdCompressor().compress
    pairs = tokens.view(np.uint8).reshape(*tokens.shape, 2)
    return [pa.array([zip_(row.tobytes()) for row in pairs[:, :, k]], pa.binary()) for k in (0, 1)]


def _join_halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unzip = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        halves = zip(*[[np.frombuffer(unzip(x.as_buffer()), np.uint8) for x in batch.column(c)] for c in ("low", "high")])
        tokens = pa.array([np.column_stack(pair).tobytes() for pair in halves], pa.binary())
        kept = ["slot", "shard", "row", "n_tokens"]
        yield pa.record_batch([*[batch.column(c) for c in kept], tokens], [*kept, "tokens"])


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    """Sequences of one partition, in order; the last is filled up with end-of-text tokens."""
    from pyspark import TaskContext

    part, at, rest = TaskContext.get().partitionId(), 0, np.zeros(0, np.uint16)

    def rows(tokens: np.ndarray, n_last: int) -> pa.RecordBatch:
        n = len(tokens) // length
        sizes = np.full(n, length)
        sizes[-1:] = n_last
        return pa.record_batch(
            [
                pa.array(np.full(n, part), pa.int32()),
                pa.array(np.arange(at, at + n), pa.int64()),
                pa.array(sizes, pa.int32()),
                *_halves(tokens.reshape(n, length)),
            ],
            ["part", "number", "n_tokens", "low", "high"],
        )

    for batch in batches:
        held, size = [rest], len(rest)
        for text in batch.column("text"):
            ids = encode(text.as_py(), path)
            if ids:
                ids.append(END_OF_TEXT)
                held.append(np.frombuffer(ids, np.uint16))
                size += len(ids)
            if size >= 1_000_000:
                held, size = [np.concatenate(held)], size
                full = size - size % length
                yield rows(held[0][:full], length)
                at, held, size = at + full // length, [held[0][full:]], size - full
        rest = np.concatenate(held)
    full = len(rest) - len(rest) % length
    if full:
        yield rows(rest[:full], length)
        at += full // length
    if len(rest) > full:
        filled = np.full(length, END_OF_TEXT, np.uint16)
        filled[: len(rest) - full] = rest[full:]
        yield rows(filled, len(rest) - full)


class Sequences:
    """The encoded sequences of a corpus, to be read in training order.

    They are encoded once and written to the shared workspace; a lost executor
    reads them again from there. They stay compressed until they have reached
    their shard.
    """

    def __init__(self, docs: DataFrame, length: int, key: int, shard_size: int, tokenizer: str | None):
        self.key, self.shard_size = key, shard_size
        self.packed = materialize(
            docs.select(F.col("text").cast("string").alias("text")).mapInArrow(
                partial(_pack, path=tokenizer or ranks_path(), length=length),
                "part int, number bigint, n_tokens int, low binary, high binary",
            ),
            "sequences",
        )
        # One number per partition, as many as there are input splits.
        counts = {r["part"]: r["n"] for r in self.packed.groupBy("part").agg(F.count("*").alias("n")).collect()}
        parts = sorted(counts)
        self.starts = dict(zip(parts, np.cumsum([0, *[counts[p] for p in parts]]).tolist()))
        self.n = sum(counts.values())
        self.shards = max(1, -(-self.n // shard_size))

    def in_order(self, first: int, end: int, max_partitions: int) -> DataFrame:
        """The sequences of the shards from ``first`` up to ``end``, as :func:`training_order` returns them."""
        starts, n, key, shard_size = self.starts, self.n, self.key, self.shard_size

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = np.array([starts[p] for p in batch.column("part").to_pylist()], np.int64)
                slot = slots(start + batch.column("number").to_numpy(), n, key)
                columns = [pa.array(slot), pa.array(slot // shard_size), pa.array(slot % shard_size)]
                placed = pa.record_batch(
                    [*columns, *[batch.column(c) for c in ("n_tokens", "low", "high")]],
                    ["slot", "shard", "row", "n_tokens", "low", "high"],
                )
                yield placed.filter(pa.array((slot >= first * shard_size) & (slot < end * shard_size)))

        columns = "slot bigint, shard bigint, row bigint, n_tokens int"
        placed = self.packed.mapInArrow(place, f"{columns}, low binary, high binary")
        together = -(-(end - first) // max_partitions)
        target = F.floor((F.col("shard") - first) / together).cast("int")
        dealt = placed.repartitionById(-(-(end - first) // together), target)
        return dealt.sortWithinPartitions("slot").mapInArrow(_join_halves, f"{columns}, tokens binary")


def training_order(
    docs: DataFrame,
    length: int = 2048,
    key: int = 42,
    shard_size: int = 4096,
    tokenizer: str | None = None,
    max_partitions: int = 20_000,
) -> DataFrame:
    """Every sequence of ``docs`` with its place in the training order.

    Returns ``slot`` (each of ``0 .. n-1`` once), ``shard`` and ``row`` (the
    slot divided by ``shard_size``, and the rest), ``n_tokens`` (without the
    filling of a last sequence) and ``tokens``, the ids as little-endian
    16-bit numbers, all of one size. Rows come shard by shard, each shard in
    one partition and in order; beyond ``max_partitions`` shards, a partition
    holds several that follow each other.

    Null and empty texts give no tokens. Repeated rows are encoded each. An
    empty table gives no rows.
    """
    sequences = Sequences(docs, length, key, shard_size, tokenizer)
    return sequences.in_order(0, sequences.shards, max_partitions)


def write_shards(sequences: DataFrame, folder: str) -> DataFrame:
    """Write the rows of :func:`training_order` as one file per shard below ``folder``.

    File ``shard-<number>.bin`` holds the shard's sequences back to back, so a
    reader finds row ``k`` at ``k`` times the stride and can go on from any
    slot. ``folder`` is a path or URI that all executors can write to; files
    appear under their name only when whole, and a repeated attempt writes the
    same bytes. Returns ``shard``, ``path``, ``rows``, ``bytes``, and for the
    file's sequences in order ``slots`` and ``n_tokens``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        system.create_dir(root, recursive=True)
        shard, out, done = None, None, []

        def close() -> None:
            out.close()
            system.move(done[-1][1], f"{root}/shard-{shard:08d}.bin")
            done[-1][1] = f"{root}/shard-{shard:08d}.bin"

        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in ("shard", "slot", "n_tokens")])
            for (number, slot, n_tokens), tokens in zip(places, batch.column("tokens")):
                if number != shard:
                    if out:
                        close()
                    shard = number
                    done.append([shard, f"{root}/.{uuid.uuid4().hex}", 0, 0, [], []])
                    out = system.open_output_stream(done[-1][1])
                out.write(tokens.as_buffer())
                done[-1][2] += 1
                done[-1][3] += len(tokens.as_buffer())
                done[-1][4].append(slot)
                done[-1][5].append(n_tokens)
        if out:
            close()
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            yield pa.record_batch(
                [pa.array(c, kind) for c, kind in zip(zip(*done), kinds)],
                ["shard", "path", "rows", "bytes", "slots", "n_tokens"],
            )

    return materialize(
        sequences.select("shard", "slot", "n_tokens", "tokens").mapInArrow(
            write, "shard bigint, path string, rows bigint, bytes bigint, slots array<bigint>, n_tokens array<int>"
        ),
        "shard-files",
    )


@contextmanager
def _free_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as the query is done."""
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def sequence_files(
    docs: DataFrame,
    folder: str | None = None,
    length: int = 2048,
    key: int = 42,
    shard_size: int = 4096,
    tokenizer: str | None = None,
    max_partitions: int = 20_000,
    ranges: int = 4,
) -> DataFrame:
    """Write ``docs`` in training order as shard files and return where every sequence lies.

    One row per sequence: ``slot``, ``shard``, ``row``, ``n_tokens`` and the
    shard's ``path``. Files go below ``folder``, by default a fresh folder of
    the shared workspace. Shards are written in ``ranges`` that follow each
    other, so that only one range's sequences lie in shuffle files at a time.
    The other parameters are those of :func:`training_order`.
    """
    spark = docs.sparkSession
    folder = folder or f"{workspace_root(spark)}/loanlens-shards-{uuid.uuid4().hex[:12]}"
    sequences = Sequences(docs, length, key, shard_size, tokenizer)
    step = -(-sequences.shards // ranges)
    with _free_shuffles(spark):
        files = [
            write_shards(sequences.in_order(first, min(first + step, sequences.shards), max_partitions), folder)
            for first in range(0, sequences.shards, step)
        ]
    placed = reduce(DataFrame.union, files).select(
        "shard", "path", F.posexplode(F.arrays_zip("slots", "n_tokens")).alias("row", "_at")
    )
    return placed.select(
        F.col("_at.slots").alias("slot"), "shard", F.col("row").cast("long").alias("row"), "_at.n_tokens", "path"
    )
