"""Benchmark decontamination: find test passages in training documents.

The benchmark's n-grams travel to every task as a broadcast hash set of bounded
size, several one after the other for a large benchmark. Each document's token
windows are looked up in it and verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.sources.store import materialize

#: Lower-cases A-Z and turns every byte that is not a digit, a letter or part of a non-ASCII character into a space.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (bytes(range(256)).lower()[i] for i in range(256))
)
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAK = b"-"  # no word holds it, so it parts the texts of a batch
MULTIPLIER = 0x9E3779B97F4A7C15


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Ngrams:
    """Every window of ``n`` words of the benchmark items, for lookup by hash.

    An item shorter than ``n`` words is one window of its own length.
    """

    def __init__(self, items: list[tuple[int, bytes]], n: int):
        self.ids: dict[bytes, int] = {BREAK: 0}
        windows: dict[int, dict[tuple[int, ...], set]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]
            size = min(n, len(words))
            for k in range(len(words) - size + 1 if size else 0):
                windows.setdefault(size, {}).setdefault(tuple(words[k : k + size]), set()).add(item)
        self.tables = []
        for size, found in sorted(windows.items()):
            grams = np.array(list(found), np.int64)
            hashes = self.rolling(grams.ravel(), np.arange(0, grams.size, size), size)
            order = np.argsort(hashes, kind="stable")
            owners = list(found.values())
            self.tables.append((size, hashes[order], grams[order], [owners[i] for i in order]))

    @staticmethod
    def rolling(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(len(starts), np.uint64)
        for k in range(size):
            out = out * np.uint64(MULTIPLIER) + words[starts + k].astype(np.uint64)
            out ^= out >> np.uint64(29)
        return out

    def find(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[set]]]:
        """Window length, start positions and owning items of every occurrence in a word sequence."""
        unknown = np.r_[0, np.cumsum(words <= 0)]
        for size, hashes, grams, owners in self.tables:
            starts = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(words) >= size else np.zeros(0, int)
            values = self.rolling(words, starts, size)
            low, high = np.searchsorted(hashes, values, "left"), np.searchsorted(hashes, values, "right")
            while (open_ := low < high).any():  # more than one round only where two windows share a hash
                starts, low, high = starts[open_], low[open_], high[open_]
                same = (words[starts[:, None] + np.arange(size)] == grams[low]).all(axis=1)
                if same.any():
                    yield size, starts[same], [owners[i] for i in low[same]]
                low = low + 1


def scan(texts: list[bytes | None], grams: Ngrams) -> tuple[np.ndarray, list[np.ndarray], list[set]]:
    """Per text: number of words, positions of words inside benchmark windows, items found."""
    joined = b" - ".join([(t or b"").translate(WORD_BYTES) for t in texts]).split()
    lookup = grams.ids.get
    words = np.fromiter((lookup(w, -1) for w in joined), np.int64, len(joined))
    breaks = np.flatnonzero(words == 0)
    starts, ends = np.r_[0, breaks + 1], np.r_[breaks, len(words)]
    depth = np.zeros(len(words) + 1, np.int64)
    items: list[set] = [set() for _ in texts]
    for size, at, owners in grams.find(words):
        np.add.at(depth, at, 1)
        np.add.at(depth, at + size, -1)
        for doc, own in zip(np.searchsorted(starts, at, "right") - 1, owners):
            items[doc] |= own
    hit = np.flatnonzero(np.cumsum(depth)[:-1] > 0)
    return ends - starts, [hit[a:b] - s for s, a, b in zip(starts, *np.searchsorted(hit, [starts, ends]))], items


def without_words(text: bytes, positions: np.ndarray) -> bytes:
    """The text without the words at ``positions``; each run of them leaves one space."""
    spans = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
    for run in runs:
        out.append(text[at : spans[run[0]][0]])
        at = spans[run[-1]][1]
    return b" ".join([*out, text[at:]])


def _slices(texts: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts in runs of about ``limit`` bytes, each with its first row."""
    start, size, run = 0, 0, []
    for row, text in enumerate(texts):
        run.append(text.as_py())
        size += len(run[-1] or b"")
        if size >= limit:
            yield start, run
            start, size, run = row + 1, 0, []
    if run:
        yield start, run


def benchmark_parts(benchmark: DataFrame, n: int, max_words: int) -> Iterator[Ngrams]:
    """The benchmark (``item_id``, ``text``) as n-gram sets of about ``max_words`` words at most.

    Each set is broadcast, so its size is bounded: items of a larger benchmark
    are dealt to several sets. An item is never split.
    """
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // (8 * max_words)))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else items
        yield Ngrams([(r["item_id"], bytes(r["text"])) for r in own.collect()], n)


def mark_hits(docs: DataFrame, benchmark: DataFrame, n: int, max_words: int, keep_text: bool) -> DataFrame:
    """Look for the benchmark in every row of ``docs``.

    Returns ``row`` (the other columns), ``text`` as bytes if ``keep_text``,
    ``n_words``, ``hits`` (positions of words inside a benchmark window) and
    ``items``. A benchmark of several parts is searched for part by part; the
    hits so far travel with their row, and rows are written between parts.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("binary").alias("text")
    )
    schema = (
        T.StructType([*rows.schema.fields])
        .add("n_words", T.LongType())
        .add("hits", T.ArrayType(T.IntegerType()))
        .add("items", T.ArrayType(benchmark.schema["item_id"].dataType))
    )

    def search(rows: DataFrame, grams: Ngrams, keep_text: bool) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(grams)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in _slices(batch.column("text")):
                    part = batch.slice(start, len(texts))
                    n_words, hits, items = scan(texts, shared.value)
                    if "hits" in part.schema.names:
                        hits = [np.union1d(h, old) for h, old in zip(hits, part.column("hits").to_pylist())]
                        items = [own.union(old) for own, old in zip(items, part.column("items").to_pylist())]
                    columns = [
                        part.column("row"),
                        part.column("text") if keep_text else pa.nulls(len(texts), pa.binary()),
                        pa.array(n_words, pa.int64()),
                        pa.array([h.astype(np.int32) for h in hits], pa.list_(pa.int32())),
                        pa.array([list(i) for i in items], pa.list_(item_type)),
                    ]
                    yield pa.record_batch(columns, ["row", "text", "n_words", "hits", "items"])

        return rows.mapInArrow(run, schema)

    last = None
    for grams in benchmark_parts(benchmark, n, max_words):
        if last is not None:
            rows = materialize(search(rows, last, keep_text=True), "benchmark-hits")
        last = grams
    return search(rows, last, keep_text)


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10, max_words: int = 5_000_000) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items`` found.

    A null or empty text has no words and no hits. Repeated rows are scanned
    alike. An item without an id still counts as a hit and is listed as null.
    An empty benchmark finds nothing. Other columns of ``docs`` are not read.
    """
    marked = mark_hits(docs.select("doc_id", "text"), benchmark, n, max_words, keep_text=False)
    return marked.select("row.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), "items")


def _cut_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("text"), batch.column("hits"))
        cut = [without_words(t.as_py(), h.values.to_numpy()) if len(h) else t.as_py() for t, h in rows]
        yield pa.record_batch([batch.column("row"), pa.array(cut, pa.binary())], ["row", "text"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, n: int = 10, remove: str = "documents", max_words: int = 5_000_000
) -> DataFrame:
    """Remove benchmark passages from ``docs``, keeping its columns.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` cuts
    the hit words out of its text and keeps the rest. Documents without a hit,
    null texts included, pass unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    marked = mark_hits(docs, benchmark, n, max_words, keep_text=True)
    if remove == "documents":
        kept = marked.filter(F.size("hits") == 0)
    else:
        kept = marked.select("row", "text", "hits").mapInArrow(_cut_hits, marked.select("row", "text").schema)
    text = F.col("text").cast(docs.schema["text"].dataType).alias("text")
    return kept.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
