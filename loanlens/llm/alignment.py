"""Alignment of two tokenizers' tokens, and how often token pairs belong together.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, a group ends; the tokens of a group stand for the same text and are
linked pairwise. Finding the common ends is a merge of two sorted lists, which
binary searches along its diagonals divide into pieces of equal work.

Texts are laid out in blocks, each with its own list of token pairs. Counts of
pairs over the corpus are joined to the blocks' lists, so a pair that stands in
every document costs one row per block.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanlens.llm.tokens import encode, encoding, ranks_path
from loanlens.sources.store import materialize

PIECES = "piece_bpe_32k.model"
PIECE = 65_536
# A pair of ids as one number: the first one's times this, and the second.
SECOND = 1 << 20


def diagonal_cuts(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that cut the merge of two sorted lists into runs of ``step`` elements.

    Returns for every cut how many elements of ``a`` and of ``b`` lie before it,
    the first and the last cut included; of equal elements ``a``'s comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, step), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        before = a[middle] <= b[diagonal[open_] - 1 - middle]
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of ``a`` and ``b`` lie up to each value that stands in both.

    The lists rise strictly. Every piece of the merge is worked on by itself
    and reports the values that close in it; a group left open at its end is
    closed by a later piece.
    """
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cuts_a, cuts_b = diagonal_cuts(a, b, step)
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        # An equal element of a may be the last one before this piece.
        first = max(a0 - 1, 0)
        at = first + np.searchsorted(a[first:a1], b[b0:b1], "right")
        shared = np.flatnonzero((at > 0) & (a[at - 1] == b[b0:b1])) if a1 else found_a[0]
        found_a.append(at[shared])
        found_b.append(b0 + shared + 1)
    return np.concatenate(found_a), np.concatenate(found_b)


class TokenBytes:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece

        self.ranks = ranks_path(folder)
        first = encoding(self.ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.second.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]
        self.size_a = np.array([len(first.decode_single_token_bytes(k)) for k in range(first.n_vocab)])
        self.size_b = np.array([len(x) for x in self.bytes])
        self.written = [f"{k}{mark}" for k in range(max(len(self.size_a), len(names))) for mark in ",|;"]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and ``text`` by both; none where the second one changes the text."""
        if text:
            b = self.second.encode(text)
            if b"".join(map(self.bytes.__getitem__, b)) == b" " + text.encode():
                return np.frombuffer(encode(" " + text, self.ranks), np.uint16).astype(np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def token_bytes(folder: str) -> TokenBytes:
    return TokenBytes(folder)


def _distinct_in_groups(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of occurrences of every id in every group, group by group."""
    keys, n = np.unique(group * SECOND + ids, return_counts=True)
    return keys // SECOND, keys % SECOND, n


def links(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, pair of ids and number of links for every two ids that share a group.

    ``ends_a`` and ``ends_b`` count the tokens up to each group's end. Equal ids
    of a group are taken together first, so a long run of one token whose ends
    never meet stays small.
    """
    groups = np.arange(len(ends_a))
    group_a, a, n_a = _distinct_in_groups(a, np.repeat(groups, np.diff(ends_a, prepend=0)))
    group_b, b, n_b = _distinct_in_groups(b, np.repeat(groups, np.diff(ends_b, prepend=0)))
    width = np.bincount(group_b, minlength=len(groups))
    start = np.cumsum(width) - width
    times = width[group_a]
    left = np.repeat(np.arange(len(a)), times)
    right = start[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    return group_a[left], a[left] * SECOND + b[right], n_a[left] * n_b[right]


def _aligned_block(tokens: TokenBytes, pairs_of_ids: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, object]:
    """Groups and linked pairs of a run of documents."""
    n_a, n_b = (np.array([len(p[k]) for p in pairs_of_ids]) for k in (0, 1))
    a, b = (np.concatenate([p[k] for p in pairs_of_ids]) for k in (0, 1))
    # Every document's last tokens end together, so no group reaches into the next one.
    ends_a, ends_b = common_ends(np.cumsum(tokens.size_a[a]), np.cumsum(tokens.size_b[b]))
    doc = np.searchsorted(np.cumsum(n_a), ends_a)

    # Ids in reading order, group by group, each with the mark that follows it.
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[ends_a - 1], mark_b[ends_b - 1] = 1, 2
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(np.append(0, ends_b)[: len(ends_b)], np.diff(ends_a, prepend=0))] = a * 3 + mark_a
    order[np.arange(len(b)) + np.repeat(ends_a, np.diff(ends_b, prepend=0))] = b * 3 + mark_b
    cuts = np.append(0, np.cumsum(n_a + n_b))
    text = ["".join(map(tokens.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(cuts, cuts[1:])]

    group, pair, n = links(a, b, ends_a, ends_b)
    listed, at = np.unique(pair, return_inverse=True)
    keys, inverse = np.unique(doc[group] * len(listed) + at, return_inverse=True)
    n = np.bincount(inverse, n).astype(np.int64)
    doc_of, at = keys // max(len(listed), 1), keys % max(len(listed), 1)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": np.bincount(doc, minlength=len(n_a)),
        "groups": text,
        "pairs": listed,
        "docs": np.bincount(at, minlength=len(listed)),
        "n_pairs": np.bincount(doc_of, minlength=len(n_a)),
        "at": at.astype(np.int32).tobytes(),
        "n": n.astype(np.int64).tobytes(),
    }


BLOCK_TYPES = {
    "n_a": "array<bigint>",
    "n_b": "array<bigint>",
    "n_groups": "array<bigint>",
    "groups": "array<string>",
    "pairs": "array<bigint>",
    "docs": "array<bigint>",
    "n_pairs": "array<bigint>",
    "at": "binary",
    "n": "binary",
}
ARROW = {"array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "binary": pa.binary()}


def _blocks(batches: Iterator[pa.RecordBatch], folder: str, id_type: pa.DataType, size: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    tokens, block = token_bytes(folder), TaskContext.get().partitionId() << 32
    ids, encoded, held = [], [], 0

    def flush() -> pa.RecordBatch:
        columns = _aligned_block(tokens, encoded)
        arrays = [pa.array([columns[c]], ARROW[kind]) for c, kind in BLOCK_TYPES.items()]
        return pa.record_batch([pa.array([block]), pa.array([ids], pa.list_(id_type)), *arrays], ["block", "ids", *BLOCK_TYPES])

    for batch in batches:
        for doc, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc.as_py())
            encoded.append(tokens.encode(text.as_py()))
            held += len(encoded[-1][0]) + 1
            if held >= size:
                yield flush()
                ids, encoded, held, block = [], [], 0, block + 1
    if ids:
        yield flush()


def _summed(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Per document: links, links of a best pair and the sum of their pairs' counts."""
    for batch in batches:
        for row in range(batch.num_rows):
            col = {name: batch.column(name)[row] for name in batch.schema.names}
            count, best = ((col[c].values.to_numpy(zero_copy_only=False) if col[c].is_valid else np.zeros(0)) for c in ("count", "best"))
            at, n = np.frombuffer(col["at"].as_py(), np.int32), np.frombuffer(col["n"].as_py(), np.int64)
            n_pairs = col["n_pairs"].values.to_numpy()
            doc = np.repeat(np.arange(len(n_pairs)), n_pairs)
            sums = np.zeros((3, len(n_pairs)), np.int64)
            for total, values in zip(sums, (n, n * best[at], n * count[at])):
                np.add.at(total, doc, values.astype(np.int64))
            known = [col[c].values for c in ("n_a", "n_b", "n_groups")]
            yield pa.record_batch(
                [pa.array(col["ids"].as_py(), id_type), *known, *map(pa.array, sums), col["groups"].values],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )


def align_tokens(
    docs: DataFrame,
    tokenizers: str | None = None,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """How the tokens of two tokenizers line up in every whole text of ``docs``.

    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``: tokens,
    groups and linked pairs of tokens; ``n_best``: links whose pair of ids is
    linked in more documents than any other pair with the same first id, or as
    many; ``count_sum``: over all links, the number of documents that link the
    same ids; and ``groups``, the ids written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the second tokenizer does not give
    back unchanged, have no tokens: their counts are 0, their groups ``''``.
    Repeated rows count each. An empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are not read. ``keep_groups`` is applied to every
    document's groups before they are stored, for callers who need less than
    the full text. ``tokenizers`` is a folder with both tokenizers' files, by
    default the one that TOKENIZER_DIR names.
    """
    id_type, id_name = to_arrow_type(docs.schema["doc_id"].dataType), docs.schema["doc_id"].dataType.simpleString()
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    columns = ", ".join(f"{c} {kind}" for c, kind in BLOCK_TYPES.items())
    blocks = materialize(
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(
            partial(_blocks, folder=folder, id_type=id_type, size=block_tokens), f"block bigint, ids array<{id_name}>, {columns}"
        )
        .withColumn("groups", F.transform("groups", keep_groups)),
        "token-blocks",
        compression="zstd",
    )
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs")
    )
    counts = materialize(listed.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    first = F.floor(F.col("pair") / SECOND).alias("first")
    highest = counts.groupBy(first).agg(F.max("count").alias("highest"))
    judged = counts.select("*", first).join(highest, "first").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    found = (
        listed.drop("docs")
        .join(judged, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("found"))
        .select("block", F.col("found.count").alias("count"), F.col("found.best").alias("best"))
    )
    return (
        blocks.drop("pairs", "docs")
        .join(found, "block", "left")
        .mapInArrow(
            partial(_summed, id_type=id_type),
            f"doc_id {id_name}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string",
        )
    )
