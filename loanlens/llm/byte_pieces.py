"""Byte-level byte-pair encoding by a sentencepiece model made from a rank file.

A rank file lists byte strings by merge order. Every byte is given a letter of
its own, so each byte string becomes a piece of text; scored by its negative
rank, the pieces form a sentencepiece model that merges in the order of the
ranks. Texts are split into words and runs of other characters first, each of
which is encoded on its own, and ids are turned back into bytes by the inverse
mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tokens import PATTERN

RANKS = "byte_bpe_multi_50k.tiktoken"

# Byte b is written as the letter U+0100 + b.
FIRST_LETTER = 0x100
LETTERS = {b: chr(FIRST_LETTER + b) for b in range(256)}

# Field numbers and values of sentencepiece's model format.
PIECE, TEXT, SCORE, KIND, UNKNOWN = 1, 1, 2, 3, 2
TRAINER, MODEL_TYPE, BPE, UNK_ID, BOS_ID, EOS_ID, PAD_ID = 2, 3, 2, 40, 41, 42, 43
NORMALIZER, NAME, DUMMY_PREFIX, DROP_SPACES, ESCAPE_SPACES = 3, 1, 3, 4, 5

CACHED = 300_000


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value % 2**64)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def model_bytes(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model of a vocabulary; piece ``k`` is the byte string of rank ``k``.

    Ranks run from 0 without gaps. The unknown piece that the format asks for
    comes last; no text reaches it, as every byte has a piece.
    """
    listed = sorted(ranks, key=ranks.__getitem__)
    if [ranks[p] for p in listed] != list(range(len(listed))) or not all(bytes([b]) in ranks for b in range(256)):
        raise ValueError("ranks must run from 0 without gaps and hold every single byte")
    pieces = [
        _field(TEXT, p.decode("latin-1").translate(LETTERS).encode()) + _field(SCORE, float(-k)) for k, p in enumerate(listed)
    ]
    pieces.append(_field(TEXT, b"<unk>") + _field(KIND, UNKNOWN))
    trainer = _field(MODEL_TYPE, BPE) + _field(UNK_ID, len(listed)) + b"".join(_field(f, -1) for f in (BOS_ID, EOS_ID, PAD_ID))
    plain = _field(NAME, b"identity") + b"".join(_field(f, 0) for f in (DUMMY_PREFIX, DROP_SPACES, ESCAPE_SPACES))
    return b"".join(_field(PIECE, p) for p in pieces) + _field(TRAINER, trainer) + _field(NORMALIZER, plain)


@lru_cache(maxsize=1)
def _newer_characters() -> frozenset[str]:
    """Letters and digits of later Unicode versions than the one the vocabulary's texts are split by."""
    import regex
    import tiktoken

    splitter = tiktoken.Encoding(
        "letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000)))))
    return frozenset(known).difference(splitter.decode(splitter.encode_ordinary("".join(known))))


class BytePieces:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str):
        import regex
        import sentencepiece

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(ranks))
        self.bytes = [
            bytes(ord(c) - FIRST_LETTER for c in self.model.id_to_piece(k)) for k in range(self.model.get_piece_size() - 1)
        ]
        self.pattern = regex.compile(PATTERN)
        # U+0378 is no letter, digit or space in any version.
        self.newer = {ord(c): "͸" for c in _newer_characters()}  # a code point that is no letter, digit or space
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The parts of ``text`` that are encoded each on its own."""
        if text.isascii() or self.newer.keys().isdisjoint(map(ord, set(text))):
            return self.pattern.findall(text)
        return [text[slice(*m.span())] for m in self.pattern.finditer(text.translate(self.newer))]

    def encode(self, text: str) -> np.ndarray:
        """Ids of all parts of ``text``; those of parts seen before are kept."""
        parts = self.split(text)
        if len(self.known) > CACHED:
            self.known.clear()
        new = [p for p in set(parts) if p not in self.known]
        written = [p.encode().decode("latin-1").translate(LETTERS) for p in new]
        self.known.update((p, np.array(ids, np.int32).tobytes()) for p, ids in zip(new, self.model.encode(written, num_threads=1)))
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


@lru_cache(maxsize=1)
def byte_pieces(path: str) -> BytePieces:
    """The encoder of a rank file, built once per Python process."""
    return BytePieces(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = byte_pieces(path).encode
    for batch in batches:
        ids = [encode(text.as_py() or "") for text in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    decode = byte_pieces(path).decode
    for batch in batches:
        texts = [decode(ids.values.to_numpy() if ids.is_valid else ()) for ids in batch.column("ids")]
        columns = [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, an array of the ranks.

    A null or empty text has no ids. Repeated rows are encoded each, an empty
    table gives no rows, and columns other than ``doc_id`` and ``text`` are not
    read. ``ranks`` is a rank file that every executor can open.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_encode, path=ranks or default_ranks()), f"doc_id {kind}, ids array<int>"
    )


def decode_texts(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the rows of :func:`encode_texts`.

    Missing or empty ids give no bytes.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, path=ranks or default_ranks()), f"doc_id {kind}, ids array<int>, decoded binary"
    )
