"""Byte-pair token ids of whole texts, from a public rank file."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 50256


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=1)
def encoding(path: str):
    """The encoding of a rank file, loaded once per Python process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(text: str | None, path: str) -> array:
    """Token ids of ``text`` as 16-bit numbers; none for a null text."""
    return array("H", encoding(path).encode_ordinary(text or ""))


def _measure(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        lengths = pa.array([len(encode(t.as_py(), path)) for t in batch.column(at)], pa.int64())
        yield batch.set_column(at, "n_tokens", lengths)


def with_token_counts(table: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``table`` with its column ``text`` replaced by the number of its tokens, ``n_tokens``."""
    fields = [T.StructField("n_tokens", T.LongType()) if f.name == "text" else f for f in table.schema]
    texts = table.withColumn("text", F.col("text").cast("string"))
    return texts.mapInArrow(partial(_measure, path=tokenizer or ranks_path()), T.StructType(fields))
