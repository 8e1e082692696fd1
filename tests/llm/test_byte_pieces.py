"""Token ids against the public encoder of the same rank file."""

import base64
import random

import pytest
import tiktoken

from loanlens.llm.byte_pieces import byte_pieces, decode_texts, default_ranks, encode_texts, model_bytes
from loanlens.llm.tokens import PATTERN


@pytest.fixture(scope="module")
def public():
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_every_text_encodes_alike_and_comes_back(documents, odd_texts, public):
    texts = [*odd_texts, "a " * 30_000 + "end", "<unk> <|endoftext|> ▁▁", "ab" * 40_000]
    rows = decode_texts(encode_texts(documents(texts).withColumnRenamed("lang", "ids"))).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.ids == public.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert decode_texts(encode_texts(documents([]))).count() == 0


def test_characters_from_every_plane(public):
    encoder, rng = byte_pieces(default_ranks()), random.Random(5)
    common = ["th", "a", " ", "  ", "\n", "'s", "'LL", "1", "==", "é", "語", "\x00", "\x1c", " ", "\U0003fc27"]
    for _ in range(3000):
        text = "".join(
            rng.choice([rng.choice(common), chr(rng.randrange(0xD800)), chr(rng.randrange(0xE000, 0x110000))])
            for _ in range(rng.randrange(30))
        )
        assert encoder.encode(text).tolist() == public.encode_ordinary(text)


def test_ranks_must_be_whole():
    with pytest.raises(ValueError):
        model_bytes({bytes([b]): b for b in range(255)})
    with pytest.raises(ValueError):
        model_bytes({bytes([b]): b + 1 for b in range(256)})
