"""Removed bytes against a dictionary of every string seen, and the transform's intervals."""

import random

import numpy as np
import pyarrow as pa

from loanlens.llm import repeats
from loanlens.llm.repeats import by_shard_size, equal_prefixes, remove_repeats


def brute(texts, length):
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        cover = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                cover[i : i + length] = True
            seen.add(data[i : i + length])
        kept = bytes(b for b, c in zip(data, cover) if not c)
        out[doc] = (len(data), int(cover.sum()), int((np.diff(cover.astype(int), prepend=0) == 1).sum()), kept)
    return out


def test_intervals_hold_equal_strings():
    rng = np.random.default_rng(4)
    for length in (2, 5, 9):
        text = np.r_[rng.integers(97, 99, 300), np.zeros(length)].astype(np.uint8)
        equal = equal_prefixes(text, length)
        names = {}
        for i in range(300 - length + 1):
            assert names.setdefault(text[i : i + length].tobytes(), equal[i]) == equal[i]
        assert len(set(names.values())) == len(names)


def test_a_large_batch_goes_through_the_transform_in_parts(monkeypatch):
    texts = [bytes([65 + n % 26]) * 6 + str(n).encode() for n in range(100)]
    columns = [pa.array(np.repeat(np.arange(100), 2)), pa.array(np.arange(200)), pa.array(np.zeros(200, np.int64))]
    batch = pa.record_batch([*columns, pa.array([t for t in texts for _ in range(2)])], ["shard", "doc_id", "start", "text"])
    sizes = []
    monkeypatch.setattr(repeats, "equal_prefixes", lambda text, length: sizes.append(len(text)) or equal_prefixes(text, length))
    found = [row["doc_id"] for part in repeats._find_repeats(iter([batch]), 6, part=20) for row in part.to_pylist()]
    assert set(range(1, 200, 2)) <= set(found)
    assert max(sizes) <= 22 * 8 + 6


def test_removed_bytes_match_a_plain_search(documents, odd_texts):
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdé \n", k=rng.choice([70, 100, 130, 400]))) for _ in range(12)]
    texts = dict(enumerate([*odd_texts, "ab" * 150, "z" * 99, "z" * 100, "z" * 101]))
    for doc in range(50, 110):
        parts = [rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randrange(5))]
        texts[doc] = "".join(p + "".join(rng.choices("xyzw", k=rng.randrange(30))) for p in parts)
    rows = remove_repeats(documents(list(texts.items())).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == brute(texts, 100)


def test_repeated_rows_missing_ids_and_empty_tables(documents):
    text = "".join(random.Random(2).choices("abcdefgh", k=150))
    rows = remove_repeats(documents([(3, text), (3, text), (4, text), (None, text)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("3", 0), ("3", 0), ("4", 150), ("None", 0)]
    assert remove_repeats(documents([])).count() == 0


def test_a_passage_in_many_texts_is_split(spark, documents):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=250))
    own = lambda: "".join(rng.choices("stuvwxyz", k=rng.randrange(60, 120)))
    texts = {doc: own() + passage + own() for doc in range(120)}
    rows = remove_repeats(documents(list(texts.items())).repartition(4), most=10).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == brute(texts, 100)

    fragments = spark.createDataFrame([(1,)] * 11 + [(2,)] * 10 + [(3,)], "shard long")
    bounded, large = by_shard_size(fragments, 10)
    assert [r.shard for r in bounded.collect()] == [2] * 10 and [r.shard for r in large.collect()] == [1] * 11
