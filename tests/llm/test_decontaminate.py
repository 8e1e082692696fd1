"""Benchmark passages against a window-by-window search in plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from loanlens.llm.decontaminate import decontaminate, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, n):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, passage in items:
        own = WORD.findall(lower(passage))
        size = min(n, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[k : k + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def case(odd_texts):
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "d3lta", "Éa", "zeta"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12, 14, 20])))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "..."), (53, odd_texts[9]), (54, odd_texts[9])]
    texts = list(odd_texts)
    for _ in range(40):
        part = rng.choice(items[:12])[1].split()
        start = rng.randrange(len(part))
        texts.append(", ".join(rng.choices(words, k=5) + part[start:] + rng.choices(words, k=5)))
    return texts, items


def test_hits_match_a_plain_search(spark, documents, case):
    texts, items = case
    rows = find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string"), n=10).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, sorted(r["items"])) == brute(texts[r.doc_id], items, 10)


def test_removal_keeps_clean_documents_and_cuts_spans(spark, documents):
    passage = " ".join(f"q{k}" for k in range(12))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    texts = ["clean text", f"Before this: {passage.upper()}! After.", None]
    left = {r.doc_id: r.text for r in decontaminate(documents(texts), bench).collect()}
    assert left == {0: "clean text", 2: None}
    cut = {r.doc_id: r.text for r in decontaminate(documents(texts), bench, remove="spans").collect()}
    assert cut == {0: "clean text", 1: "Before this:  ! After.", 2: None}
    assert find_contamination(documents([]), bench).count() == 0
    assert decontaminate(documents(texts), bench.limit(0)).count() == 3


def test_a_large_benchmark_is_searched_for_in_parts(spark, documents, case):
    texts, items = case
    docs, bench = documents(texts).withColumn("hits", F.lit(1)).withColumn("my row", F.lit("x")), spark.createDataFrame(items, "item_id long, text string")
    size = sum(len((t or "").encode()) for _, t in items)
    for r in find_contamination(docs, bench, n=10, max_words=size // 8 // 2).collect():
        assert (r.n_words, r.n_hit, sorted(r["items"])) == brute(texts[r.doc_id], items, 10)
    for remove in ("documents", "spans"):
        whole, parts = (
            sorted(decontaminate(docs, bench, remove=remove, max_words=m).collect(), key=lambda r: r.doc_id)
            for m in (5_000_000, size // 8 // 2)
        )
        assert whole == parts
