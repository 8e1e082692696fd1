"""Fingerprints from their definition, trees and groups against all pairs."""

import re

import numpy as np
import xxhash

from loanlens.llm.components import connected_components
from loanlens.llm.simhash import drop_near_duplicates, near_links, simhash_groups, tree_links


def components(nodes, pairs):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def clusters(rng, n):
    """Fingerprints a few bits around some centres."""
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    out = {int(rng.choice(centres)) ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 9)))) for _ in range(n)}
    return np.array(list(out), np.uint64)


def near(prints, radius):
    pairs = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= radius)
    return pairs[pairs[:, 0] < pairs[:, 1]].tolist()


def test_trees_group_what_all_pairs_group():
    for seed in range(20):
        prints = clusters(np.random.default_rng(seed), 250)
        a, b = tree_links(np.zeros(len(prints), np.int64), prints, 4)
        every = range(len(prints))
        assert components(every, list(zip(a.tolist(), b.tolist()))) == components(every, near(prints, 4))


def test_shards_lose_no_link_even_when_split(spark):
    prints = clusters(np.random.default_rng(5), 400)
    signed = prints.view(np.int64).tolist()
    want = components(signed, [(signed[a], signed[b]) for a, b in near(prints, 4)])
    links = near_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4, tree_size=20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == want


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found[60] == 0 and found[139] == 100 and found[201] == 200
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def simple_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_documents(documents, odd_texts):
    base = " ".join(f"word{k}" for k in range(400))
    texts = [*odd_texts, base, base.replace("word399", "other"), base.upper()]
    rows = {r.doc_id: r for r in simhash_groups(documents(texts)).collect()}
    prints = [simple_print(t) for t in texts]
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == dict(enumerate(prints))
    want = components(range(len(texts)), near(np.array(prints, np.uint64), 4))
    assert {i: r.component_id for i, r in rows.items()} == want
    left = {r.doc_id for r in drop_near_duplicates(documents(texts)).collect()}
    assert left == set(want.values())


def test_repeated_rows_and_missing_ids(documents):
    docs = documents([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (9, "a b c d e")])
    assert {r.component_id for r in simhash_groups(docs).collect()} == {5}
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(docs).collect()) == ["5", "None"]
    assert simhash_groups(documents([])).count() == 0
