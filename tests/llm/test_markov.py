"""The hidden Markov model against sums over all state paths, and on held-out texts."""

import itertools
import math
import random
from binascii import crc32
from collections import Counter

import numpy as np
import pytest

from loanlens.llm.markov import SYMBOLS, expected_counts, first_model, log_likelihood, score_texts


def every_path(model, symbols):
    states = range(len(model.start))
    for path in itertools.product(states, repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for t in range(1, len(symbols)):
            p *= model.move[path[t - 1], path[t]] * model.emit[symbols[t], path[t]]
        yield path, p


def test_recursions_equal_sums_over_paths():
    counts = np.zeros(SYMBOLS)
    counts[:5] = [3, 9, 4, 1, 7]
    model = first_model(counts, 3, seed=1)
    texts = [np.array(x, np.uint16) for x in ([1, 4, 2, 0], [0], [3, 3, 1, 2, 4, 0])]
    lengths, symbols = np.array([len(t) for t in texts]), np.concatenate(texts)
    want = [math.log10(sum(p for _, p in every_path(model, t))) for t in texts]
    assert log_likelihood(model, symbols, lengths) == pytest.approx(want)
    expected = np.zeros((SYMBOLS + 4, 3))
    for text in texts:
        total = sum(p for _, p in every_path(model, text))
        for path, p in every_path(model, text):
            expected[-1, path[0]] += p / total
            for t, state in enumerate(path):
                expected[text[t], state] += p / total
                if t:
                    expected[SYMBOLS + path[t - 1], state] += p / total
    assert expected_counts(model, symbols, lengths) == pytest.approx(expected)


def test_scores(documents, odd_texts):
    rng = random.Random(5)
    tongues = [[f"{a}{b}" for b in range(60)] for a in ("le", "der", "the")]
    texts = [*odd_texts, *[" ".join(rng.choices(rng.choice(tongues), k=80)) for _ in range(300)]]
    rows = {r.doc_id: r for r in score_texts(documents(texts), block_tokens=3000).collect()}
    assert sorted(rows) == list(range(len(texts)))
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    held = [crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(words, held) if not out for w in own)
    n = sum(counts.values())
    for i, own in enumerate(words):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(own), n)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own))
    unseen = [r for i, r in rows.items() if r.held_out and i >= len(odd_texts)]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert score_texts(documents([])).count() == 0
    assert score_texts(documents([(None, "a b"), (None, "a b"), (None, None)])).count() == 3
