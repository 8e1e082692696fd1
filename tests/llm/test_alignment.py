"""Token alignment against a byte-by-byte version that expands every pair."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanlens.llm.alignment import align_tokens, common_ends, diagonal_cuts


def plain(texts):
    """Groups and links of every text, by walking over the bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out = []
    for text in texts:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False)
        b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text or "")]
        if not text or b"".join(x for _, x in b) != whole.encode():
            out.append([])
            continue
        letters = {v: k for k, v in byte_letters().items()}
        sizes_a = [len([letters[c] for c in first.id_to_token(k)]) for k in a.ids]
        ends_a, ends_b = np.cumsum(sizes_a).tolist(), np.cumsum([len(x) for _, x in b]).tolist()
        groups, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(([k for k, e in zip(a.ids, ends_a) if last < e <= end], [k for (k, _), e in zip(b, ends_b) if last < e <= end]))
            last = end
        out.append(groups)
    return out


def byte_letters():
    """Letters that stand for bytes in the first tokenizer's vocabulary: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


def test_agrees_with_walking_over_the_bytes(documents, odd_texts):
    texts = [t if t is None or len(t) < 3000 else t[:3000] for t in odd_texts]
    texts += ["<|endoftext|> and <s>", "has ▁ inside", "  two spaces\n\n", "naïve café 語語 🐍🐍", "unbelievable unbelievable tokenization", "=" * 501]
    want = plain(texts)
    holding, linked = Counter(), []
    for groups in want:
        linked.append(Counter((a, b) for left, right in groups for a in left for b in right))
        holding.update(linked[-1].keys())
    highest = defaultdict(int)
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    for block in (1, 150, 10**6):
        rows = align_tokens(documents(texts).withColumnRenamed("lang", "groups"), block_tokens=block).orderBy("doc_id").collect()
        assert len(rows) == len(texts)
        for row, groups, pairs in zip(rows, want, linked):
            assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
            assert row.n_links == pairs.total()
            assert row.n_best == sum(n for p, n in pairs.items() if holding[p] == highest[p[0]])
            assert row.count_sum == sum(n * holding[p] for p, n in pairs.items())
    assert align_tokens(documents([])).count() == 0


@pytest.mark.parametrize("step", [1, 2, 7, 1000])
def test_common_ends_in_pieces_of_any_size(step):
    rng = np.random.default_rng(step)
    for n_a, n_b in ((0, 0), (0, 5), (5, 0), (1, 1), (40, 300), (300, 300)):
        a, b = (np.sort(rng.choice(500, n, replace=False)) for n in (n_a, n_b))
        both = np.intersect1d(a, b)
        got_a, got_b = common_ends(a, b, step)
        assert got_a.tolist() == np.searchsorted(a, both, "right").tolist()
        assert got_b.tolist() == np.searchsorted(b, both, "right").tolist()
        cuts_a, cuts_b = diagonal_cuts(a, b, step)
        assert set(np.diff(cuts_a + cuts_b)[:-1]) <= {step}


def test_long_runs_that_never_meet(documents):
    row = align_tokens(documents(["=" * 60_000 + "x"])).first()
    assert row.n_links >= row.n_groups and row.n_a > 900
