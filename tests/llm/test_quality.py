"""Quality rules against a plain Python count, and hand-made boilerplate."""

import re
from collections import Counter

from pyspark.sql import functions as F

from loanlens.llm.quality import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_a_plain_count(documents, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e g h a b c d e", "# * $ %% & | <p>", "w w w w w w w"]
    rows = quality_rules(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == statistics(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_lines_that_many_documents_share_are_cut_but_for_the_first(documents):
    own = [" ".join(a + b for b in "klmnopqrstuv") for a in "abcdef"]
    footer = "All rights reserved 2024"
    texts = [f"{own[i]}\n{footer.replace('4', str(i))}\nlast {own[i][0]}" for i in range(6)]
    rows = {r.doc_id: r for r in quality_rules(documents(texts), min_docs=5).collect()}
    assert rows[0].text == texts[0] and rows[0].n_cut_words == 0
    for i in range(1, 6):
        assert rows[i].text == f"{own[i]}\nlast {own[i][0]}"
        assert rows[i].n_cut_words == 4 and rows[i].kept
    assert all(r.n_cut_words == 0 for r in quality_rules(documents(texts), min_docs=6).collect())


def test_depleted_documents_are_rejected_and_copies_count_once(documents):
    line = " ".join(f"shared{k}" for k in range(12))
    texts = [f"{line}\nrest {letter}" for letter in "abcd"]
    rows = {r.doc_id: r.kept for r in quality_rules(documents(texts), min_docs=3).collect()}
    assert rows == {0: True, 1: False, 2: False, 3: False}
    copies = quality_rules(documents([line] * 9), min_docs=3).collect()
    assert all(r.kept for r in copies)


def test_repeated_rows_clashing_columns_and_empty_tables(documents):
    text = "ten words are just enough for a text to pass"
    docs = documents([(7, text), (7, text), (None, text)]).withColumn("kept", F.lit("mine"))
    assert [r.kept for r in quality_rules(docs).collect()] == [True] * 3
    assert quality_rules(documents([])).count() == 0


def test_the_limit_grows_with_the_source(documents):
    """A line in a tenth of the texts is treated alike in one large source and in its four parts."""
    names = ["".join("abcdefghij"[int(d)] for d in str(i)) for i in range(400)]
    own = [" ".join(name + letter for letter in "klmnopqrstuv") for name in names]
    texts = [(i, text + ("\nread more here" if i % 10 == 0 else "")) for i, text in enumerate(own)]
    parts = [documents(texts[k::4], source=f"s{k}") for k in range(4)]
    split = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    whole = documents(texts)
    for share, want in ((0.3, 0), (0.05, 1)):
        cut = [quality_rules(t, max_share=share, min_docs=3).filter("n_cut_words > 0").count() for t in (whole, split)]
        assert cut == ([39, 38] if want else [0, 0])
