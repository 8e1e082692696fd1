"""Line groups against all pairs of small invented lines."""

import random

from loanlens.llm.fuzzy_lines import drop_fuzzy_lines, fuzzy_line_groups, shingle_sets


def shingles(line):
    return {(line + "\0" * 6)[i : i + 7] for i in range(len(line))}


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_groups_match_all_pairs(documents, odd_texts):
    rng = random.Random(8)
    bases = ["".join(rng.choices("abcdefghij klmno", k=rng.choice([40, 90, 300]))) for _ in range(25)]
    texts = list(odd_texts)
    for _ in range(60):
        made = []
        for base in rng.sample(bases, 3):
            at = rng.randrange(len(base))
            made.append(base[:at] + rng.choice(["", "XY", "long insertion here"]) + base[at:])
        texts.append("\n".join(made))
    lines = {}
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            if norm := " ".join(line.lower().split()):
                lines[doc, number] = norm
    places = sorted(lines)
    label = {p: p for p in places}
    for i, p in enumerate(places):
        for q in places[:i]:
            if label[p] != label[q] and similarity(lines[p], lines[q]) >= 0.8:
                low, high = sorted((label[p], label[q]))
                label = {k: low if v == high else v for k, v in label.items()}
    rows = fuzzy_line_groups(documents(texts), shard_size=20).collect()
    assert sorted((r.doc_id, r.line) for r in rows) == places
    first = {r.group: (r.doc_id, r.line) for r in rows if r.kept}
    assert {(r.doc_id, r.line): first[r.group] for r in rows} == label


def test_one_line_of_each_group_stays(documents):
    line = "please share this article with all of your friends today and read the next one tomorrow"
    docs = documents([f"intro\n{line}", f"{line}!\nother words", None])
    assert {r.doc_id: r.text for r in drop_fuzzy_lines(docs).collect()} == {0: f"intro\n{line}", 1: "other words", 2: None}
    assert fuzzy_line_groups(documents([])).count() == 0


def test_hashed_sets_have_the_sizes_of_plain_ones():
    rng = random.Random(9)
    lines = ["".join(rng.choices("ab é🐍", k=rng.choice([1, 5, 30, 2000]))) for _ in range(200)] + ["x", "x" * 500]
    sets = shingle_sets(lines)
    assert [len(s) for s in sets] == [len(shingles(x)) for x in lines]
    for a, b in zip(range(200), range(1, 201)):
        assert len(set(sets[a]) & set(sets[b])) == len(shingles(lines[a]) & shingles(lines[b]))
    assert shingle_sets([]) == []


def test_repeated_rows_share_their_fate(documents):
    line = "please share this article with all of your friends today and read the next one tomorrow"
    repeated = [(1, line), (1, line), (2, line + "!")]
    assert sorted((r.doc_id, r.kept) for r in fuzzy_line_groups(documents(repeated)).collect()) == [(1, True), (1, True), (2, False)]
    earlier = [(None, line), *repeated]
    assert [r.doc_id for r in fuzzy_line_groups(documents(earlier)).filter("kept").collect()] == [None]
