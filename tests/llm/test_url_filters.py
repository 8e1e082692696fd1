"""Url rules by hand and the spread of trust against a dense matrix."""

import numpy as np
import pytest

from loanlens.llm.url_filters import judge_urls, spread

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_wins(spark):
    urls = {
        "http://Example.COM/en/a": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://other.com/x?u=http://a.net/es/": ("other.com", "/x", "com/", "allow"),
        "http://notexample.com#/en/": ("notexample.com", "", None, "allow"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.org": ("a.org", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = '<a href="http://{}/es/x">x</a>'.format
    pages = [
        (1, "http://spam.net/es/", None),
        (2, "http://farm.org/", link("spam.net")),
        (3, "http://good.com/", link("friend.org")),
        (4, "http://friend.org/", "<p>no link</p>"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in judge_urls(table, RULES).collect()}
    assert rows[2].verdict == "block" and rows[2].trust == 0
    assert rows[4].verdict == "allow" and rows[4].trust > 0.4


def test_hosts_are_judged_by_their_domain_however_many_siblings(spark):
    for siblings in (3, 40):
        urls = [f"http://h{i}.bad.net/es/" for i in range(siblings)] + [f"http://h{i}.fine.net/de/" for i in range(siblings)]
        urls += ["http://new.bad.net/de/", "http://new.fine.net/de/", "http://new.fine.net/de/", "http://h0.fine.net/es/"]
        table = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
        rows = judge_urls(table, RULES).filter("host like 'new.%'").collect()
        assert {(r.host, r.verdict) for r in rows} == {("new.bad.net", "block"), ("new.fine.net", "allow")}
        assert len(rows) == 3 and all(0 <= r.distrust <= 1 for r in rows)


def test_spread_equals_the_matrix_solution(spark):
    rng = np.random.default_rng(0)
    n, names = 12, [f"h{i:02d}" for i in range(12)]
    links = sorted({(int(a), int(b)) for a, b in rng.integers(0, n, (30, 2)) if a != b and a > 1})
    seeds = rng.random(n)
    step = np.zeros((n, n))
    for a, b in links:
        step[b, a] = 1 / sum(x == a for x, _ in links)
    for a in set(range(n)) - {a for a, _ in links}:
        step[a, a] = 1
    want = 0.15 * np.linalg.solve(np.eye(n) - 0.85 * step, seeds)
    got = spread(
        spark.createDataFrame([("k", h, float(s)) for h, s in zip(names, seeds)], "kind string, host string, score double"),
        spark.createDataFrame([("k", names[a], names[b]) for a, b in links], "kind string, a string, b string"),
        tolerance=1e-5,
    )
    got = {r.host: r.score for r in got.collect()}
    assert [got[h] for h in names] == pytest.approx(want.tolist(), abs=1e-3)
