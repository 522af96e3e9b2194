"""URL rules against a plain reading, and mined combinations against a full search."""

from __future__ import annotations

import itertools
import random
import re
from urllib.parse import urlsplit

from faultlens.llm import url_filter


def judge(spark, rows, mined):
    table = spark.createDataFrame([(i, u, "x") for i, u in rows], "page_id long, url string, host string")
    return {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, mined).collect()}


def test_rules(spark):
    none = spark.createDataFrame([], "token string, antecedent array<array<string>>")
    cases = [
        (1, "http://A.ORG/x?y", "a.org", "/x", "org/", "allow"),
        (2, "http://www.example.org/es/1", "www.example.org", "/es/1", "example.org/es/", "block"),
        (3, "http://example.org/en/17#a/b", "example.org", "/en/17", "example.org/en/1", "block"),
        (4, "http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        (5, "ftp://É.com/de/://x.org/", "É.com", "/de/://x.org/", "com/de/", "block"),
        (6, "http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        (7, "http://a.org", "a.org", "", None, "allow"),
        (8, "a.org/x", "", "", None, "allow"),
        (9, None, "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (11, "http://b.net?u=http://a.org/", "b.net", "", None, "allow"),
        (None, "http://b.net/\nx", "b.net", "/\nx", None, "allow"),
    ]
    assert judge(spark, [c[:2] for c in cases] + [cases[0][:2]], none) == {(i, *rest) for i, _, *rest in cases}
    assert judge(spark, [], none) == set()


def test_mined_combinations(spark):
    hosts = ["red.casino.net", "blue.casino.net", "red.shop.net", "blue.shop.net"]
    urls = [f"http://{hosts[i % 4]}/{'win' if i % 3 else 'read'}/{i}" for i in range(600)]
    bad = ["casino" in u and "win" in u for u in urls]
    mined = url_filter.mine_rules(spark.createDataFrame(list(zip(urls, bad)), "url string, bad boolean"))
    assert ["casino"] in [g for r in mined.collect() for g in r.antecedent]
    verdicts = {i: v for i, _, _, _, v in judge(spark, list(enumerate(urls)), mined)}
    assert [verdicts[i] == "block" for i in range(600)] == bad
    assert urlsplit(urls[0]).netloc == hosts[0]
    assert url_filter.mine_rules(spark.createDataFrame([], "url string, bad boolean")).count() == 0


def blocked_by_search(urls, bad, others):
    """The URLs among ``others`` that hold any combination of tokens that nearly always comes with bad pages."""
    split = lambda url: {t for t in re.split("[^a-z0-9]+", url) if t and not t.isdigit()}
    rows = [(split(u), b) for u, b in zip(urls, bad)]
    tokens, rules = sorted(set().union(*(t for t, _ in rows))), []
    for size in range(1, 6):
        for combination in map(set, itertools.combinations(tokens, size)):
            verdicts = [b for t, b in rows if combination <= t]
            if sum(verdicts) >= 10 and sum(verdicts) >= 0.9 * len(verdicts):
                rules.append(combination)
    return [any(r <= split(u) for r in rules) for u in others]


def test_mined_verdicts_equal_a_full_search(spark):
    rng = random.Random(3)
    # Made-up addresses: a and b always come together, as do c and d.
    parts = ["a-b", "c-d", "e", "f", "g", "h"]
    urls = ["http://" + "/".join(p for p in parts if rng.random() < 0.5) for _ in range(400)]
    bad = [("a-b" in u and "e" in u) or ("g" in u and "h" in u and "f" not in u) or rng.random() < 0.02 for u in urls]
    others = ["http://" + "/".join(c) for n in range(1, 6) for c in itertools.combinations("abcdefgh", n)]
    mined = url_filter.mine_rules(spark.createDataFrame(list(zip(urls, bad)), "url string, bad boolean"))
    verdicts = {i: v for i, _, _, _, v in judge(spark, list(enumerate(others)), mined)}
    expected = blocked_by_search(urls, bad, others)
    assert 0 < sum(expected) < len(expected)
    assert [verdicts[i] == "block" for i in range(len(others))] == expected


def test_templates_with_many_tokens(spark):
    template = "/".join(f"part{chr(97 + i)}" for i in range(26))
    rows = [(f"http://x/{template}/{'bad' if i % 2 else 'good'}/{i}", bool(i % 2)) for i in range(200)]
    rows += [(f"http://y/{'/'.join(f'own{chr(97 + k)}' for k in range(26) if k != i % 26)}", True) for i in range(100)]
    mined = url_filter.mine_rules(spark.createDataFrame(rows, "url string, bad boolean")).collect()
    assert {r.token for r in mined} == {"bad", "y", *(f"own{chr(97 + k)}" for k in range(26))}
