"""URL rules one by one, and the learned filter on hosts that it has not seen."""

import pytest

from cardledger.llm.urls import ALLOW, BLOCK, UrlRule, judge_urls, learn_url_model

RULES = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/"), UrlRule(BLOCK, "example.com", "/de/"), UrlRule(ALLOW, "org", "/fr/")]
# Made-up URLs: url, host, path, rule, verdict without a model.
CASES = [
    ("http://a.example.net/en/5?x=/fr/", "a.example.net", "/en/5", "example.net/en/", ALLOW),
    ("http://Example.NET/EN/5#top", "example.net", "/EN/5", "net/", BLOCK),
    ("https://notexample.com/de/1", "notexample.com", "/de/1", None, ALLOW),
    ("https://example.com/de/1", "example.com", "/de/1", "example.com/de/", BLOCK),
    ("https://www.x.org/fr/", "www.x.org", "/fr/", "org/fr/", ALLOW),
    ("https://x.net", "x.net", "", None, ALLOW),
    ("x.net/en/", "", "", None, ALLOW),
    ("://net/a://b.org/fr/", "net", "/a://b.org/fr/", "net/", BLOCK),
    ("http://x.org?y", "x.org", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    ("http://b\u00dcCHER.net/\n/x", "b\u00dccher.net", "/\n/x", "net/", BLOCK),
]


def test_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "old") for i, c in enumerate(CASES)] + [(0, CASES[0][0], "old")], "page_id int, url string, host string")
    got = judge_urls(pages, RULES, None)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict", "score"]
    rows = sorted(map(tuple, got.collect()), key=lambda r: r[0])
    assert [r[1:6] for r in rows[1:]] == [tuple(c) for c in CASES] and rows[0] == rows[1]
    assert judge_urls(pages.where("false"), RULES, None).count() == 0
    assert judge_urls(pages, [], None).where("verdict = 'block'").count() == 0


@pytest.fixture(scope="module")
def model(spark):
    bad = [f"http://{a}{b}.test/{c}" for a in ("casino", "jackpot", "poker") for b in ("club", "-bonus", "play", "") for c in ("en/1", "de/77")]
    good = [f"http://{a}{b}.test/{c}" for a in ("library", "museum", "garden", "river") for b in ("club", "-news", "days", "") for c in ("en/1", "de/77")]
    rows = [(u, True) for u in bad] + [(u, False) for u in good] + [(None, True), ("http://x.test", None)]
    return learn_url_model(spark.createDataFrame(rows, "url string, blocked boolean"))


def test_model_judges_unseen_hosts(spark, model):
    unseen = {"http://my-casino.test/en/5": BLOCK, "http://www.pokerworld.test/fr/8": BLOCK, "http://town-library.test/en/5": ALLOW,
              "http://oldmuseum.test/fr/8": ALLOW, "http://casino.net/": BLOCK, "http://" + "riverside" * 20_000 + ".test/": ALLOW}
    pages = spark.createDataFrame([(u,) for u in [*unseen, None]], "url string")
    got = {r.url: r for r in judge_urls(pages, RULES, model).collect()}
    assert {u: r.verdict for u, r in got.items()} == unseen | {None: ALLOW}
    assert got[None].score == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_no_model_without_both_kinds(spark):
    assert learn_url_model(spark.createDataFrame([("http://a.test", True)], "url string, blocked boolean")) is None
    assert learn_url_model(spark.createDataFrame([], "url string, blocked boolean")) is None
