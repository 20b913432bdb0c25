from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerotag.llm.url_verdicts import url_verdicts


def test_rules_and_parts(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=/en/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://b.net/fr/?q://c.com/": ("b.net", "/fr/", "net/fr/", "block"),
        "http://b.com": ("b.com", "", None, None), "http://b.com#/en/": ("b.com", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_verdicts(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_verdicts(pages.where("false")).count() == 0
    assert {r.verdict for r in url_verdicts(pages.where("page_id > 3")).collect()} == {"allow"}


def test_trees_learn_what_blocked_urls_look_like(spark):
    r = random.Random(9)
    bad = lambda: f"http://x{r.randint(0, 99)}-win-{r.randint(0, 999999)}.{{}}/a/b?c={r.randint(0, 9999)}&d=1"
    good = lambda: f"http://news.{{}}/{r.choice(['about', 'world', 'sport'])}"
    urls = [(i, (bad() if i % 2 else good()).format("org" if i < 200 else ("block.me" if i % 2 else "fine.me"))) for i in range(1000)]
    rules = [("block", "block.me", "/"), ("allow", "fine.me", "/")]
    judged = url_verdicts(spark.createDataFrame(urls, "page_id long, url string"), rules).where("rule is null")
    right = judged.where((F.col("verdict") == "block") == (F.col("page_id") % 2 == 1)).count()
    assert judged.count() == 200 and right >= 190


def test_hosts_held_out_from_fitting(spark):
    """Hosts that no rule decides are judged by their looks, although the rules block all labelled .net hosts."""
    r = random.Random(10)
    bad = lambda: f"{r.choice(['cheap', 'free', 'best'])}-{r.choice(['pills', 'win', 'bets'])}-{r.randint(0, 999)}"
    urls = []
    for i in range(2400):
        place = ("shop.net", "blocked.com", "fine.com", "new.net", "new.org")[i % 5]
        looks_bad = i % 5 in (0, 1) or i % 5 > 2 and r.random() < 0.5
        urls.append((i, looks_bad, f"http://{bad() if looks_bad else r.choice(['news', 'city', 'maps']) + str(r.randint(0, 99))}.{place}/en/{r.randint(0, 9999)}"))
    pages = spark.createDataFrame(urls, "page_id long, bad boolean, url string")
    rules = [("block", "shop.net", "/"), ("block", "blocked.com", "/"), ("allow", "fine.com", "/")]
    judged = url_verdicts(pages, rules).where("rule is null").join(pages.select("page_id", "bad"), "page_id")
    for place in ("new.net", "new.org"):
        own = judged.where(F.col("host").endswith(place))
        assert own.where((F.col("verdict") == "block") == F.col("bad")).count() >= 0.95 * own.count() > 0
