"""URL verdicts against a plain reading of the rules, and no Python in the plan."""

import os
import re

from cargosight.llm.jobs import URL_RULES
from cargosight.llm.url_rules import judge_urls


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if r.place and ("." + host).endswith("." + r.place.split("/", 1)[0]) and path.startswith("/" + r.place.split("/", 1)[1])]
    if fits:
        best = max(fits, key=lambda r: len(r.place))
        return host, path, best.place, best.verdict
    words = re.split("[^a-z0-9]+", host)
    return host, path, None, next((r.verdict for r in rules if r.word in words), "allow")


# Made-up addresses.
URLS = ["http://a.example.com/en/1", "https://WWW.Example.COM/en/x?y=/fr/", "https://www.example.com/EN/", "http://x.net/es/", "http://x.net/essay",
        "http://notexample.com/en/", "ftp://com", "http://com/", "http://a.com:80/", "no scheme", "", None, "http://best-casino.org/", "http://casino.com/",
        "x://y://z.com/", "http://net/fr/#a", "http://a.b/?q=://x.com/", "http://free-bets.example.org", "http://" + "a." * 20000 + "com/" + "x" * 100000]


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "t", 1) for i, u in enumerate(URLS)] + [(0, URLS[0], "t", 1), (None, URLS[1], "t", 1)], "page_id bigint, url string, token string, host int")
    got = judge_urls(pages, URL_RULES).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        assert tuple(r)[1:] == plain(URLS[1 if r.page_id is None else r.page_id], URL_RULES)


def test_pages(spark, sf_dir):
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    urls = {r.page_id: r.url for r in pages.select("page_id", "url").collect()}
    found = judge_urls(pages, URL_RULES)
    assert not re.search("Python|Pandas|Arrow", found._jdf.queryExecution().toString())
    assert all(tuple(r)[1:] == plain(urls[r.page_id], URL_RULES) for r in found.collect())
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
