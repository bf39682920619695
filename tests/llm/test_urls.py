import pytest

from postscope.llm.queries import BLOCKED_SITES, CRAWL_RULES, page_verdicts
from postscope.llm.urls import judge_urls, url_list

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def expected(url):
    """By plain string work: host, path, rule, verdict."""
    _, mark, rest = (url or "").partition("://")
    host = path = ""
    if mark:
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, tail = rest[:end].translate(str.maketrans(UPPER, UPPER.lower())), rest[end:]
        path = tail[: min((tail.find(c) for c in "?#" if c in tail), default=len(tail))]

    def best(entries):
        fits = []
        for verdict, entry in entries:
            h, _, p = entry.partition("/")
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
                fits.append((len(entry), entry, verdict))
        return max(fits, default=(0, None, None))

    rule, site = best(CRAWL_RULES), best(BLOCKED_SITES)
    return host, path, rule[1], rule[2] or site[2] or "allow"


ODD = [
    None, "", "no scheme", "/en/x", "http://", "http://com", "http://com/", "HTTPS://WWW.Example.COM/en/1?a=://b/c", "ftp://example.com/en/", "http://example.com/EN/",
    "http://xexample.com/en/", "http://a.b.example.com/en/q#://x", "http://x.net/es", "http://x.net/es/1", "http://x.net?/es/", "http://casino-win.example.net/de/1",
    "http://casino-win.example.net", "http://ÄB.com/ü", "a://b://c.com/d", "http://x.net/" + "y" * 5000, "http://example.com/en/", "http://example.com/en/",
]


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(ODD)], "page_id long, url string, host string")
    listed = url_list(spark, CRAWL_RULES, True).union(url_list(spark, BLOCKED_SITES, False))
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages, listed).collect()}
    assert got == {i: expected(u) for i, u in enumerate(ODD)}
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, listed.limit(0), default="block").collect()} == {"block"}


def test_many_listed_urls(spark):
    listed = spark.range(20_000).selectExpr("concat('h', id, '.example/', id % 7) entry", "'block' verdict", "false is_rule")
    pages = spark.range(0, 40_000, 3).selectExpr("id page_id", "concat('http://www.h', id, '.example/', id % 7, 'x') url")
    assert judge_urls(pages, listed).where("verdict = 'block' and page_id < 20000 or verdict = 'allow' and page_id >= 20000").count() == pages.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_page(spark, data_root, folder):
    urls = sorted((r["page_id"], *expected(r["url"])) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect())
    assert sorted(tuple(r)[:5] for r in page_verdicts(spark, f"{data_root}/{folder}").collect()) == urls
