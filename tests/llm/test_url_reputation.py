import re

from tessera.llm import url_reputation as U


def _parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    return "".join(c.lower() if c.isascii() else c for c in host), path


def _rule(host, path):
    fits = [(len(h + p), h + p, v) for v, h, p in U.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, None)


URLS = [
    None, "", "no scheme/at all", "http://Example.ORG/es/1", "https://a.example.org/en/17?x=/de/", "x://org", "x://org/", "x://myorg/", "http://b.com/fr/?a://c.org/",
    "http://b.com/de/x#y", "http://b.com?/de/", "ht\ntp://É.com/\nfr/", "http://b.com/fr", "://com/de/", "http://b.com/de/x#y", "http://shop.co.uk/a",
]


def test_parts_and_rules(spark, sf001):
    made_up = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS)], "page_id long, url string, host string")
    for pages in (made_up, spark.read.parquet(f"{sf001}/pages.parquet")):
        got = {r.page_id: r for r in U.filter_urls(pages).collect()}
        rows = pages.select("page_id", "url").collect()
        assert len(got) == len(rows)
        for page_id, url in rows:
            host, path = _parts(url)
            rule, verdict = _rule(host, path)
            r = got[page_id]
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == (verdict or ("block" if r.allowed_bound < U.MIN_ALLOWED else "allow"))
    assert U.filter_urls(made_up.limit(0)).count() == 0


def test_hosts_lean_on_their_domain(spark):
    rows = [("a.bad.net", False)] * 30 + [("b.bad.net", False)] * 30 + [("new.bad.net", None)]
    rows += [("a.good.net", True)] * 30 + [("b.good.net", True)] * 30 + [("new.good.net", None), ("once.good.net", False), ("other.xyz", None)]
    got = {r.host: r for r in U.host_reputation(spark.createDataFrame(rows, "host string, allowed boolean")).collect()}
    assert got["a.bad.net"].allowed_bound < 0.2 and got["new.bad.net"].allowed_mean < 0.3
    assert got["new.good.net"].allowed_mean > 0.7 > got["once.good.net"].allowed_mean > got["a.bad.net"].allowed_mean
    assert 0.3 < got["other.xyz"].allowed_mean < 0.7
