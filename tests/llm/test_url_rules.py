import re

from ticklake.llm.queries import SITES
from ticklake.llm.url_rules import host_rule, judge_urls, rules_from_table, word_rule

PLAIN = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in PLAIN if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_host_rules_equal_plain_ones(spark):
    hosts = ["example.org", "EXAMPLE.org", "a.b.example.org", "notexample.org", "x.com", "com", "org", "example.org:80", "example.org.net", "éexample.org", ""]
    paths = ["", "/", "/es", "/es/", "/es/x?y", "/en/1", "/en/19/z", "/en/2", "/fr/a#b", "/de/", "/DE/", "?q=/es/", "#/es/", "//es/", "/fr"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "example.org/es/", "a://b://example.org/es/", "x\n://example.org/es/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), SITES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == (verdict or "allow")


def test_words_decide_where_no_site_fits(spark):
    urls = ["http://casino-win.net/a", "http://x.net/free-bets/1", "http://x.net/free/bets", "http://casinos.net/", "http://casino.org/", "http://ads.x.net/"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), SITES).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in rows} == {
        0: (None, "block"), 1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: ("org/", "allow"), 5: (None, "allow")
    }


def test_no_rules_and_empty_table(spark):
    pages = spark.createDataFrame([(None, "http://casino.net/", "x"), (1, None, None), (1, None, None)], "page_id int, url string, verdict string")
    assert judge_urls(pages, (), ()).where("verdict = 'allow' and rule is null").count() == 3
    assert judge_urls(pages, (host_rule("block", "net/"),), (word_rule("x"),)).where("verdict = 'block'").count() == 1
    assert judge_urls(pages.limit(0), SITES).count() == 0


def test_thousands_of_rules_from_a_table(spark):
    rows = [("block" if i % 2 else "allow", f"site{i}.net/", None) for i in range(3000)] + [(None, None, f"bad{i} word") for i in range(500)] + [(None, None, None)]
    rules = rules_from_table(spark.createDataFrame(rows, "verdict string, site string, words string"))
    assert len(rules) == 3500
    urls = [f"http://www.site{i}.net/x" for i in range(0, 3100)] + [f"http://x.org/bad{i}-word/" for i in range(0, 600)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules, ()).collect()
    for r in found:
        i = r.page_id
        blocked = i % 2 == 1 and i < 3000 if i < 3100 else i - 3100 < 500
        assert (r.verdict == "block") == blocked and (r.rule is not None) == (i < 3000)
