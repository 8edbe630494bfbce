import pytest

from gridtally.llm.url_filter import filter_pages

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("allow", "org", "/fr/")]
PAGES = [
    (1, "https://A.Example.NET/de/1?x=/en/", "a.example.net", "/de/1", "net/", "block"),
    (2, "https://example.net/en/1#top", "example.net", "/en/1", "example.net/en/", "allow"),
    (3, "http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    (4, "http://b.org/fr/2", "b.org", "/fr/2", "org/fr/", "allow"),
    (5, "http://www.bad.org/en/2.html?utm=1", "www.bad.org", "/en/2.html", None, "block"),
    (6, "http://bad.org/en/3", "bad.org", "/en/3", None, "allow"),
    (6, "http://bad.org/en/2/", "bad.org", "/en/2/", None, "block"),
    (7, None, "", "", None, "allow"),
    (8, "bad.org/en/2", "", "", None, "allow"),
    (None, "http://net?q", "net", "", None, "allow"),
    (9, "http://x.com/" + "a" * 50_000, "x.com", "/" + "a" * 50_000, None, "allow"),
]


@pytest.mark.parametrize("blocks", [1, 1 << 10])
def test_rules_then_exact_list(spark, blocks):
    # With one block nearly every page passes the Bloom filter; the join must clear them.
    pages = spark.createDataFrame([(p[0], p[1], "clash", "clash") for p in PAGES],
                                  "page_id long, url string, block string, address string")
    listed = spark.createDataFrame([("http://bad.org/en/2",), ("https://m.bad.org/en/2",), (None,), ("junk",)]
                                   + [(f"http://l{i}.com/",) for i in range(200)], "url string")
    got = filter_pages(pages, listed, RULES, blocks).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted([(p[0], *p[2:]) for p in PAGES], key=key)
    assert filter_pages(pages.limit(0), listed, RULES).collect() == []
    assert filter_pages(pages, listed.limit(0), RULES).where("verdict = 'block'").count() == 2
