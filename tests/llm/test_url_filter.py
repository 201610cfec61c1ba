from kiln.llm import url_filter as uf

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_rules_and_odd_urls(spark):
    urls = ["http://a.Example.ORG/es/1?x", "http://example.org/en", "http://notexample.org/es/", "https://x.com/de/#t",
            "https://x.com", None, "", "nothing here", "http://example.org", "HTTP://org/a://b", "x" * 50_000,
            "http://y.net/" + "a/" * 30_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in uf.filter_urls(pages, RULES, "allow").collect()}
    assert [got[i].rule for i in range(10)] == ["example.org/es/", "org/", "org/", "com/de/", None, None, None, None,
                                                None, "org/"]
    assert got[0].host == "a.example.org" and got[0].path == "/es/1" and got[0].verdict == "block"
    assert (got[5].host, got[5].path, got[7].host, got[10].path) == ("", "", "", "")
    assert len(got[11].path) == 60_001 and len(got) == len(urls)


def test_classifier_on_held_out_urls(spark):
    # Made-up urls: the host's last name tells the verdict.
    rows = [(f"http://h{i}.{'casino' if i % 2 else 'school'}.net/p/{i * 7}", "block" if i % 2 else "allow")
            for i in range(200)]
    model = uf.fit_url_classifier(spark.createDataFrame(rows, "url string, verdict string"))
    held_out = spark.createDataFrame([(i, f"http://new{i}.{'casino' if i % 2 else 'school'}.net/q") for i in range(20)],
                                     "page_id long, url string")
    got = uf.filter_urls(held_out, RULES, model).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") and r.rule is None for r in got)


def test_one_verdict_and_empty_tables(spark):
    one = spark.createDataFrame([("http://a.net/", "block")], "url string, verdict string")
    assert uf.fit_url_classifier(one) == "block"
    assert uf.fit_url_classifier(one.limit(0)) == "allow"
    empty = spark.createDataFrame([], "page_id long, url string")
    assert uf.filter_urls(empty, RULES, "allow").count() == 0
