from tidewatch.llm.url_filter import judge_urls


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in judge_urls(spark, pages).collect()}


def test_hosts_paths_and_longest_rules(spark):
    urls = [
        "HTTP://www.Example.ORG/es/1?x#y", "https://example.org/en/17", "https://example.org/en/27", "http://notexample.org",
        "https://a.com/fr/", "https://a.com/FR/", "//a.com/fr/", "x://b.com?/fr/", None, "", "x://com/de/a://b.org/",
    ]
    got = judged(spark, urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/17", "example.org/en/1"), ("example.org", "/en/27", "org/"),
        ("notexample.org", "", None), ("a.com", "/fr/", "com/fr/"), ("a.com", "/FR/", None), ("", "", None), ("b.com", "", None),
        ("", "", None), ("", "", None), ("com", "/de/a://b.org/", "com/de/"),
    ]
    assert [got[i].verdict for i in (0, 1, 2, 4, 10)] == ["block", "block", "allow", "allow", "block"]


def test_other_urls_go_by_what_they_read_like(spark):
    urls = [f"https://garden{i}.com/fr/roses/{i}" for i in range(80)] + [f"https://casino{i}.com/de/bet/{i}" for i in range(80)]
    urls += [f"https://garden{i}.net/roses/{i}" for i in range(20)] + [f"https://casino{i}.net/bet/{i}" for i in range(20)]
    got = judged(spark, urls)
    assert {got[i].verdict for i in range(160, 180)} == {"allow"}
    assert {got[i].verdict for i in range(180, 200)} == {"block"}
    assert all(got[i].rule is None for i in range(160, 200))


def test_without_ruled_urls_all_are_allowed(spark):
    assert [r.verdict for r in judged(spark, ["http://a.net/", "http://a.net/", None]).values()] == ["allow"] * 3
    assert judge_urls(spark, spark.createDataFrame([], "page_id long, url string")).count() == 0
