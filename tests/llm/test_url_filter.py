from __future__ import annotations

from kernelframe.llm.url_filter import judge_urls

CASES = {
    "http://shop.Example.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
    "https://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/", "allow"),
    "http://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
    "http://x.net/es": ("x.net", "/es", None, "allow"),
    "http://x.com": ("x.com", "", None, "allow"),
    "http://x.com?u=http://y.net/es/": ("x.com", "", None, "allow"),
    "http://xxx.org/a": ("xxx.org", "/a", None, "block"),
    "http://xxxl.org/maxxx": ("xxxl.org", "/maxxx", None, "allow"),
    "http://a.org/sex-education": ("a.org", "/sex-education", None, "allow"),
    "http://a.org/sexy/casino": ("a.org", "/sexy/casino", None, "block"),
    "http://a.org/sexy/sexy": ("a.org", "/sexy/sexy", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://a\nb.org/c\nd#e": ("a\nb.org", "/c\nd", None, "allow"),
    "http://É.org/" + "x" * 100_000: ("É.org", "/" + "x" * 100_000, None, "allow"),
}


def test_rules_and_terms(spark):
    pages = spark.createDataFrame(list(enumerate(CASES)), "page_id long, url string").repartition(3)
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert got == dict(enumerate(CASES.values()))


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    schema = "url string, host string, verdict int, address string"
    assert judge_urls(spark.createDataFrame([], schema)).count() == 0
    rows = judge_urls(spark.createDataFrame([("http://porn.org/", "old", 1, "mine")] * 2, schema)).collect()
    assert [(r["host"], r["verdict"], r["address"]) for r in rows] == [("porn.org", "block", "mine")] * 2
