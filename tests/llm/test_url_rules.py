"""Rules on urls compared with trying every rule on every url."""

from __future__ import annotations

import re
from collections import Counter

from qalam.llm import queries
from qalam.llm.url_rules import judge_urls

RULES = [
    ("org", "", "allow"), ("org", "/a", "block"), ("example.org", "/", "allow"), ("Example.org", "/a/b", "block"),
    ("example.org", "/a", "allow"), ("example.org", "/a", "block"), ("x.example.org", "/a", "allow"), ("", "/", "block"),
    ("com", "/", "block"), ("example.com", None, "allow"), (None, "/", "block"), ("net", "/", None),
]
URLS = [
    None, "", "no scheme", "http://", "http://example.org", "https://EXAMPLE.org/a", "http://x.example.org/a/b?q=/c",
    "http://x.example.org/A#a", "http://y.x.example.org/a/", "http://notexample.org/a/b", "http://example.com?x=1",
    "ftp://example.com:80/", "http://a..org/ab", "http://example.org./a", "http://org/a\nb", "http://net/",
    "http://example.org/" + "a/b" * 20_000, *["http://hot.example.org/a/b/c"] * 50,
]


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = host.lower()
    fitting = [(len(rule_host + (rule_path or "")), len(rule_host), verdict, rule_host.lower() + (rule_path or ""))
               for rule_host, rule_path, verdict in rules if rule_host is not None and verdict is not None
               and (host == rule_host.lower() or host.endswith("." + rule_host.lower())) and path.startswith(rule_path or "")]
    *_, verdict, rule = max(fitting, default=("allow", None))
    return host, path, rule, verdict


def pages(spark, urls):
    rows = [(i, url, "x", "y") for i, url in enumerate(urls)] + [(None, urls[5] if urls else None, "x", "y")]
    return spark.createDataFrame(rows if urls else [], "page_id long, url string, host string, rule string").repartition(3)


def rule_table(spark, rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def test_longest_rule_decides(spark):
    found = judge_urls(pages(spark, URLS), rule_table(spark, RULES)).collect()
    wanted = [(i, *expected(url, RULES)) for i, url in enumerate(URLS)] + [(None, *expected(URLS[5], RULES))]
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_many_nested_rules_over_many_ranges(spark):
    rules = [("org", "/" + "ab" * n, ("allow", "block")[n % 2]) for n in range(40)]
    rules += [(f"h{n}.org", f"/{n % 7}", "block") for n in range(200)]
    urls = [f"http://h{n % 300}.org/{n % 10}{'ab' * (n % 50)}" for n in range(1500)]
    urls += [f"http://org/{'ab' * (n % 50)}" for n in range(500)]
    found = judge_urls(pages(spark, urls), rule_table(spark, rules)).where("page_id is not null").collect()
    assert {tuple(row) for row in found} == {(i, *expected(url, rules)) for i, url in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    assert judge_urls(pages(spark, []), rule_table(spark, RULES)).count() == 0
    found = judge_urls(pages(spark, URLS), rule_table(spark, []), default="block").collect()
    assert len(found) == len(URLS) + 1 and all(row.rule is None and row.verdict == "block" for row in found)


def test_site_rules(spark, data_dir):
    base = str(data_dir / "odd")
    urls = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect()
    found = queries.page_verdicts(spark, base).collect()
    assert Counter(map(tuple, found)) == Counter((row.page_id, *expected(row.url, queries.SITE_RULES)) for row in urls)
