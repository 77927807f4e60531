"""Tests for URL filtering with rules and blocklists."""

import pytest
from pyspark.sql.functions import col, count_if

from tests.support import assert_rows, table
from voxcohort.llm.bloom import BlockedBloomFilter
from voxcohort.llm.corpus import URL_RULES
from voxcohort.llm.url_filter import canonical_url, apply_url_rules

RULE_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ("url", "host", "path", "rule", "verdict")


def pages(spark, urls):
    return table(spark, "page_id bigint, url string", *enumerate(urls))


@pytest.fixture(scope="module")
def rules(spark):
    extra_rules = [
        ("block", "Example.org", "/fr/ad"),
        ("block", "whole.test", None),
        ("allow", "tie.test", "/"),
    ]
    return table(
        spark,
        RULE_SCHEMA,
        *URL_RULES,
        *extra_rules,
        *extra_rules,
        ("block", "tie.test", "/"),
        ("block", None, "/"),
    )


def test_longest_matching_rule_takes_precedence(spark, rules, any_size):
    expected = [
        (
            "http://A.Example.NET/en/1?q=/de/#x",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "http://example.com.evil.test/de/",
            "example.com.evil.test",
            "/de/",
            None,
            "allow",
        ),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "https://example.com/de/a://b.org/fr/",
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        (
            "https://É.example.org/fr/adverts/1",
            "É.example.org",
            "/fr/adverts/1",
            "example.org/fr/ad",
            "block",
        ),
        (
            "https://example.org/fr/about\nus",
            "example.org",
            "/fr/about\nus",
            "org/fr/",
            "allow",
        ),
        ("ftp://whole.test", "whole.test", "", "whole.test", "block"),
        ("ftp://tie.test/x", "tie.test", "/x", "tie.test/", "block"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_rows(
        apply_url_rules(pages(spark, [row[0] for row in expected]), rules).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://shop.test/a/b?x=1&y=2",
        "HTTPS://me@WWW.Shop.test.:443//a/b/?y=2&utm_source=feed&x=1#top",
    ]
    other_urls = ["http://shop.test:8080/a/B", "http://shop.test/?referee=1", "nothing"]
    actual = pages(spark, equivalent_urls + other_urls).select(
        canonical_url(col("url"))
    )
    assert_rows(
        actual,
        zip(
            ["shop.test/a/b?x=1&y=2"] * 2
            + ["shop.test:8080/a/B", "shop.test?referee=1", ""]
        ),
    )


def test_blocklist_matching_is_exact_regardless_of_bloom_filter_saturation(
    spark, rules, any_size
):
    blocklist = [f"http://www.site.test/{i}/" for i in range(0, 900, 3)] + [
        "http://a.org/fr/1",
        "junk",
        None,
    ]
    urls = [f"https://site.test/{i}#top" for i in range(900)] + [
        "http://a.org/fr/1",
        "other junk",
    ]
    result = apply_url_rules(
        pages(spark, urls), rules, table(spark, "url string", *zip(blocklist))
    )
    blocked = result.where(col("verdict") == "block")
    assert_rows(
        blocked.select("page_id", "rule"), [(i, None) for i in range(0, 900, 3)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).withColumn("name", col("id").cast("string"))
    candidates = BlockedBloomFilter.of(
        keys.where(col("id") < 5000), "name", 5000
    ).possible_hits(keys, "name")
    true_positives, false_positives = candidates.agg(
        count_if(col("id") < 5000), count_if(col("id") >= 5000)
    ).first()
    assert true_positives == 5000
    assert 0 < false_positives < 0.005 * 45_000


def test_handles_edge_case_rows(spark, rules):
    long_url = "http://" + "a." * 20_000 + "net" + "/b" * 20_000
    rows = [
        (1, "http://a.net/"),
        (1, "http://a.net/"),
        (1, "http://a.com/"),
        (None, long_url),
        (None, None),
        (2, ""),
    ]
    df = table(
        spark,
        "page_id bigint, url string, key int, rule int, host int",
        *[(*row, 7, 7, 7) for row in rows],
    )
    verdicts = ["block", "block", "allow", "block", "allow", "allow"]
    expected = [(*row, 7, verdict) for row, verdict in zip(rows, verdicts, strict=True)]
    assert_rows(
        apply_url_rules(df, rules, df.limit(0)).select(
            "page_id", "url", "key", "verdict"
        ),
        expected,
    )
    assert_rows(
        apply_url_rules(df, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")] * len(rows),
    )
    assert apply_url_rules(df.limit(0), rules).select(*RESULT_COLUMNS).collect() == []
