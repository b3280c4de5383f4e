"""All URLs in these tests are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastetape import cli
from tastetape.llm.bloom import BloomFilter
from tastetape.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_rows, read_output_rows, write_tables
from tests.test_plans import get_query_plan, steps


def create_url_df(spark, urls):
    return documents(spark, [(url,) for url in urls], "url string")


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        "HTTP://me:pw@WWW.Example.COM.:80//A/./b/?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        "https://example.com:8080/?gclid=1": "example.com:8080",
        "https://É.example?not_utm_x=1": "É.example?not_utm_x=1",
        "example.com/no-scheme": None,
        "file:///no-host": None,
        None: None,
    }
    assert (
        dict(
            create_url_df(spark, expected).select("url", canonical_url("url")).collect()
        )
        == expected
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(ALLOW, "org", "/es/12345678"),
    ]
    long_segment = "a" * 200_000
    expected = {
        "http://M.Example.org/es/1?x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/es/12345678": (
            "example.org",
            "/es/12345678",
            "example.org/es/",
            BLOCK,
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://listed.org/": ("listed.org", "/", "org/", ALLOW),
        "https://www.listed.test/a/#b": ("www.listed.test", "/a/", None, BLOCK),
        "x?y=http://listed.test/b\n://c": ("listed.test", "/b\n://c", None, ALLOW),
        f"http://{long_segment}/{long_segment}": (
            long_segment,
            f"/{long_segment}",
            None,
            ALLOW,
        ),
        "listed.test/a": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist_df = create_url_df(
        spark,
        ["http://listed.test/a", "http://LISTED.test/a", "http://listed.org", "", None],
    )
    rows = collect_rows(
        classify_urls(
            with_conflicting_columns(create_url_df(spark, [*expected, *expected])),
            blocklist_df,
            rules,
        )
    )
    actual = Counter(
        (row["url"], (row["host"], row["path"], row["rule"], row["verdict"]))
        for row in rows
    )
    assert actual == dict.fromkeys(expected.items(), 2) and {
        row["row"] for row in rows
    } == {"extra"}


@pytest.mark.parametrize("max_blocks", [1, 1_000], ids=["saturated", "roomy"])
def test_bloom_filter_false_positives_are_not_blocked(
    spark, like_a_cluster, max_blocks
):
    pages_df = spark.range(6_000).withColumn(
        "url", F.format_string("http://site.test/%d", "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 3 = 0").select("url"), max_blocks=max_blocks
    )
    operators = steps(get_query_plan(classified_df))
    assert "ShuffledHashJoin" in operators and not any(
        "Python" in name or "Arrow" in name for name in operators
    )
    assert sorted(classified_df.select("id", "verdict").collect()) == [
        (i, ALLOW if i % 3 else BLOCK) for i in range(6_000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = BloomFilter(spark.range(10_000)).split(
        spark.range(110_000), F.col("id")
    )
    assert unmatched_df.agg(F.min("id")).first()[0] >= 10_000
    assert 110_000 - unmatched_df.count() == candidates_df.count() < 10_500


def test_handles_empty_input_or_blocklist(spark):
    single_url_df = create_url_df(spark, ["http://site.test/"])
    empty_df = create_url_df(spark, [])
    assert classify_urls(single_url_df, empty_df).first()["verdict"] == ALLOW
    assert classify_urls(empty_df, single_url_df).isEmpty()


def test_cli_applies_blocklist_from_text_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pages = [
        {"page_id": page_id, "url": f"http://site.test/{page_id}", "html": "<p>"}
        for page_id in range(2)
    ]
    (tmp_path / "list.txt").write_text("https://www.site.test/1/\n")
    options = f"--data-dir {write_tables(tmp_path, pages=pages)} --list-path {tmp_path}/list.txt"
    cli.main(
        f"unlisted_pages {options} --result {tmp_path}/kept".split(), "tastetape.llm"
    )
    assert read_output_rows(tmp_path / "kept") == pages[:1]
