"""Tests for Bloom filter cascades and the URL filter built on them. All hosts and rules are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from clipledger.llm.cascade import MAX_CASCADE_BYTES, BloomCascade
from clipledger.llm.queries import URL_RULES
from clipledger.llm.urls import RULE_SCHEMA, UrlFilter
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.corpus import PAGES_ARROW_SCHEMA, make_df, with_conflicting_columns


def apply_url_filter(spark, rules, urls, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, url) for url in urls], PAGES_ARROW_SCHEMA),
        "host",
        "rule",
    )
    return UrlFilter(spark.createDataFrame(rules, RULE_SCHEMA), **options).judge(
        pages_df
    )


def test_cascade_is_compact_and_exact_for_known_keys(spark):
    universe_df = spark.range(100_000).withColumn("key", F.col("id").cast("string"))
    members_df = universe_df.filter(F.col("id") % 20 == 0)
    cascade = BloomCascade.build(members_df.union(members_df), universe_df)
    assert (
        len(cascade.levels) > 2
        and sum(level.bits.value.nbytes for level in cascade.levels) < 2 * 5000
    )
    assert (
        universe_df.filter(cascade.lists("key") != (F.col("id") % 20 == 0)).count() == 0
    )
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "http://a.Example.COM/en/1?x=/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/fr/http://com/\n", "net", "/fr/http://com/\n", "net/fr/", "block"),
        ("x://É.net/es", "É.net", "/es", None, "allow"),
        (
            f"x://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        *(
            (url, "", "", None, "allow")
            for url in ("example.com/en/", "", None, None, "http://")
        ),
    ]
    result_df = apply_url_filter(spark, URL_RULES, [row[0] for row in expected])
    assert "Join" not in get_executed_plan(result_df)
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    join_fallback_df = apply_url_filter(
        spark, URL_RULES, [row[0] for row in expected], max_bytes=0
    )
    assert join_fallback_df.dtypes == result_df.dtypes
    assert_same_rows(join_fallback_df, result_df)


@pytest.mark.parametrize(
    "max_bytes", [MAX_CASCADE_BYTES, 100], ids=["cascades", "too large to broadcast"]
)
def test_large_rule_set_matches_brute_force(spark, max_bytes):
    rng = random.Random(0)

    def generate_host_and_path(depth):
        return ".".join(rng.choices("abcdef", k=rng.randint(2, depth))), "/" + "".join(
            rng.choices("xy/", k=depth)
        )

    rule_targets = map(generate_host_and_path, [3] * 300)
    rules = [
        (rng.choice(("allow", "block")), host, path[: rng.randint(0, 4)])
        for host, path in rule_targets
    ]
    expected = []
    for host, path in map(generate_host_and_path, [5] * 3000):
        matching_rules = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        )
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                f"http://{host}{path}",
                best_match and best_match[1] + best_match[2],
                best_match[0] if best_match else "block",
            )
        )
    result_df = apply_url_filter(
        spark, rules, [row[0] for row in expected], default="block", max_bytes=max_bytes
    )
    assert ("Join" in get_executed_plan(result_df)) == (max_bytes < MAX_CASCADE_BYTES)
    assert_same_rows(result_df.select("url", "rule", "verdict"), expected)


def test_handles_empty_rules_or_pages(spark):
    assert_same_rows(
        apply_url_filter(spark, [], ["http://example.com/"]).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert (
        apply_url_filter(spark, URL_RULES, []).collect()
        == apply_url_filter(spark, URL_RULES, [], max_bytes=0).collect()
        == []
    )


def test_malformed_rule_fails_the_job(spark):
    with pytest.raises(Exception, match="malformed URL rule: deny com /"):
        apply_url_filter(spark, [("deny", "com", "/")], [])
