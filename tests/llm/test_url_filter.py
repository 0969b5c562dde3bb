"""Tests for the rule trie and URL classification."""

from __future__ import annotations

import random

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.url_filter import (
    UrlRule,
    RuleTrie,
    classify_urls,
    classify_urls_by_rule_list,
)
from tests.llm.support import with_conflicting_columns, run_expected_sql, table
from tests.support.compare import assert_same_rows, collect_rows


def test_query_matches_expected_sql(spark, sample_dir):
    assert_same_rows(
        collect_rows(queries.url_verdicts(spark, sample_dir)),
        run_expected_sql(queries.url_verdicts, sample_dir),
    )


def test_trie_matches_brute_force_search():
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))]
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(60)
    ]
    trie = RuleTrie(rules)

    for host, path in (generate_host_and_path() for _ in range(3000)):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.longest_match(host, path) == max(
            matches, key=lambda rule: rule.precedence, default=None
        )


def test_classifies_edge_case_urls(spark):
    long_path = "/es/" + "x/" * 50_000
    cases = [
        (None, "", "", None, "block"),
        (None, "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        (
            "http://A.Example.ORG/en/12?x=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/#/es/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?u=http://a.com/fr/", "example.org", "", None, "block"),
        ("http://Ä.org:80/", "Ä.org:80", "/", None, "block"),
        (
            f"ftp://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "url STRING", cases), "host", "rule"
    )
    trie = RuleTrie(map(UrlRule.parse, queries.URL_RULES))

    classified_df = classify_urls(pages_df, trie, default="block")

    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == cases
    )
    assert classify_urls(table(spark, "url STRING", []), trie).isEmpty()


@pytest.mark.parametrize("broadcasts", [True, False])
def test_partitioned_rule_list_matches_single_trie(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("large_cluster")
    rule_lines = [
        "block A.org/x",
        *queries.URL_RULES,
        "allow b.org/",
        "allow a.org/x",
        "block org/xy",
        "block unused",
    ]
    hosts = ["a.org", "b.org", "w.Example.org", "x.com", "net"]
    paths = ["", "/", "/xy", "/es/1", "/en/12", "/de/"]
    urls = [
        None,
        "",
        "no scheme",
        *(f"http://{host}{path}?q" for host in hosts for path in paths),
    ] * 2
    pages_df = with_conflicting_columns(
        table(spark, "url STRING", [(url,) for url in urls]),
        "host",
        "rule",
        "page",
        "precedence",
    )
    single_trie_df = classify_urls(
        pages_df, RuleTrie(map(UrlRule.parse, rule_lines)), default="block"
    )

    multi_trie_df = classify_urls_by_rule_list(
        pages_df, map(UrlRule.parse, rule_lines), default="block", max_chars=30
    )

    assert multi_trie_df.columns == single_trie_df.columns
    assert_same_rows(collect_rows(multi_trie_df), collect_rows(single_trie_df))


def test_handles_empty_input_and_empty_rule_list(spark):
    rules = map(UrlRule.parse, queries.URL_RULES)

    assert classify_urls_by_rule_list(
        table(spark, "url STRING", []), rules, max_chars=35
    ).isEmpty()
    assert (
        classify_urls_by_rule_list(table(spark, "url STRING", [("http://a.org/",)]), [])
        .first()
        .verdict
        == "allow"
    )


def test_block_rule_takes_precedence_on_tie():
    trie = RuleTrie([UrlRule.parse("block A.org/x"), UrlRule.parse("allow a.org/x")])

    assert trie.longest_match("a.org", "/x").verdict == "block"


def test_rejects_invalid_and_oversized_rule_lists():
    with pytest.raises(ValueError, match="not a rule"):
        RuleTrie([UrlRule.parse("deny a.org")])
    with pytest.raises(ValueError, match="too large"):
        RuleTrie([UrlRule.parse("block a.org")], max_chars=4)
