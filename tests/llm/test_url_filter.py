"""Tests for URL filtering. All hosts and paths are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit

from hourledger.llm.jobs import SITE_RULES
from hourledger.llm.url_filter import TokenRule, classify_urls, label_urls, mine_rules
from tests.helpers import to_multiset, get_physical_plan

CASES = [
    ("http://a.com/x?y/z", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.com?q=/en/", "a.com", "", None, "allow"),
    (
        "https://Blog.EXAMPLE.com/en/A#b",
        "blog.example.com",
        "/en/A",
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
    ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("x://net/es/\n://b.com/", "net", "/es/\n://b.com/", "net/es/", "block"),
    ("http://É.net/FR/", "É.net", "/FR/", None, "allow"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    (
        "http://a.net/fr/" + "b/" * 50_000,
        "a.net",
        "/fr/" + "b/" * 50_000,
        "net/fr/",
        "block",
    ),
    ("a.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_site_rule_and_preserves_other_columns(spark):
    pages_df = spark.createDataFrame([case[:1] for case in CASES], "url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "tokens", "page"], lit(1))
    )
    classified_df = classify_urls(pages_df, SITE_RULES)
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(CASES)
    assert to_multiset(classified_df.select("tokens", "page")) == {(1, 1): len(CASES)}
    assert "Exchange" not in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)


def test_mines_multi_token_rule_when_no_single_token_is_predictive(spark):
    rows = [
        (
            f"http://{subdomain}.site{n % 7}.org/{segment}/{n}",
            "block" if subdomain + segment == "freewin" else "allow",
        )
        for n, (subdomain, segment, _) in enumerate(
            product(["free", "news"], ["win", "sport"], range(70))
        )
    ]
    rows += [
        ("http://rare.org/", "block"),
        (None, "block"),
        ("http://free.org/win", None),
    ]
    rules = mine_rules(
        spark.createDataFrame(rows, "url string, verdict string"), min_support=0.02
    )
    (block_rule,) = (rule for rule in rules if rule.verdict == "block")
    assert block_rule == TokenRule("block", ("host:free", "path:win"), 1.0, 70 / 282)

    unseen_urls = [
        "http://free.new.org/a/WIN",
        "http://free.new.org/a",
        "http://free.new.com/win",
    ]
    classified_df = classify_urls(
        spark.createDataFrame(zip(unseen_urls), "url string"), SITE_RULES, rules
    )
    assert to_multiset(classified_df.select("url", "verdict")) == to_multiset(
        zip(unseen_urls, ["block", "allow", "allow"])
    )


@pytest.mark.parametrize("wide_from", [1, 5, 8, 99])
def test_mined_rules_match_brute_force(spark, wide_from):
    rng = random.Random(0)
    paths = [
        rng.sample("abcdefghi", rng.choice([2, 3, 4, 5, 6] * 15 + [8]))
        for _ in range(300)
    ]
    verdicts = [
        "block" if {"a", "b"} <= set(path) or rng.random() < 0.2 else "allow"
        for path in paths
    ]
    itemset_counts, rule_counts = Counter(), Counter()
    for path, verdict in zip(paths, verdicts):
        itemsets = [
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(path, size)
        ]
        itemset_counts.update(itemsets)
        rule_counts.update((verdict, itemset) for itemset in itemsets)
    confidence_by_rule = {
        rule: count / itemset_counts[rule[1]]
        for rule, count in rule_counts.items()
        if count >= 15
    }
    expected = {
        (verdict, itemset): confidence
        for (verdict, itemset), confidence in confidence_by_rule.items()
        if confidence >= 0.7
        and all(
            confidence_by_rule[verdict, subset] < confidence
            for subset in itemset_counts
            if subset < itemset
        )
    }

    urls = [":///" + "/".join(path) for path in paths]
    labelled_df = spark.createDataFrame(
        zip(urls, verdicts), "url string, verdict string"
    )
    rules = mine_rules(
        labelled_df, min_support=0.05, min_confidence=0.7, wide_from=wide_from
    )
    actual = {
        (r.verdict, frozenset(token[-1] for token in r.tokens)): r.confidence
        for r in rules
    }
    assert actual == expected and len(rules) == len(expected) > 10


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://a.org/" + "/".join(f"t{i}" for i in range(6000))
    pages_df = spark.createDataFrame(
        [(long_url,)] * 20 + [("http://bad.org/",)] * 10, "url string"
    )
    rules = mine_rules(label_urls(pages_df, SITE_RULES, ["bad"]))
    assert TokenRule("block", ("host:bad",), 1.0, 1 / 3) in rules


def test_tied_rules_resolve_to_block(spark):
    rules = [
        TokenRule("allow", ("host:a",), 1.0, 0.5),
        TokenRule("block", ("path:b",), 1.0, 0.5),
    ]
    page_df = spark.createDataFrame([("http://a/b",)], "url string")
    assert classify_urls(page_df, (), rules).first().verdict == "block"
