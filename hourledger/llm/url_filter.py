"""URL filtering with hand-written site rules and association rules mined from labelled URLs.

Uses only Spark SQL and Spark's FP-growth. Both rule sets are small and are embedded in the query
plan as literal indexes, so classifying URLs takes one scan and no shuffle, regardless of host skew.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from hourledger.llm.text import ascii_lower
from hourledger.operators.keys import union_all
from hourledger.scratch import materialize, short_lived

ALLOW, BLOCK = "allow", "block"

# Mining fails if min_support is so low that the frequent tokens or itemsets exceed this limit.
MAX_FREQUENT = 200_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """A verdict for the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


class TokenRule(NamedTuple):
    """A verdict for URLs that contain all `tokens`, which are ordered rarest first.

    `support` is the fraction of labelled URLs that have both the tokens and the verdict.
    `confidence` is the fraction of labelled URLs with the tokens that also have the verdict.
    """

    verdict: str
    tokens: tuple[str, ...]
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first `://` up to `/`, `?` or `#`); empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if there is no host part."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """Return a URL's distinct tokens as `host:word` and `path:word`, excluding numeric tokens."""

    def tokenize(part: Column, prefix: str) -> Column:
        segments = split(ascii_lower(part), r"[^\p{L}\p{N}]+")
        words = F.filter(segments, lambda segment: segment.rlike(r"\p{L}"))
        return transform(words, lambda word: concat(lit(prefix), word))

    return array_union(tokenize(host, "host:"), tokenize(path, "path:"))


def match_site_rule(host: Column, path: Column, rules: Iterable[SiteRule]) -> Column:
    """Return the longest matching rule as a struct with `rule` and `verdict`, or null if none.

    Ties are broken by the longer host, then in favour of blocking.
    """
    rules_by_host = defaultdict(list)
    for verdict, site, path_prefix in rules:
        rule = site.lower() + path_prefix
        rules_by_host[site.lower()].append(
            (len(rule), len(site), verdict, rule, path_prefix)
        )
    schema = "length int, host_length int, verdict string, rule string, path string"
    max_depth = max((site.count(".") + 1 for site in rules_by_host), default=1)
    suffixes = array(
        *(substring_index(host, ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates = _lookup_postings(suffixes, rules_by_host, schema)
    return array_max(F.filter(candidates, lambda rule: path.startswith(rule["path"])))


def match_token_rule(tokens: Column, rules: Iterable[TokenRule]) -> Column:
    """Return the highest-confidence matching rule as a `TokenRule`-like struct, or null if none.

    Rules are indexed by their rarest token, so only a few candidates are tested per URL. Ties are
    broken by the higher support, then in favour of blocking.
    """
    index = defaultdict(list)
    for rule in rules:
        index[rule.tokens[0]].append(
            (rule.confidence, rule.support, rule.verdict, rule.tokens)
        )
    schema = "confidence double, support double, verdict string, tokens array<string>"
    candidates = _lookup_postings(tokens, index, schema)
    matches = F.filter(
        candidates, lambda rule: F.size(array_except(rule["tokens"], tokens)) == 0
    )
    return array_max(matches)


def label_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    blocked_host_words: Sequence[str] = (),
) -> DataFrame:
    """Generate weak labels (`url` and `verdict`) for mining when no labelled data is available.

    The verdict is block if a site rule blocks the URL or its host contains one of
    `blocked_host_words`, and allow otherwise.
    """
    host = url_host(col("url"))
    path = url_path(col("url"))
    blocked_tokens = lit([f"host:{word}" for word in blocked_host_words]).cast(
        "array<string>"
    )
    is_blocked = match_site_rule(host, path, site_rules)["verdict"] == BLOCK
    is_blocked |= arrays_overlap(url_tokens(host, lit("")), blocked_tokens)
    return pages.select(
        "url", when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    wide_from: int = 13,
) -> list[TokenRule]:
    """Mine association rules from `url` tokens to `verdict`, using all labelled rows.

    A rule is pruned if it is below the support or confidence threshold, or if a subset of its
    tokens implies the verdict with at least the same confidence. Tokens that always co-occur are
    represented by the first in sort order. Rows whose verdict is neither allow nor block are
    ignored, duplicate rows are each counted, and empty input yields no rules.

    FP-growth enumerates itemsets of every length, which grows exponentially for a common URL with
    many frequent tokens. For URLs with at least `wide_from` frequent tokens, the short itemsets are
    enumerated directly instead. This threshold does not affect the resulting rules.

    Raises:
        ValueError: If more than `MAX_FREQUENT` tokens or itemsets are frequent.
    """
    tokens = url_tokens(url_host(col("url")), url_path(col("url")))
    valid_labels = labelled.filter(col("verdict").isin(ALLOW, BLOCK))
    with short_lived():
        urls = materialize(valid_labels.select(tokens.alias("tokens"), "verdict"))
        total = urls.count()
        min_count = max(math.ceil(total * min_support), 1)
        if not (frequent_tokens := _frequent_tokens(urls, min_count)):
            return []
        by_rarity = from_json(lit(json.dumps(frequent_tokens)), "array<string>")
        baskets = materialize(
            urls.withColumn("tokens", array_intersect(by_rarity, "tokens"))
        )
        candidates = _candidate_itemsets(
            baskets, total, min_count, max_rule_tokens, wide_from
        )
        candidates = candidates.select(
            "verdict", array_intersect(by_rarity, "tokens")
        ).distinct()
        rules = _evaluate_candidates(
            baskets, _collect_frequent(candidates), total, min_count
        )
    return _prune_redundant_rules(
        [rule for rule in rules if rule.confidence >= min_confidence]
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    token_rules: Sequence[TokenRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add a `verdict` for each `url` from site rules, falling back to token rules, then `default`.

    Also adds `host`, `path`, `rule` (the matching site rule, or null), and the matching
    `mined_rule` with its `confidence` (or nulls). Existing columns with these names are replaced.
    Other columns and duplicate rows are preserved, and empty input yields empty output. A URL that
    is null, empty or lacks `://` has an empty host and path and no tokens. Long URLs are not
    truncated. Ties between rules are broken in favour of blocking.
    """
    url = col("page.url")
    host = col("host")
    path = col("path")
    passthrough = pages.drop(
        "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
    return (
        passthrough.select(struct("*").alias("page"))
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(
            {
                "site": match_site_rule(host, path, site_rules),
                "tokens": url_tokens(host, path),
            }
        )
        .withColumn("mined", match_token_rule(col("tokens"), token_rules))
        .select(
            "page.*",
            "host",
            "path",
            "site.rule",
            coalesce("site.verdict", "mined.verdict", lit(default)).alias("verdict"),
            array_join("mined.tokens", " ").alias("mined_rule"),
            "mined.confidence",
        )
    )


def _lookup_postings(
    keys: Column, index: dict[str, list[tuple]], schema: str
) -> Column:
    """Look up `keys` in an inverted index, returning the postings as an array of `schema` structs.

    Spark map lookups are linear scans, so the index is hash-bucketed into small maps.
    """
    field_names = [field.split()[0] for field in schema.split(", ")]
    buckets = [{} for _ in range(len(index) + 1)]
    for key, entries in index.items():
        records = [dict(zip(field_names, entry, strict=True)) for entry in entries]
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = records
    table = from_json(
        lit(json.dumps(buckets)), f"array<map<string, array<struct<{schema}>>>>"
    )
    postings = transform(
        keys, lambda key: table[(crc32(key) % len(buckets)).cast("int")][key]
    )
    return flatten(array_compact(postings))


def _collect_frequent(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_FREQUENT + 1).collect()
    if len(rows) > MAX_FREQUENT:
        raise ValueError(
            f"over {MAX_FREQUENT} combinations are frequent; raise min_support"
        )
    return rows


def _frequent_tokens(urls: DataFrame, min_count: int) -> list[str]:
    """Return frequent tokens, rarest first, keeping one per group that always co-occurs."""
    frequent = (
        urls.withColumn("holder", xxhash64("tokens").cast("decimal(20,0)"))
        .select("holder", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("urls"), F.sum("holder").alias("holders"))
        .filter(col("urls") >= min_count)
        .groupBy("urls", "holders")
        .agg(F.min("token").alias("token"))
    )
    return [token for _, token in sorted(_collect_frequent(frequent.drop("holders")))]


def _candidate_itemsets(
    baskets: DataFrame, total: int, min_count: int, max_tokens: int, wide_from: int
) -> DataFrame:
    """Return `verdict` and `tokens` candidates, including all found in `min_count` baskets or more.

    A frequent itemset occurs either in more than `count_margin` wide baskets or in at least
    `min_count - count_margin` narrow ones, so none is missed.
    """
    is_wide = F.size("tokens") >= wide_from
    wide_count = baskets.filter(is_wide).count()
    count_margin = min(wide_count, (min_count - 1) // 2)

    narrow_tokens = when(is_wide, array()).otherwise(col("tokens"))
    items = baskets.select(array_append(narrow_tokens, col("verdict")).alias("items"))
    verdicts = lit([ALLOW, BLOCK])
    narrow_itemsets = (
        FPGrowth(minSupport=(min_count - count_margin - 0.5) / total)
        .fit(items)
        .freqItemsets.select(
            explode(array_intersect("items", verdicts)).alias("verdict"),
            array_except("items", verdicts).alias("tokens"),
        )
        .filter(F.size("tokens").between(1, max_tokens))
    )
    if wide_count == count_margin:
        return narrow_itemsets
    wide_itemsets = _count_combinations(baskets.filter(is_wide), max_tokens)
    return narrow_itemsets.union(
        wide_itemsets.filter(col("count") > count_margin).drop("count")
    )


def _count_combinations(baskets: DataFrame, max_tokens: int) -> DataFrame:
    """Count every combination of up to `max_tokens` tokens, per `verdict`."""
    df = baskets.groupBy("verdict", col("tokens").alias("rest")).count()
    df = df.withColumn("tokens", array().cast("array<string>"))
    levels = []
    for _ in range(max_tokens):
        df = df.select("*", posexplode("rest").alias("place", "token")).select(
            "verdict",
            "count",
            array_append("tokens", col("token")).alias("tokens"),
            F.slice("rest", col("place") + 2, F.size("rest")).alias("rest"),
        )
        levels.append(df)
    return (
        union_all(levels)
        .groupBy("verdict", "tokens")
        .agg(F.sum("count").alias("count"))
    )


def _evaluate_candidates(
    baskets: DataFrame, candidates: list[Row], total: int, min_count: int
) -> list[TokenRule]:
    """Return the candidates that are frequent across all baskets, with confidence and support."""
    index = defaultdict(list)
    for verdict, tokens in candidates:
        index[tokens[0]].append((verdict, tokens))
    postings = _lookup_postings(
        col("tokens"), index, "implied string, needed array<string>"
    )
    support_agg = F.sum(when(col("implied") == col("verdict"), col("count")))
    counts = (
        baskets.groupBy("verdict", "tokens")
        .count()
        .select("*", inline(postings))
        .filter(F.size(array_except("needed", "tokens")) == 0)
        .groupBy("implied", "needed")
        .agg(F.sum("count"), support_agg.alias("right"))
        .filter(col("right") >= min_count)
    )
    return [
        TokenRule(
            verdict, tuple(tokens), support_count / match_count, support_count / total
        )
        for verdict, tokens, match_count, support_count in counts.collect()
    ]


def _prune_redundant_rules(rules: list[TokenRule]) -> list[TokenRule]:
    """Keep rules with higher confidence than every more general rule for the same verdict."""
    confidence = {(rule.verdict, rule.tokens): rule.confidence for rule in rules}
    return sorted(
        rule
        for rule in rules
        if all(
            confidence.get((rule.verdict, subset), 0) < rule.confidence
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
    )
