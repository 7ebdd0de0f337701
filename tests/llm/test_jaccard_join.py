from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from hourledger.llm.clusters import TILE_KEY, assign_tiles
from hourledger.llm.jaccard_join import link_similar_texts
from tests.helpers import NO_BROADCAST, to_multiset, settings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    connected_component_ids,
    split_words,
)


def brute_force_clusters(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    )
    ids = [doc_id for doc_id, _ in rows]
    return list(zip(ids, map(len, shingle_sets), connected_component_ids(ids, edges)))


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate near-duplicate texts by chaining small edits and combining shared passages."""
    rng = random.Random(seed)
    texts = [generate_text(i, rng.choice([6, 20, 45, 90])).split() for i in range(12)]
    while len(texts) < 350:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(3)] = rng.choices(
                "abc", k=rng.randint(1, 2)
            )
        texts.append(words)
    passages = [generate_text(100 + i, 12 * i) for i in range(1, 9)]
    passage_samples = [rng.sample(passages, rng.randint(1, 3)) for _ in range(80)]
    return [" ".join(words) for words in rng.sample(texts + passage_samples, 430)]


@pytest.mark.parametrize(("percent", "session"), [(75, {}), (60, NO_BROADCAST)])
def test_connected_components_match_brute_force(spark, percent, session):
    # The first pair shares 3 of 4 shingles (exactly 75%); the second shares 3 of 5 (exactly 60%).
    borderline = [
        "k l m n o p q",
        "k l m n o p q r",
        "s t u v w x y",
        "s t u v w x y z z",
    ]
    rows = make_edge_case_rows(
        [*make_near_duplicate_texts(percent), *borderline, generate_text(99, 59_000)]
    )
    with settings(spark, session):
        result_df = link_similar_texts(
            documents(spark, rows),
            percent / 100,
            chunk_shingles=2500,
            block_bytes=60_000,
        )
    assert to_multiset(result_df) == to_multiset(brute_force_clusters(rows, percent))


def test_tiles_skip_intra_clique_pairs_and_cover_other_pairs_once(spark):
    members_df = spark.range(2020).selectExpr(
        "0 AS cell", "id AS node", "1 AS weight", "if(id >= 20, 20, NULL) AS clique"
    )
    sides_by_tile = {}
    for row in assign_tiles(members_df, chunk_weight=50).collect():
        left, right = sides_by_tile.setdefault(
            tuple(row[name] for name in TILE_KEY), (set(), set())
        )
        left.update([row.node] * row.is_left)
        right.update([row.node] * row.is_right)
    pair_counts = Counter()
    for left, right in sides_by_tile.values():
        pair_counts.update(
            {(min(a, b), max(a, b)) for a in left for b in right if a != b}
        )
    assert pair_counts == Counter((a, b) for a in range(20) for b in range(a + 1, 2020))
    assert max(len(left | right) for left, right in sides_by_tile.values()) < 100
