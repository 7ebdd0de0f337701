from __future__ import annotations

import re
from collections import defaultdict

import pytest

from hourledger.llm.exact_dedup import find_copies
from tests.helpers import NO_BROADCAST, to_multiset, settings
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.mark.parametrize(("digit_bytes", "session"), [(64, {}), (1, NO_BROADCAST)])
def test_duplicate_groups_match_full_text_comparison(spark, digit_bytes, session):
    # Equal-length texts, each with a single byte changed at or near a radix digit boundary.
    near_duplicates = [
        "é" + "a" * pos + "b" + "a" * (9000 - pos)
        for pos in (0, 61, 62, 63, 4158, 4159, 9000)
    ]
    whitespace_cases = [
        "a b",
        "a\tb",
        "a \n b",
        " a b",
        "\r\na b",
        "A b",
        "a\N{NO-BREAK SPACE}b",
        "a" * 64,
    ]
    rows = make_edge_case_rows(
        [
            *near_duplicates,
            *near_duplicates[::2],
            *whitespace_cases,
            *whitespace_cases,
            *["flood " * 30] * 700,
        ]
    )
    rows += [(-2, near_duplicates[1]), (None, "a b")]

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, min_id, len(ids), doc_id == min_id, "own")
        for ids in groups.values()
        for min_id in [min(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]
    with settings(spark, session):
        assert to_multiset(
            find_copies(documents(spark, rows), ["group"], digit_bytes)
        ) == to_multiset(expected)
