from __future__ import annotations

import random
import re

import pytest

from hourledger.llm.jobs import licence_findings
from hourledger.llm.licence_templates import TEMPLATES, Template
from hourledger.llm.licences import scan_licences
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}


def expected_licence_findings(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    occurrences = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in occurrences]
    labels = ",".join(sorted({label for _, label in occurrences}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(occurrences), first, last, labels


def test_licence_name_detection_matches_naive_search(spark, tmp_path):
    rng = random.Random(0)
    words = [
        "MIT",
        "mit",
        "License",
        "Apache",
        "general public",
        "public",
        "licenseé",
        "2",
    ]
    separators = [" ", "\n", "_", "-(", "", "\N{NO-BREAK SPACE}"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(20))
        )
        for _ in range(500)
    ]
    rows = make_edge_case_rows([*texts, generate_text(0, 50_000) + " MIT License"])
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings = licence_findings(spark, str(tmp_path)).collect()
    assert to_multiset([row[:6] for row in findings]) == to_multiset(
        [expected_licence_findings(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in findings
    )
    assert all(row.score == 1 for row in findings if row.n_base)


def matches(spark, *texts: str) -> list[dict[str, float]]:
    rows = scan_licences(
        documents(spark, list(enumerate(texts)), 1).orderBy("doc_id")
    ).collect()
    return [{match.template: match.score for match in row.matches} for row in rows]


def test_every_template_matches_itself(spark):
    results = matches(
        spark, *(f"{generate_text(1, 30)} {template.text}" for template in TEMPLATES)
    )
    assert all(
        scores[template.name] == 1 for template, scores in zip(TEMPLATES, results)
    )


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    (grant,) = (template.text for template in TEMPLATES if template.name == "mit-grant")
    reworded, altered_key_phrase, first_half, second_half = matches(
        spark,
        grant.replace("any person", "anybody at all"),
        grant.replace("free of charge", "for a charge"),
        *grant.split("of this"),
    )
    assert 0.8 < reworded["mit-grant"] < 1
    assert altered_key_phrase == first_half == second_half == {}


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licences(documents(spark, []), [Template("bare", "bare", "no brackets")])
