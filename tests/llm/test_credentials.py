"""Tests for secret detection and redaction. All credentials and hosts are synthetic."""

import random

from tests.llm.brute_force import SECRET_PATTERNS, find_pattern_spans
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)
from trackspark.llm.credentials import find_secrets, link_parts, redact_secrets

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "MadeUpKey1" * 4
TEXT_FRAGMENTS = [
    *("Password", "passwd", "SECRET", "token=", "api_key: ", "apikey", "AKIA"),
    *("0123abcd", "ABCDEFG", "user=", "https://", *"\"' :=9z😀\n"),
]


def test_strong_spans_match_regex_reference(spark):
    rng = random.Random(1)
    rows = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ] + edge_case_rows()
    result = find_secrets(with_conflicting_columns(documents(spark, rows))).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    for row in result:
        spans = [span[:3] for span in row.secrets if not span.linked_to]
        assert spans == find_pattern_spans(row.text, SECRET_PATTERNS), row.text


def test_weak_parts_require_nearby_complementary_part_in_same_scope(spark):
    cases = {
        "pwd=tiny1": [],
        f"user=ann host=db.example {'. ' * 200}{RANDOM_KEY}": [],
        f"see https://docs.example and {RANDOM_KEY}": [],
        "user=ann\npwd=tiny1": ["user=ann", "pwd=tiny1"],
        "user=ann\n \npwd=tiny1": [],
        "[one]\nuser=ann\n[two]\npwd=tiny1\nhost: db.example": [
            "pwd=tiny1",
            "host: db.example",
        ],
        f"user=ann{' ' * 300}pwd=tiny1": ["user=ann", "pwd=tiny1"],
        f"user=ann{' ' * 301}pwd=tiny1": [],
        f"{ACCESS_ID} {RANDOM_KEY}": [RANDOM_KEY],
        "token=madeupmadeup at https://api.example:8443/v1": [
            "https://api.example:8443"
        ],
        "pg://ann:tiny1@db.example/shop": ["pg://ann:tiny1@db.example", "ann:tiny1"],
    }
    result = find_secrets(documents(spark, [(None, text) for text in cases])).collect()
    weak_matches = {
        row.text: [
            row.text[span.start : span.end] for span in row.secrets if span.linked_to
        ]
        for row in result
    }
    assert weak_matches == cases


def test_interval_join_matches_all_pairs_reference(spark):
    rng, parts = random.Random(2), set()
    for _ in range(600):
        start = rng.randrange(4000)
        kind = rng.choice(["password", "account"])
        doc_id, scope = rng.randrange(3), rng.randrange(2)
        parts.add((doc_id, 0, scope, kind, start, start + rng.randint(1, 30)))
    expected = {
        (*left[:2], *left[3:], right[3])
        for left in parts
        for right in parts
        if left[:3] == right[:3] and left[3] != right[3]
        if max(left[4], right[4]) - min(left[5], right[5]) <= 10
    }
    schema = (
        "doc_id BIGINT, text_hash BIGINT, scope INT, kind STRING, start INT, end INT"
    )
    linked = link_parts(spark.createDataFrame(list(parts), schema), reach=10).collect()
    assert to_sorted_tuples(
        (*row[:5], *row.linked_to) for row in linked
    ) == to_sorted_tuples(expected)


def test_redaction_removes_all_secrets_and_preserves_clean_rows(spark):
    texts = [
        f"é secret: {'ab12' * 5} 😀 user=ann.",
        "plain",
        None,
        "user=a1 pwd=tiny1 " * 5000,
    ]
    corpus_df = documents(spark, texts).selectExpr("*", "-1L AS size")
    redacted_df = redact_secrets(corpus_df, length_column="size")
    assert [(row.text, row.size) for row in sorted(redacted_df.collect())] == [
        ("é [ASSIGN] 😀 [ACCOUNT]", 22),
        ("plain", -1),
        (None, -1),
        ("[ACCOUNT] [PASSWORD] " * 5000, 105_000),
    ]
    assert find_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
