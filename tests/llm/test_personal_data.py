"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random

from pyspark.sql.functions import concat, lit, regexp_extract_all, repeat

from tests.llm.brute_force import PII_PATTERNS, find_pattern_spans
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)
from trackspark.llm.personal_data import (
    IDENTIFIER_REGEX,
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)

TEXT_FRAGMENTS = [
    *(
        "a@b.example",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "192.0.2.255",
        "0.0.0.256",
    ),
    *("00000000000000", "x.y", *"0179.@+-( _é😀\n\x01"),
]


def get_model_detections(rows):
    return {
        row.text[span.start : span.end]: span.kind
        for row in rows
        for span in row.personal_data
        if not span.by_form
    }


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    rows = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ] + edge_case_rows()
    results = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    for row in results:
        spans = [span[:3] for span in row.personal_data if span.by_form]
        assert spans == find_pattern_spans(row.text, PII_PATTERNS), row.text


def test_bootstrapping_learns_new_patterns_and_instances_each_pass(spark):
    local_numbers = [f"555-01{number:02}" for number in range(8)]
    texts = [f"please call me on +1 555 010 {number:04} today" for number in range(30)]
    texts += [f"Call me on {number}." for number in local_numbers]
    texts += [f"Mobile: {number}" for number in [*local_numbers, "(030) 0000 111"]]
    texts += ["printed in 1999-2004 as order 77-88-99"]
    corpus_df = documents(spark, texts)
    first_pass = get_model_detections(
        find_personal_data(corpus_df, None, BootstrapSettings(max_passes=1)).collect()
    )
    assert first_pass == dict.fromkeys(local_numbers, "phone")
    assert get_model_detections(find_personal_data(corpus_df).collect()) == {
        **first_pass,
        "(030) 0000 111": "phone",
    }


def test_learns_handles_and_obfuscated_emails_from_context(spark):
    contacts = [
        "ann [at] mail [dot] example",
        "bo(at)mail.example",
        "cy_handle",
        "@dee.dee",
    ]
    texts = [f"reach me at u{n}@b.example soon" for n in range(10)]
    texts += [f"Reach me at {value}." for value in [*contacts, "noon"]] + [
        "open some_file.txt"
    ]
    results = find_personal_data(documents(spark, texts)).collect()
    assert get_model_detections(results) == dict.fromkeys(contacts, "email")


def test_learns_no_patterns_from_duplicates_or_ambiguous_contexts(spark):
    texts = ["write to a@b.example"] * 50 + ["write to 555-0100", "see the 555-0101"]
    texts += [f"see the u{n}@b.example or the 192.0.2.{n}" for n in range(20)]
    texts += [f"see the 198.51.100.{n}" for n in range(20)]
    assert (
        get_model_detections(find_personal_data(documents(spark, texts)).collect())
        == {}
    )


def test_redacts_custom_pii_type_learned_from_seeds(spark):
    texts = [
        f"😀 customer number KX-{n:04}, host 192.0.2.1@mail.example." for n in range(10)
    ]
    seed_rows = [("customer", f"KX-{n:04}") for n in range(7)] + [("customer", None)]
    seeds_df = spark.createDataFrame(seed_rows, "kind STRING, value STRING")
    redacted = redact_personal_data(
        documents(spark, [*texts, None]), seeds_df
    ).collect()
    assert {row.text for row in redacted} == {
        "😀 customer number [CUSTOMER], host [EMAIL].",
        None,
    }


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
    ]
    results = find_personal_data(
        documents(spark, [*texts, "é 10.0.0.1 " * 10_000])
    ).collect()
    assert {row.doc_id: len(row.personal_data) for row in results} == dict(
        enumerate([0, 0, 0, 1, 10_000])
    )


def test_identifier_regex_skips_long_separator_and_matches_next_identifier(spark):
    text = concat(repeat(lit(":_"), 500_000), lit(" ann__b.c"))
    [matches] = (
        spark.range(1)
        .select(regexp_extract_all(text, lit(IDENTIFIER_REGEX), 0))
        .first()
    )
    assert matches == ["ann__b.c"]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
