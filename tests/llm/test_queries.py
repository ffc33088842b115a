"""Tests for the named queries and the pipeline, using sample tables and synthetic edge cases."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, unhex

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)
from trackspark.llm import queries


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}


@pytest.fixture
def by_id(spark, sample_dir, texts):
    def run_query(query):
        rows = query(spark, sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        return {row.doc_id: row for row in rows}

    return run_query


def write_inputs(spark, data_dir, corpus_df):
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame([], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_toxicity_f1_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(large_dir, "labels")}
    scored = queries.toxicity_scores(spark, large_dir).filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    outcomes = [
        (row.predicted, labels[row.doc_id]) for row in scored if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) > 0.9


def test_language_accuracy_on_held_out_documents(by_id, sample_dir):
    predictions = by_id(queries.language_predictions)
    held_out = [
        row
        for row in table(sample_dir, "documents")
        if predictions[row["doc_id"]].held_out
    ]
    n_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    )
    assert n_correct > 0.98 * len(held_out) > 0


@pytest.mark.parametrize(
    "query, forms",
    [
        (queries.personal_data_spans, brute_force.PII_PATTERNS),
        (queries.secret_spans, brute_force.SECRET_PATTERNS),
    ],
)
def test_span_digests_match_brute_force(by_id, texts, query, forms):
    for doc_id, row in by_id(query).items():
        spans = brute_force.find_pattern_spans(texts[doc_id], forms)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == brute_force.sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in forms
        )


def test_substring_dedup_digests_match_brute_force(by_id, texts):
    results = by_id(queries.substring_dedup)
    for (doc_id, text), retained_words in zip(
        texts.items(), brute_force.remove_duplicate_ngrams(texts.items(), 13)
    ):
        n_words = len(brute_force.split_words(text))
        assert results[doc_id][1:4] == (
            n_words,
            n_words - len(retained_words),
            brute_force.sha256(" ".join(retained_words)),
        )


def test_simhash_groups_match_brute_force(by_id, texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    groups = brute_force.hamming_groups(fingerprints.values(), 4)
    min_id_by_group = {
        groups[fp]: doc_id for doc_id, fp in sorted(fingerprints.items(), reverse=True)
    }
    for doc_id, row in by_id(queries.simhash_groups).items():
        assert row[1:] == (
            f"{fingerprints[doc_id]:016x}",
            min_id_by_group[groups[fingerprints[doc_id]]],
        )


def test_quality_verdicts_match_labels(by_id, texts, sample_dir):
    results = by_id(queries.quality_verdicts)
    assert all(
        row[1:6] == brute_force.quality_counts(texts[doc_id])
        for doc_id, row in results.items()
    )
    labels = table(sample_dir, "labels")
    assert sum(
        results[row["doc_id"]].kept == row["quality"] for row in labels
    ) > 0.93 * len(labels)


def test_flags_documents_containing_benchmark_items(by_id, texts, sample_dir):
    benchmark_items = [row["text"] for row in table(sample_dir, "benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in by_id(queries.benchmark_contamination).items()
        if row.contaminated
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_mixture_token_count_matches_corpus(spark, sample_dir, texts):
    sampled_tokens = sum(
        row.n_tokens for row in queries.source_mixture(spark, sample_dir).collect()
    )
    assert sampled_tokens == pytest.approx(
        sum(len(text.split()) for text in texts.values()), rel=0.05
    )


def test_operators_tolerate_invalid_utf8(spark):
    # The invalid bytes are synthetic test data.
    invalid_text = concat(
        "text", unhex(lit("FFC3")).cast("string"), lit(" a@b.example")
    )
    corpus_df = documents(spark, ["token=madeupmadeup "]).withColumn(
        "text", invalid_text
    )
    benchmark_df = spark.createDataFrame(
        [(1, "a b example")], "item_id BIGINT, text STRING"
    )
    assert (
        queries.mark_contaminated(corpus_df, benchmark_df)
        .select("contaminated")
        .first()[0]
    )
    assert queries.evaluate_quality(corpus_df).select("n_words").first()[0] == 3
    assert (
        queries.credentials.redact_secrets(corpus_df)
        .first()
        .text.startswith("[ASSIGN] ")
    )


def test_pipeline_applies_every_stage(spark, sample_dir, texts):
    results = {
        row.doc_id: row for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    toxic_ids = {row["doc_id"] for row in table(sample_dir, "labels") if row["toxic"]}
    benchmark_items = [row["text"] for row in table(sample_dir, "benchmark")]
    assert len(toxic_ids & set(results)) <= 0.1 * len(toxic_ids)
    assert (
        len({row.text for row in results.values()}) == len(results) > 0.7 * len(texts)
    )
    for doc_id, row in results.items():
        assert not any(item in row.text for item in benchmark_items)
        assert not brute_force.find_pattern_spans(row.text, brute_force.SECRET_PATTERNS)
        assert row.text == texts[doc_id] or re.search(r"\[(ASSIGN|HEX)]", row.text)
        assert row.n_chars == len(row.text)


def test_pipeline_handles_edge_cases(spark, tmp_path):
    data_dir = write_inputs(
        spark, tmp_path, with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 9003, 9004, 9005, 9005, 9006]
    assert preserves_conflicting_columns(rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, documents(spark, []))
    ).isEmpty()
