import math
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm.mixing import MixSettings, mix_sources, plan_mixture
from trackspark.sources.scratch import materialize

SOURCE_SIZES = {"web": 900, "books": 90, None: 10}


def collect_mixture_plan(spark, **settings):
    rows = [(source, 1000 * size) for source, size in SOURCE_SIZES.items()]
    sources_df = materialize(
        spark.createDataFrame(rows, "source STRING, source_tokens BIGINT")
    )
    return plan_mixture(sources_df, MixSettings(**settings)).collect()


def test_exponent_meets_target_entropy(spark):
    plan = collect_mixture_plan(spark, target_entropy=0.8, max_epochs=100)
    entropy = -sum(row.weight * math.log(row.weight, 3) for row in plan)
    assert 0.8 <= entropy < 0.80001
    total = sum(row.source_tokens**row.exponent for row in plan)
    assert all(
        row.weight == pytest.approx(row.source_tokens**row.exponent / total)
        for row in plan
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    plan = collect_mixture_plan(spark, target_entropy=1.0, max_epochs=3)
    assert 2.999 < max(row.budget / row.source_tokens for row in plan) <= 3
    with pytest.raises(ValueError, match="epochs"):
        collect_mixture_plan(spark, max_epochs=2, token_budget=2_000_001)


def test_mixture_above_target_entropy_is_unchanged(spark):
    plan = collect_mixture_plan(spark, target_entropy=0.1)
    assert all(row.exponent == 1 and row.budget == row.source_tokens for row in plan)


def test_block_sampling_fills_budgets_regardless_of_partitioning(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = [(n, random_text(n, 10), "en", source) for n, source in enumerate(sources)]
    settings = MixSettings(
        target_entropy=0.7, max_epochs=10, token_budget=6000, block_tokens=100
    )
    samples = mix_sources(documents(spark, rows), settings).collect()
    repartitioned = mix_sources(
        documents(spark, rows[::-1], partitions=5), settings
    ).collect()
    assert to_sorted_tuples(row[:6] for row in samples) == to_sorted_tuples(
        row[:6] for row in repartitioned
    )
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    for source in SOURCE_SIZES:
        source_rows = [row for row in samples if row.source == source]
        assert (
            0
            <= round(6000 * source_rows[0].weight)
            - sum(row.n_tokens for row in source_rows)
            < 10
        )
        sample_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(sample_counts) - min(sample_counts) <= 1
    # Sampling about half of the largest source should touch only about half of its 90 blocks.
    assert len({row.block for row in samples if row.source == "web"}) < 55
    first_half = sorted(samples, key=lambda row: row.position)[: len(samples) // 2]
    web_fraction = sum(row.source == "web" for row in first_half) / len(first_half)
    assert web_fraction == pytest.approx(max(row.weight for row in samples), abs=0.1)


def test_handles_edge_cases_and_custom_token_counts(spark):
    corpus_df = with_conflicting_columns(documents(spark, edge_case_rows())).withColumn(
        "epoch", lit("old")
    )
    proportional_settings = MixSettings(target_entropy=0.0)
    samples = mix_sources(corpus_df, proportional_settings).collect()
    assert preserves_conflicting_columns(samples) and {
        row.epoch for row in samples
    } == {0}
    assert Counter(row.doc_id for row in samples) == {
        9003: 1,
        9004: 1,
        9005: 2,
        9006: 1,
        None: 1,
    }
    char_samples = mix_sources(
        corpus_df, proportional_settings, tokens=length("text")
    ).collect()
    assert len(char_samples) == 7 and all(
        row.n_tokens == len(row.text) for row in char_samples
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, [])).collect() == []
