"""Tests for toxicity classification. All "toxic" words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm import convolution
from trackspark.llm.convolution import ConvolutionalClassifier, ConvolutionSettings
from trackspark.llm.documents import select_with_key
from trackspark.llm.sampling import SampleLimit, balanced_sample
from trackspark.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    classify_toxicity,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
FAST_SETTINGS = ToxicitySettings(network=ConvolutionSettings(steps=150))


def test_gradients_match_finite_differences():
    model = ConvolutionalClassifier(ConvolutionSettings(hash_rows=32, dimensions=3))
    rng = np.random.default_rng(0)
    model.embeddings = rng.normal(size=model.embeddings.shape)
    model.weights = {name: param.astype(float) for name, param in model.weights.items()}
    texts = pa.array([random_text(seed, 6) for seed in range(4)])
    labels = np.array([0, 1, 1, 0])
    gradients, row_indices, row_gradients = model.gradients(model.encode(texts), labels)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], row_indices, row_gradients)

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.scores(texts))).mean()

    for name, param in {**model.weights, "embeddings": model.embeddings}.items():
        step = (
            1e-7
            * rng.normal(size=param.shape)
            * (model.mask if name == "filters" else 1)
        )
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        ), name


def test_wide_filters_learn_word_order():
    filler_words = random_text("plain", 30).split()

    def make_text(seed):
        rng = random.Random(seed)
        phrase = ("kind not", "not kind")[seed % 2]
        return " ".join(
            [*rng.choices(filler_words, k=8), phrase, *rng.choices(filler_words, k=8)]
        )

    model = ConvolutionalClassifier()
    labels = np.arange(400) % 2
    model.fit(pa.array([make_text(seed) for seed in range(400)]), labels, 0.5)
    scores = model.scores(pa.array([make_text(seed) for seed in range(400, 800)]))
    assert ((scores > 0.5) == labels).mean() > 0.95


def test_scores_are_independent_of_chunk_size(monkeypatch):
    model = ConvolutionalClassifier(ConvolutionSettings(hash_rows=512))
    model.embeddings[:] = np.random.default_rng(0).normal(size=model.embeddings.shape)
    texts = pa.array([random_text(seed, seed) for seed in range(30)])
    expected = model.scores(texts)
    monkeypatch.setattr(convolution, "STRETCH", 4)
    assert model.scores(texts) == pytest.approx(expected, rel=1e-5)


def test_classifies_unseen_and_edge_case_documents_using_full_text(spark):
    rows = [
        (n, random_text(n, 40) + " Grumblewort!" * (n % 5 == 0)) for n in range(400)
    ]
    rows += [
        *edge_case_rows(),
        (500, random_text("long", 50_000) + " grumbleworts grumblewort", "xx"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [(0, 0), (1, None), (None, 1)]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    results = classify_toxicity(
        corpus_df, spark.createDataFrame(labels, LABELS_SCHEMA), FAST_SETTINGS
    ).collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(results)
    assert {row.doc_id for row in results if row.rejected} == {*range(0, 400, 5), 500}
    assert all(0 <= row.toxicity <= 1 for row in results)
    assert {row.threshold for row in results if row.lang != "en"} == {0.3}


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    results = classify_toxicity(
        documents(spark, ["some text", None]), labels_df
    ).collect()
    assert [row.rejected for row in results] == [False, False]
    assert classify_toxicity(documents(spark, []), labels_df).collect() == []


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("high", 0.555, 0),
        ("high", 0.9, 1),
        (None, 0.02, 0),
        (None, 0.125, 1),
    ] * 20
    rows += [("easy", 0.0, 0), ("easy", 1.0, 1), ("sparse", 0.8, 0)]
    scored_df = spark.createDataFrame(rows, "lang STRING, toxicity DOUBLE, label INT")
    thresholds = dict(calibrate_thresholds(scored_df).collect())
    assert thresholds == {"high": 0.56, None: 0.12, "easy": 0.3, "sparse": 0.3}


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    corpus_df = documents(spark, [f"text {number % 500:03}" for number in range(1500)])
    candidates_df = select_with_key(corpus_df, "text").selectExpr(
        "*", "8 AS n_bytes", "text < 'text 010' AS label"
    )
    sample = balanced_sample(corpus_df, candidates_df, SampleLimit(texts=40))
    assert len(set(sample["text"].to_pylist())) == sample.num_rows == 40
    assert sum(sample["label"].to_pylist()) == 10
    assert (
        balanced_sample(corpus_df, candidates_df, SampleLimit(text_bytes=100)).num_rows
        == 12
    )
