"""Language identification tests using synthetic languages, each with its own alphabet."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from trackspark.llm.language import fit_identifier
from trackspark.llm.recurrent import ByteBatch, ByteTagger, RecurrentSettings

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoubdgrz", "cc": "абвгдежик"}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, random_text(n, 50, ALPHABETS[lang]), lang)
        for n in range(20)
        for lang in ALPHABETS
    ]
    rows += [(90, None, "null"), (91, "123", "digits"), (92, "unlabelled", None)]
    return fit_identifier(documents(spark, rows), settings=RecurrentSettings(steps=100))


def test_backpropagation_through_time_matches_finite_differences():
    tagger = ByteTagger(3, RecurrentSettings(units=4))
    rng = np.random.default_rng(0)
    tagger.weights = {
        name: array.astype(float) for name, array in tagger.weights.items()
    }
    batch = ByteBatch.of(pa.array(["abcabc", "über", ""]))
    symbols = batch.snippets(np.arange(3), np.array([-1, 0, 0]), 8)
    labels = np.array([2, 0, 1])
    for name, array in tagger.weights.items():
        baseline_loss, gradients = tagger.loss_and_gradients(symbols, labels)
        perturbation = 1e-7 * rng.normal(size=array.shape)
        array += perturbation
        loss_delta = tagger.loss_and_gradients(symbols, labels)[0] - baseline_loss
        assert loss_delta == pytest.approx(
            (gradients[name] * perturbation).sum(), rel=1e-3
        ), name


def test_identifies_language_of_unseen_documents_from_full_text(spark, identifier):
    assert identifier.languages == tuple(ALPHABETS)
    rows = [
        (n, random_text(n, 8, ALPHABETS[lang]), lang)
        for n in range(100, 130)
        for lang in ALPHABETS
    ]
    rows.append(
        (
            1,
            f"{random_text(1, 3000, ALPHABETS['aa'])} {random_text(2, 4000, ALPHABETS['bb'])}",
            "bb",
        )
    )
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert all(row.lang_pred == row.lang for row in predictions)
    [mixed_language_score] = [row.lang_score for row in predictions if row.doc_id == 1]
    assert mixed_language_score == pytest.approx(4 / 7, abs=0.03)


def test_detects_language_boundary(spark, identifier):
    first_text = random_text(1, 60, ALPHABETS["cc"])
    second_text = random_text(2, 60, ALPHABETS["aa"])
    corpus_df = documents(
        spark, [None, f"{first_text} {second_text}", "", second_text], partitions=1
    )
    segments = dict(
        corpus_df.select("doc_id", identifier.stretches(col("text"))).collect()
    )
    assert [segment.lang for segment in segments[1]] == ["cc", "aa"]
    assert abs(segments[1][0].end - len(first_text)) <= 12
    assert (segments[0], segments[2], segments[3]) == (
        [],
        [],
        [("aa", 0, len(second_text))],
    )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*edge_case_rows(), (1, "12 + 3 … 😀")]
    corpus_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "lang_pred", lit(1)
    )
    predictions = identifier.identify(corpus_df).collect()
    assert len(predictions) == len(rows) and preserves_conflicting_columns(predictions)
    undetermined = {
        row.doc_id: row.lang_score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {1: 0, 9000: 0, 9001: 0, 9002: 0}
    assert all(0 <= row.lang_score <= 1 for row in predictions)
    assert identifier.identify(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    [row] = (
        fit_identifier(documents(spark, []))
        .identify(documents(spark, ["words"]))
        .collect()
    )
    assert (row.lang_pred, row.lang_score) == ("und", 0)
