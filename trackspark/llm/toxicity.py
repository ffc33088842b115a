"""Toxicity filtering with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from trackspark.llm.convolution import ConvolutionalClassifier, ConvolutionSettings
from trackspark.llm.documents import (
    DOCUMENT_KEYS,
    annotate,
    select_with_key,
    text_or_empty,
    exclude_documents,
)
from trackspark.llm.sampling import SampleLimit, balanced_sample
from trackspark.llm.words import limit_arrow_batch_size, make_text_udf
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for classifier training and threshold calibration.

    ``calibration_share`` is the fraction of labelled texts held out from training, so calibration
    also includes scores of unseen texts. ``inertia`` is a regularization weight: a language's
    threshold deviates from ``default_threshold`` only if that avoids ``inertia`` false positives,
    or the equivalent cost in false negatives, per unit of deviation.
    """

    sample: SampleLimit = SampleLimit()
    network: ConvolutionSettings = ConvolutionSettings()
    calibration_share: float = 0.1
    default_threshold: float = 0.3
    inertia: float = 5.0


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Add ``toxicity`` (0 to 1), the ``threshold`` for the document's ``lang``, and ``rejected``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and an id with
    conflicting labels is treated as toxic. The score depends only on the text; a text without words
    gets the network's base rate. If only one class is present, all scores are close to its label;
    with no labels, they are close to 0. A null language is treated as its own language, and
    languages without labels use the default threshold. Scores at or above the threshold are rejected.
    """
    result_cols = {
        name: col(f"finding.{name}") for name in ("toxicity", "threshold", "rejected")
    }
    return annotate(
        documents,
        _score_and_flag_documents(documents, labels, settings),
        ["lang"],
        **result_cols,
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Drop the documents that ``classify_toxicity`` rejects, preserving the input schema."""
    return exclude_documents(
        documents,
        _score_and_flag_documents(documents, labels, settings).filter("rejected"),
        ["lang"],
    )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ConvolutionalClassifier:
    """Fit the classifier on a sample of the labelled texts, limited by ``settings.sample``."""
    texts = select_with_key(documents, octet_length(text_or_empty()).alias("n_bytes"))
    training_texts = texts.filter(
        pmod("text_hash", lit(1000)) >= 1000 * settings.calibration_share
    )
    labelled = null_safe_join(
        training_texts, _aggregate_labels(labels), ["doc_id"], "inner"
    )
    sample = balanced_sample(documents, labelled, settings.sample)
    sample_labels = sample["label"].to_numpy().astype(np.int64)
    class_counts = dict(zip(sample_labels.tolist(), sample["label_texts"].to_pylist()))
    positive_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    classifier = ConvolutionalClassifier(settings.network)
    classifier.fit(sample["text"], sample_labels, positive_rate)
    return classifier


def predict_toxicity(text: Column, classifier: ConvolutionalClassifier) -> Column:
    """Score a text column with the classifier."""
    return make_text_udf(lambda texts: pa.array(classifier.scores(texts)), "double")(
        text
    )


def calibrate_thresholds(
    scored: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Find the minimum-cost ``threshold`` per ``lang`` over all rows' ``toxicity`` and ``label``.

    False negatives are weighted against false positives so that the default threshold is optimal
    for calibrated probabilities. Ties go to the lowest threshold. Only a histogram is shuffled.
    """
    false_negative_cost = (1 - settings.default_threshold) / settings.default_threshold
    score_bucket = floor(col("toxicity") * THRESHOLD_STEPS).alias("reached")
    histogram = scored.groupBy("lang", "label", score_bucket).count()
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(THRESHOLD_STEPS)))
    )
    is_rejected = col("reached") >= col("step")
    is_toxic = col("label") == 1
    error_cost = (
        when(is_rejected & ~is_toxic, 1.0)
        .when(~is_rejected & is_toxic, false_negative_cost)
        .otherwise(0.0)
    )
    costs = candidates.groupBy(
        "lang", (col("step") / THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(error_cost * col("count")).alias("cost"))
    penalty = settings.inertia * F.abs(col("threshold") - settings.default_threshold)
    sort_key = struct(F.round(col("cost") + penalty, 6), "threshold")
    return costs.groupBy("lang").agg(min_by("threshold", sort_key).alias("threshold"))


def _score_and_flag_documents(
    documents: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    toxicity = predict_toxicity(
        text_or_empty(), fit_classifier(documents, labels, settings)
    )
    scored = select_with_key(documents, "lang", toxicity.alias("toxicity"))
    with limit_arrow_batch_size(documents.sparkSession):
        scored = materialize(scored.dropDuplicates([*DOCUMENT_KEYS, "lang"]))
    labelled = null_safe_join(scored, _aggregate_labels(labels), ["doc_id"], "inner")
    thresholds = materialize(calibrate_thresholds(labelled, settings))
    with_thresholds = null_safe_join(scored, thresholds, ["lang"]).fillna(
        {"threshold": settings.default_threshold}
    )
    return with_thresholds.withColumn("rejected", col("toxicity") >= col("threshold"))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
