"""Size-limited training samples for the classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, xxhash64

from trackspark.llm.documents import select_with_key, text_or_empty
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of distinct texts and total bytes in a training sample."""

    texts: int = 20_000
    text_bytes: int = 32 << 20


def balanced_sample(
    documents: DataFrame, labelled: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Sample whole texts, approximately balanced across labels where enough are available.

    ``labelled`` lists eligible texts from ``documents`` as ``text_hash``, ``n_bytes`` and
    ``label``. The result has ``text``, ``label`` and ``label_texts``, the number of distinct
    eligible texts with that label. Sampling is by text hash, so duplicates count once, and neither
    ids nor row order matter. Only the sampled texts are shuffled.
    """
    eligible = materialize(labelled.select("text_hash", "n_bytes", "label").distinct())
    label_counts = eligible.groupBy("label").agg(count("*").alias("label_texts"))
    # Approximate rank of the text in a random permutation of the texts with its label.
    approx_rank = (xxhash64("text_hash") / 2.0**64 + 0.5) * col("label_texts")
    ranked = null_safe_join(eligible, label_counts, ["label"]).withColumn(
        "place", approx_rank
    )
    top_ranked = ranked.filter(col("place") <= 2 * limit.texts).orderBy(
        "place", "label"
    )

    candidates = top_ranked.limit(limit.texts).toArrow()
    fits_budget = []
    remaining_bytes = limit.text_bytes
    for size in candidates["n_bytes"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = candidates.filter(pa.array(fits_budget, pa.bool_()))
    selected_df = broadcast(documents.sparkSession.createDataFrame(selected))
    texts = (
        select_with_key(documents, text_or_empty().alias("text"))
        .drop("doc_id")
        .join(selected_df, "text_hash")
    )
    sample = texts.distinct().orderBy("place", "label")
    return sample.select("text", "label", "label_texts").toArrow()
