"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
checkpointed to Parquet before the next stage runs. ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including any extra ones, and all stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trackspark.llm.credentials import redact_secrets
from trackspark.llm.decontamination import drop_contaminated
from trackspark.llm.mixing import mix_sources
from trackspark.llm.queries import read_corpus_table, read_training_labels
from trackspark.llm.simhash import drop_near_duplicates
from trackspark.llm.toxicity import drop_toxic
from trackspark.session import build_session
from trackspark.sources.scratch import IterationCheckpoint


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text scores as empty."""
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Other rows are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, one row per sample. Texts without words are excluded."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "--input", required=True, help="folder of the tables, as <name>.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="a new folder for the mixture, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
