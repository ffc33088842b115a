"""Named queries that run each operator with its default settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``conversations`` as Parquet.
Where an operator returns texts or spans, its query reduces them to counts and digests that can be
compared between runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from trackspark.llm import credentials, personal_data
from trackspark.llm.chat import (
    TURNS_PER_PART,
    format_conversations,
    parse_conversations,
)
from trackspark.llm.decontamination import mark_contaminated
from trackspark.llm.documents import WORD_PATTERN, text_or_empty
from trackspark.llm.language import fit_identifier
from trackspark.llm.mixing import mix_sources
from trackspark.llm.quality import evaluate_quality
from trackspark.llm.simhash import group_near_duplicates
from trackspark.llm.substrings import remove_repeated_passages
from trackspark.llm.toxicity import ToxicitySettings, classify_toxicity

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the fold excluded from all model training."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def chat_digests(turns: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and loss text.

    The parts of a long conversation are rendered and parsed in parallel. They are reassembled only
    for the digest, which needs the full text.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    text_cols = {"lines": concat_ws("", lines), "loss": concat_ws("", "loss_texts")}
    size_cols = {"n_turns": size("turns"), "formatted_chars": length("formatted")}
    count_cols = [*size_cols, "escaped_turns"]

    def concat_parts(name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", name)))
        return concat_ws("", sorted_parts[name]).alias(name)

    parts = parse_conversations(
        format_conversations(turns, part_turns=part_turns)
    ).withColumns(text_cols | size_cols)
    single_part = parts.filter("whole").select("conv_id", *text_cols, *count_cols)
    multi_part = parts.filter("NOT whole").groupBy("conv_id")
    return single_part.union(
        multi_part.agg(*map(concat_parts, text_cols), *map(F.sum, count_cols))
    ).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "escaped_turns",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    classified = classify_toxicity(
        read_corpus_table(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return classified.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= ToxicitySettings.default_threshold)
        .cast("int")
        .alias("predicted"),
        "threshold",
        "rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts of regex matches by kind."""
    annotated = personal_data.find_personal_data(read_corpus_table(spark, data_dir))
    regex_spans = F.filter("personal_data", lambda span: span.by_form)
    return _span_digests(
        annotated, col("personal_data"), regex_spans, personal_data.PII_REGEXES
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture that rebalances the sources, using the corpus size as the token budget."""
    mixed = mix_sources(read_corpus_table(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, closest item and edit distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    closest = get("leaks", 0)
    return mark_contaminated(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        closest.item_id.alias("closest_item"),
        closest.distance.alias("edit_distance"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of earlier ones; hash the rest."""
    deduplicated = remove_repeated_passages(read_corpus_table(spark, data_dir))
    tokenized = deduplicated.withColumn(
        "kept", regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)
    )
    return tokenized.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
        col("longest_repeat").cast("long"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, with counts for each ``STRONG_PATTERNS`` kind."""
    annotated = credentials.find_secrets(read_corpus_table(spark, data_dir))
    strong_spans = F.filter(
        "secrets", lambda span: span.kind.isin(*credentials.STRONG_PATTERNS)
    )
    return _span_digests(
        annotated, col("secrets"), strong_spans, credentials.STRONG_PATTERNS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    documents = read_corpus_table(spark, data_dir)
    predictions = fit_identifier(documents.filter(~is_held_out())).identify(documents)
    score = col("lang_score").alias("score")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", score
    )


def _span_digests(
    annotated: DataFrame, spans: Column, base_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    digest = sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans(spans).alias("spans"),
    )
