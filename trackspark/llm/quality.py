"""Quality filtering with adaptive thresholds per language and source.

A fixed cutoff that suits English prose rejects German compounds or source code. Instead, a document
is rejected if it is an extreme outlier within its language and source, using Tukey's fences around
quartiles estimated from a sketch of the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from trackspark.llm.documents import (
    DOCUMENT_KEYS,
    annotate,
    select_with_key,
    text_or_empty,
    exclude_documents,
)
from trackspark.llm.sketch import merge, estimate_quantiles, sketch
from trackspark.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    split_words,
    make_text_udf,
)
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

GROUP = ("lang", "source")
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)
# Base check: very short or highly repetitive texts always fail and do not affect the thresholds.
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a signal, given as a SQL expression over ``COUNT_COLUMNS``.

    The signal must not be far above its group's quartiles (or far below, if ``two_sided``).
    ``least_spread`` is a floor on the interquartile range. Without it, a near-constant group, such
    as one without symbols, would reject the slightest deviation.
    """

    name: str
    signal: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "word_chars / n_words", 0.7, two_sided=True),
    QualityRule("symbols", "n_symbols / n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words / n_words", 0.06),
    QualityRule("capitals", "n_capital_words / n_words", 0.12),
    QualityRule("letterless_words", "n_letterless_words / n_words", 0.12),
)


@dataclass(frozen=True)
class QualitySettings:
    """Quality rules and the settings used to derive their thresholds.

    Each threshold lies ``fence`` interquartile ranges beyond its quartile. A group with fewer than
    ``min_documents`` documents passing the base check falls back to its language's merged sketch,
    or to the corpus-wide sketch if that is also too small.
    """

    rules: Sequence[QualityRule] = RULES
    fence: float = 3.0
    min_documents: int = 30


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``broken_rules`` (rule names) and ``kept``.

    A document is kept unless it fails the base check, as null and empty texts do, or violates a
    rule. A signal equal to its threshold passes. A null ``lang`` or ``source`` is treated as a
    regular grouping value, and duplicate rows count once towards the thresholds.
    """
    output_columns = (*COUNT_COLUMNS, "base_failed", "broken_rules", "kept")
    results = {name: col(f"finding.{name}") for name in output_columns}
    return annotate(
        documents, _apply_quality_rules(documents, settings), GROUP, **results
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, preserving the input schema."""
    return exclude_documents(
        documents, _apply_quality_rules(documents, settings).filter("NOT kept"), GROUP
    )


def text_counts(text: Column) -> Column:
    """Compute the ``COUNT_COLUMNS`` of a text as a struct.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words in 5-grams that occur more than once in the text, including
    the first occurrence.
    """
    return make_text_udf(
        _compute_text_counts,
        f"struct<{','.join(f'{name}:bigint' for name in COUNT_COLUMNS)}>",
    )(text)


def sketch_signals(
    doc_counts: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a sketch per language, source and ``rule`` from documents that pass the base check."""
    eligible = doc_counts.filter(f"NOT ({BASE_FAILED})")
    signals = eligible.select(
        *GROUP, explode(_signal_map(rules)).alias("rule", "signal")
    )
    return sketch(signals, [*GROUP, "rule"], "signal")


def compute_thresholds(
    sketches: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` allowed signal per language, source and ``rule``.

    ``lowest`` is null for rules without a lower bound.
    """

    def estimate_quartiles(name: str, *group_cols: str) -> DataFrame:
        keys = [*group_cols, "rule"]
        estimates = estimate_quantiles(
            merge(sketches, keys), keys, lower=0.25, upper=0.75
        )
        return estimates.select(*keys, struct("count", "lower", "upper").alias(name))

    scopes = null_safe_join(
        estimate_quartiles("own", *GROUP),
        estimate_quartiles("language", "lang"),
        ["lang", "rule"],
    )
    scopes = null_safe_join(scopes, estimate_quartiles("corpus"), ["rule"])
    quartiles = (
        when(col("own.count") >= settings.min_documents, col("own"))
        .when(col("language.count") >= settings.min_documents, col("language"))
        .otherwise(col("corpus"))
    )
    min_iqrs = create_map(
        *(
            lit(item)
            for rule in settings.rules
            for item in (rule.name, rule.least_spread)
        )
    )
    margin = settings.fence * greatest(
        quartiles["upper"] - quartiles["lower"], min_iqrs[col("rule")]
    )
    two_sided = col("rule").isin(
        [rule.name for rule in settings.rules if rule.two_sided]
    )
    lower_bound = when(two_sided, quartiles["lower"] - margin)
    upper_bound = quartiles["upper"] + margin
    return scopes.select(
        *GROUP, "rule", lower_bound.alias("lowest"), upper_bound.alias("highest")
    )


def _apply_quality_rules(documents: DataFrame, settings: QualitySettings) -> DataFrame:
    doc_counts = select_with_key(
        documents, *GROUP, text_counts(text_or_empty()).alias("counts")
    )
    doc_counts = materialize(doc_counts.distinct()).select(
        *DOCUMENT_KEYS, *GROUP, "counts.*"
    )
    thresholds = compute_thresholds(
        materialize(sketch_signals(doc_counts, settings.rules)), settings
    )
    limits = sort_array(collect_list(struct("rule", "lowest", "highest"))).alias(
        "limits"
    )
    with_limits = null_safe_join(
        doc_counts, materialize(thresholds.groupBy(*GROUP).agg(limits)), GROUP
    )

    def is_violated(limit: Column) -> Column:
        signal = _signal_map(settings.rules)[limit.rule]
        return (signal > limit.highest) | (signal < limit.lowest)

    base_failed = expr(BASE_FAILED)
    violations = when(base_failed, array()).otherwise(
        F.filter("limits", is_violated).rule
    )
    evaluated = with_limits.withColumns(
        {"base_failed": base_failed, "broken_rules": violations}
    )
    return evaluated.withColumn("kept", ~base_failed & (size("broken_rules") == 0))


def _signal_map(rules: Sequence[QualityRule]) -> Column:
    """Build a map column from each rule name to its signal value."""
    signals = array(*(expr(rule.signal) for rule in rules))
    return map_from_arrays(lit([rule.name for rule in rules]), signals)


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(word_values)[words.offsets])

    def lookup_and_sum(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(np.asarray(vocab_values)[words.ids])

    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    ]
    letterless = pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
    counts = {
        "n_words": words.lengths,
        "word_chars": lookup_and_sum(pc.utf8_length(words.vocabulary)),
        "n_symbols": lookup_and_sum(pc.count_substring_regex(words.vocabulary, SYMBOL)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": sum_per_text(_repeated_window_mask(words)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_capital_words": lookup_and_sum(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": lookup_and_sum(letterless),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words in n-grams repeated within a text, comparing word by word."""
    group_ids, starts = words.windows(REPEAT_WINDOW)
    for offset in range(REPEAT_WINDOW):
        group_keys = group_ids * len(words.vocabulary) + words.ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        is_duplicate = group_sizes[group_ids] > 1
        group_ids = group_ids[is_duplicate]
        starts = starts[is_duplicate]
    mask = np.zeros(len(words.ids), bool)
    mask[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
