"""Substring deduplication: remove passages that also occur in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from trackspark.llm.documents import (
    WORD_PATTERN,
    annotate,
    select_with_key,
    find_duplicate_ids,
    text_or_empty,
)
from trackspark.llm.doubling import (
    WINDOWS_PER_GROUP,
    DOCUMENT_SPANS_SCHEMA,
    SPANS_TYPE,
    find_repeated_windows,
)
from trackspark.llm.expressions import let
from trackspark.llm.window_packs import FAN_OUT
from trackspark.operators.joins import null_safe_join
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import materialize, eager_shuffle_cleanup

MIN_WORDS = 13


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    halvings: int = 1,
    max_words: int | None = None,
    windows_per_group: int = WINDOWS_PER_GROUP,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` each window of ``min_words`` words also found under a lower ``doc_id``.

    Words are compared without normalization, and windows are matched against the original input,
    before any removal. Each word is removed with its trailing whitespace. Adds ``removed_spans``
    (``start`` and exclusive ``end``, as input word offsets), ``n_removed`` and ``longest_repeat``.

    The window length starts ``halvings`` levels below ``min_words`` and doubles until no window is
    repeated. ``longest_repeat`` is the last length, from ``min_words`` up, at which the document
    had a repeated window, or 0; it distinguishes a shared sentence from a copied page.
    ``max_words`` stops the doubling early, which saves work and removes the same words.
    ``windows_per_group`` and ``fan_out`` control task size (see ``find_repeated_windows``) and do
    not affect the result.

    Null texts, short texts and rows with a null id are left unchanged. Rows with the same id are
    not deduplicated against each other, and duplicate rows count once. Windows are compared by
    96-bit hashes.
    """
    if min_words < 1 or halvings < 0 or (max_words or min_words) < min_words:
        raise ValueError("need 1 <= min_words <= max_words, and halvings >= 0")
    docs_with_id = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = find_duplicate_ids(docs_with_id)
    keys = select_with_key(docs_with_id, octet_length(text_or_empty()).alias("n_bytes"))
    keys = materialize(_with_variant(keys, duplicate_ids))
    texts = _with_variant(
        select_with_key(docs_with_id, text_or_empty().alias("text")), duplicate_ids
    ).drop("text_hash")
    text_bytes = keys.agg(F.sum("n_bytes")).first()[0] or 0

    level_results = [
        documents.sparkSession.createDataFrame([], DOCUMENT_SPANS_SCHEMA).limit(0)
    ]
    lengths = _window_lengths(min_words, halvings, max_words)
    for level in find_repeated_windows(
        texts, text_bytes, lengths, min_words, windows_per_group, fan_out
    ):
        with eager_shuffle_cleanup(documents.sparkSession):
            level_results.append(materialize(level.holders()))

    per_text = union_all(level_results).groupBy("doc_id", "variant")
    per_text = per_text.agg(
        F.max("spans").alias("spans"), F.max("length").alias("longest")
    )
    spans = coalesce("finding.spans", array().cast(SPANS_TYPE))
    return annotate(
        documents,
        materialize(per_text.join(keys, ["doc_id", "variant"])),
        text=_remove_word_spans(col("document.text"), spans),
        removed_spans=spans,
        n_removed=aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        longest_repeat=zeroifnull("finding.longest"),
    )


def _window_lengths(
    min_words: int, halvings: int, max_words: int | None
) -> Iterator[int]:
    """Yield doubling lengths that include ``min_words``; an odd window's halves overlap by a word."""
    yield from sorted({-(-min_words // 2**level) for level in range(halvings + 1)})
    length = 2 * min_words
    while max_words is None or length <= max_words:
        yield length
        length *= 2


def _with_variant(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate keyed rows and add ``variant`` to distinguish texts with the same id."""
    if duplicate_ids.isEmpty():
        return df.withColumn("variant", lit(0))
    unique_id_rows = null_safe_join(df, duplicate_ids, ["doc_id"], "anti").withColumn(
        "variant", lit(0)
    )
    duplicate_id_rows = null_safe_join(df, duplicate_ids, ["doc_id"], "semi").distinct()
    return unique_id_rows.union(
        duplicate_id_rows.withColumn("variant", shiftrightunsigned("text_hash", 32))
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans`` from the text. The spans must be sorted."""

    def concat_remaining_tokens(tokens: Column) -> Column:
        # Token 0 is the leading whitespace, so word n is token n + 1.
        starts = array_prepend(transform(spans, lambda span: span.end + 1), 0)
        ends = array_append(transform(spans, lambda span: span.start + 1), size(tokens))
        index_ranges = zip_with(starts, ends, lambda start, end: sequence(start, end))
        keep_indices = flatten(
            transform(
                index_ranges, lambda indices: F.slice(indices, 1, size(indices) - 1)
            )
        )
        return concat_ws("", transform(keep_indices, lambda index: get(tokens, index)))

    words = regexp_extract_all(text, lit(rf"{WORD_PATTERN}\s*"), 0)
    tokens = array_prepend(words, regexp_extract(text, r"\A\s*", 0))
    return when(size(spans) > 0, let(tokens, concat_remaining_tokens)).otherwise(text)
