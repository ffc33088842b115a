"""Helpers for storing per-document findings in narrow tables and joining them back to documents.

Findings are keyed by ``doc_id`` and a hash of the text, which distinguishes rows with duplicate or
null ids. Operators shuffle and store only findings; texts are shuffled at most once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from trackspark.operators.joins import broadcast_if_small
from trackspark.sources.scratch import materialize

DOCUMENT_KEYS = ("doc_id", "text_hash")
MAX_BROADCAST_KEYS = 500_000
# Words are separated by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key along with the given columns or expressions."""
    return documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), *columns
    )


def annotate(
    documents: DataFrame,
    findings: DataFrame,
    extra_keys: Sequence[str] = (),
    **annotations: Column,
) -> DataFrame:
    """Left join ``findings`` to ``documents`` and add ``annotations`` as columns.

    Annotations are expressions over ``document.<column>`` and ``finding.<column>``. ``findings``
    must be unique on the document key and ``extra_keys``. Its columns are null for unmatched
    documents.
    """
    columns = {name.lower(): _document_column(name) for name in documents.columns}
    columns |= {name: value.alias(name) for name, value in annotations.items()}
    return _join_findings(documents, findings, extra_keys, "left").select(
        *columns.values()
    )


def exclude_documents(
    documents: DataFrame, rejected: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop documents whose key is in ``rejected``. Broadcast small key sets to avoid a shuffle."""
    keys = broadcast_if_small(
        materialize(rejected.select(*DOCUMENT_KEYS, *extra_keys)), MAX_BROADCAST_KEYS
    )
    return _join_findings(documents, keys, extra_keys, "anti").select(
        *map(_document_column, documents.columns)
    )


def find_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Return the ``doc_id`` values that occur in more than one row."""
    return materialize(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def distinct_documents(
    documents: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on id, text and ``extra_keys``. Only rows with duplicate ids are shuffled."""
    duplicate_ids = find_duplicate_ids(documents)
    if duplicate_ids.isEmpty():
        return documents
    same_id = _document_column("doc_id").eqNullSafe(col("shared.doc_id"))
    unique_id_rows, duplicate_id_rows = (
        documents.alias("document").join(duplicate_ids.alias("shared"), same_id, how)
        for how in ("anti", "semi")
    )
    hash_column = _unique_hash_column_name(documents)
    hashed = duplicate_id_rows.withColumn(hash_column, xxhash64(text_or_empty()))
    deduplicated = hashed.dropDuplicates(["doc_id", hash_column, *extra_keys]).drop(
        hash_column
    )
    return unique_id_rows.union(deduplicated)


def _join_findings(
    documents: DataFrame, findings: DataFrame, extra_keys: Sequence[str], how: str
) -> DataFrame:
    hash_column = _unique_hash_column_name(documents)
    hashed = documents.withColumn(hash_column, xxhash64(text_or_empty()))
    join_keys = {
        hash_column: "text_hash",
        **{name: name for name in ("doc_id", *extra_keys)},
    }
    conditions = [
        _document_column(left_key).eqNullSafe(col(f"finding.{right_key}"))
        for left_key, right_key in join_keys.items()
    ]
    return hashed.alias("document").join(findings.alias("finding"), conditions, how)


def _document_column(name: str) -> Column:
    return col(f"document.`{name.replace('`', '``')}`")


def _unique_hash_column_name(documents: DataFrame) -> str:
    """Return a text hash column name longer than any existing name, so it cannot collide."""
    return "text_hash".ljust(max(map(len, documents.columns)) + 1, "_")
