"""Benchmark decontamination by approximate matching of test items against documents.

Texts are lowercased, stripped of punctuation and compared by word-level edit distance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from trackspark.llm.documents import (
    DOCUMENT_KEYS,
    annotate,
    select_with_key,
    text_or_empty,
    exclude_documents,
)
from trackspark.llm.edit_search import PieceIndex
from trackspark.llm.words import limit_arrow_batch_size, make_text_udf
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import materialize

ERROR_RATE = 0.2
SHARD_BYTES = 8 << 20
LEAK_FIELDS = ("item_id", "distance", "end_word")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document key and matching ``item_id``, with ``distance`` and ``end_word``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. An item of n words matches if
    it is within ``error_rate * n`` word edits of a passage in the document. The closest match is
    reported, with ties going to the earliest. Null texts and texts without words, in either input,
    never match.

    The benchmark is sent to tasks in shards of about ``shard_bytes``, and the documents are
    scanned once per shard. Only the matches are shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = materialize(items.distinct())
    num_shards = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // shard_bytes + 1
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    leaks = union_all(
        _scan(documents, items.filter(shard_id == shard).toArrow(), error_rate)
        for shard in range(num_shards)
    )
    closest = F.min(struct("distance", "end_word")).alias("closest")
    return (
        leaks.groupBy(*DOCUMENT_KEYS, "item_id")
        .agg(closest)
        .select(*DOCUMENT_KEYS, "item_id", "closest.*")
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of benchmark matches sorted by distance."""
    sorted_leaks = sort_array(collect_list(struct("distance", "item_id", "end_word")))
    leaks = (
        find_leaks(documents, benchmark, error_rate)
        .groupBy(*DOCUMENT_KEYS)
        .agg(sorted_leaks.alias("leaks"))
    )
    return annotate(
        documents,
        materialize(leaks),
        contaminated=col("finding.leaks").isNotNull(),
        leaks=coalesce("finding.leaks", array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop documents with any ``find_leaks`` match, preserving the input schema."""
    return exclude_documents(documents, find_leaks(documents, benchmark, error_rate))


def _scan(documents: DataFrame, items: pa.Table, error_rate: float) -> DataFrame:
    index = PieceIndex(items["text"].combine_chunks(), error_rate)
    item_ids = items["item_id"].to_pylist()

    def search(texts: pa.Array) -> pa.Array:
        leaks = [
            [(item_ids[item_index], *match) for item_index, match in matches.items()]
            for matches in index.search(texts)
        ]
        return pa.array(
            leaks, pa.list_(pa.struct(dict.fromkeys(LEAK_FIELDS, pa.int64())))
        )

    fields = ",".join(f"{name}:bigint" for name in LEAK_FIELDS)
    search_udf = make_text_udf(search, f"array<struct<{fields}>>")
    with limit_arrow_batch_size(documents.sparkSession):
        return materialize(
            select_with_key(documents, inline(search_udf(text_or_empty())))
        )
