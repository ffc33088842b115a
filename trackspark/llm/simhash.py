"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct

from trackspark.llm.documents import (
    annotate,
    distinct_documents,
    select_with_key,
    text_or_empty,
    exclude_documents,
)
from trackspark.llm.trie_join import FINGERPRINT_BITS, find_hamming_edges
from trackspark.llm.words import limit_arrow_batch_size, make_text_udf
from trackspark.operators.components import component_roots
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Shingles processed per batch, small enough that the per-bit counts fit in a uint16.
SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint`` (bigint) and ``component_id``, the lowest ``doc_id`` in the group.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each connected component is a group. Null and empty texts have fingerprint
    0 and are matched as usual. Rows with a null id are also matched; a group with only null ids has
    a null ``component_id``. Fingerprints are deduplicated before the similarity join.
    """
    return annotate(
        documents,
        _find_duplicate_groups(documents, shingle_words, max_distance),
        fingerprint=col("finding.fingerprint"),
        component_id=col("finding.first.doc_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group, breaking ties by lowest text hash."""
    is_canonical = expr("doc_id <=> first.doc_id AND text_hash = first.text_hash")
    duplicates = _find_duplicate_groups(documents, shingle_words, max_distance).filter(
        ~is_canonical
    )
    return exclude_documents(distinct_documents(documents), duplicates)


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of each text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    space-joined word n-grams with ASCII letters lowercased, and are not deduplicated. A text with
    fewer than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.fill_null("").cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            hash_bytes = hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            bit_counts += (
                np.unpackbits(hash_bytes)
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct key with its ``fingerprint`` and its group's canonical key (``first``)."""
    fingerprint = simhash_fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    with limit_arrow_batch_size(documents.sparkSession):
        fingerprinted = materialize(select_with_key(documents, fingerprint).distinct())
    edges = find_hamming_edges(
        materialize(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    roots = component_roots(materialize(edges)).withColumnRenamed("node", "fingerprint")
    with_roots = null_safe_join(fingerprinted, roots, ["fingerprint"])
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    return null_safe_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min(sort_key).alias("first")),
        ["root"],
    )
