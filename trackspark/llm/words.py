"""Tokenization of Arrow text batches into NumPy arrays, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from trackspark.session import using_setting

CHUNK_BYTES = 4 << 20
# Spark ends a batch only after a row exceeds this limit, so leave headroom below CHUNK_BYTES.
BATCH_BYTES = CHUNK_BYTES * 15 // 16
TERM_SEPARATOR_REGEX = r"[^\pL\pM\pN]+"
# Scripts written without spaces between words; each character is treated as a term.
UNSPACED_SCRIPT_REGEX = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
# The 64-bit golden ratio, an odd multiplier that mixes bits well.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of dictionary-encoded texts: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``.

    Each id is an index into ``vocabulary``, so equal ids mean equal words.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.ids[self.offsets[text] : self.offsets[text + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``ids`` offset of every ``length``-word window within a text."""
        counts = np.maximum(self.lengths - length + 1, 0)
        return np.repeat(np.arange(len(self)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, without normalization. A null text has no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = counts_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase, NFKD-normalized alphanumeric terms, dropping punctuation."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
    normalized = pc.replace_substring_regex(normalized, TERM_SEPARATOR_REGEX, " ")
    terms = split_words(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_REGEX, r" \0 ")
    )
    counts = terms.lengths[words.ids]
    ids = terms.ids[concat_ranges(terms.offsets[words.ids], counts)]
    return TokenizedTexts(
        terms.vocabulary, ids, counts_to_offsets(counts)[words.offsets]
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh64_intdigest(value, seed) for value in encoded], np.uint64
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = first * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO
    return mixed + second


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per n-gram of ``length`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count]
    for shift in range(1, length):
        combined = hash_pairs(combined, hashes[shift : shift + count])
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``: each segment's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair from ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``; an oversized element gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``kernel`` on about ``chunk_bytes`` of whole texts at a time.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """

    def apply_in_chunks(texts):
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_slices(texts, chunk_bytes)]
        )

    udf = arrow_udf(apply_in_chunks, result_type)
    return lambda text: udf(make_valid_utf8(text))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches sent to Python to one text chunk for actions run within the context.

    A default text batch is tens of megabytes, and an executor retains buffers several times that
    size, both off-heap and in each Python worker, long after the task has finished.
    """
    return using_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
