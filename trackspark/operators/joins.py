"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from trackspark.operators.unions import count_rows_by_key
from trackspark.sources.scratch import materialize

BROADCAST_KEYS = 2_000_000
LISTED_KEYS = 1000
# Two keys per 64-bit word give the Bloom filter a false positive rate of about 1 in 500.
KEYS_PER_WORD = 2
MAX_SIEVE_KEYS = 10_000_000
# A Bloom filter is only worth building if rows outnumber the lookup keys by this factor.
SIEVE_RATIO = 4
SALT_ROWS = 100_000
TILE_ROWS = 128
MAX_TILE_TASKS = 10_000


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality.

    No broadcast hint is added: Spark broadcasts the lookup if it measures it to be small. Otherwise
    the null-safe comparison forces a separate shuffle on each side, which adaptive execution needs
    in order to split a hot key. A plain equi-join with an aggregate would reuse the aggregate's
    partitioning and send all rows of a hot key to one task.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner ``null_safe_join``, salting hot keys into buckets of about ``SALT_ROWS``.

    Adaptive execution splits a key only along map task boundaries, which does not help when its
    rows are co-located. Keys are therefore counted, unless ``sizes`` provides a ``count`` for each,
    and only ``lookup`` rows with hot keys are replicated. Identical rows get the same salt.
    """
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    num_salts = ceil(col("count") / SALT_ROWS).alias("_shares")
    hot_keys = sizes.select(*keys, num_salts).filter("_shares > 1")
    if hot_keys.isEmpty():
        return null_safe_join(rows, lookup, keys, how)
    hot_keys, num_salts = broadcast_if_small(materialize(hot_keys)), coalesce(
        "_shares", lit(1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, hot_keys, keys).withColumn("_salt", salt).drop("_shares")
        )

    salted = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def attach_in_tiles(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on non-null ``keys``, splitting hot keys into tiles.

    Adaptive execution detects skew by size in bytes, so it misses a key whose few thousand rows
    produce millions of pairs. Instead, ``other``, which should be materialized, is counted by key.
    Keys with more than ``tile_rows`` rows are split into tiles, each joined to ``rows`` separately.
    """
    tile_counts = other.groupBy(*keys).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    hot_keys = materialize(tile_counts.filter("_tiles > 1"))
    num_tiles = hot_keys.agg(F.sum("_tiles")).first()[0]
    if not num_tiles:
        return null_safe_join(rows, other, keys, "inner")

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        tiled = (
            null_safe_join(df, hot_keys, keys, "inner")
            .withColumn("_tile", tile)
            .drop("_tiles")
        )
        # Use a string key: joining on a double would reshuffle and coalesce tiles that look small.
        keyed = tiled.withColumn("_tile", to_json(struct(*keys, "_tile")))
        return keyed.repartition(min(num_tiles, MAX_TILE_TASKS), "_tile")

    replicated = partition_by_tile(rows, explode(sequence(lit(0), col("_tiles") - 1)))
    salted = partition_by_tile(other, pmod(xxhash64(*other.columns), col("_tiles")))
    unskewed = null_safe_join(
        rows, null_safe_join(other, hot_keys, keys, "anti"), keys, "inner"
    )
    return unskewed.unionByName(
        replicated.join(salted.drop(*keys), "_tile").drop("_tile")
    )


def broadcast_if_small(keys: DataFrame, most: int = BROADCAST_KEYS) -> DataFrame:
    """Count a narrow table of keys and add a broadcast hint unless it has over ``most`` rows.

    For keys derived from a large table, Spark uses the size estimate of that table. It would
    shuffle the entire other side of a join before runtime statistics correct the estimate.
    """
    return broadcast(keys) if keys.count() <= most else keys


def with_group_sum(
    rows: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the per-key sum of ``value_col`` without shuffling all of a key's rows to one task."""
    return null_safe_join(
        rows, rows.groupBy(*keys).agg(F.sum(value_col).alias(name)), keys
    )


def semi_join_on_key(
    rows: DataFrame, other: DataFrame, key: str, listed: int = LISTED_KEYS
) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``other``.

    Up to ``listed`` values become an IN filter for Parquet predicate pushdown; more are joined.
    """
    distinct_keys = other.select(key).dropna().distinct()
    values = [row[0] for row in distinct_keys.take(listed + 1)]
    if len(values) <= listed:
        return rows.filter(col(key).isin(values))
    return null_safe_join(rows, broadcast_if_small(distinct_keys), [key], "semi")


def sieve(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_SIEVE_KEYS,
    key_count: int | None = None,
) -> DataFrame:
    """Pre-filter ``rows``, without shuffling them, by a Bloom filter of the ``keys`` in ``wanted``.

    There are no false negatives, but an exact comparison must follow to remove false positives. The
    filter is broadcast, unless there are more than ``max_keys`` keys or little to drop, in which
    case all rows are returned. Both sides must have the same key types, and should be materialized
    because they are counted first. Pass ``key_count`` to skip counting the rows of ``wanted``.
    """
    if key_count is None:
        row_count, key_count = count_rows_by_key([], rows=rows, wanted=wanted).first()
    else:
        row_count = rows.count()
    if key_count > max_keys or row_count <= SIEVE_RATIO * key_count:
        return rows
    digest = xxhash64(*keys)
    word_index = pmod(digest, lit(key_count // KEYS_PER_WORD + 1))

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(digest, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    mask = bit_mask(40).bitwiseOR(bit_mask(48)).bitwiseOR(bit_mask(56))
    bloom = wanted.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(broadcast(bloom), may_match, "left_semi")
