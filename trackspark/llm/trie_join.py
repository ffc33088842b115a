"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The trie is traversed in node pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds the distance budget. Spark expands the top of the trie until a node pair fits in a
task, and the task traverses the remaining levels locally.

Allowing the full budget near the root would prune almost no pairs. The bits are therefore treated
as a ring of ``max_distance + 1`` blocks, a trie is built from the start of each block, and the
budget grows by one bit per block. No matches are lost: when there are fewer mismatches than blocks,
some rotation has fewer than ``n`` mismatches in its first ``n`` blocks, for every ``n``
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
)

from trackspark.llm.words import bounded_slices, counts_to_offsets
from trackspark.operators.components import merge_roots
from trackspark.operators.joins import null_safe_join
from trackspark.operators.unions import union_all
from trackspark.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_TASK_FINGERPRINTS = 1 << 15
MAX_FRONTIER_PAIRS = 1 << 17
# Number of trie levels Spark descends per iteration when splitting an oversized node pair.
STRIDE = 4
# A node pair is keyed by the trie's rotation and the zero-padded prefixes of both nodes.
NODE_PAIR_KEYS = ("turn", "low", "high")


@dataclass(frozen=True)
class _DistanceBudget:
    max_distance: int

    @property
    def block(self) -> int:
        return FINGERPRINT_BITS // (self.max_distance + 1)

    def at(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between prefixes of length ``depth``."""
        return min((depth - 1) // self.block, self.max_distance)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, capacity: int = MAX_TASK_FINGERPRINTS
) -> DataFrame:
    """Find edges (``a``, ``b``) between distinct values of a materialized bigint ``fingerprint``.

    The edges give the same connected components as all pairs within ``max_distance`` bits, but a
    cluster produces only about one edge per member. No task processes a node pair with more than
    ``capacity`` fingerprints.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or capacity < 2:
        raise ValueError("max_distance must be from 0 to 63, and capacity at least 2")
    budget = _DistanceBudget(max_distance)
    depth, edges = budget.block, []
    rotations = lit([budget.block * block for block in range(max_distance + 1)])
    rotated = expr(f"fingerprint << turn | fingerprint >>> ({FINGERPRINT_BITS} - turn)")
    members = fingerprints.withColumn("turn", explode(rotations)).withColumn(
        "bits", rotated
    )
    members = _assign_node_pairs(members, _bit_prefix("bits", depth), depth)
    while True:
        oversized = materialize(
            _count_pair_members(members).filter(col("size") > capacity)
        )
        if oversized.isEmpty():
            return union_all([*edges, _traverse_in_partitions(members, depth, budget)])
        edges.append(
            _traverse_in_partitions(
                null_safe_join(members, oversized, NODE_PAIR_KEYS, "anti"),
                depth,
                budget,
            )
        )
        members = null_safe_join(
            members, oversized.filter("alive"), NODE_PAIR_KEYS, "semi"
        )
        next_depth = min(depth + STRIDE, FINGERPRINT_BITS)
        members = materialize(_descend(members, depth, next_depth, budget))
        depth = next_depth


def _bit_prefix(bits_col: str, depth: int) -> Column:
    return col(bits_col).bitwiseAND(lit(-1 << (FINGERPRINT_BITS - depth)).cast("long"))


def _assign_node_pairs(
    members: DataFrame, partner_prefix: Column, depth: int
) -> DataFrame:
    """Assign each fingerprint to the node pair formed by its own prefix and ``partner_prefix``."""
    prefix = _bit_prefix("bits", depth)
    pair_cols = least(prefix, partner_prefix).alias("low"), greatest(
        prefix, partner_prefix
    ).alias("high")
    return members.select("turn", "bits", partner_prefix.alias("partner"), *pair_cols)


def _count_pair_members(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count fingerprints per node pair; ``alive`` flags pairs with two fingerprints to compare."""
    low_count = count_if(col("partner") == col("high")).alias("in_low")
    sizes = members.groupBy(*NODE_PAIR_KEYS).agg(
        count("*").alias("size"), low_count, *extra_aggs
    )
    return sizes.withColumn(
        "alive", expr("if(low = high, size > 1, in_low NOT IN (0, size))")
    )


def _descend(
    members: DataFrame, depth: int, next_depth: int, budget: _DistanceBudget
) -> DataFrame:
    """Pair each fingerprint with its partner node's descendants within the distance budget."""
    branches = lit(
        [
            branch << (FINGERPRINT_BITS - next_depth)
            for branch in range(1 << (next_depth - depth))
        ]
    )
    candidates = members.withColumn("branch", explode(branches.cast("array<bigint>")))
    paired = _assign_node_pairs(
        candidates, col("partner").bitwiseOR(col("branch")), next_depth
    )
    return paired.filter(expr("bit_count(low ^ high)") <= budget.at(next_depth))


def _traverse_in_partitions(
    members: DataFrame, depth: int, budget: _DistanceBudget
) -> DataFrame:
    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["size"].to_numpy(), MAX_TASK_FINGERPRINTS
            ):
                yield _link_subtries(batch[chunk], depth, budget)

    pairs = _count_pair_members(
        members, sort_array(collect_list("bits")).alias("leaves")
    ).filter("alive")
    pairs = pairs.selectExpr(
        "turn", "size", "in_low", "bit_count(low ^ high) AS spent", "leaves"
    )
    return pairs.mapInArrow(traverse_partition, "a BIGINT, b BIGINT")


def _link_subtries(
    pairs: pa.RecordBatch, depth: int, budget: _DistanceBudget
) -> pa.RecordBatch:
    """Return edges from the leaves under ``pairs`` to the first leaf of their connected component."""
    sizes = pairs["size"].to_numpy()
    leaves = pairs["leaves"].flatten().to_numpy().view(np.uint64)
    low_start = counts_to_offsets(sizes)[:-1]
    low_stop = low_start + pairs["in_low"].to_numpy()
    high_stop = low_start + sizes
    high_start = np.where(low_stop == high_stop, low_start, low_stop)
    frontier = np.stack(
        [low_start, low_stop, high_start, high_stop, pairs["spent"].to_numpy()]
    )
    roots = _traverse(leaves, frontier, depth, budget)

    rotation = np.repeat(pairs["turn"].to_numpy(), sizes).astype(np.uint64)
    fingerprints = (
        leaves >> rotation | leaves << (FINGERPRINT_BITS - rotation) % FINGERPRINT_BITS
    ).view(np.int64)
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _traverse(
    leaves: np.ndarray, frontier: np.ndarray, depth: int, budget: _DistanceBudget
) -> np.ndarray:
    """Return, for each leaf, the lowest index in ``leaves`` within its connected component.

    The leaves under a node form a contiguous range of the sorted array. Each column of ``frontier``
    describes a node pair: both ranges and the Hamming distance so far. Pairs whose leaves are all
    in one component already are also pruned, which keeps dense clusters cheap.
    """
    roots = run_ids = np.arange(len(leaves))
    stack = [(depth, frontier)]
    while stack:
        depth, frontier = stack.pop()
        a, a_stop, b, b_stop, _ = frontier
        is_unmerged = (
            (run_ids[a] != run_ids[a_stop - 1])
            | (run_ids[b] != run_ids[b_stop - 1])
            | (roots[a] != roots[b])
        )
        is_leaf_pair = (a_stop - a == 1) & (b_stop - b == 1)
        # A subtrie with one leaf does not branch, so compare all of its bits at once.
        is_match = (
            is_unmerged
            & is_leaf_pair
            & (np.bitwise_count(leaves[a] ^ leaves[b]) <= budget.max_distance)
        )
        if is_match.any():
            roots = merge_roots(roots, a[is_match], b[is_match])
            run_ids = counts_to_offsets(np.diff(roots) != 0)
        if (is_unmerged & ~is_leaf_pair).any():
            children = _child_pairs(
                leaves, frontier[:, is_unmerged & ~is_leaf_pair], depth
            )
            children = children[:, children[4] <= budget.at(depth + 1)]
            for start in reversed(range(0, children.shape[1], MAX_FRONTIER_PAIRS)):
                stack.append(
                    (depth + 1, children[:, start : start + MAX_FRONTIER_PAIRS].copy())
                )
    return roots


def _child_pairs(leaves: np.ndarray, frontier: np.ndarray, depth: int) -> np.ndarray:
    a, a_stop, b, b_stop, distance = frontier
    zero_counts = counts_to_offsets(
        (leaves >> np.uint64(FINGERPRINT_BITS - 1 - depth)) & np.uint64(1) == 0
    )
    a_split = a + zero_counts[a_stop] - zero_counts[a]
    b_split = b + zero_counts[b_stop] - zero_counts[b]
    children = np.hstack(
        [
            np.stack([a, a_split, b, b_split, distance]),
            np.stack([a_split, a_stop, b_split, b_stop, distance]),
            np.stack([a, a_split, b_split, b_stop, distance + 1]),
            # Skip nodes paired with themselves, where this would mirror the previous pair.
            np.stack([a_split, a_stop, b, b_split, distance + 1])[:, a != b],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]
