"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and the iteration count scales with the logarithm of a component's size, not its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trackspark.functions.arrow import register_pickle_by_value
from trackspark.operators.joins import null_safe_join
from trackspark.sources.scratch import IterationCheckpoint


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has integer columns ``a`` and ``b``. Roots themselves get no row. Edges in the same
    Arrow batch are merged before the first shuffle, so co-locating related edges saves iterations.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    pairs = edges.selectExpr("bigint(a)", "bigint(b)")
    links = checkpoint.advance(
        pairs.mapInArrow(_merge_within_batches, "node BIGINT, lower BIGINT")
    )
    while not _is_star_forest(links):
        links = checkpoint.advance(_small_star(_large_star(links)))
    return links.withColumnRenamed("lower", "root")


def merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges (``a``, ``b``) into a copy of ``root``, a node-to-component-minimum array."""
    root, a, b = root.copy(), root[a], root[b]
    while (a != b).any():
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
    return root


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges with links from its nodes to their batch-local component root."""
    for batch in batches:
        nodes, endpoints = np.unique(np.concatenate(batch.columns), return_inverse=True)
        root = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        is_leaf = nodes != nodes[root]
        yield pa.record_batch({"node": nodes[is_leaf], "lower": nodes[root][is_leaf]})


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    parents = _min_neighbours(links).withColumnRenamed("node", "lower")
    return null_safe_join(links, parents, ["lower"]).selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to the smallest of them."""
    joined = null_safe_join(links, _min_neighbours(links), ["node"])
    return joined.selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = links.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_leaf)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


register_pickle_by_value(__name__)
