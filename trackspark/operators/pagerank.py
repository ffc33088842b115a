"""Weighted PageRank using block Jacobi iteration.

With the score of dangling nodes redistributed uniformly, PageRank is the solution of
``mass = 1 + damping * inflow(mass)``, normalized to sum to 1. Plain power iteration needs about 140
shuffles for ten digits of precision. Here the nodes are partitioned into blocks of bounded size
that co-locate communities. Each task solves a block exactly for a given inflow from other blocks,
and Spark exchanges only that inflow until it converges.

All joins are sort-merge joins. Spark would otherwise collect any side that looks small to the
driver to broadcast it, and repeat that in every iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64, zeroifnull

from trackspark.functions.arrow import register_pickle_by_value
from trackspark.operators.joins import null_safe_join, with_group_sum
from trackspark.sources.scratch import IterationCheckpoint, Scratch

BLOCK_EDGES = 500_000
MIN_BLOCKS = 4


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and PageRank ``score``.

    ``edges`` has ``source``, ``target``, a positive ``weight`` and a ``community``. The community
    only affects convergence speed: fewer edges between communities mean faster convergence.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        edges = scratch.keep(edges)
        num_blocks = max(math.ceil(edges.count() / block_edges), MIN_BLOCKS)
        nodes = scratch.keep(_assign_blocks(edges, num_blocks, block_edges))
        links = scratch.keep(_normalize_edges(edges, nodes, damping))
        local_edges = links.filter("NOT crosses")
        cross_edges = links.filter("crosses")

        checkpoint = IterationCheckpoint(spark)
        solved = checkpoint.advance(
            _solve_blocks(nodes, local_edges, num_blocks, tolerance)
        )
        while not solved.filter(col("change") > tolerance).isEmpty():
            updated = _update_inflow(solved, cross_edges)
            solved = checkpoint.advance(
                _solve_blocks(updated, local_edges, num_blocks, tolerance)
            )

    total = solved.agg(F.sum("mass")).scalar()
    return solved.select(
        "node", "weight_out", "weight_in", (col("mass") / total).alias("score")
    )


def _assign_blocks(edges: DataFrame, num_blocks: int, block_edges: int) -> DataFrame:
    """Assign each node to a block by community, sharding communities that are too large."""
    endpoints = edges.selectExpr(
        "community",
        "stack(2, source, true, target, false) AS (node, outgoing)",
        "weight",
    )
    nodes = endpoints.groupBy("node").agg(
        expr("sum(if(outgoing, weight, 0)) AS weight_out"),
        expr("sum(if(outgoing, 0, weight)) AS weight_in"),
        expr("count(*) / 2 AS edges"),
        expr("max(struct(weight, community)).community AS community"),
    )
    nodes = with_group_sum(
        nodes.hint("merge"), ["community"], "edges", "community_edges"
    )
    shard = pmod(xxhash64("node"), ceil(col("community_edges") / block_edges))
    block = pmod(xxhash64("community", shard), lit(num_blocks))
    return nodes.select(
        "node",
        "weight_out",
        "weight_in",
        block.alias("block"),
        lit(0.0).alias("inflow"),
        lit(1.0).alias("mass"),
        lit(math.inf).alias("change"),
    )


def _normalize_edges(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return the edges with their damped transition probability as ``share``."""
    sources = nodes.selectExpr("node AS source", "weight_out", "block AS source_block")
    targets = nodes.selectExpr("node AS target", "block")
    out_edges = null_safe_join(edges, sources.hint("merge"), ["source"])
    return null_safe_join(out_edges, targets.hint("merge"), ["target"]).select(
        "block",
        "source",
        "target",
        (damping * col("weight") / col("weight_out")).alias("share"),
        (col("block") != col("source_block")).alias("crosses"),
    )


def _solve_blocks(
    nodes: DataFrame, local_edges: DataFrame, num_blocks: int, tolerance: float
) -> DataFrame:
    def solve_block(block: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        node_index = pd.Index(block["node"])
        source, target = (
            node_index.get_indexer(links[column]) for column in ("source", "target")
        )
        share = links["share"].to_numpy()
        base_mass = 1 + block["inflow"].to_numpy()
        mass, change = block["mass"].to_numpy(), math.inf
        while change > tolerance / 10:
            updated = base_mass + np.bincount(target, share * mass[source], len(block))
            mass, change = updated, np.max(np.abs(updated - mass) / updated)
        return block.assign(mass=mass)

    blocks, links = (
        df.repartition(num_blocks, "block").groupBy("block")
        for df in (nodes, local_edges)
    )
    return blocks.cogroup(links).applyInPandas(solve_block, nodes.schema)


def _update_inflow(solved: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Recompute each node's inflow from other blocks and record its relative ``change``."""
    contributions = (
        null_safe_join(
            cross_edges,
            solved.selectExpr("node AS source", "mass").hint("merge"),
            ["source"],
        )
        .groupBy(col("target").alias("node"))
        .agg(expr("sum(share * mass) AS arriving"))
    )
    inflow = zeroifnull("arriving")
    change = F.abs(inflow - col("inflow")) / (1 + inflow)
    joined = solved.join(contributions.hint("merge"), "node", "left")
    return joined.withColumns({"change": change, "inflow": inflow}).drop("arriving")


register_pickle_by_value(__name__)
