"""Build the six star schema tables from one delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackspark import schemas
from trackspark.model import dimensions, facts
from trackspark.schemas import TableSpec

DIMENSION_BUILDERS = {
    schemas.TEAM_DIM.name: dimensions.team_dim,
    schemas.PLAYER_DIM.name: dimensions.player_dim,
    schemas.MATCH_DIM.name: dimensions.match_dim,
}
FACT_BUILDERS = {
    schemas.PERFORMANCE_FACT.name: facts.performance_fact,
    schemas.SPATIAL_FACT.name: lambda _, frames: facts.spatial_fact(frames),
    schemas.POSSESSION_FACT.name: facts.possession_fact,
}


def build_table(spec: TableSpec, documents: DataFrame, frames: DataFrame) -> DataFrame:
    """Build a table's incoming rows from a delivery. ``documents`` must have one row per match."""
    if spec.name in DIMENSION_BUILDERS:
        return DIMENSION_BUILDERS[spec.name](documents)
    return FACT_BUILDERS[spec.name](documents, frames)
