"""Upsert incoming rosters into the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from trackspark.model.dimensions import get_latest_players, extract_player_records
from trackspark.operators.constraints import row_fault
from trackspark.schemas import BIGINT, INT, PLAYER_DIM, STRING, TableSpec, extend_schema
from trackspark.sources.scratch import materialize
from trackspark.sources.warehouse import Warehouse

QUARANTINED_PLAYERS = TableSpec(
    "quarantined_players",
    extend_schema(
        PLAYER_DIM.schema, delivery_id=BIGINT, player_index=INT, fault=STRING
    ),
)


def upsert_players(documents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new players and update changed ones from their latest valid roster entry.

    Only changed rows are written, and invalid entries are quarantined. Returns the merged table
    with each row's ``outcome``: inserted, updated or unchanged.
    """
    table = warehouse.table(PLAYER_DIM)
    player_records = extract_player_records(documents).withColumn(
        "fault", row_fault(PLAYER_DIM)
    )
    warehouse.table(QUARANTINED_PLAYERS).append_missing(
        player_records.filter("fault IS NOT NULL")
    )

    row_struct = struct(*PLAYER_DIM.columns)
    outcome = when(isnull("stored"), "inserted").when(
        col("stored") != row_struct, "updated"
    )
    changes = materialize(
        get_latest_players(player_records.filter("fault IS NULL"))
        .join(table.read().select("id", row_struct.alias("stored")), "id", "left")
        .select(*PLAYER_DIM.columns, outcome.alias("outcome"))
        .filter("outcome IS NOT NULL")
    )
    table.replace(changes)
    merged_df = table.read().join(changes.select("id", "outcome"), "id", "left")
    return merged_df.fillna({"outcome": "unchanged"})
