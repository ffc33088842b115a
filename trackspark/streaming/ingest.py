"""Streaming ingestion of positions and match documents."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trackspark.jobs.intake import ingest_lines
from trackspark.jobs.positions import QUARANTINED_POSITIONS, quarantine_incomplete
from trackspark.model.dimensions import match_dim
from trackspark.model.documents import get_latest_documents
from trackspark.model.facts import POSITION_COLUMNS, positions, with_position_id
from trackspark.model.frames import frame_seconds
from trackspark.operators.constraints import row_fault
from trackspark.operators.joins import null_safe_join, semi_join_on_key
from trackspark.schemas import (
    BIGINT,
    MATCH_DIM,
    MATCH_METADATA,
    SPATIAL_FACT,
    STRING,
    TRACKING_LINES,
    TableSpec,
    extend_schema,
)
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import (
    QUARANTINED_LINES,
    filter_match_files,
    get_valid_frames,
    stream_lines,
)
from trackspark.streaming.job import StreamJob

# Same table as MATCH_DIM; delivery_id is null for rows not written by a streaming job.
DELIVERED_MATCH_DIM = replace(
    MATCH_DIM, schema=extend_schema(MATCH_DIM.schema, delivery_id=BIGINT)
)
QUARANTINED_MATCHES = TableSpec(
    "quarantined_matches", extend_schema(DELIVERED_MATCH_DIM.schema, fault=STRING)
)


class PositionIngest(StreamJob):
    """Appends positions from tracking lines, dropping duplicates however late they arrive."""

    source = TRACKING_LINES
    target = SPATIAL_FACT
    quarantines = (QUARANTINED_LINES, QUARANTINED_POSITIONS)

    def open(self) -> DataFrame:
        return filter_match_files(
            stream_lines(self.spark, self.input_dir, self.files_per_batch)
        )

    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        frames_df = get_valid_frames(
            ingest_lines(batch, self.warehouse, scratch, label)
        )
        frames_df = quarantine_incomplete(frames_df, self.warehouse, label)
        min_ts, max_ts = frames_df.agg(
            F.min(frame_seconds()), F.max(frame_seconds())
        ).first()
        in_range_df = self.table.read().filter(
            col("timestamp").between(lit(min_ts), lit(max_ts))
        )
        existing_df = semi_join_on_key(in_range_df, frames_df, "match_id").select(
            *POSITION_COLUMNS
        )
        new_df = null_safe_join(
            positions(frames_df), existing_df, POSITION_COLUMNS, "anti"
        )
        self.table.append(with_position_id(new_df), label)


class MatchUpsert(StreamJob):
    """Upserts incoming documents into the match dimension, keeping the latest valid delivery."""

    source = MATCH_METADATA
    target = DELIVERED_MATCH_DIM
    quarantines = (QUARANTINED_MATCHES,)

    def transform(self, stream: DataFrame) -> DataFrame:
        return match_dim(stream, "delivery_id").withColumn(
            "fault", row_fault(MATCH_DIM)
        )

    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        incoming_df = scratch.keep(batch)
        self.warehouse.table(QUARANTINED_MATCHES).append(
            incoming_df.filter("fault IS NOT NULL"), label
        )
        existing_df = semi_join_on_key(self.table.read(), incoming_df, "id")
        updates_df = (
            get_latest_documents(incoming_df.filter("fault IS NULL"))
            .join(
                existing_df.select("id", col("delivery_id").alias("in_force")),
                "id",
                "left",
            )
            .filter("in_force IS NULL OR delivery_id > in_force")
        )
        self.table.replace(updates_df, label)
