"""Incrementally updated reports that deduplicate resent frames and include late arrivals."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    rank,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from trackspark.analytics.intensity import intensity_by_class
from trackspark.analytics.possession import match_shares
from trackspark.analytics.spread import spread_by_class
from trackspark.functions.pitch import is_person
from trackspark.functions.time_classes import FIVE_MINUTES, TWO_MINUTES, TimeClasses
from trackspark.model.documents import get_latest_documents
from trackspark.model.facts import (
    extract_detections,
    extract_ball_possessions,
    is_complete,
    with_roster_teams,
)
from trackspark.operators.joins import null_safe_join, semi_join_on_key
from trackspark.schemas import (
    BIGINT,
    DOUBLE,
    MATCH_METADATA,
    SPATIAL_FACT,
    STRING,
    TableSpec,
    build_struct,
)
from trackspark.sources.scratch import Scratch
from trackspark.sources.tables import read_table
from trackspark.streaming.job import StreamJob

POSITION_SCHEMA = StructType(
    [column for column in SPATIAL_FACT.schema if column.name != "id"]
)
PART = ["match_id", "part"]
# Skew threshold in rows per key; two minutes of play at 25 Hz produce under a tenth of this.
CROWDED_ROWS = 1_000_000


class StreamingReport(StreamJob):
    """A report over the distinct rows of the transformed stream, backed by a ``ledger`` table.

    Each micro-batch is appended to the ledger as is. The affected report partitions are then
    recomputed with the batch logic and upserted into the target table.
    """

    ledger: TableSpec
    # Time buckets that partition a match's report; if None, the whole match is recomputed.
    classes: TimeClasses | None = None

    def written_tables(self) -> tuple[TableSpec, ...]:
        return (self.target, self.ledger)

    @abstractmethod
    def lines(self, rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
        """Compute the report from all deduplicated ``rows`` of the given report partitions."""

    def revised_lines(
        self,
        rows: DataFrame,
        partitions_df: DataFrame,
        sizes: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Deduplicate ``rows`` and compute the report. ``sizes`` has each partition's ``count``."""
        return self.lines(rows.distinct(), partitions_df)

    def apply(self, batch: DataFrame, scratch: Scratch, label: str) -> None:
        ledger = self.warehouse.table(self.ledger)
        # After a restart this may already include the micro-batch; duplicates are dropped later.
        history_df = ledger.read()
        ledger.append(batch, label)
        partition_col = self.classes.number() if self.classes else col("match_id")
        incoming_df = ledger.written_by(label).withColumn("part", partition_col)
        partitions_df = scratch.keep(incoming_df.groupBy(*PART).count())
        existing_df = semi_join_on_key(history_df, partitions_df, "match_id")
        if self.classes:
            affected_buckets = partitions_df.agg(collect_set(struct("part"))).first()[0]
            existing_df = existing_df.filter(
                self.classes.among([row.part for row in affected_buckets])
            )
        existing_df = null_safe_join(
            existing_df.withColumn("part", partition_col), partitions_df, PART, "semi"
        )
        counts_df = partitions_df.union(existing_df.select(*PART, lit(1)))
        sizes = counts_df.groupBy(*PART).agg(F.sum("count").alias("count"))
        self.table.replace(
            self.revised_lines(
                incoming_df.union(existing_df), partitions_df, sizes, scratch
            ),
            label,
        )


class LiveIntensity(StreamingReport):
    """Incrementally updates the intensity report."""

    classes = FIVE_MINUTES
    ledger = TableSpec("live_intensity_positions", POSITION_SCHEMA, unit=("match_id",))
    target = TableSpec(
        "live_intensity",
        build_struct(match_id=BIGINT, intense_class=STRING, actions=BIGINT),
        unit=("match_id", "intense_class"),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_detections(stream.filter(is_complete()))

    def lines(self, rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
        return intensity_by_class(rows)


class LiveSpread(StreamingReport):
    """Updates the spread report, recomputing a time bucket when late frames shift its centroids."""

    classes = TWO_MINUTES
    ledger = TableSpec("live_spread_positions", POSITION_SCHEMA, unit=("match_id",))
    target = TableSpec(
        "live_spread",
        build_struct(match_id=BIGINT, spread_class=STRING, spread=DOUBLE),
        unit=("match_id", "spread_class"),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_detections(stream.filter(is_complete())).filter(is_person())

    def lines(self, rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
        return spread_by_class(rows)

    def revised_lines(
        self,
        rows: DataFrame,
        partitions_df: DataFrame,
        sizes: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Compute spread, partitioning by centroid key to deduplicate and average in one shuffle.

        In a skewed time bucket one key could overload a task, so shuffle on all columns instead.
        """
        if not sizes.filter(col("count") > CROWDED_ROWS).isEmpty():
            return super().revised_lines(rows, partitions_df, sizes, scratch)
        centroid_key = ["match_id", self.classes.number(), "trackable_object"]
        window = Window.partitionBy(*centroid_key, "period").orderBy(
            "timestamp", "x", "y", "z"
        )
        ranked_df = rows.repartition(*centroid_key).withColumns(
            {"place": row_number().over(window), "first_copy": rank().over(window)}
        )
        deduped_df = ranked_df.filter("place = first_copy")
        return spread_by_class(
            deduped_df, periods=count_if(col("place") == 1), scratch=scratch
        )


class LivePossessionShare(StreamingReport):
    """Updates each team's possession share using the rosters in the input directory.

    A late or updated roster takes effect when the next frame for its match arrives.
    """

    ledger = TableSpec(
        "live_holdings",
        build_struct(match_id=BIGINT, trackable_object=BIGINT, timestamp=DOUBLE),
        unit=("match_id",),
    )
    target = TableSpec(
        "live_possession_share",
        build_struct(
            match_id=BIGINT,
            team_id=BIGINT,
            held=BIGINT,
            share=DOUBLE,
            last_clock=DOUBLE,
        ),
        unit=("match_id",),
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return extract_ball_possessions(stream).dropna()

    def lines(self, rows: DataFrame, partitions_df: DataFrame) -> DataFrame:
        metadata_df = read_table(self.spark, self.input_dir, MATCH_METADATA)
        metadata_df = semi_join_on_key(
            metadata_df, partitions_df.selectExpr("match_id AS id"), "id"
        )
        return match_shares(with_roster_teams(rows, get_latest_documents(metadata_df)))
