"""Load ``spatial_fact`` by all-or-nothing append, incremental append or per-match overwrite."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, expr, lit

from trackspark.analytics.intensity import intensity_by_class
from trackspark.model.facts import is_complete, positions, spatial_fact
from trackspark.operators.constraints import (
    ID_REPEATED,
    ID_STORED,
    row_fault,
    flag_key_violations,
)
from trackspark.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    semi_join_on_key,
)
from trackspark.operators.ranking import first_per_key
from trackspark.operators.unions import count_rows_by_key
from trackspark.schemas import (
    BIGINT,
    BOOLEAN,
    SPATIAL_FACT,
    STRING,
    TableSpec,
    extend_schema,
    build_struct,
)
from trackspark.sources.scratch import Scratch, materialize
from trackspark.sources.warehouse import Warehouse, generate_label

QUARANTINED_POSITIONS = TableSpec(
    "quarantined_positions",
    extend_schema(SPATIAL_FACT.schema, fault=STRING),
    unit=("match_id",),
)
REJECTED_BATCHES = TableSpec(
    "refused_position_batches",
    build_struct(
        match_id=BIGINT, offered=BIGINT, incomplete=BIGINT, conflicting=BIGINT
    ),
)
INTENSITY_REPORT = TableSpec(
    "intensity_report",
    build_struct(
        match_id=BIGINT, intense_class=STRING, actions=BIGINT, reloaded=BOOLEAN
    ),
    unit=("match_id",),
)
# Each report write is labelled with the version of the position table it was computed from.
REPORTED_VERSION_PREFIX = "positions-"
MATCH_KEYS = ["match_id"]
DEDUP_ORDER = ["match_id", "trackable_object", "period", "timestamp", "x", "y", "z"]
# Small row groups limit task memory: each task reads whole row groups and sorts what it appends.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 8 << 20}


def quarantine_incomplete(
    frames: DataFrame, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Quarantine positions from frames with no timestamp or period; return the complete frames."""
    incomplete_df = spatial_fact(frames.filter(~is_complete()))
    quarantine = warehouse.table(QUARANTINED_POSITIONS)
    quarantine.append_missing(
        incomplete_df.withColumn("fault", row_fault(SPATIAL_FACT)), label
    )
    return frames.filter(is_complete())


def append_whole_matches(frames: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append each match's positions, unless any of them is incomplete or has a conflicting id.

    Returns the validation result for each match. Rejected matches are also logged.
    """
    table = warehouse.table(SPATIAL_FACT)
    with Scratch(warehouse.spark) as scratch:
        staged_df = scratch.keep(spatial_fact(frames))
        flagged_df = staged_df.select(
            "id", "match_id", row_fault(SPATIAL_FACT).alias("row_fault")
        )
        validation_df = materialize(
            flag_key_violations(
                flagged_df, warehouse.taken_ids(SPATIAL_FACT, staged_df)
            )
            .groupBy("match_id")
            .agg(
                count("*").alias("offered"),
                count("row_fault").alias("incomplete"),
                count("key_fault").alias("conflicting"),
            )
            .withColumn("accepted", expr("incomplete = 0 AND conflicting = 0"))
        )
        warehouse.table(REJECTED_BATCHES).append(validation_df.filter("NOT accepted"))
        accepted_matches = broadcast_if_small(
            validation_df.filter("accepted").select("match_id")
        )
        table.append(null_safe_join(staged_df, accepted_matches, ["match_id"], "semi"))
    final_counts = count_rows_by_key(["match_id"], rows_after=table.read())
    return validation_df.join(final_counts, "match_id", "left").fillna(0)


def append_new(frames: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append only complete positions with new ids, so overlapping batches and reruns are safe.

    Returns row counts per match, including matches already in the table.
    """
    table = warehouse.table(SPATIAL_FACT)
    label = generate_label()
    existing_df = table.read()
    key_fault = col("key_fault")
    with Scratch(warehouse.spark) as scratch:
        incoming_df = spatial_fact(quarantine_incomplete(frames, warehouse))
        observation = Observation()
        staged_df = scratch.keep(
            incoming_df.observe(observation, count("*").alias("rows")),
            SPLITTABLE_WRITE_OPTIONS,
        )
        existing_ids = warehouse.taken_ids(SPATIAL_FACT, staged_df)
        flagged_df = flag_key_violations(
            staged_df, existing_ids, offered_rows=observation.get["rows"]
        )
        skipped_df = materialize(
            flagged_df.filter(key_fault == ID_STORED).select("match_id")
        )
        table.append(_deduplicate_new_ids(flagged_df), label)

    return count_rows_by_key(
        ["match_id"],
        rows_before=existing_df,
        quarantined=positions(frames.filter(~is_complete())),
        skipped=skipped_df,
        appended=table.written_by(label),
        rows_after=table.read(),
    )


def replace_matches(frames: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the positions of the incoming matches and return the refreshed report.

    Other matches keep their rows and ids. An incoming position is quarantined if its id collides
    with one of those rows, or with a position that sorts earlier by ``DEDUP_ORDER``.
    """
    table = warehouse.table(SPATIAL_FACT)
    report = warehouse.table(INTENSITY_REPORT)
    if not report.exists():
        report_df = intensity_by_class(table.read()).withColumn("reloaded", lit(False))
        report.append(report_df, f"{REPORTED_VERSION_PREFIX}{table.version()}")
    with Scratch(warehouse.spark) as scratch:
        staged_df = scratch.keep(spatial_fact(quarantine_incomplete(frames, warehouse)))
        incoming_matches = broadcast_if_small(
            scratch.keep(staged_df.select("match_id").distinct())
        )
        retained_ids = null_safe_join(
            warehouse.taken_ids(SPATIAL_FACT, staged_df),
            incoming_matches,
            MATCH_KEYS,
            "anti",
        )
        flagged_df = flag_key_violations(staged_df, retained_ids)
        conflicts = scratch.keep(flagged_df.filter("key_fault IS NOT NULL"))
        rejected_df = null_safe_join(
            conflicts, _deduplicate_new_ids(conflicts), SPATIAL_FACT.columns, "anti"
        )
        quarantine = warehouse.table(QUARANTINED_POSITIONS)
        quarantine.append_missing(rejected_df.withColumnRenamed("key_fault", "fault"))

        deduped_df = _deduplicate_new_ids(flagged_df)
        if (
            conflicts.isEmpty()
            or null_safe_join(
                incoming_matches, deduped_df, MATCH_KEYS, "anti"
            ).isEmpty()
        ):
            table.replace(deduped_df)
            _refresh_report(warehouse, incoming_matches, report.replace)
        else:
            # A match with no rows left has nothing to overwrite its old rows, so rewrite the table.
            table.rewrite(
                null_safe_join(
                    table.read(), incoming_matches, MATCH_KEYS, "anti"
                ).union(deduped_df)
            )
            _refresh_report(warehouse, incoming_matches, report.rewrite)
    return report.read()


def _deduplicate_new_ids(flagged_df: DataFrame) -> DataFrame:
    """Keep the first row by ``DEDUP_ORDER`` per new id, as ids can collide (see ``content_ids``)."""
    duplicates = flagged_df.filter(col("key_fault") == ID_REPEATED)
    deduped_df = first_per_key(duplicates, ["id"], DEDUP_ORDER)
    return flagged_df.filter("key_fault IS NULL").union(deduped_df).drop("key_fault")


def _refresh_report(
    warehouse: Warehouse,
    incoming_matches: DataFrame,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Recompute the report for every match written by any job since the last refresh."""
    table = warehouse.table(SPATIAL_FACT)
    report = warehouse.table(INTENSITY_REPORT)
    reported_version = int(
        report.last_label().partition(REPORTED_VERSION_PREFIX)[2] or 0
    )
    affected_df = semi_join_on_key(
        table.read(), table.written_since(reported_version), "match_id"
    )
    reloaded_matches = incoming_matches.union(
        report.read().filter("reloaded").select("match_id")
    ).distinct()
    reload_flags = reloaded_matches.withColumn("reloaded", lit(True))
    report_df = null_safe_join(
        intensity_by_class(affected_df), reload_flags, MATCH_KEYS
    )
    write(
        report_df.fillna({"reloaded": False}),
        f"{REPORTED_VERSION_PREFIX}{table.version()}",
    )
