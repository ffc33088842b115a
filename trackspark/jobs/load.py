"""End-to-end load of tracking and metadata files into three dimension and three fact tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat, count, expr, isnull, lit, when

from trackspark.jobs.intake import ingest_documents, ingest_lines
from trackspark.model.documents import get_latest_documents
from trackspark.model.star import build_table
from trackspark.operators.constraints import row_fault, flag_key_violations
from trackspark.operators.joins import null_safe_join, broadcast_if_small
from trackspark.operators.unions import count_rows_by_key, union_all
from trackspark.quality.tracking import validate_tracking_files
from trackspark.schemas import (
    BIGINT,
    BOOLEAN,
    MATCH_DIM,
    PERFORMANCE_FACT,
    POSSESSION_FACT,
    SPATIAL_FACT,
    STAR_SCHEMA,
    STRING,
    TableSpec,
    build_struct,
)
from trackspark.session import run_concurrently
from trackspark.sources.metadata_files import read_bodies
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import (
    FILE_SUFFIX,
    extract_match_id,
    read_lines,
    get_valid_frames,
)
from trackspark.sources.warehouse import Warehouse, generate_label

log = logging.getLogger(__name__)

# A target table and the rows staged for it.
TableBatch = tuple[TableSpec, DataFrame]

SKIPPED_MATCHES = TableSpec(
    "skipped_matches",
    build_struct(load_id=STRING, match_id=BIGINT, file_name=STRING, reason=STRING),
)
# One row per unit (id for dimensions, match for facts) and fault. Valid rows have a null fault,
# but are still rejected if any row in their unit fails validation.
LOAD_LOG = TableSpec(
    "load_log",
    build_struct(
        load_id=STRING,
        table_name=STRING,
        unit_id=BIGINT,
        refused=BOOLEAN,
        fault=STRING,
        row_count=BIGINT,
    ),
    unit=("load_id", "table_name"),
)


def load_match_files(
    input_dir: str,
    warehouse: Warehouse,
    load_id: str | None = None,
    tables: Sequence[TableSpec] = STAR_SCHEMA,
) -> str:
    """Append the matches in ``input_dir`` to ``tables``, in order, and return the load id.

    A match is loaded if it has a readable metadata document and a loadable tracking file. A row is
    invalid if a required column is null, a string is too long, or its id already exists or is
    duplicated in the batch. Invalid dimension rows are rejected individually; an invalid fact row
    rejects all of its match's rows for that table. Existing rows are never modified, and everything
    skipped or rejected is logged with a reason.

    Each table is written atomically. Rerunning an interrupted load with the same ``load_id`` and
    input skips the completed tables. A new id gives the same result, as existing ids are rejected.
    """
    spark, load_id = warehouse.spark, load_id or generate_label()
    warehouse.create_missing_tables()
    pending = [spec for spec in tables if not warehouse.table(spec).holds(load_id)]
    log.info("load %s: %d tables to write", load_id, len(pending))
    if not pending:
        return load_id

    with Scratch(spark) as scratch:
        documents, frames = _ingest_loadable_matches(
            input_dir, warehouse, scratch, load_id
        )

        def stage_batch(spec: TableSpec) -> TableBatch:
            return spec, scratch.keep(build_table(spec, documents, frames))

        batches = run_concurrently(
            spark, [partial(stage_batch, spec) for spec in pending]
        )
        validation_df = _validate_and_log(batches, warehouse, load_id)
        accepted = run_concurrently(
            spark,
            [partial(_drop_rejected_units, *batch, validation_df) for batch in batches],
        )
        warehouse.append_in_order(accepted, load_id)
    log.info("load %s: wrote %s", load_id, ", ".join(spec.name for spec in pending))
    return load_id


def load_summary(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return a completed load's input, appended and rejected row counts, and each table's size."""
    log_df = warehouse.read(LOAD_LOG).filter(col("load_id") == load_id)
    table_counts = (
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", "count(*) AS rows_after"
        )
        for spec in STAR_SCHEMA
    )
    summary = union_all([log_df, *table_counts]).groupBy("table_name")
    return summary.agg(
        expr("coalesce(sum(row_count), 0) AS offered"),
        expr("sum(if(NOT refused, row_count, 0)) AS appended"),
        expr("sum(if(refused, row_count, 0)) AS refused"),
        expr("sum(rows_after) AS rows_after"),
    )


def match_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``match_dim`` membership and fact row counts for every match found in any table."""
    counts = count_rows_by_key(
        ["match_id"],
        in_match_dim=warehouse.read(MATCH_DIM).withColumnRenamed("id", "match_id"),
        performance_rows=warehouse.read(PERFORMANCE_FACT),
        spatial_rows=warehouse.read(SPATIAL_FACT),
        possession_rows=warehouse.read(POSSESSION_FACT),
    )
    return counts.withColumn("in_match_dim", col("in_match_dim") > 0)


def _ingest_loadable_matches(
    input_dir: str, warehouse: Warehouse, scratch: Scratch, load_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return the documents and frames of loadable matches, and log the skipped matches."""
    spark = warehouse.spark
    lines, documents = run_concurrently(
        spark,
        [
            lambda: ingest_lines(
                read_lines(spark, input_dir), warehouse, scratch, load_id
            ),
            lambda: ingest_documents(
                read_bodies(spark, input_dir), warehouse, scratch, load_id
            ),
        ],
    )
    skip_reason = (
        when(isnull("id"), "no_readable_document")
        .when(isnull("loadable"), "no_tracking_file")
        .when(~col("loadable"), "unloadable_tracking_file")
    )
    matches = scratch.keep(
        get_latest_documents(documents)
        .withColumn("file_name", concat(col("id").cast("string"), lit(FILE_SUFFIX)))
        .join(
            validate_tracking_files(lines).select("file_name", "loadable"),
            "file_name",
            "full",
        )
        .withColumn("reason", skip_reason)
    )
    skipped_df = matches.filter("reason IS NOT NULL").withColumns(
        {"load_id": lit(load_id), "match_id": coalesce("id", extract_match_id())}
    )
    warehouse.table(SKIPPED_MATCHES).append(skipped_df, load_id)
    skipped_files = broadcast_if_small(skipped_df.select("file_name"))
    frames = null_safe_join(
        get_valid_frames(lines), skipped_files, ["file_name"], "anti"
    )
    return matches.filter("reason IS NULL"), frames


def _validate_and_log(
    batches: Sequence[TableBatch], warehouse: Warehouse, load_id: str
) -> DataFrame:
    """Validate all batches in one pass before any is written, and return the logged results."""
    incoming_dfs, existing_dfs = [], []
    for table_index, (spec, rows) in enumerate(batches):
        # Prefix ids with the table index so they cannot collide across tables.
        key = concat(lit(f"{table_index}:"), col("id").cast("string")).alias("id")
        table_name = lit(spec.name).alias("table_name")
        unit_id = col(spec.unit[0]).alias("unit_id")
        incoming_dfs.append(
            rows.select(key, table_name, unit_id, row_fault(spec).alias("row_fault"))
        )
        existing_dfs.append(warehouse.taken_ids(spec, rows).select(key, unit_id))

    unit_keys = ["table_name", "unit_id"]
    # Each window partition has only one row per fault type.
    is_rejected = count("fault").over(Window.partitionBy(*unit_keys)) > 0
    validation_df = (
        flag_key_violations(union_all(incoming_dfs), union_all(existing_dfs), "unit_id")
        .groupBy(*unit_keys, coalesce("row_fault", "key_fault").alias("fault"))
        .agg(count("*").alias("row_count"))
        .withColumns({"refused": is_rejected, "load_id": lit(load_id)})
    )
    log_table = warehouse.table(LOAD_LOG)
    attempt_label = generate_label()
    log_table.replace(validation_df, attempt_label)
    return log_table.written_by(attempt_label)


def _drop_rejected_units(
    spec: TableSpec, rows: DataFrame, verdicts: DataFrame
) -> TableBatch:
    """Return the batch without the rows of units that failed validation."""
    rejected_df = verdicts.filter((col("table_name") == spec.name) & col("refused"))
    rejected_units = broadcast_if_small(rejected_df.select("unit_id").toDF(*spec.unit))
    return spec, null_safe_join(rows, rejected_units, spec.unit, "anti")
