"""Jobs that publish reports: the two match metrics as CSV, and the match summary as a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from trackspark.analytics.results import match_summary
from trackspark.analytics.spread import intensity_and_spread
from trackspark.jobs.intake import ingest_lines
from trackspark.jobs.positions import quarantine_incomplete
from trackspark.model.facts import spatial_fact
from trackspark.operators.unions import union_all
from trackspark.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    MATCH_DIM,
    PERFORMANCE_FACT,
    POSSESSION_FACT,
    SPATIAL_FACT,
    STRING,
    TableSpec,
    build_struct,
)
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import filter_match_files, get_valid_frames
from trackspark.sources.warehouse import Warehouse

MATCH_SUMMARY = TableSpec(
    "match_summary",
    build_struct(
        match_id=BIGINT,
        competition=STRING,
        home_team=STRING,
        away_team=STRING,
        players_used=BIGINT,
        actions=BIGINT,
        ball_visible_share=DOUBLE,
        possession_rows=BIGINT,
        dominant_team_id=BIGINT,
        fully_loaded=BOOLEAN,
    ),
    unit=("match_id",),
)


def sorted_reports(
    positions: DataFrame, by_match: bool = False
) -> dict[str, DataFrame]:
    """Return the ``actions`` and ``spread`` reports, sorted by descending value.

    Without ``by_match``, each has two columns, time class and value: spreads are cast to 32-bit
    floats, and identical rows are deduplicated across matches.
    """
    reports = dict(zip(("actions", "spread"), intensity_and_spread(positions)))
    if not by_match:
        reports["spread"] = reports["spread"].withColumn(
            "spread", col("spread").cast("float")
        )
        reports = {name: df.drop("match_id").distinct() for name, df in reports.items()}
    return {
        name: df.orderBy(desc(name), *df.columns[:-1]) for name, df in reports.items()
    }


def compute_control_totals(
    store: CsvReportStore, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count, sum of values and first value from each report's current files."""

    def summarize_report(name: str) -> DataFrame:
        row_order = struct(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        df = store.read(name, reports[name].schema)
        return df.select(
            col(name).cast("double").alias("value"), row_order.alias("place")
        ).agg(
            lit(name).alias("report"),
            count("*").alias("line_count"),
            zeroifnull(F.sum("value")).alias("total_value"),
            min_by("value", "place").alias("first_value"),
        )

    return union_all(map(summarize_report, reports))


def export_reports(
    positions: DataFrame, store: CsvReportStore, by_match: bool = False
) -> DataFrame:
    """Publish the output of ``sorted_reports``, replacing the previous reports.

    Returns the rows read back from the files, as ``report``, ``time_class`` and ``value``.
    """
    reports = sorted_reports(positions, by_match)
    store.publish(reports)

    def read_report(name: str) -> DataFrame:
        *match_cols, time_class_col, value_col = reports[name].columns
        return store.read(name, reports[name].schema).select(
            *match_cols,
            lit(name).alias("report"),
            col(time_class_col).alias("time_class"),
            col(value_col).cast("double").alias("value"),
        )

    return read_report("actions").union(read_report("spread"))


def reports_from_lines(
    lines: DataFrame, warehouse: Warehouse, store: CsvReportStore
) -> DataFrame:
    """Load tracking lines into a new position table and publish its per-match reports.

    No metadata is required, and invalid lines are skipped without affecting the others.
    """
    table = warehouse.table(SPATIAL_FACT)
    if table.exists():
        raise ValueError(f"{warehouse.root.path} already has a position table")
    with Scratch(warehouse.spark) as scratch:
        frames = get_valid_frames(
            ingest_lines(filter_match_files(lines), warehouse, scratch)
        )
        table.append(spatial_fact(quarantine_incomplete(frames, warehouse)))
    return export_reports(table.read(), store, by_match=True)


def publish_match_summary(warehouse: Warehouse) -> DataFrame:
    """Rebuild the ``match_summary`` table from the warehouse tables and return it."""
    sources = (MATCH_DIM, PERFORMANCE_FACT, SPATIAL_FACT, POSSESSION_FACT)
    table = warehouse.table(MATCH_SUMMARY)
    table.rewrite(match_summary(*(warehouse.read_existing(spec) for spec in sources)))
    return table.read()
