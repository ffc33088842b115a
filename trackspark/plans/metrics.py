"""Query plans for intensity, spread and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackspark.analytics import intensity, spread
from trackspark.jobs.positions import append_new
from trackspark.jobs.reports import (
    compute_control_totals,
    export_reports,
    sorted_reports,
)
from trackspark.operators.unions import union_all
from trackspark.plans.inputs import (
    read_frames,
    read_matches,
    read_object_teams,
    read_positions,
)
from trackspark.schemas import SPATIAL_FACT
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.scratch import Scratch
from trackspark.sources.warehouse import Warehouse


def intensity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 5-minute intervals of each match by the number of detections with coordinates."""
    return intensity.intensity_report(read_positions(spark, data_dir))


def spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 2-minute intervals of each match by the pairwise distances between centroids."""
    return spread.spread_report(read_positions(spark, data_dir))


def match_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export intensity and spread as sorted two-column CSV files and return the rows read back."""
    return export_reports(
        read_positions(spark, data_dir), CsvReportStore(spark, Scratch(spark).path)
    )


def publish_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for the published reports after each of three runs.

    Run 1 publishes before an incremental load. Run 2 simulates an interrupted publish after
    the load by staging only one report. Run 3 publishes both updated reports.
    """
    store = CsvReportStore(spark, Scratch(spark).path)
    initial_reports = sorted_reports(read_positions(spark, data_dir))
    store.publish(initial_reports)
    control_totals = [compute_control_totals(store, initial_reports)]

    warehouse = Warehouse.trial(spark, base=data_dir)
    append_new(read_frames(spark, data_dir), warehouse)
    updated_reports = sorted_reports(warehouse.read(SPATIAL_FACT))
    store.stage({"actions": updated_reports["actions"]})
    control_totals.append(compute_control_totals(store, updated_reports))
    store.publish(updated_reports)
    control_totals.append(compute_control_totals(store, updated_reports))
    return union_all(
        df.selectExpr(f"{run_no} AS run_no", "*")
        for run_no, df in enumerate(control_totals, 1)
    )


def positions_with_class_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each position with its 5-minute intensity and its object's 2-minute centroid."""
    return spread.with_class_context(read_positions(spark, data_dir))


def class_centroid_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each person's centroid into parallel arrays per 2-minute interval."""
    return spread.centroid_lists(read_positions(spark, data_dir))


def team_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread per team, excluding referees and counting each player pair once."""
    return spread.team_spread(
        read_positions(spark, data_dir), read_object_teams(spark, data_dir)
    )


def peak_intensity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten 5-minute intervals by intensity for each competition."""
    return intensity.peak_classes(
        read_positions(spark, data_dir), read_matches(spark, data_dir)
    )


def sliding_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intensity in 5-minute windows sliding by 1 minute to catch peaks spanning intervals."""
    return intensity.sliding_intensity(read_positions(spark, data_dir))


def intensity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intensity by competition and 5-minute interval, including all subtotals."""
    matches = read_matches(spark, data_dir)
    return intensity.intensity_rollup(read_positions(spark, data_dir), matches)


def intensity_spread_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between intensity and spread for each match."""
    return spread.intensity_spread_correlation(read_positions(spark, data_dir))
