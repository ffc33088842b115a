"""Tests for idempotency, quarantine handling and file output of the smaller batch jobs."""

import json
from pathlib import Path

import pytest

from tests import rows
from tests.compare import assert_rows_equal
from trackspark import schemas
from trackspark.analytics.intensity import intensity_by_class
from trackspark.jobs import export, players, positions, reports
from trackspark.model.facts import spatial_fact
from trackspark.plans.inputs import read_documents, read_positions
from trackspark.schemas import SPATIAL_FACT
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.editions import VersionedDirectory
from trackspark.sources.tracking_files import parse_lines, read_lines, get_valid_frames
from trackspark.sources.warehouse import Warehouse


@pytest.fixture
def frames(spark):
    """Return frames where match 1 is valid, 2 has an incomplete position and 3 has an id collision."""
    frame_rows = [
        rows.frame(rows.sample(1), rows.sample(1), rows.sample(2), rows.sample(None)),
        rows.frame(rows.sample(1), match_id=2),
        rows.frame(rows.sample(1), match_id=2, timestamp=None),
        rows.frame(rows.sample(1, 1.5, 12.0), rows.sample(1, 1.51, 2.0), match_id=3),
    ]
    return rows.table(spark, schemas.TRACKING_FRAMES, frame_rows)


@pytest.mark.parametrize("ids_per_match", [False, True])
def test_match_append_is_atomic_and_idempotent(spark, frames, tmp_path, ids_per_match):
    warehouse = Warehouse(spark, str(tmp_path), ids_per_match=ids_per_match)
    assert_rows_equal(
        positions.append_whole_matches(frames, warehouse),
        [(1, 2, 0, 0, True, 2), (2, 2, 1, 0, False, 0), (3, 2, 0, 2, False, 0)],
    )
    assert_rows_equal(
        warehouse.read(positions.REJECTED_BATCHES), [(2, 2, 1, 0), (3, 2, 0, 2)]
    )
    rerun_df = positions.append_whole_matches(frames, warehouse)
    assert_rows_equal(rerun_df.filter("match_id = 1"), [(1, 2, 0, 2, False, 2)])


def test_append_new_deduplicates_positions_by_id(frames, warehouse):
    assert_rows_equal(
        positions.append_new(frames, warehouse),
        [(1, 0, 0, 0, 2, 2), (2, 0, 1, 0, 1, 1), (3, 0, 0, 0, 1, 1)],
    )
    quarantined_df = warehouse.read(positions.QUARANTINED_POSITIONS)
    assert_rows_equal(
        quarantined_df.select("match_id", "fault"), [(2, "missing:timestamp")]
    )
    existing_df = warehouse.read(SPATIAL_FACT)
    assert_rows_equal(
        positions.append_new(frames, warehouse),
        [(1, 2, 0, 2, 0, 2), (2, 1, 1, 1, 0, 1), (3, 1, 0, 2, 0, 1)],
    )
    assert_rows_equal(warehouse.read(SPATIAL_FACT), existing_df)


def test_batch_without_valid_rows_appends_nothing(frames, warehouse):
    for batch_df in (frames.limit(0), frames.filter("timestamp IS NULL")):
        assert not any(
            row.appended for row in positions.append_new(batch_df, warehouse).collect()
        )
    assert warehouse.read(SPATIAL_FACT).isEmpty()


def test_replace_matches_removes_stale_time_buckets_after_failure(
    frames, warehouse, dying_in
):
    existing_rows = [
        rows.position(1, 400.0, 0.0, 0.0, match_id=match_id) for match_id in (1, 9)
    ]
    warehouse.table(SPATIAL_FACT).append(
        rows.table(warehouse.spark, SPATIAL_FACT, existing_rows)
    )
    positions.replace_matches(frames.filter("match_id = 2"), warehouse)
    with dying_in(positions.INTENSITY_REPORT.name):
        positions.replace_matches(frames, warehouse)

    report_df = positions.replace_matches(frames, warehouse)
    assert_rows_equal(
        report_df.drop("reloaded"), intensity_by_class(warehouse.read(SPATIAL_FACT))
    )
    assert_rows_equal(
        report_df.filter("match_id IN (1, 9)"),
        [(1, "0-5", 2, True), (9, "5-10", 1, False)],
    )
    assert (
        warehouse.read(SPATIAL_FACT).filter("match_id = 9").first().id
        == existing_rows[1]["id"]
    )


def test_report_includes_rows_appended_between_reloads(frames, warehouse):
    positions.replace_matches(frames.filter("match_id = 1"), warehouse)
    positions.append_new(frames.filter("match_id = 2"), warehouse)
    report_df = positions.replace_matches(frames.filter("match_id = 1"), warehouse)
    assert_rows_equal(report_df, [(1, "0-5", 2, True), (2, "0-5", 1, False)])


def test_reload_keeps_ids_unique_and_quarantine_is_idempotent(frames, warehouse):
    conflicting_id = (
        spatial_fact(frames.filter("match_id = 2 AND timestamp IS NOT NULL")).first().id
    )
    existing_rows = [
        rows.position(1, 400.0, 0.0, 0.0, match_id=match_id) for match_id in (2, 9)
    ]
    existing_rows[1]["id"] = conflicting_id
    warehouse.table(SPATIAL_FACT).append(
        rows.table(warehouse.spark, SPATIAL_FACT, existing_rows)
    )
    for _ in range(2):
        report_df = positions.replace_matches(frames, warehouse)
        assert_rows_equal(
            report_df, [(1, "0-5", 2, True), (3, "0-5", 1, True), (9, "5-10", 1, False)]
        )
        assert_rows_equal(
            warehouse.read(positions.QUARANTINED_POSITIONS).select("x", "fault"),
            [
                (0.0, "missing:timestamp"),
                (0.0, "already_stored:id"),
                (1.51, "repeated:id"),
            ],
        )


def test_exported_tracking_files_are_ordered_and_round_trip(spark, tmp_path):
    position_rows = [
        rows.position(n % 3, n // 2 / 4, n / 7, 1e-9 * n, match_id=n % 2)
        for n in range(200)
    ]
    input_dir = rows.write_tables(
        tmp_path / "in", spatial_fact=[*position_rows, rows.position(1, -1.0, 0, 0)]
    )
    warehouse = Warehouse.trial(spark, input_dir)
    output = VersionedDirectory(spark, str(tmp_path / "out"))
    for _ in range(2):
        export.export_tracking(warehouse, output)
    assert warehouse.read(positions.QUARANTINED_POSITIONS).count() == 1

    version_dir = tmp_path / "out" / (tmp_path / "out" / "CURRENT").read_text().strip()
    lines = (version_dir / "1_tracking.txt").read_text().splitlines()
    assert [json.loads(line)["frame"] for line in lines] == list(range(100))
    reloaded_df = spatial_fact(
        get_valid_frames(parse_lines(read_lines(spark, str(version_dir))))
    )
    assert_rows_equal(
        reloaded_df.drop("id"),
        rows.table(spark, SPATIAL_FACT, position_rows).drop("id"),
    )


def test_upsert_players_is_idempotent(spark, dirty_dir):
    warehouse = Warehouse.trial(spark, dirty_dir)
    metadata_df = read_documents(spark, dirty_dir)
    first_run_df = players.upsert_players(metadata_df, warehouse)
    quarantined_count = warehouse.read(players.QUARANTINED_PLAYERS).count()
    rerun_df = players.upsert_players(metadata_df, warehouse)
    assert warehouse.read(players.QUARANTINED_PLAYERS).count() == quarantined_count > 0
    assert_rows_equal(rerun_df.drop("outcome"), first_run_df.drop("outcome"))
    assert {row.outcome for row in rerun_df.collect()} == {"unchanged"}


def test_exported_reports_have_header_and_are_sorted(spark, dirty_dir, tmp_path):
    reports.export_reports(
        read_positions(spark, dirty_dir), CsvReportStore(spark, str(tmp_path))
    )
    for name, header in (
        ("actions", "intense_class,actions"),
        ("spread", "spread_class,spread"),
    ):
        files = sorted(Path(tmp_path, "edition=1", name).glob("*.csv"))
        file_lines = [file.read_text().splitlines() for file in files]
        assert {lines[0] for lines in file_lines} == {header}
        labels, values = zip(
            *(line.split(",") for lines in file_lines for line in lines[1:])
        )
        assert list(values) == sorted(values, key=float, reverse=True)
        assert "" in labels


def test_reports_from_lines_rejects_existing_table(spark, dirty_dir, tmp_path):
    warehouse = Warehouse.trial(spark, dirty_dir)
    report_store = CsvReportStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="already has"):
        reports.reports_from_lines(
            read_lines(spark, dirty_dir), warehouse, report_store
        )
