"""End-to-end load tests: row rejection, audit logging and recovery from failures."""

import pytest

from tests import rows
from tests.compare import assert_rows_equal
from trackspark.jobs import load
from trackspark.schemas import STAR_SCHEMA
from trackspark.sources.tracking_files import QUARANTINED_LINES
from trackspark.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    """Match 1 is valid, 2 has an invalid team and position, and 3 to 5 cannot be loaded."""
    input_dir = tmp_path_factory.mktemp("delivery")
    documents = [
        rows.document(1, rows.player(1), rows.player(2, start_time=None)),
        rows.document(2, rows.player(1), away_team=rows.team(300, acronym="A" * 11)),
        rows.document(3, rows.player(3)),
        rows.document(4, rows.player(4)),
    ]
    frames = [
        rows.frame(rows.sample(1), rows.sample(55), holder=1, timestamp="00:10:00.5"),
        rows.frame(rows.sample(1), holder=1, match_id=2),
        rows.frame(rows.sample(1), match_id=2, period=None),
        rows.frame(rows.sample(3), match_id=3, timestamp="soon"),
        rows.frame(rows.sample(5), match_id=5),
    ]
    # The truncated JSON line is synthetic test data.
    (input_dir / "1_tracking.txt").write_text('{"data": [\n')
    return rows.write_match_files(input_dir, documents, frames)


@pytest.fixture(scope="module")
def loaded(spark, delivery):
    """A fresh warehouse after one uninterrupted load, labelled ``first``."""
    warehouse = Warehouse.trial(spark)
    load.load_match_files(delivery, warehouse, "first")
    return warehouse


def assert_same_tables(actual, expected):
    for spec in STAR_SCHEMA:
        assert_rows_equal(actual.read(spec), expected.read(spec))


def test_invalid_row_rejects_only_its_load_unit(loaded):
    assert_rows_equal(
        load.load_summary(loaded, "first"),
        [
            ("team_dim", 3, 2, 1, 2),
            ("player_dim", 2, 2, 0, 2),
            ("player_performance_fact", 3, 3, 0, 3),
            ("match_dim", 2, 2, 0, 2),
            ("spatial_fact", 4, 2, 2, 2),
            ("possession_fact", 2, 2, 0, 2),
        ],
    )
    assert_rows_equal(
        load.match_inventory(loaded), [(1, True, 2, 2, 1), (2, True, 1, 0, 1)]
    )


def test_rejected_and_skipped_records_are_logged_with_reason(loaded):
    rejected_df = loaded.read(load.LOAD_LOG).filter("refused")
    assert_rows_equal(
        rejected_df.select("table_name", "unit_id", "fault", "row_count"),
        [
            ("team_dim", 300, "too_long:acronym", 1),
            ("spatial_fact", 2, "missing:period", 1),
            ("spatial_fact", 2, None, 1),
        ],
    )
    assert_rows_equal(
        loaded.read(load.SKIPPED_MATCHES).select("match_id", "reason"),
        [
            (3, "unloadable_tracking_file"),
            (4, "no_tracking_file"),
            (5, "no_readable_document"),
        ],
    )
    assert_rows_equal(
        loaded.read(QUARANTINED_LINES).drop("line"),
        [("1_tracking.txt", 0, "undecodable"), ("3_tracking.txt", 0, "bad_clock")],
    )


def test_load_is_idempotent(delivery, warehouse, loaded):
    load.load_match_files(delivery, warehouse)
    summary = load.load_summary(warehouse, load.load_match_files(delivery, warehouse))
    assert {row.appended for row in summary.collect()} == {0}
    assert_same_tables(warehouse, loaded)


@pytest.mark.parametrize(
    "table, done", [("load_log", 0), ("player_dim", 1), ("spatial_fact", 4)]
)
def test_load_resumes_after_write_failure(
    delivery, warehouse, loaded, dying_in, table, done
):
    warehouse.create_missing_tables()
    with dying_in(table):
        load.load_match_files(delivery, warehouse, "first")
    committed_specs = [
        spec for spec in STAR_SCHEMA if warehouse.table(spec).holds("first")
    ]
    assert committed_specs == list(STAR_SCHEMA[:done])

    for _ in range(2):
        load.load_match_files(delivery, warehouse, "first")
    assert_same_tables(warehouse, loaded)
    for spec in (load.LOAD_LOG, load.SKIPPED_MATCHES, QUARANTINED_LINES):
        assert_rows_equal(warehouse.read(spec), loaded.read(spec))
