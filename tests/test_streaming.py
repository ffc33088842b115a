"""Every streaming job ends with the same table, however its input arrives and wherever it dies."""

import random
from pathlib import Path

import pytest

from tests import rows
from tests.compare import assert_matches_sql, assert_rows_equal, physical_plan
from trackspark import schemas
from trackspark.jobs.positions import QUARANTINED_POSITIONS
from trackspark.plans import streams_sql
from trackspark.sources.filesystem import Location
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import QUARANTINED_LINES
from trackspark.sources.warehouse import Warehouse
from trackspark.streaming import job, reports
from trackspark.streaming.ingest import QUARANTINED_MATCHES, MatchUpsert, PositionIngest
from trackspark.streaming.monitors import FeedSessions, LatestPositions
from trackspark.streaming.reports import LiveIntensity, LivePossessionShare, LiveSpread

FINAL_TABLES = {
    PositionIngest: streams_sql.STREAM_TRACKING_INGEST,
    MatchUpsert: streams_sql.STREAM_MATCH_DIM_UPSERT,
    LiveIntensity: streams_sql.STREAM_INTENSITY,
    LiveSpread: streams_sql.STREAM_SPREAD,
    LivePossessionShare: streams_sql.STREAM_POSSESSION_SHARE,
    LatestPositions: streams_sql.STREAM_LATEST_POSITIONS,
    FeedSessions: streams_sql.STREAM_FEED_SESSIONS,
}


@pytest.mark.parametrize("kind", FINAL_TABLES, ids=lambda kind: kind.__name__)
def test_order_batch_borders_and_restarts_do_not_matter(
    spark, dirty, tmp_path, dying_in, monkeypatch, kind
):
    monkeypatch.setattr(job, "FOLD_AFTER", 2)
    sent = random.Random(5).sample(
        dirty[kind.source.name], len(dirty[kind.source.name])
    )
    static = {name: dirty[name] for name in ("match_metadata", "match_dim")}
    folder = rows.write_tables(
        tmp_path / "input", **{**static, kind.source.name: sent[0::3]}
    )

    def catch_up():
        return kind(
            folder, Warehouse(spark, str(tmp_path / "warehouse"), folder)
        ).catch_up()

    catch_up()
    rows.write_part(folder, kind.source, sent[1::3])
    with dying_in(kind.target.name):
        catch_up()
    catch_up()
    # Spark replays a micro-batch whose writes all finished if it died before noting that.
    for commit in tmp_path.glob("warehouse/_checkpoints/*/commits/*1*"):
        commit.unlink()
    rows.write_part(folder, kind.source, sent[2::3])
    assert_matches_sql(catch_up().drop("received_at"), folder, FINAL_TABLES[kind])


def test_tracking_files_are_ingested_as_they_arrive(tmp_path, warehouse):
    sound = rows.frame(rows.sample(1))
    unclocked = rows.frame(rows.sample(2), timestamp=None)
    folder = rows.write_match_files(tmp_path / "files", [], [sound, unclocked, sound])
    PositionIngest(folder, warehouse).catch_up()
    later = [
        rows.frame(rows.sample(3), match_id=2),
        rows.frame(match_id=2, timestamp="soon"),
    ]
    rows.write_match_files(tmp_path / "files", [], later)

    stored = PositionIngest(folder, warehouse).catch_up()
    assert_rows_equal(stored.select("match_id", "trackable_object"), [(1, 1), (2, 3)])
    assert_rows_equal(
        warehouse.read(QUARANTINED_LINES).select("line_no", "fault"), [(1, "bad_clock")]
    )
    assert_rows_equal(
        warehouse.read(QUARANTINED_POSITIONS).select("trackable_object"), [(2,)]
    )


@pytest.mark.parametrize("crowded_rows, uncrowded_batches", [(100, 2), (8, 1)])
def test_live_spread_shuffles_positions_once_unless_a_class_is_crowded(
    tmp_path, warehouse, monkeypatch, crowded_rows, uncrowded_batches
):
    def noting_the_plan(scratch, kept):
        if "point" in kept.columns:
            plans.append(physical_plan(kept))
        return keep(scratch, kept)

    def report_after(*frames):
        rows.write_part(tmp_path, schemas.TRACKING_FRAMES, frames)
        return LiveSpread(str(tmp_path), warehouse).catch_up()

    plans, keep, nan = [], Scratch.keep, float("nan")
    monkeypatch.setattr(Scratch, "keep", noting_the_plan)
    monkeypatch.setattr(reports, "CROWDED_ROWS", crowded_rows)
    seen = [
        rows.sample(1, z=nan),
        rows.sample(2, 9.0),
        rows.sample(3, None),
        rows.sample(None),
    ]
    overtime = [
        rows.frame(*seen, timestamp=rows.clock(9500), period=n) for n in (1, 2, None)
    ]
    first = report_after(rows.frame(*seen), rows.frame(*seen), *overtime, rows.frame())
    assert_rows_equal(first, [(1, "0-2", 9.0), (1, None, 36.0)])
    late = rows.frame(
        rows.sample(1, -0.0, z=nan), rows.sample(1, 6.0), rows.sample(1, 6.0)
    )
    assert_rows_equal(report_after(late), [(1, "0-2", 6.0), (1, None, 36.0)])
    assert [plan.count("Arguments: hashpartitioning") for plan in plans] == [
        1
    ] * uncrowded_batches


def test_live_spread_of_a_large_class_beside_a_small_one(tmp_path, warehouse):
    in_line = [rows.sample(100 + x, float(x)) for x in range(100)]
    sent = [rows.frame(*in_line), rows.frame(*in_line[:2], match_id=2)]
    rows.write_part(tmp_path, schemas.TRACKING_FRAMES, sent)
    spread = float(sum(x - lower for x in range(100) for lower in range(x)))
    report = LiveSpread(str(tmp_path), warehouse).catch_up()
    assert_rows_equal(report, [(1, "0-2", spread), (2, "0-2", 1.0)])


def test_a_late_row_joins_two_sessions(tmp_path, warehouse):
    def sessions_after(*arrivals):
        sent = [rows.frame(arrival=second) for second in arrivals]
        rows.write_part(tmp_path, schemas.TRACKING_FRAMES, sent)
        return [
            row.frames
            for row in FeedSessions(str(tmp_path), warehouse).catch_up().collect()
        ]

    assert sessions_after(0, 120) == [1, 1]
    assert sessions_after(60) == [3]


def test_older_and_invalid_documents_change_nothing(tmp_path, warehouse):
    deliveries = [
        rows.document(1, delivery_id=5, home_team_score=5),
        rows.document(1, delivery_id=4, home_team_score=4),
        rows.document(1, delivery_id=6, home_team_score=None),
    ]
    for delivery in deliveries:
        rows.write_part(tmp_path, schemas.MATCH_METADATA, [delivery])
    merged = MatchUpsert(str(tmp_path), warehouse, files_per_batch=1).catch_up()
    assert_rows_equal(merged.select("delivery_id", "home_team_score"), [(5, 5)])
    quarantined = warehouse.read(QUARANTINED_MATCHES).select("delivery_id", "fault")
    assert_rows_equal(quarantined, [(6, "missing:home_team_score")])


def test_a_long_running_stream_keeps_reading_few_folders(
    tmp_path, warehouse, monkeypatch
):
    def noting_the_size(folder):
        listed.append(names(folder))
        return listed[-1]

    listed, names = [], Location.names
    monkeypatch.setattr(Location, "names", noting_the_size)
    monkeypatch.setattr(job, "FOLD_AFTER", 2)
    for second in range(12):
        sent = rows.frame(rows.sample(1), timestamp=rows.clock(60 * (second % 10)))
        rows.write_part(tmp_path, schemas.TRACKING_FRAMES, [sent])
    report = LiveIntensity(str(tmp_path), warehouse, files_per_batch=1).catch_up()
    assert_rows_equal(report, [(1, "0-5", 5), (1, "5-10", 5)])
    assert max(map(len, listed)) <= 2
    for table in (report, warehouse.read(LiveIntensity.ledger)):
        assert len({Path(file).parent for file in table.inputFiles()}) <= 4
