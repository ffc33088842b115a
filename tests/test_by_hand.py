"""Test named queries on small datasets with hand-computed expected results.

The cases cover ties, nulls and boundary values. All names and corrupted lines are synthetic.
"""

from datetime import date, datetime

import pytest

from tests import rows
from tests.compare import assert_rows_equal
from tests.rows import (
    direction,
    document,
    frame,
    possession_row,
    performance_row,
    player,
    position,
    sample,
)
from trackspark.plans.catalog import discover_queries


@pytest.fixture
def given(spark, tmp_path):
    """Write input tables and return a function that runs a query on them and selects columns."""

    def write_inputs(**tables):
        input_dir = rows.write_tables(tmp_path, **tables)
        queries = discover_queries()
        return lambda name, columns="*": queries[name](spark, input_dir).select(
            columns.split()
        )

    return write_inputs


def make_two_team_tables(home_ids, away_ids, **roles):
    """Build tables that assign players to teams 100 and 200, using player ids as object ids."""
    team_by_player = {**dict.fromkeys(home_ids, 100), **dict.fromkeys(away_ids, 200)}
    role_by_player = {player_id: role for role, player_id in roles.items()}
    return {
        "player_dim": map(rows.stored_player, team_by_player),
        "player_performance_fact": [
            performance_row(
                player_id,
                team_id=team_id,
                player_role=role_by_player.get(player_id, "Back"),
            )
            for player_id, team_id in team_by_player.items()
        ],
    }


def test_dimension_tables_and_key_checks(given):
    superseded_doc = document(1, player(3), delivery_id=1, home_team=rows.team(300))
    latest_doc = document(
        1,
        player(1, birthday="2001-02-29"),
        player(1, gender="second"),
        player(2),
        None,
        delivery_id=2,
        home_team=rows.team(100, acronym=None),
        away_team=rows.team(100, name="Away"),
        stadium=None,
        home_team_coach={"first_name": None, "last_name": "Home"},
        away_team_coach=None,
        date_time="2025-12-31T23:59:59-03:00",
    )
    run_query = given(
        match_metadata=[superseded_doc, latest_doc], team_dim=[rows.team(300)]
    )
    assert_rows_equal(run_query("build_team_dim"), [(100, "Team 100", "T", None)])
    expected_players = [(1, None, "x"), (2, date(2000, 2, 29), "x")]
    assert_rows_equal(
        run_query("build_player_dim", "id birthday gender"), expected_players
    )
    kick_off = datetime(2025, 12, 31, 23, 59, 59)
    expected_match = (
        1,
        None,
        "League",
        "Day 1",
        kick_off,
        "Team 100",
        "Away",
        "Home",
        None,
        1,
        0,
    )
    assert_rows_equal(run_query("build_match_dim"), [expected_match])
    assert_rows_equal(
        run_query("check_dimension_keys"),
        [
            ("team_dim", 100, 2, False, 2),
            ("team_dim", 300, 1, True, 1),
            ("player_dim", 1, 2, False, 2),
            ("match_dim", 1, 2, False, 2),
        ],
    )


def test_metadata_quality_checks(given):
    invalid_doc = document(
        1,
        player(1, gender=None, last_name="n" * 255, start_time="0:00:00"),
        delivery_id=2,
        home_team=rows.team(100, acronym="A" * 11, short_name=""),
    )
    run_query = given(match_metadata=[document(1), invalid_doc])
    assert_rows_equal(
        run_query("check_metadata_rules"),
        [
            (2, -1, "home_team.acronym", "too_long"),
            (2, 0, "players.gender", "missing"),
            (2, 0, "players.start_time", "malformed"),
        ],
    )
    assert_rows_equal(
        run_query("check_document_corrections"),
        [(1, "home_team", 2, 2), (1, "players", 2, 2)],
    )
    assert_rows_equal(
        run_query("check_table_constraints").filter(
            "violations > 0 AND table_name LIKE '%dim'"
        ),
        [
            ("team_dim", "acronym", "too_long", 1),
            ("player_dim", "gender", "missing", 1),
        ],
    )


def test_frame_flattening_and_sequence_check(given):
    run_query = given(
        tracking_frames=[
            frame(
                sample(7, 1.0, None),
                None,
                frame=1,
                arrival=9,
                holder=7,
                timestamp="01:01:01.5",
            ),
            frame(frame=2, arrival=5, timestamp="late"),
            frame(frame=2, arrival=6, timestamp="late", data=None),
            frame(frame=5, arrival=5, possession=None),
            frame(frame=None),
        ]
    )
    assert_rows_equal(
        run_query(
            "flatten_frames",
            "frame seconds sample_index trackable_object x possession_object",
        ),
        [
            (1, 3661.5, 0, 7, 1.0, 7),
            (1, 3661.5, 1, None, None, 7),
            *2 * [(2, None, None, None, None, None)],
            (5, 1.0, None, None, None, None),
            (None, 1.0, None, None, None, None),
        ],
    )
    assert_rows_equal(run_query("check_frame_sequence"), [(1, 5, 1, 3, 1, 2, 1, 1, 1)])


def test_playing_times_and_out_of_range_samples(given):
    roster = (
        player(1, start_time="00:00:02", end_time="00:00:03"),
        player(2, start_time=None),
        player(3, start_time="00:00:01.5"),
    )
    frame_rows = [
        frame(sample(1), sample(1), sample(55), timestamp=rows.clock(n))
        for n in (1, 2, 3, 4)
    ]
    frame_rows += [frame(sample(2), sample(9)), frame(sample(8), timestamp=None)]
    run_query = given(match_metadata=[document(1, *roster)], tracking_frames=frame_rows)
    assert_rows_equal(
        run_query(
            "build_playing_times", "player_id start_seconds end_seconds seconds_played"
        ),
        [(1, 2.0, 3.0, 1.0), (2, None, None, 0.0), (3, 1.5, None, 2.5)],
    )
    assert_rows_equal(
        run_query("check_samples_outside_playing_time"),
        [
            (1, 1, True, 4, 2, 1.0, 4.0),
            (1, 2, True, 1, 1, 1.0, 1.0),
            (1, 9, False, 1, 1, 1.0, 1.0),
        ],
    )


def test_tracking_file_validation(given):
    valid_line = rows.to_tracking_line(frame(timestamp=None))
    invalid_lines = [
        "7",
        rows.to_tracking_line(frame(period="1")),
        rows.to_tracking_line(frame(timestamp="1:00")),
    ]
    files = {
        "a": [valid_line, valid_line, valid_line[:-1], ""],
        "b": [valid_line, *invalid_lines],
    }
    line_rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    assert_rows_equal(
        given(tracking_lines=line_rows)("check_tracking_files"),
        [("a", 4, 2, 0, 0, 0, 2, True), ("b", 4, 0, 1, 1, 1, 1, False)],
    )


def test_score_reconciliation_and_referential_integrity(given):
    run_query = given(
        team_dim=[rows.team(100), rows.team(200)],
        player_dim=map(rows.stored_player, (1, 2)),
        match_dim=[
            rows.result(1, "Team 100", "Team 200", 3, 0),
            rows.result(2, "A", "B", 0, 1),
        ],
        player_performance_fact=[
            performance_row(1, id="a", goal=2),
            performance_row(1, id="b", goal=9),
            performance_row(2, team_id=200, own_goal=1),
            performance_row(3, team_id=300, goal=1),
        ],
        spatial_fact=[
            position(55, 0.0, None, None),
            position(7, 0.0, 0.0, 0.0, match_id=9),
        ],
    )
    expected_scores = [(1, 3, 0, 3, 0, 1, True), (2, 0, 1, 0, 0, 0, False)]
    assert_rows_equal(run_query("check_scores_against_goals"), expected_scores)
    assert_rows_equal(
        run_query("check_warehouse_references"),
        [
            ("player_performance_fact", "team_id", 300, 1, 1),
            ("player_performance_fact", "player_id", 3, 1, 1),
            ("spatial_fact", "match_id", 9, 1, 1),
            ("spatial_fact", "trackable_object", 7, 1, 1),
        ],
    )


def test_position_quality_checks(given):
    run_query = given(
        spatial_fact=[
            position(1, 1.0, 52.5, 0.0),
            position(1, 1.0, 52.6, 0.0),
            position(1, 2.0, 40.5, 0.0),
            position(1, 3.0, 28.0, 0.0),
            position(1, 3.0, None, 0.0, period=2),
            position(1, 9300.0, 0.0, 0.0, period=2),
        ],
        possession_fact=[
            possession_row(1, 3.0),
            possession_row(2, 3.0),
            possession_row(1, 2.0),
            possession_row(1, None),
        ],
        tracking_frames=[frame(sample(1, 52.5), sample(1, 52.5), sample(2, None))],
    )
    quality_df = run_query(
        "check_position_quality", "unlocated off_pitch runaway_clocks surplus jumps"
    )
    assert_rows_equal(quality_df, [(1, 1, 1, 1, 1)])
    expected_overlaps = [(1, 1, 1.0, 3.0, 3, 1, 2), (1, 2, 3.0, 9300.0, 2, 1, 2)]
    assert_rows_equal(run_query("check_period_clock_overlap"), expected_overlaps)
    assert_rows_equal(run_query("check_resent_positions"), [(1, 1, 1, 5)])


def test_possession_metrics(given):
    run_query = given(
        possession_fact=[
            possession_row(1, 294.0),
            possession_row(2, 297.0),
            possession_row(9, 297.0, team_id=200),
            possession_row(9, 300.0, team_id=200),
            possession_row(1, 302.0),
            possession_row(2, 305.5),
            possession_row(1, None),
        ],
        spatial_fact=[
            *(position(55, second, None, None) for second in (293.0, 297.0, 400.0)),
            position(1, 294.0, 0.0, 0.0),
            position(2, 297.0, 3.0, 4.0),
            position(2, 297.0, 3.0, 5.0),
        ],
    )
    assert_rows_equal(
        run_query(
            "possession_timeline", "sequence_no previous_object seconds_since_previous"
        ),
        zip(
            range(1, 8), [None, 1, 2, 9, 9, 1, 2], [None, 3.0, 0.0, 3.0, 2.0, 3.5, None]
        ),
    )
    assert_rows_equal(
        run_query("possession_share")
        .filter("team_id = 100")
        .drop("match_id", "team_id"),
        [("0-5", 2, 2 / 3, 5 / 7), ("5-10", 2, 2 / 3, 5 / 7), (None, 1, 1.0, 5 / 7)],
    )
    assert_rows_equal(
        run_query("possession_spells"),
        [
            (1, 1, 100, 294.0, 297.0, 2, 2, True),
            (1, 2, 200, 300.0, 300.0, 1, 1, True),
            (1, 3, 100, 302.0, 302.0, 1, 1, False),
            (1, 4, 100, 305.5, 305.5, 1, 1, False),
        ],
    )
    assert_rows_equal(
        run_query("pass_network"),
        [
            (1, 1, 2, "pass", 1, 3.0),
            (1, 2, 9, "turnover", 1, 3.0),
            (1, 9, 1, "turnover", 1, 2.0),
        ],
    )
    assert_rows_equal(
        run_query("pass_vectors", "from_object to_object to_y metres"),
        [(1, 2, 4.0, 5.0)],
    )
    assert_rows_equal(
        run_query("ball_recovery_times"),
        [(1, 100, 1, 1, 1, 5.0), (1, 200, 1, 0, 0, None)],
    )
    assert_rows_equal(
        run_query(
            "ball_positions_with_last_holder", "timestamp holder_object seconds_since"
        ),
        [(293.0, None, None), (297.0, 2, 0.0), (400.0, 2, 94.5)],
    )


def test_running_metrics_and_jump_repair(given):
    constant_speed_rows = [position(1, 9298.0 + n, 5.0 * n, 0.0) for n in range(9)]
    sparse_rows = [
        position(2, float(t), 2.0 * (t % 2), 0.0)
        for t in (1770, 1771, 1829, 1830, 1831)
    ]
    jump_rows = [
        position(3, 20_000.0 + n, x, 0.0) for n, x in enumerate([0.0, 30.0, 2.0, 14.0])
    ]
    run_query = given(
        spatial_fact=[
            *constant_speed_rows,
            *constant_speed_rows,
            *sparse_rows,
            *jump_rows,
            position(4, 1.0, None, 0.0),
        ]
    )
    assert_rows_equal(
        run_query("peak_running_demands"),
        [(1, 1, 40.0, 40.0, 40.0), (1, 2, 4.0, 6.0, 6.0), (1, 3, 12.0, 12.0, 12.0)],
    )
    assert_rows_equal(
        run_query("speed_band_distances", "trackable_object band distance seconds"),
        [
            (1, "running", 40.0, 8.0),
            (2, "jogging", 6.0, 3.0),
            (3, "sprinting", 12.0, 1.0),
        ],
    )
    assert_rows_equal(
        run_query("repair_tracking_jumps", "timestamp x repaired_x"),
        [(20_001.0, 30.0, 1.0)],
    )


def test_workload_and_coverage(given):
    day_by_match = {1: 0, 2: 6, 3: 7, 4: 7, 5: 35}
    run_query = given(
        match_dim=[
            rows.result(match_id, "A", "B", day=day)
            for match_id, day in day_by_match.items()
        ],
        player_performance_fact=[
            *(
                performance_row(1, match_id=match_id, seconds_played=100)
                for match_id in day_by_match
            ),
            *(
                performance_row(n, seconds_played=seconds)
                for n, seconds in ((2, 9), (3, 9), (4, 0))
            ),
        ],
        player_dim=map(rows.stored_player, (1, 2, 4)),
        spatial_fact=[position(1, 0.0, 0.0, 0.0), position(1, 2.0, 4.0, 0.0)],
    )
    assert_rows_equal(
        run_query("player_workload").filter("player_id = 1").drop("player_id", "day"),
        [
            (100, None, 100, 100, None),
            (100, 6, 200, 200, None),
            (200, 1, 300, 400, 3.0),
            (100, 28, 100, 100, None),
        ],
    )
    assert_rows_equal(
        run_query("player_tracking_coverage", "player_id coverage metres_per_minute"),
        [(1, 0.02, 120.0), (2, 0.0, None), (3, None, None)],
    )


def test_defensive_line_height(given):
    x_by_player = {1: 50.0, 2: 52.5, 3: 40.5, 4: 40.5, 5: 0.0, 6: 52.6}
    position_rows = [
        position(n, t, x, 0.0)
        for n, x in x_by_player.items()
        for t in (0.0, 4.0, 4.5, 9.0)
    ]
    run_query = given(
        **make_two_team_tables(x_by_player, [9], Goalkeeper=1),
        spatial_fact=[
            *position_rows,
            *(position(n, 0.0, 0.0, 0.0, period=2) for n in x_by_player),
        ],
        possession_fact=[
            possession_row(2, 1.0),
            possession_row(9, 1.0, 200),
            possession_row(9, 9.0, 200),
        ],
        attack_directions=[
            direction(100, False),
            direction(100, False),
            direction(100, None, 2),
        ],
    )
    assert_rows_equal(
        run_query("defensive_line_height", "period phase instants mean_height"),
        [(1, "unknown", 2, 8.0), (1, "with_ball", 1, 8.0), (1, "without_ball", 1, 8.0)],
    )


def test_pressure_and_bypassed_opponents(given):
    start_coords = {1: (0, 0), 3: (4, 0), 6: (3, 4), 7: (0, 5), 8: (10, 0), 9: (9, 30)}
    position_rows = [
        position(player_id, 1.0, *coords) for player_id, coords in start_coords.items()
    ]
    run_query = given(
        **make_two_team_tables([1, 2, 3], [6, 7, 8, 9]),
        spatial_fact=[
            *position_rows,
            position(2, 2.0, 10.0, 0.0),
            position(1, 3.0, 10.0, 0.0),
        ],
        possession_fact=[
            possession_row(player_id, 1.0 + n)
            for n, player_id in enumerate([1, 2, 1, 3])
        ],
        attack_directions=[direction(100, True)],
    )
    assert_rows_equal(
        run_query("opponents_bypassed"),
        [(1, 100, 1, 2, 1, 1, 2), (1, 100, 2, 1, 1, 0, 0)],
    )
    assert_rows_equal(
        run_query(
            "pressure_on_ball_holder",
            "opponents pressing nearest_object nearest_distance",
        ),
        [(4, 2, 6, 5.0), (0, 0, None, None), (0, 0, None, None)],
    )


def test_identity_swaps(given):
    def make_track(object_id, *ys):
        return [position(object_id, 2.0 * n, float(n), y) for n, y in enumerate(ys)]

    distant_tracks = [
        *make_track(3, 20.0, 20.0, 25.5),
        *make_track(4, 25.5, 25.5, 20.0),
    ]
    run_query = given(
        spatial_fact=[
            *make_track(1, 0.0, 0.0, 5.0),
            *make_track(55, 5.0, 5.0, 0.0),
            *distant_tracks,
        ],
        raw_positions=[*make_track(2, 5.0, 5.0, 0.0), *make_track(2, None, 5.0, 7.0)],
    )
    assert_rows_equal(
        run_query("check_identity_swaps"), [(1, 1, 4.0, 1, 2, 10.0, 10.0)]
    )
