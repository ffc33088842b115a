"""Tests for reading directories of input files. The corrupted inputs are synthetic."""

import gzip
import json
import os

from tests import rows
from tests.compare import assert_rows_equal
from trackspark.jobs.intake import ingest_documents, ingest_lines
from trackspark.plans.loads import read_metadata_files, read_tracking_files
from trackspark.sources.metadata_files import QUARANTINED_DOCUMENTS, read_bodies
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import (
    QUARANTINED_LINES,
    read_lines,
    get_valid_frames,
)

VALID_LINE = rows.to_tracking_line(rows.frame(rows.sample(5)))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configured):
    frame_rows = [
        rows.frame(match_id=match_id, frame=frame_no)
        for match_id in (1, 2)
        for frame_no in range(200)
    ]
    input_dir = rows.write_match_files(tmp_path, [], frame_rows)
    with configured({"spark.sql.files.maxPartitionBytes": "3000"}):
        result_df = read_tracking_files(spark, input_dir).select(
            "match_id", "line_no", "frame"
        )
    assert_rows_equal(
        result_df, [(row["match_id"], row["frame"], row["frame"]) for row in frame_rows]
    )


def test_invalid_lines_are_quarantined_with_location_text_and_reason(
    spark, tmp_path, warehouse
):
    fields = json.loads(VALID_LINE)
    fault_by_line = {
        VALID_LINE: None,
        "": "undecodable",
        VALID_LINE[:-1]: "undecodable",
        VALID_LINE + VALID_LINE: "undecodable",
        "[1]": "missing_key",
        VALID_LINE.replace('"period"', '"Period"'): "missing_key",
        json.dumps({**fields, "timestamp": 12}): "wrong_type",
        json.dumps({**fields, "data": [{"x": "NaN"}]}): "wrong_type",
        json.dumps({**fields, "data": {}}): "wrong_type",
        json.dumps({**fields, "timestamp": "12:00"}): "bad_clock",
        json.dumps(dict.fromkeys(fields)): None,
    }
    (tmp_path / "1_tracking.txt").write_text("\r\n".join(fault_by_line))
    parsed_df = ingest_lines(
        read_lines(spark, str(tmp_path)), warehouse, Scratch(spark)
    )

    assert get_valid_frames(parsed_df).count() == 2
    numbered_lines = enumerate(fault_by_line.items())
    assert_rows_equal(
        warehouse.read(QUARANTINED_LINES),
        [
            ("1_tracking.txt", line_no, line, fault)
            for line_no, (line, fault) in numbered_lines
            if fault
        ],
    )


def test_reads_only_files_matching_name_pattern(spark, tmp_path):
    for name in (
        "007_tracking.txt",
        "x1_tracking.txt",
        "1" * 19 + "_tracking.txt",
        "2.txt",
    ):
        (tmp_path / name).write_text(VALID_LINE)
    (tmp_path / "3_tracking.txt.gz").write_bytes(gzip.compress(VALID_LINE.encode()))
    assert [
        row.match_id for row in read_tracking_files(spark, str(tmp_path)).collect()
    ] == [7]


def test_selects_latest_valid_metadata_file_per_match(spark, tmp_path, warehouse):
    file_contents = {
        "b_metadata.json": rows.to_metadata_body(rows.document(1, home_team_score=1)),
        "a_metadata.json": rows.to_metadata_body(
            rows.document(1, rows.player(1), None, home_team_score=2)
        ),
        "cut_metadata.json": rows.to_metadata_body(rows.document(1))[:-9],
        "typed_metadata.json": rows.to_metadata_body(
            rows.document(1, rows.player(1, last_name=7))
        ),
        "nameless_metadata.json": rows.to_metadata_body(rows.document(None)),
    }
    for index, (name, content) in enumerate(file_contents.items()):
        (tmp_path / name).write_text(content)
        os.utime(tmp_path / name, (0, 1_000_000 + 40 * index))

    latest_df = read_metadata_files(spark, str(tmp_path))
    assert_rows_equal(
        latest_df.select("match_id", "home_team_score", "roster_size"), [(1, 2, 2)]
    )
    ingest_documents(read_bodies(spark, str(tmp_path)), warehouse, Scratch(spark))
    assert_rows_equal(
        warehouse.read(QUARANTINED_DOCUMENTS).select("delivery_id", "fault"),
        [(2, "undecodable"), (3, "wrong_type"), (4, "missing_id")],
    )
