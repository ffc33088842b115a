"""End-to-end CLI tests, from input files to published reports."""

import pytest
from trackspark import cli
from trackspark.plans.catalog import discover_queries


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command with the given options in the test Spark session and return its stdout."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )


def test_jobs_run_on_decoded_feed(run, dirty_dir, tmp_path):
    assert "rows_after" in run("positions", "new", input=dirty_dir, warehouse=tmp_path)
    assert "inserted" in run("players", input=dirty_dir, warehouse=tmp_path)
    run("stream", "sessions", input=dirty_dir, warehouse=tmp_path)
    assert "2025-09-01" in run("show", "feed_sessions", warehouse=tmp_path)


def test_query_saves_result_as_parquet(spark, run, dirty_dir, tmp_path):
    run("query", "intensity_report", input=dirty_dir, save=tmp_path / "result")
    assert "actions" in spark.read.parquet(str(tmp_path / "result")).columns


def test_missing_warehouse_raises_file_not_found(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="spatial_fact"):
        run("report", warehouse=tmp_path / "mistyped", output=tmp_path)
    with pytest.raises(FileNotFoundError, match="match_dim"):
        run("summary", warehouse=tmp_path / "mistyped")


def test_conf_option_is_validated_and_applied_to_session(spark, run, dirty_dir):
    run("query", "intensity_report", input=dirty_dir, conf="spark.test.note=a=b")
    assert spark.conf.get("spark.test.note") == "a=b"
    with pytest.raises(SystemExit):
        run("query", "intensity_report", input=dirty_dir, conf="no-value")
