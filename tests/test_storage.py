"""Test the storage layer: warehouse tables, CSV reports and scratch directories."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests import rows
from tests.compare import assert_rows_equal
from trackspark import schemas
from trackspark.sources import scratch
from trackspark.sources.csv_reports import CsvReportStore
from trackspark.sources.warehouse import Warehouse

NOTES = schemas.TableSpec(
    "notes",
    schemas.build_struct(match_id=schemas.BIGINT, note=schemas.STRING),
    unit=("match_id",),
)


@pytest.fixture
def notes(spark):
    return lambda *records: spark.createDataFrame(list(records), NOTES.schema)


def with_failing_last_row(df):
    """Make the row whose note is ``last`` raise on evaluation, simulating a mid-write failure."""
    return df.filter(assert_true(col("note") != "last").isNull())


def test_append_replace_and_compact(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    snapshot = table.read()
    table.replace(notes((1, "e"), (None, "f"), (3, "g")))
    table.append(notes((1, "h")))

    expected = [(1, "e"), (1, "h"), (2, "c"), (3, "g"), (None, "f")]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert snapshot.count() == 4


def test_incremental_compaction_preserves_rows_for_all_write_modes(warehouse, notes):
    table, expected = warehouse.table(NOTES), []
    for step, mode in enumerate("aaaarrrrarwaaarrr"):
        row = (step % 3, f"note {step}")
        {"a": table.append, "r": table.replace, "w": table.rewrite}[mode](notes(row))
        is_retained = {
            "a": lambda old: True,
            "r": lambda old: old[0] != row[0],
            "w": lambda old: False,
        }
        expected = [*filter(is_retained[mode], expected), row]
        table.fold(after=2)
        assert_rows_equal(table.read(), expected)


def test_labelled_write_is_idempotent(warehouse, notes):
    table = warehouse.table(NOTES)
    table.append(notes((1, "first")), "load-1")
    table.compact()
    table.append(notes((1, "again")), "load-1")
    assert_rows_equal(table.read(), [(1, "first")])
    with pytest.raises(ValueError, match="label"):
        table.append(notes(), "../elsewhere")


def test_uncommitted_write_is_not_visible(warehouse, notes):
    table = warehouse.table(NOTES)
    with pytest.raises(PySparkException):
        table.append(with_failing_last_row(notes((1, "a"), (2, "last"))), "load-1")
    table.stage(notes((3, "written, but the job died")), "load-1")
    assert not table.exists()
    table.append(notes((4, "b")), "load-1")
    assert_rows_equal(table.read(), [(4, "b")])


def test_trial_warehouse_does_not_modify_base(spark, tmp_path, notes):
    rows.write_part(
        tmp_path, NOTES, [{"match_id": 1, "note": "a"}, {"match_id": 2, "note": "b"}]
    )
    files_before = sorted(tmp_path.rglob("*"))
    table = Warehouse.trial(spark, base=str(tmp_path)).table(NOTES)
    table.replace(notes((1, "c")))
    assert_rows_equal(table.read(), [(1, "c"), (2, "b")])
    assert sorted(tmp_path.rglob("*")) == files_before


def test_reports_are_published_atomically(spark, tmp_path, notes):
    store = CsvReportStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    store.publish({"one": notes((1, "old"))})
    store.publish({"one": notes((2, 'new, "quoted"'), (3, None))})
    with pytest.raises(PySparkException):
        store.publish(
            {
                "one": notes((4, "lost")),
                "two": with_failing_last_row(notes((5, "last"))),
            }
        )
    assert_rows_equal(
        store.read("one", NOTES.schema), [(2, 'new, "quoted"'), (3, None)]
    )
    assert (tmp_path / "CURRENT").read_text() == "edition=2\n"


def test_scratch_directory_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, notes
):
    materialized_df = scratch.materialize(notes((1, "a")))
    with scratch.Scratch(spark) as scratch_dir:
        scratch_dir.keep(notes((2, "b")))
        assert Path(scratch_dir.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch_dir.path).exists()
    assert_rows_equal(materialized_df, [(1, "a")])
