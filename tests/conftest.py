import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.dirty_tables import dirty_tables
from tests.rows import write_tables
from trackspark.session import build_session
from trackspark.sources.filesystem import Location
from trackspark.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            # The tests run thousands of tiny jobs, so using only the C1 JIT compiler is faster.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dirty():
    """Return the rows written to ``dirty_dir``, keyed by table name."""
    return dirty_tables(seed=1)


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory, dirty):
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def dying_in(monkeypatch):
    """Return a context manager that injects and expects a failure between write and commit."""
    create_file = Location.create_file

    @contextmanager
    def expect_commit_failure(table):
        def create_file_or_fail(marker):
            if f"/{table}/" in marker.path:
                raise OSError("simulated failure")
            create_file(marker)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated failure"
        ):
            patch.setattr(Location, "create_file", create_file_or_fail)
            yield

    return expect_commit_failure
