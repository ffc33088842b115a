"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects them
from executor loss, and lets later steps prune columns and plan joins from actual data sizes.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from trackspark.session import using_setting
from trackspark.sources.filesystem import Location

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trackspark-"))
    return context.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


class Scratch(Location):
    """A uniquely named temporary directory under the shared checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits. This
    library never deletes anything else.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            f"{get_checkpoint_dir(spark).rstrip('/')}/trackspark-{uuid.uuid4().hex}",
        )
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)
        filesystem.deleteOnExit(path)

    def keep(
        self, rows: DataFrame, options: Mapping[str, int | str] | None = None
    ) -> DataFrame:
        """Write ``rows`` here as Parquet with the given writer ``options`` and read them back."""
        path = (self / uuid.uuid4().hex).path
        rows.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        filesystem, path = self._resolve()
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


class IterationCheckpoint:
    """Checkpoints iteration state, deleting each checkpoint once the next one is written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.latest: Scratch | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_dir, self.latest = self.latest, Scratch(self.spark)
        checkpointed_df = self.latest.keep(rows)
        if previous_dir:
            previous_dir.discard()
        return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep the result in scratch storage until the application exits."""
    return Scratch(rows.sparkSession).keep(rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until garbage collection and accumulate on disk across loop iterations.
    """
    return using_setting(spark, SHUFFLE_CLEANUP_KEY, "true")
