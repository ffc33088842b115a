"""Warehouse tables stored as directories of atomically committed Parquet batches.

A plain Parquet append is not atomic, and a restarted job cannot tell how much was written.
Each write therefore goes to a new directory ``<table>/batch=<n>`` and is committed by creating an
empty marker file in ``<table>/_done``. A failed write leaves an uncommitted directory, which
readers ignore. Data files are never modified or deleted. Each table supports one writer at a time.

Streaming jobs compact small batches incrementally (see ``Table.fold``). The manifest
``<table>/_folded`` then lists the active batches, and later commit markers go to a new directory,
so readers do not have to list the table's full history.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from trackspark.operators.constraints import conform_to_schema
from trackspark.operators.joins import (
    null_safe_join,
    broadcast_if_small,
    semi_join_on_key,
)
from trackspark.schemas import INT, STAR_SCHEMA, TableSpec, extend_schema
from trackspark.session import run_concurrently
from trackspark.sources.filesystem import Location
from trackspark.sources.scratch import Scratch
from trackspark.sources.tables import create_empty_df, get_table_path

APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
LABEL_PATTERN = r"[A-Za-z0-9_-]*"
COMMIT_MARKER_PATTERN = re.compile(
    rf"(\d+)-({APPEND}|{REPLACE}|{REWRITE})-({LABEL_PATTERN})"
)


def generate_label() -> str:
    """Generate a unique write label."""
    return uuid.uuid4().hex


@dataclass(frozen=True, order=True)
class CommittedBatch:
    """A committed write. The label identifies the load or micro-batch that produced it."""

    number: int
    mode: str
    label: str

    def __str__(self) -> str:
        return f"{self.number}-{self.mode}-{self.label}"


def _parse_commit_markers(names: Sequence[str]) -> list[CommittedBatch]:
    matches = map(COMMIT_MARKER_PATTERN.fullmatch, names)
    return sorted(
        CommittedBatch(int(match[1]), match[2], match[3]) for match in matches if match
    )


class Table:
    """A table that supports appends, upserts by key and full overwrites.

    Labeled writes are idempotent, so loads and streams can be restarted safely.
    """

    def __init__(self, folder: Location, spec: TableSpec, base: Location):
        self.spark = folder.spark
        self.folder = folder
        self.spec = spec
        self.base = base

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(df, APPEND, label)

    def append_missing(self, df: DataFrame, label: str = "") -> None:
        """Append only rows not already in the table, so reruns do not create duplicates."""
        if self.exists():
            existing_df = self.read()
            if self.spec.unit:
                existing_df = semi_join_on_key(existing_df, df, self.spec.unit[0])
            df = null_safe_join(
                conform_to_schema(df, self.spec), existing_df, self.spec.columns, "anti"
            )
        self.append(df, label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Upsert ``df``, replacing all existing rows with the same key (``TableSpec.unit``)."""
        if not self.spec.unit:
            raise ValueError(f"{self.spec.name} has no unit by which to replace rows")
        self._write(df, REPLACE, label)

    def rewrite(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, REWRITE, label)

    def stage(self, df: DataFrame, label: str = "", mode: str = APPEND) -> Location:
        """Write ``df`` as an uncommitted batch and return the commit marker path to create."""
        if not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        df = conform_to_schema(df, self.spec)
        if self.spec.unit:
            # Cluster rows by key so readers can use Parquet statistics for data skipping.
            df = df.sortWithinPartitions(*self.spec.unit)
        batch_number = self.version() + 1
        while (self.folder / f"batch={batch_number}").exists():
            batch_number += 1
        df.write.parquet(self._batch_path(batch_number))
        return self._markers(self._folded()) / str(
            CommittedBatch(batch_number, mode, label)
        )

    def compact(self) -> None:
        """Compact all batches into one, range-partitioned by key.

        Reads become a plain scan again. The row hash lets a skewed key span multiple files.
        """
        partition_cols = [*self.spec.unit, xxhash64(*self.spec.columns)]
        self.rewrite(self.read().repartitionByRange(*partition_cols))

    def fold(self, after: int) -> None:
        """Incrementally compact new batches into one once at least ``after`` have accumulated.

        Previously compacted batches are included as long as each covers no more batches than are
        already being merged. Over n batches, each row is written about log n times and a read
        opens about log n directories.
        """
        active = self._current_batches()
        compacted = self._folded()
        retained = [batch for batch in active if batch in compacted]
        if len(active) - len(retained) < after:
            return
        bounds = [0, *(batch.number for batch in retained)]
        while (
            retained and bounds[-1] - bounds[-2] <= active[-1].number + 1 - bounds[-1]
        ):
            retained, bounds = retained[:-1], bounds[:-1]
        to_merge = active[len(retained) :]
        if to_merge[0].mode == REWRITE and len(to_merge) > 1:
            retained, to_merge = to_merge[:1], to_merge[1:]
        mode, df = to_merge[0].mode, self._without_replaced(
            self._scan(to_merge), to_merge[1:]
        )
        if any(batch.mode != mode for batch in to_merge):
            retained, mode, df = [], REWRITE, self.read()
        marker = self.stage(df, mode=mode).name
        (self.folder / "_folded").publish_text("\n".join([*map(str, retained), marker]))

    def exists(self) -> bool:
        return self.base.exists() or bool(self._batches())

    def holds(self, label: str) -> bool:
        """Return whether ``label`` has been committed since the last incremental compaction."""
        return any(batch.label == label for batch in self._batches())

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if there are no commits."""
        return max((batch.number for batch in self._batches()), default=0)

    def last_label(self) -> str:
        return max(self._batches(), default=CommittedBatch(0, APPEND, "")).label

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        batches = self._current_batches()
        if not self.base.exists() or any(batch.mode == REWRITE for batch in batches):
            return self._without_replaced(self._scan(batches), batches[1:])
        base_df = self.spark.read.schema(self.spec.schema).parquet(self.base.path)
        if not batches:
            return base_df
        df = base_df.withColumn("batch", lit(0)).unionByName(self._scan(batches))
        return self._without_replaced(df, batches)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``."""
        batches = [batch for batch in self._batches() if batch.label == label]
        return self._scan(batches).drop("batch")

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after ``version``, or all rows if fully compacted since."""
        batches = [batch for batch in self._current_batches() if batch.number > version]
        return self._scan(batches).drop("batch")

    def _write(self, df: DataFrame, mode: str, label: str) -> None:
        if not (label and self.holds(label)):
            self.stage(df, label, mode).create_file()

    def _without_replaced(
        self, df: DataFrame, later_batches: list[CommittedBatch]
    ) -> DataFrame:
        """Filter out rows superseded by an upsert in ``later_batches``."""
        key_cols = self.spec.unit
        upserts = [batch for batch in later_batches if batch.mode == REPLACE]
        if upserts:
            latest_df = (
                self._scan(upserts)
                .groupBy(*key_cols)
                .agg(F.max("batch").alias("replaced_in"))
            )
            df = null_safe_join(df, broadcast_if_small(latest_df), key_cols)
            df = df.filter("replaced_in IS NULL OR batch >= replaced_in")
        return df.drop("batch", "replaced_in")

    def _batches(self) -> list[CommittedBatch]:
        """Return the committed batches, oldest first."""
        compacted = self._folded()
        return compacted + _parse_commit_markers(self._markers(compacted).names())

    def _folded(self) -> list[CommittedBatch]:
        manifest = self.folder / "_folded"
        return (
            _parse_commit_markers(manifest.read_text().split())
            if manifest.exists()
            else []
        )

    def _markers(self, compacted: list[CommittedBatch]) -> Location:
        return self.folder / (
            f"_done-after-{compacted[-1].number}" if compacted else "_done"
        )

    def _current_batches(self) -> list[CommittedBatch]:
        """Return the committed batches from the latest full overwrite onward."""
        batches = self._batches()
        last_rewrite = max(
            (batch.number for batch in batches if batch.mode == REWRITE), default=0
        )
        return [batch for batch in batches if batch.number >= last_rewrite]

    def _batch_path(self, batch_number: int) -> str:
        return (self.folder / f"batch={batch_number}").path

    def _scan(self, batches: list[CommittedBatch]) -> DataFrame:
        schema = extend_schema(self.spec.schema, batch=INT)
        if not batches:
            return create_empty_df(self.spark, schema)
        paths = [self._batch_path(batch.number) for batch in batches]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class Warehouse:
    """A collection of tables under one root directory.

    Each table is seeded from ``<base>/<name>.parquet``, if it exists. ``base`` defaults to the
    warehouse root; passing another directory creates a zero-copy clone.

    With ``ids_per_match``, fact IDs only need to be unique within a match. A load can then detect
    all duplicates by reading only the incoming matches' stored rows instead of every stored ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        ids_per_match: bool = False,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.base = base or root
        self.ids_per_match = ids_per_match

    @classmethod
    def trial(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Create a temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, Scratch(spark).path, base)

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.root / spec.name,
            spec,
            Location(self.spark, get_table_path(self.base, spec)),
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def read_existing(self, spec: TableSpec) -> DataFrame:
        """Read a table, raising an error if it is missing so that mistyped paths fail fast."""
        if not self.table(spec).exists():
            raise FileNotFoundError(f"{self.base} has no table {spec.name}")
        return self.read(spec)

    def taken_ids(self, spec: TableSpec, incoming_df: DataFrame) -> DataFrame:
        """Return the existing IDs that ``incoming_df`` must not reuse, with their key columns."""
        existing_df = self.read(spec)
        if self.ids_per_match and "match_id" in spec.unit:
            existing_df = semi_join_on_key(existing_df, incoming_df, "match_id")
        return existing_df.select(*dict.fromkeys(["id", *spec.unit]))

    def append_in_order(
        self, batches: Sequence[tuple[TableSpec, DataFrame]], label: str
    ) -> None:
        """Stage appends to several tables concurrently, then commit them in order."""
        writes = [partial(self.table(spec).stage, df, label) for spec, df in batches]
        for marker in run_concurrently(self.spark, writes):
            marker.create_file()

    def create_missing_tables(self) -> None:
        """Create any missing star schema tables as empty tables with their declared schemas."""
        missing = [spec for spec in STAR_SCHEMA if not self.table(spec).exists()]
        self.append_in_order(
            [(spec, create_empty_df(self.spark, spec.schema)) for spec in missing], ""
        )
