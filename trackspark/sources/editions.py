"""Versioned outputs that each run replaces in full by updating a pointer file at a fixed path."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from trackspark.sources.filesystem import Location

log = logging.getLogger(__name__)

POINTER_FILE_NAME = "CURRENT"


class VersionedDirectory:
    """A directory of ``edition=<n>`` versions, with a ``CURRENT`` file naming the active one.

    Each run writes a new version and updates the pointer last. Even if a run is interrupted, both
    internal and external readers see the complete output of one successful run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def new_edition(self) -> Location:
        """Return the path of the next unused version directory."""
        return self.root / f"edition={max(self.root.numbers('edition'), default=0) + 1}"

    def make_current(self, version_dir: Location) -> None:
        (self.root / POINTER_FILE_NAME).publish_text(f"{version_dir.name}\n")
        log.info("published %s", version_dir.path)

    def current(self) -> Location:
        """Return the path of the currently published version."""
        pointer = self.root / POINTER_FILE_NAME
        if not pointer.exists():
            raise FileNotFoundError(f"nothing has been published in {self.root.path}")
        return self.root / pointer.read_text().strip()
