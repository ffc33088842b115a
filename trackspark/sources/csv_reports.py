"""CSV reports with headers, published together as a single version."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trackspark.session import run_concurrently
from trackspark.sources.editions import VersionedDirectory
from trackspark.sources.filesystem import Location


class CsvReportStore(VersionedDirectory):
    """Versioned store of ``<report>/part-*.csv``. File name order follows a report's sort order."""

    def stage(self, reports: Mapping[str, DataFrame]) -> Location:
        """Write each report under its name in a new version directory, without publishing it."""
        version_dir = self.new_edition()
        write_actions = [
            partial(report.write.csv, (version_dir / name).path, header=True)
            for name, report in reports.items()
        ]
        run_concurrently(self.spark, write_actions)
        return version_dir

    def publish(self, reports: Mapping[str, DataFrame]) -> None:
        """Write ``reports`` as a new version and make it current."""
        self.make_current(self.stage(reports))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a current report, failing if its header or any row does not match ``schema``."""
        path = (self.current() / name).path
        return self.spark.read.csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
