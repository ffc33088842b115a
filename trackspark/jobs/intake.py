"""The first step of every load: parse the raw input once and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackspark.sources.metadata_files import (
    QUARANTINED_DOCUMENTS,
    parse_metadata_files,
    get_valid_documents,
    get_invalid_documents,
)
from trackspark.sources.scratch import Scratch
from trackspark.sources.tracking_files import (
    QUARANTINED_LINES,
    get_invalid_lines,
    parse_lines,
)
from trackspark.sources.warehouse import Warehouse


def ingest_lines(
    lines: DataFrame, warehouse: Warehouse, scratch: Scratch, label: str = ""
) -> DataFrame:
    """Parse and return all lines; invalid ones are also appended to ``quarantined_lines``."""
    parsed = scratch.keep(parse_lines(lines))
    # Rebalance to avoid small files: each scan task would otherwise write its few invalid lines.
    warehouse.table(QUARANTINED_LINES).append_missing(
        get_invalid_lines(parsed).hint("rebalance"), label
    )
    return parsed


def ingest_documents(
    raw_documents: DataFrame, warehouse: Warehouse, scratch: Scratch, label: str = ""
) -> DataFrame:
    """Parse and return valid documents; invalid ones are appended to ``quarantined_documents``."""
    parsed = scratch.keep(parse_metadata_files(raw_documents))
    warehouse.table(QUARANTINED_DOCUMENTS).append_missing(
        get_invalid_documents(parsed), label
    )
    return get_valid_documents(parsed)
