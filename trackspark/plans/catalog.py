"""Registry of queries and warehouse tables for lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackspark.jobs import load, players, positions, reports
from trackspark.plans import (
    audits,
    feeds,
    loads,
    metrics,
    models,
    movement,
    possession,
    results,
    streams,
)
from trackspark.schemas import MATCH_DIM, STAR_SCHEMA
from trackspark.sources.metadata_files import QUARANTINED_DOCUMENTS
from trackspark.sources.tracking_files import QUARANTINED_LINES
from trackspark.streaming import ingest, monitors
from trackspark.streaming.reports import LiveIntensity, LivePossessionShare, LiveSpread

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loads,
    metrics,
    feeds,
    audits,
    results,
    possession,
    movement,
    streams,
    models,
)

WAREHOUSE_TABLES = {
    spec.name: spec
    for spec in (
        # The match dimension must preserve the delivery IDs added by streaming ingestion.
        *(
            ingest.DELIVERED_MATCH_DIM if spec is MATCH_DIM else spec
            for spec in STAR_SCHEMA
        ),
        load.LOAD_LOG,
        load.SKIPPED_MATCHES,
        positions.REJECTED_BATCHES,
        QUARANTINED_LINES,
        QUARANTINED_DOCUMENTS,
        positions.QUARANTINED_POSITIONS,
        players.QUARANTINED_PLAYERS,
        ingest.QUARANTINED_MATCHES,
        positions.INTENSITY_REPORT,
        reports.MATCH_SUMMARY,
        monitors.FeedSessions.target,
        monitors.LatestPositions.target,
        *(job.target for job in (LiveIntensity, LiveSpread, LivePossessionShare)),
        *(job.ledger for job in (LiveIntensity, LiveSpread, LivePossessionShare)),
    )
}


def discover_queries() -> dict[str, Query]:
    """Return the functions defined in ``QUERY_MODULES``, keyed by name in definition order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
    }
