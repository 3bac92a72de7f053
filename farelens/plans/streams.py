"""Streaming and incremental jobs run over a whole raw table.

Each job starts its stream with an ``availableNow`` trigger, so it consumes
everything present and stops; run again, it resumes from its checkpoint and
adds only what arrived since. Outputs, checkpoints and fixed baselines live in
a new folder under the shared root for each call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelens.plans import core, ingest
from farelens.plans.marts import scratch_path
from farelens.schemas import (
    BASELINE_VERSIONS,
    DEAL_EVENTS,
    DEAL_SCORES,
    PRICE_SNAPSHOTS,
    ROUTE_BASELINES,
    STAGED_SNAPSHOTS,
)
from farelens.operators import events as EV
from farelens.operators import scoring as S
from farelens.sources.tables import read_table, table_path
from farelens.streaming import jobs as J
from farelens.streaming.sources import table_stream


def _fixed_baselines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Exact baselines written once, so a running stream joins a fixed table."""
    path = f"{folder}/baselines"
    core.baselines_exact(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.schema(ROUTE_BASELINES).parquet(path)


def _raw_stream(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A raw table as a stream, whether it is one file or a folder of files.

    Spark streams a single file only by a pattern, and braces around a name match just that name.
    """
    return table_stream(spark, table_path(root, f"{{{name}}}"), schema)


def _snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    return _raw_stream(spark, root, "price_snapshots", PRICE_SNAPSHOTS)


def deal_scores_stream(spark: SparkSession, root: str) -> DataFrame:
    """Quotes scored as they arrive; the scores table once the stream has caught up."""
    folder = scratch_path(spark, "deal_scores_stream")
    baselines = _fixed_baselines(spark, root, folder)
    q = J.start_deal_scores_stream(
        _snapshot_stream(spark, root), baselines, f"{folder}/scores", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema(DEAL_SCORES).parquet(f"{folder}/scores")


def price_drop_events_stream(spark: SparkSession, root: str, delay: str = "4 days") -> DataFrame:
    """Price-drop events emitted as quotes arrive; the events table once caught up."""
    folder = scratch_path(spark, "price_drop_events_stream")
    baselines = _fixed_baselines(spark, root, folder)
    q = J.start_price_drop_events_stream(
        _snapshot_stream(spark, root), baselines, f"{folder}/events", f"{folder}/checkpoint", delay
    )
    q.awaitTermination()
    J.flush_price_drop_events(spark, f"{folder}/events")
    return J.read_batched(spark, f"{folder}/events", J.EVENT_SCHEMA, EV.EVENT_COLUMNS)


def deal_alerts(spark: SparkSession, root: str, delay: str = "4 days") -> DataFrame:
    """Alerts written by the queue consumer; the alert table once caught up."""
    folder = scratch_path(spark, "deal_alerts")
    events = _raw_stream(spark, root, "deal_events", DEAL_EVENTS)
    q = J.start_deal_alerts(events, f"{folder}/alerts", f"{folder}/checkpoint", delay)
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/alerts").select(*EV.ALERT_COLUMNS)


def stage_snapshots_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Quotes staged once per snapshot id as they arrive; the staged table once caught up."""
    folder = scratch_path(spark, "stage_snapshots_incremental")
    q = J.start_incremental_staging(
        _snapshot_stream(spark, root), f"{folder}/staged", f"{folder}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema(STAGED_SNAPSHOTS).parquet(f"{folder}/staged").select(*S.SNAPSHOT_COLUMNS)


def score_incremental_stream(spark: SparkSession, root: str) -> DataFrame:
    """Quotes scored once each, as they arrive, against the baseline version in force."""
    folder = scratch_path(spark, "score_incremental")
    q = J.start_incremental_scoring(
        _snapshot_stream(spark, root),
        table_path(root, "baseline_versions"),
        BASELINE_VERSIONS,
        f"{folder}/scores",
        f"{folder}/checkpoint",
    )
    q.awaitTermination()
    cols = [
        "snapshot_id", "polled_at", "route_origin", "route_dest", "carrier", "cabin_class",
        "price_usd", "departure_quarter", "baseline_captured_at", "baseline_median_usd",
        "baseline_p25_usd", "baseline_p75_usd", "baseline_sample_size", "deal_score", "is_deal",
    ]
    return spark.read.parquet(f"{folder}/scores").select(*cols)


# Instants of the two runs made by ``ingest_new_archives`` (UTC).
FIRST_RUN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SECOND_RUN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def ingest_new_archives(spark: SparkSession, root: str) -> DataFrame:
    """Load all archives not loaded before, twice; the second run finds nothing new to add."""
    folder = scratch_path(spark, "ingest_new_archives")
    lines = read_table(spark, root, "archive_lines")
    for run_at in (FIRST_RUN, SECOND_RUN):
        ingest.load_new_archives(spark, lines, f"{folder}/fares", f"{folder}/ledger", run_at)
    return ingest.read_new_archive_fares(spark, f"{folder}/fares", f"{folder}/ledger")
