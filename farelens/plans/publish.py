"""Jobs that write the derived tables other systems read: quarantines, events and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import events as EV
from farelens.operators import staging as ST
from farelens.plans import analysis, core
from farelens.sources.paths import path_exists

EVENT_TABLE_SCHEMA = (
    "snapshot_id string, polled_at timestamp, route_origin string, route_dest string, "
    "carrier string, price_usd decimal(18,9), baseline_median_usd decimal(18,9), "
    "deal_score decimal(29,9)"
)


def write_quarantines(spark: SparkSession, root: str, folder: str) -> None:
    """Replace the two quarantine tables under ``folder`` with the rows staging drops now."""
    ST.quarantine_fares(core.raw_fares(spark, root)).write.mode("overwrite").parquet(
        f"{folder}/quarantine_fares"
    )
    ST.quarantine_snapshots(core.raw_snapshots(spark, root)).write.mode("overwrite").parquet(
        f"{folder}/quarantine_snapshots"
    )


def append_price_drop_events(spark: SparkSession, root: str, events_path: str) -> int:
    """Append one event per deal quote whose id the events table lacks; return how many.

    The new events are checkpointed to the shared folder before the append,
    because the anti-join reads the table being appended to. A rerun adds nothing.
    """
    from farelens.session import shared_root

    events = EV.price_drop_events(core.scores(spark, root))
    if path_exists(spark, events_path):
        known = spark.read.schema(EVENT_TABLE_SCHEMA).parquet(events_path).select("snapshot_id")
        events = events.join(known, "snapshot_id", "left_anti")
    shared_root(spark)
    fresh = events.checkpoint(eager=True)
    added = fresh.count()
    if added or not path_exists(spark, events_path):
        fresh.write.mode("append").parquet(events_path)
    return added


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(events_path).select(*EV.EVENT_COLUMNS)


def rebuild_alerts(spark: SparkSession, root: str, alerts_path: str) -> None:
    """Replace the alert table with one alert per snapshot from the whole event queue."""
    analysis.deal_alerts_batch(spark, root).write.mode("overwrite").parquet(alerts_path)
