"""Price-drop events and the alert side of the event queue.

Events are one per deal quote; alerts are one per quote however often the queue
delivers or re-detects it. All choices are minima over structs led by the
ordering columns, computed with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import money, utc_date

EVENT_COLUMNS = [
    "snapshot_id",
    "polled_at",
    "route_origin",
    "route_dest",
    "carrier",
    "price_usd",
    "baseline_median_usd",
    "deal_score",
]

ALERT_COLUMNS = [
    "snapshot_id",
    "event_id",
    "polled_at",
    "route_origin",
    "route_dest",
    "carrier",
    "price_usd",
    "baseline_median_usd",
    "deal_score",
    "published_at",
]


def price_drop_events(scores: DataFrame) -> DataFrame:
    """One event per snapshot id flagged as a deal.

    Among an id's deal rows: highest score, then earliest poll, then lowest price.
    """
    pick = F.min(
        F.struct(
            (-F.col("deal_score")).alias("_neg"),
            "polled_at",
            "price_usd",
            "route_origin",
            "route_dest",
            "carrier",
            "baseline_median_usd",
            "deal_score",
        )
    )
    return (
        scores.where(F.col("is_deal"))
        .groupBy("snapshot_id")
        .agg(pick.alias("e"))
        .select("snapshot_id", *[f"e.{c}" for c in EVENT_COLUMNS[1:]])
    )


def _per_event(events: DataFrame) -> DataFrame:
    """Redeliveries of one event are whole copies; collapse them with their count."""
    return events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("_copies"))


def deal_alerts_batch(events: DataFrame) -> DataFrame:
    """One alert per snapshot id from the whole queue: the earliest published event.

    Ties on publish time go to the smaller event id. ``deliveries`` counts event
    rows, ``detections`` distinct event ids.
    """
    per_event = _per_event(events)
    payload = [c for c in ALERT_COLUMNS if c not in ("snapshot_id", "event_id", "published_at")]
    pick = F.min(F.struct("published_at", "event_id", *payload))
    agg = per_event.groupBy("snapshot_id").agg(
        pick.alias("a"),
        F.sum("_copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("detections"),
    )
    return agg.select(
        "snapshot_id", *[f"a.{c}" for c in ALERT_COLUMNS[1:]], "deliveries", "detections"
    )


def event_delivery_report(events: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC publish day: events, redeliveries, re-detections, late rows and the largest lag.

    A re-detection is an event id whose snapshot already had an event published
    earlier (by publish time, then event id).
    """
    per_event = _per_event(events)
    first = per_event.groupBy("snapshot_id").agg(
        F.min(F.struct("published_at", "event_id")).alias("_first")
    )
    flagged = per_event.join(first, "snapshot_id").withColumn(
        "_redetected", F.struct("published_at", "event_id") != F.col("_first")
    )
    lag = F.unix_micros("published_at") - F.unix_micros("polled_at")
    return (
        flagged.withColumn("_lag", lag)
        .groupBy(utc_date("published_at").alias("publish_date"))
        .agg(
            F.sum("_copies").cast("long").alias("events"),
            F.sum(F.col("_copies") - 1).cast("long").alias("redelivered"),
            F.count_if(F.col("_redetected")).alias("redetections"),
            F.sum(F.when(F.col("_lag") > late_after_seconds * 1_000_000, F.col("_copies")).otherwise(0))
            .cast("long")
            .alias("late"),
            F.max(F.floor(F.col("_lag") / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"),
        )
    )


def reconcile_events(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Each snapshot id with a deal or a published event, and whether the two agree.

    ``expected`` holds one event per deal, as ``price_drop_events`` gives them. A deal is ``missing`` without
    an event, ``matched`` if an event has its price and ``differs`` if none has; events without a deal are
    ``unexpected``. Redeliveries count once. Rows are first reduced per event and per price, so an id that was
    delivered very often is never gathered in one task.
    """
    events = published.groupBy("snapshot_id", "event_id").agg(
        money(F.min("price_usd")).alias("price_usd"), F.min("published_at").alias("published_at")
    )
    deals = expected.select("snapshot_id", "price_usd", F.lit(True).alias("_deal"))
    by_price = (
        deals.unionByName(events, allowMissingColumns=True)
        .groupBy("snapshot_id", "price_usd")
        .agg(
            F.max("_deal").alias("_deal"),
            F.count("event_id").alias("_events"),
            F.min("published_at").alias("_first"),
        )
    )
    status = (
        F.when(F.col("events") == 0, "missing")
        .when(F.col("expected_price_usd").isNull(), "unexpected")
        .when(F.col("_same_price"), "matched")
        .otherwise("differs")
    )
    return (
        by_price.groupBy("snapshot_id")
        .agg(
            F.max(F.when(F.col("_deal"), F.col("price_usd"))).alias("expected_price_usd"),
            F.sum("_events").alias("events"),
            F.min("_first").alias("first_published_at"),
            F.max(F.col("_deal") & (F.col("_events") > 0)).alias("_same_price"),
        )
        .select("snapshot_id", status.alias("status"), "expected_price_usd", "events", "first_published_at")
    )
