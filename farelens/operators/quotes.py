"""Observed quotes into snapshot form, and the insert-only merge into the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import lead_days, utc_iso_instant

SNAPSHOT_RAW_COLUMNS = [
    "snapshot_id",
    "polled_at",
    "origin",
    "dest",
    "carrier",
    "cabin_class",
    "price_usd",
    "seats_remaining",
    "departure_date",
    "days_to_departure",
]


def snapshot_id(origin, dest, carrier, departure_date, polled_at):
    """``origin-dest-carrier-departure_date-polled_at``; null when any part is null."""
    parts = [origin, dest, carrier, departure_date.cast("string"), utc_iso_instant(polled_at)]
    any_null = parts[0].isNull()
    for p in parts[1:]:
        any_null = any_null | p.isNull()
    return F.when(~any_null, F.concat_ws("-", *parts))


def conform_quotes(observed: DataFrame, as_of) -> DataFrame:
    """Observed quotes as raw snapshots: poll time, default cabin, lead time and id.

    A missing poll time becomes ``as_of``; a missing cabin becomes ``economy``;
    a supplied snapshot id is kept as written. No row is filtered.
    """
    polled = F.coalesce(F.col("polled_at"), F.lit(as_of).cast("timestamp"))
    out = observed.withColumn("polled_at", polled)
    generated = snapshot_id(
        F.col("origin"), F.col("dest"), F.col("carrier"), F.col("departure_date"), F.col("polled_at")
    )
    return out.select(
        "observation_id",
        F.coalesce(F.col("snapshot_id"), generated).alias("snapshot_id"),
        "polled_at",
        "origin",
        "dest",
        "carrier",
        F.coalesce(F.col("cabin_class"), F.lit("economy")).alias("cabin_class"),
        "price_usd",
        "seats_remaining",
        "departure_date",
        lead_days("departure_date", "polled_at").alias("days_to_departure"),
    )


def unseen_quotes(snapshots: DataFrame, conformed: DataFrame) -> DataFrame:
    """Conformed quotes whose id is absent from the snapshots: one per id, smallest observation.

    Ids compare as exact text; quotes without an id are never inserted.
    """
    first = (
        conformed.where(F.col("snapshot_id").isNotNull())
        .groupBy("snapshot_id")
        .agg(F.min(F.struct("observation_id", *SNAPSHOT_RAW_COLUMNS[1:])).alias("q"))
        .select("snapshot_id", *[f"q.{c}" for c in SNAPSHOT_RAW_COLUMNS[1:]])
    )
    known = snapshots.select("snapshot_id").where(F.col("snapshot_id").isNotNull())
    return first.join(known, "snapshot_id", "left_anti")


def merge_quotes(snapshots: DataFrame, conformed: DataFrame) -> DataFrame:
    """The snapshot table after an insert-only merge: every old row plus unseen ids."""
    return snapshots.select(*SNAPSHOT_RAW_COLUMNS).unionByName(
        unseen_quotes(snapshots, conformed).select(*SNAPSHOT_RAW_COLUMNS)
    )
