"""Staging: clean raw fares and quotes into valid records on direction-free routes.

A route is an unordered airport pair, held as (smaller code, larger code) in
binary string order, so LAX->JFK and JFK->LAX fall on the same route. Codes are
compared as written. Money becomes ``decimal(18,9)``. Rows that staging drops
can be kept, each with the first rule it breaks, by the quarantine operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import (
    MAX_AMOUNT,
    money,
    route_dest,
    route_origin,
    surrogate_key,
)
from farelens.operators.grouped import grouped_row_number

FARE_GROUP = ["year", "quarter", "route_origin", "route_dest", "carrier"]
FARE_TIES = ["passengers", "distance_miles", "airline_id", "loaded_at"]


def _amount_ok(c: Column) -> Column:
    return (c > 0) & (c < F.lit(float(MAX_AMOUNT))) & ~F.isnan(c)


def _pair_ok(origin: Column, dest: Column) -> Column:
    return origin.isNotNull() & dest.isNotNull() & (origin != dest)


def valid_fare() -> Column:
    """Fare positive, finite and below the bound; passengers positive; two different airports."""
    return (
        _amount_ok(F.col("mkt_fare_usd"))
        & (F.col("passengers") > 0)
        & _pair_ok(F.col("origin"), F.col("dest"))
    )


def valid_snapshot() -> Column:
    """Price positive, finite and below the bound; two different airports."""
    return _amount_ok(F.col("price_usd")) & _pair_ok(F.col("origin"), F.col("dest"))


def fare_reject_reason() -> Column:
    """First staging rule a raw fare breaks, or null when it is valid."""
    fare, pax = F.col("mkt_fare_usd"), F.col("passengers")
    return (
        F.when(fare.isNull() | F.isnan(fare) | (fare <= 0), "fare_invalid")
        .when(fare >= F.lit(float(MAX_AMOUNT)), "fare_too_large")
        .when(pax.isNull() | (pax <= 0), "passengers_invalid")
        .when(F.col("origin").isNull(), "origin_null")
        .when(F.col("dest").isNull(), "dest_null")
        .when(F.col("origin") == F.col("dest"), "same_airport")
    )


def snapshot_reject_reason() -> Column:
    """First staging rule a raw snapshot breaks, or null when it is valid."""
    price = F.col("price_usd")
    return (
        F.when(price.isNull() | F.isnan(price) | (price <= 0), "price_invalid")
        .when(price >= F.lit(float(MAX_AMOUNT)), "price_too_large")
        .when(F.col("origin").isNull(), "origin_null")
        .when(F.col("dest").isNull(), "dest_null")
        .when(F.col("origin") == F.col("dest"), "same_airport")
    )


def clean_fares(raw: DataFrame) -> DataFrame:
    """Valid fares on direction-free routes, without the surrogate key.

    Aggregations over fares need no key, so they start here: the numbering
    behind ``fare_id`` is never computed for them.
    """
    return raw.where(valid_fare()).select(
        "year",
        "quarter",
        route_origin().alias("route_origin"),
        route_dest().alias("route_dest"),
        "airline_id",
        "carrier",
        money("mkt_fare_usd").alias("fare_usd"),
        "passengers",
        "distance_miles",
        "loaded_at",
    )


def stage_fares(raw: DataFrame) -> DataFrame:
    """Valid fare records with a surrogate ``fare_id``.

    Within (year, quarter, route, carrier), records are numbered from 1 by fare,
    passengers, distance, airline id and load stamp, nulls first; ``fare_id``
    hashes the group values and that number. Repeated records stay, each with
    its own id. The number shifts when a cheaper fare arrives, so ``fare_id`` is
    a row label for checks, not a merge key.
    """
    numbered = grouped_row_number(clean_fares(raw), FARE_GROUP, "fare_usd", FARE_TIES)
    return numbered.select(
        surrogate_key(*FARE_GROUP, "row_num").alias("fare_id"),
        "year",
        "quarter",
        "route_origin",
        "route_dest",
        "airline_id",
        "carrier",
        "fare_usd",
        "passengers",
        "distance_miles",
        "loaded_at",
    )


def stage_snapshots(raw: DataFrame) -> DataFrame:
    """Valid price quotes on direction-free routes; nothing is deduplicated."""
    return raw.where(valid_snapshot()).select(
        "snapshot_id",
        "polled_at",
        route_origin().alias("route_origin"),
        route_dest().alias("route_dest"),
        "carrier",
        "cabin_class",
        money("price_usd").alias("price_usd"),
        "seats_remaining",
        "departure_date",
        "days_to_departure",
    )


def quarantine_fares(raw: DataFrame) -> DataFrame:
    """Raw fare rows that staging drops, unchanged, with the first rule broken."""
    return raw.withColumn("reason", fare_reject_reason()).where(F.col("reason").isNotNull())


def quarantine_snapshots(raw: DataFrame) -> DataFrame:
    """Raw snapshot rows that staging drops, unchanged, with the first rule broken."""
    return raw.withColumn("reason", snapshot_reject_reason()).where(F.col("reason").isNotNull())
