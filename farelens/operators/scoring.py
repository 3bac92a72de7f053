"""Deal scoring: each staged quote against its route's baseline for the departure quarter.

deal_score = (median - price) / median as an exact decimal rounded half-up to nine
places, so the inclusive threshold comparison is exact. The join is a left outer
equi-join on route and quarter; it preserves the quote count because baselines
hold one row per key. Adaptive execution turns it into a broadcast join once
the materialised baselines are known to be small. Otherwise both sides are shuffled
for the join, on one combined key, so that it can split the hot route's partition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C

SNAPSHOT_COLUMNS = [
    "snapshot_id",
    "polled_at",
    "route_origin",
    "route_dest",
    "carrier",
    "cabin_class",
    "price_usd",
    "seats_remaining",
    "departure_date",
    "days_to_departure",
]

SCORE_COLUMNS = [
    *SNAPSHOT_COLUMNS,
    "departure_quarter",
    "baseline_median_usd",
    "baseline_p25_usd",
    "baseline_p75_usd",
    "baseline_sample_size",
    "deal_score",
    "is_deal",
]

DEFAULT_THRESHOLD = "0.15"


def baseline_lookup(baselines: DataFrame) -> DataFrame:
    """The baseline columns a quote needs, keyed by route and quarter."""
    return baselines.select(
        "route_origin",
        "route_dest",
        F.col("quarter_bucket").alias("departure_quarter"),
        F.col("median_fare_usd").alias("baseline_median_usd"),
        F.col("p25_fare_usd").alias("baseline_p25_usd"),
        F.col("p75_fare_usd").alias("baseline_p75_usd"),
        F.col("sample_size").alias("baseline_sample_size"),
    ).where(F.col("departure_quarter").isNotNull())


def deal_scores(
    snapshots: DataFrame, baselines: DataFrame, threshold: str | Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score every staged quote; quotes without a baseline keep null scores.

    Year, carrier and cabin play no part in the match; a null departure date
    finds no baseline.
    """
    quotes = snapshots.withColumn(
        "departure_quarter", F.quarter("departure_date").cast("long")
    )
    keys = ["route_origin", "route_dest", "departure_quarter"]
    lookup = baseline_lookup(baselines)
    # Freshly aggregated baselines are already partitioned by these columns and would
    # join without a shuffle, which leaves a hot route whole. The combined key needs one.
    matching = F.struct(*[quotes[k] for k in keys]) == F.struct(*[lookup[k] for k in keys])
    joined = quotes.join(lookup, matching, "left").drop(*[lookup[k] for k in keys])
    score = C.deal_score("baseline_median_usd", "price_usd")
    return (
        joined.withColumn("deal_score", score)
        .withColumn("is_deal", C.deal_flag("deal_score", threshold))
        .select(*SCORE_COLUMNS)
    )


def expected_fares(scores: DataFrame) -> DataFrame:
    """Add the fare expected from the baseline, booking window and departure weekday.

    The lead time is recomputed from the dates (UTC poll date to departure); the
    factors and expected fare are null when it is negative or null, or when the
    median is null.
    """
    lead = C.lead_days("departure_date", "polled_at")
    has = F.col("lead_days").isNotNull() & (F.col("lead_days") >= 0) & F.col(
        "baseline_median_usd"
    ).isNotNull()
    out = scores.withColumn("lead_days", lead)
    out = out.withColumn("window_factor", F.when(has, C.window_factor("lead_days")))
    out = out.withColumn("weekend_factor", F.when(has, C.weekend_factor("departure_date")))
    out = out.withColumn(
        "expected_fare_usd",
        F.when(has, C.expected_fare("baseline_median_usd", "window_factor", "weekend_factor")),
    )
    return out.select(
        "snapshot_id",
        "route_origin",
        "route_dest",
        "carrier",
        "departure_date",
        "polled_at",
        "price_usd",
        "baseline_median_usd",
        "lead_days",
        "window_factor",
        "weekend_factor",
        "expected_fare_usd",
    )


def price_anomalies(scores: DataFrame, k: str | float = "1.5") -> DataFrame:
    """Quotes priced outside [p25 - k*IQR, p75 + k*IQR] of their baseline, exact decimals.

    A price on a fence is not an anomaly. Repeated rows each appear.
    """
    kk = F.lit(Decimal(str(k)))
    iqr = F.col("baseline_p75_usd") - F.col("baseline_p25_usd")
    lower = F.col("baseline_p25_usd") - kk * iqr
    upper = F.col("baseline_p75_usd") + kk * iqr
    direction = F.when(F.col("price_usd") < lower, "low").when(F.col("price_usd") > upper, "high")
    return (
        scores.where(F.col("baseline_p25_usd").isNotNull() & F.col("baseline_p75_usd").isNotNull())
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .select(
            "snapshot_id",
            "polled_at",
            "route_origin",
            "route_dest",
            "carrier",
            "cabin_class",
            "departure_quarter",
            "price_usd",
            lower.cast("decimal(20,9)").alias("lower_fence"),
            upper.cast("decimal(20,9)").alias("upper_fence"),
            "direction",
        )
    )
