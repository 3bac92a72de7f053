"""Price and baseline history: previous prices, latest prices, Type 2 baseline history,
rebuild-over-rebuild changes, and as-of scoring against recorded baseline versions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import MICROS_PER_DAY, deal_flag, deal_score

ITINERARY = ["route_origin", "route_dest", "carrier", "cabin_class", "departure_date"]
QUOTE_ORDER = ["polled_at", "snapshot_id", "price_usd"]
TRACKED = [
    "p25_fare_usd",
    "median_fare_usd",
    "p75_fare_usd",
    "sample_size",
    "total_passengers",
    "earliest_year",
    "latest_year",
]


def price_history(snapshots: DataFrame) -> DataFrame:
    """Each staged quote with its place and the previous price of the same itinerary.

    An itinerary is (route, carrier, cabin as written, departure date), nulls as
    values; quotes are ordered by poll time, then id, then price.
    """
    w = Window.partitionBy(*ITINERARY).orderBy(*[F.col(c).asc_nulls_first() for c in QUOTE_ORDER])
    prev = F.lag("price_usd").over(w)
    return snapshots.select(
        "snapshot_id",
        "polled_at",
        *ITINERARY[:4],
        "departure_date",
        F.row_number().over(w).cast("long").alias("seq"),
        "price_usd",
        prev.alias("prev_price_usd"),
        (F.col("price_usd") - prev).alias("price_change"),
    )


def price_drops(history: DataFrame, min_drop: str | Decimal = "0.10") -> DataFrame:
    """Quotes at least ``min_drop`` cheaper than the itinerary's previous quote.

    drop_share = (previous - price) / previous, exact, rounded half-up to nine places.
    """
    share = F.round(
        F.try_divide(F.col("prev_price_usd") - F.col("price_usd"), F.col("prev_price_usd")), 9
    )
    return (
        history.where(F.col("prev_price_usd").isNotNull())
        .withColumn("drop_share", share)
        .where(F.col("drop_share") >= F.lit(Decimal(str(min_drop))))
        .select(
            "snapshot_id",
            "polled_at",
            "route_origin",
            "route_dest",
            "carrier",
            "cabin_class",
            "departure_date",
            "prev_price_usd",
            "price_usd",
            "drop_share",
        )
    )


def current_prices(snapshots: DataFrame) -> DataFrame:
    """Latest quote per itinerary by poll time (then id, then price), with count and low.

    A maximum over a struct led by the order columns, so it combines map-side;
    late-arriving rows count by their poll time. Among rows equal on all order
    columns, a known seat count wins over a missing one, then the larger count.
    """
    latest = F.max(
        F.struct(
            *QUOTE_ORDER,
            F.col("seats_remaining").isNotNull().alias("_has_seats"),
            "seats_remaining",
        )
    )
    agg = snapshots.groupBy(*ITINERARY).agg(
        latest.alias("l"),
        F.count(F.lit(1)).alias("quotes"),
        F.min("price_usd").alias("min_price_usd"),
    )
    return agg.select(
        *ITINERARY,
        "l.snapshot_id",
        "l.polled_at",
        "l.price_usd",
        "l.seats_remaining",
        "quotes",
        "min_price_usd",
    )


def distinct_captures(versions: DataFrame) -> DataFrame:
    """One row per (baseline_id, captured_at); captures recorded twice carry equal values."""
    pick = F.min(F.struct("route_origin", "route_dest", "quarter_bucket", *TRACKED))
    return (
        versions.groupBy("baseline_id", "captured_at")
        .agg(pick.alias("v"))
        .select("baseline_id", "captured_at", "v.*")
    )


def baseline_history(versions: DataFrame) -> DataFrame:
    """Type 2 history: a row per run of unchanged tracked values, with validity bounds.

    A capture starts a row when its tracked values differ, null-safely, from
    the baseline's previous capture; absences from a rebuild do not end a row.
    valid_to is the next row's valid_from, null for the current row.
    """
    return _history_from_captures(distinct_captures(versions))


HISTORY_COLUMNS = [
    "baseline_id",
    "route_origin",
    "route_dest",
    "quarter_bucket",
    *TRACKED,
    "valid_from",
    "valid_to",
    "is_current",
]


def _history_from_captures(caps: DataFrame) -> DataFrame:
    caps = caps.withColumn("_vals", F.struct(*TRACKED))
    by_time = Window.partitionBy("baseline_id").orderBy("captured_at")
    prev = F.lag("_vals").over(by_time)
    starts = caps.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_vals").eqNullSafe(F.col("_prev"))
    )
    nxt = F.lead("captured_at").over(by_time)
    return starts.select(
        "baseline_id",
        "route_origin",
        "route_dest",
        "quarter_bucket",
        *TRACKED,
        F.col("captured_at").alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_baseline_history(history: DataFrame | None, versions: DataFrame) -> DataFrame:
    """The history table after merging recorded versions into it, late ones included.

    A baseline is redone when one of its captures disagrees with the row in force
    at that instant, or has none: newer values, new baselines, and captures that
    arrive late. All others keep their rows as they are, so merging the same
    versions again changes nothing. The result equals a full rebuild as long as
    ``versions`` holds all captures of a baseline with a late one; captures left out
    are known only by the rows they started.
    """
    caps = distinct_captures(versions)
    if history is None:
        return _history_from_captures(caps).select(*HISTORY_COLUMNS)
    held = history.select(
        F.col("baseline_id").alias("_id"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.struct(*TRACKED).alias("_held"),
    )
    in_force = (
        (F.col("baseline_id") == F.col("_id"))
        & (F.col("captured_at") >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col("captured_at") < F.col("_to")))
    )
    touched = (
        caps.join(held, in_force, "left")
        .where(F.col("_from").isNull() | ~F.struct(*TRACKED).eqNullSafe(F.col("_held")))
        .select("baseline_id")
        .distinct()
    )
    starts = history.withColumnRenamed("valid_from", "captured_at").select(*caps.columns)
    redone = distinct_captures(starts.unionByName(caps).join(touched, "baseline_id", "left_semi"))
    return (
        history.join(touched, "baseline_id", "left_anti")
        .select(*HISTORY_COLUMNS)
        .unionByName(_history_from_captures(redone).select(*HISTORY_COLUMNS))
    )


def baseline_changes(versions: DataFrame) -> DataFrame:
    """Per rebuild: baselines present, added, changed, unchanged, and removed since the last.

    Rebuilds are the distinct capture instants; each capture is matched with the
    same baseline in the previous rebuild through an equi-join on the rebuild
    number, so no baseline's full history is ever gathered in one place.
    """
    caps = distinct_captures(versions).withColumn("_vals", F.struct(*TRACKED))
    rebuilds = (
        caps.select("captured_at")
        .distinct()
        .withColumn("_idx", F.row_number().over(Window.orderBy("captured_at")))
    )
    numbered = caps.join(rebuilds, "captured_at").select("baseline_id", "_idx", "_vals")
    prev = numbered.select(
        "baseline_id", (F.col("_idx") + 1).alias("_idx"), F.col("_vals").alias("_prev")
    )
    pairs = numbered.join(prev, ["baseline_id", "_idx"], "full_outer")
    status = (
        F.when(F.col("_vals").isNull(), "removed")
        .when(F.col("_prev").isNull(), "added")
        .when(F.col("_vals").eqNullSafe(F.col("_prev")), "unchanged")
        .otherwise("changed")
    )
    counts = pairs.withColumn("_status", status).groupBy("_idx").agg(
        F.count_if(F.col("_vals").isNotNull()).alias("baselines"),
        F.count_if(F.col("_status") == "added").alias("added"),
        F.count_if(F.col("_status") == "changed").alias("changed"),
        F.count_if(F.col("_status") == "unchanged").alias("unchanged"),
        F.count_if(F.col("_status") == "removed").alias("removed"),
    )
    return rebuilds.join(counts, "_idx", "left").select(
        "captured_at",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["baselines", "added", "changed", "unchanged", "removed"]
        ],
    )


def version_intervals(versions: DataFrame) -> DataFrame:
    """Recorded baselines as validity intervals [valid_from, valid_to) per route and quarter."""
    caps = distinct_captures(versions)
    w = Window.partitionBy("route_origin", "route_dest", "quarter_bucket").orderBy("captured_at")
    return caps.select(
        "route_origin",
        "route_dest",
        F.col("quarter_bucket").alias("departure_quarter"),
        F.col("captured_at").alias("baseline_captured_at"),
        F.lead("captured_at").over(w).alias("_valid_to"),
        F.col("median_fare_usd").cast("decimal(18,9)").alias("baseline_median_usd"),
        F.col("p25_fare_usd").cast("decimal(18,9)").alias("baseline_p25_usd"),
        F.col("p75_fare_usd").cast("decimal(18,9)").alias("baseline_p75_usd"),
        F.col("sample_size").alias("baseline_sample_size"),
    )


def _slice(instant: str, days: int) -> Column:
    """The number of the time slice of so many days that holds an instant."""
    return F.floor(F.unix_micros(F.col(instant)) / F.lit(days * MICROS_PER_DAY))


def score_as_of(
    snapshots: DataFrame, versions: DataFrame, threshold: str | Decimal = "0.15", slice_days: int = 30
) -> DataFrame:
    """Score each staged quote against the baseline version in force when it was polled.

    The version in force has the same route and departure quarter and the latest
    capture at or before the poll. Versions become non-overlapping intervals, so a
    quote has one match at most. An interval is repeated for each time slice that it reaches into, up
    to the last poll, and the slice is part of the join key. A quote thus meets only versions that
    were in force around its poll, however long the history is.
    """
    quotes = snapshots.withColumns(
        {"departure_quarter": F.quarter("departure_date").cast("long"), "_slice": _slice("polled_at", slice_days)}
    )
    last = snapshots.select(F.max(_slice("polled_at", slice_days))).scalar()
    first = _slice("baseline_captured_at", slice_days)
    iv = (
        version_intervals(versions)
        .withColumn("_until", F.least(_slice("_valid_to", slice_days), last))
        .where(first <= F.col("_until"))
        .withColumn("_slice", F.explode(F.sequence(first, "_until")))
    )
    q, v = quotes.alias("q"), iv.alias("v")
    cond = [
        F.col("q.route_origin") == F.col("v.route_origin"),
        F.col("q.route_dest") == F.col("v.route_dest"),
        F.col("q.departure_quarter") == F.col("v.departure_quarter"),
        F.col("q._slice") == F.col("v._slice"),
        F.col("v.baseline_captured_at") <= F.col("q.polled_at"),
        F.col("v._valid_to").isNull() | (F.col("q.polled_at") < F.col("v._valid_to")),
    ]
    joined = q.join(v, cond, "left")
    out = joined.select(
        "q.snapshot_id",
        "q.polled_at",
        "q.route_origin",
        "q.route_dest",
        "q.carrier",
        "q.cabin_class",
        "q.price_usd",
        "q.departure_quarter",
        "v.baseline_captured_at",
        "v.baseline_median_usd",
        "v.baseline_p25_usd",
        "v.baseline_p75_usd",
        "v.baseline_sample_size",
    )
    return out.withColumn("deal_score", deal_score("baseline_median_usd", "price_usd")).withColumn(
        "is_deal", deal_flag("deal_score", threshold)
    )
