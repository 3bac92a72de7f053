"""What a route can be booked for now: its cheapest current offer and the prices before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import utc_date
from farelens.operators.baselines import ROUTE
from farelens.operators.history import ITINERARY, QUOTE_ORDER
from farelens.operators.scoring import SNAPSHOT_COLUMNS, deal_scores


def cheapest_offers(snapshots: DataFrame, on: dt.date) -> DataFrame:
    """One staged quote per route, with ``offers``: the cheapest of its itineraries' latest quotes.

    An itinerary is on offer if it departs on the day ``on`` or later. Equal prices go to the earlier
    departure, then to the smaller id, carrier and cabin, nulls first. Both choices are extremes over
    structs, which combine before the shuffle, so a busy route is never gathered.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c not in {*ITINERARY, *QUOTE_ORDER}]
    latest = snapshots.where(F.col("departure_date") >= F.lit(on)).groupBy(*ITINERARY).agg(
        F.max(F.struct(*QUOTE_ORDER, *rest)).alias("quote")
    )
    offers = latest.select(*ITINERARY, "quote.*")
    order = ["price_usd", "departure_date", "snapshot_id", "carrier", "cabin_class", "polled_at", *rest]
    return offers.groupBy(*ROUTE).agg(F.count("*").alias("offers"), F.min(F.struct(*order)).alias("offer")).select(
        *ROUTE, "offers", "offer.*"
    )


def daily_lows(snapshots: DataFrame) -> DataFrame:
    """``price_history`` per route: each UTC poll day with the lowest price quoted, oldest first."""
    days = snapshots.groupBy(*ROUTE, utc_date("polled_at").alias("poll_date")).agg(F.min("price_usd").alias("low_price_usd"))
    entry = F.struct("poll_date", "low_price_usd")
    return days.groupBy(*ROUTE).agg(F.sort_array(F.collect_list(entry)).alias("price_history"))


def route_offers(snapshots: DataFrame, baselines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each route on offer at ``as_of`` with its cheapest offer, that offer's deal score, and its price history."""
    seen = snapshots.where(F.col("polled_at") <= F.lit(as_of))
    offers = cheapest_offers(seen, as_of.astimezone(dt.timezone.utc).date())
    # Only the chosen quotes are scored.
    scored = deal_scores(offers.drop("offers"), baselines)
    return scored.join(offers.select(*ROUTE, "offers"), ROUTE).join(daily_lows(seen), ROUTE).select(
        *ROUTE, "offers", "snapshot_id", "carrier", "cabin_class", "departure_date", "price_usd", "baseline_median_usd",
        "deal_score", "is_deal", "price_history",
    )
