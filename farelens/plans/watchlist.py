"""Jobs over the polled quotes of watched itineraries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import drop_forecast, itineraries, scoring, staging
from farelens.plans import core
from farelens.sources.tables import read_table


def watched_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes of watched itineraries on direction-free routes."""
    return staging.stage_snapshots(read_table(spark, root, "watchlist_snapshots"))


def quote_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How far and how often the price of each watched itinerary swings."""
    return itineraries.quote_volatility(watched_quotes(spark, root))


def deal_persistence(spark: SparkSession, root: str) -> DataFrame:
    """How long the price of each deal on the watchlist lasted."""
    return itineraries.deal_persistence(scoring.deal_scores(watched_quotes(spark, root), core.baselines_exact(spark, root)))


# Thresholds around the one in use, 0.15.
DEFAULT_THRESHOLDS = ["0.05", "0.10", "0.15", "0.20", "0.25", "0.30"]


def replay_deal_rule(spark: SparkSession, root: str, thresholds: list[str] | None = None) -> DataFrame:
    """Alerts that each threshold of the deal rule would have raised on watched itineraries."""
    return itineraries.replay_deal_rule(
        watched_quotes(spark, root), core.baselines_exact(spark, root), thresholds or DEFAULT_THRESHOLDS
    )


DEFAULT_CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def forecast_price_drops(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """How likely a lower price is within a week of each poll from ``cutoff`` on, learned from earlier polls."""
    return drop_forecast.forecast_price_drops(watched_quotes(spark, root), cutoff)
