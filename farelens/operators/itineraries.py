"""How the price of an itinerary moves from poll to poll.

An itinerary is a route, carrier, cabin and departure date, nulls as values. Its
price at a poll is the lowest one quoted at that instant. Polls follow a fixed
calendar, so an itinerary has a few thousand at most, however many rows repeat them.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import deal_score
from farelens.operators.history import ITINERARY
from farelens.operators.scoring import baseline_lookup


def poll_prices(snapshots: DataFrame) -> DataFrame:
    """One row per itinerary and poll instant, with the lowest price."""
    return snapshots.groupBy(*ITINERARY, "polled_at").agg(F.min("price_usd").alias("price_usd"))


def quote_volatility(snapshots: DataFrame) -> DataFrame:
    """Spread and direction changes of each itinerary's price over its polls.

    A direction change is a move against the last move before it; equal prices
    in between are no move.
    """
    by_time = Window.partitionBy(*ITINERARY).orderBy("polled_at")
    move = F.signum(F.col("price_usd") - F.lag("price_usd").over(by_time))
    moves = poll_prices(snapshots).withColumn("_move", F.when(move != 0, move))
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    turns = moves.withColumn("_turn", F.col("_move") != F.last("_move", ignorenulls=True).over(earlier))
    return turns.groupBy(*ITINERARY).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
        (F.max("price_usd") - F.min("price_usd")).alias("spread_usd"),
        F.count_if("_turn").alias("direction_changes"),
    )


def deal_persistence(scores: DataFrame) -> DataFrame:
    """For each deal quote, how many later polls of its itinerary held the price before it rose.

    ``scores`` are scored quotes, deals or not. ``rose_at`` is the first later poll
    above the deal's price, null if there is none; an equal price holds. Each deal
    meets its itinerary's polls as one ordered array, never as joined rows.
    """
    itinerary = F.struct(*ITINERARY).alias("_itinerary")
    polls = (
        poll_prices(scores)
        .groupBy(itinerary)
        .agg(F.sort_array(F.collect_list(F.struct("polled_at", "price_usd"))).alias("_polls"))
    )
    deals = scores.where("is_deal").select("*", itinerary).join(polls, "_itinerary")
    later = deals.withColumn("_later", F.filter("_polls", lambda p: p["polled_at"] > F.col("polled_at")))
    rises = F.filter("_later", lambda p: p["price_usd"] > F.col("price_usd"))
    return later.withColumn("rose_at", F.get(rises, 0)["polled_at"]).select(
        "snapshot_id",
        "polled_at",
        *ITINERARY,
        "price_usd",
        "deal_score",
        F.size("_later").cast("long").alias("later_polls"),
        F.size(F.filter("_later", lambda p: F.col("rose_at").isNull() | (p["polled_at"] < F.col("rose_at"))))
        .cast("long")
        .alias("held_polls"),
        "rose_at",
    )


def replay_deal_rule(snapshots: DataFrame, baselines: DataFrame, thresholds: Sequence[str]) -> DataFrame:
    """How many alerts each threshold would have raised on recorded quotes, and how well timed.

    An itinerary alerts at its first poll that scores at least the threshold. The alert is well timed if no later
    poll was cheaper. Its gain is its score less that of the last poll, its regret the best score
    from then on less its own. Itineraries without a baseline are left out.
    """
    medians = baseline_lookup(baselines).select(
        F.struct("route_origin", "route_dest", "departure_quarter").alias("_key"), "baseline_median_usd"
    )
    key = F.struct("route_origin", "route_dest", F.quarter("departure_date").cast("long").alias("departure_quarter"))
    score = deal_score("baseline_median_usd", "price_usd")
    polls = poll_prices(snapshots).withColumn("_key", key).join(medians, "_key").withColumn("score", score)
    newest_first = Window.partitionBy(*ITINERARY).orderBy(F.desc("polled_at"))
    followed = polls.where(F.col("score").isNotNull()).select(
        *ITINERARY,
        "polled_at",
        "score",
        F.first("score").over(newest_first).alias("last"),
        F.max("score").over(newest_first).alias("best"),
        (F.min("price_usd").over(newest_first) == F.col("price_usd")).alias("well_timed"),
    )
    levels = [F.lit(Decimal(t)).cast("decimal(3,2)") for t in thresholds]
    alert = F.struct("polled_at", "score", "last", "best", "well_timed")
    alerts = followed.groupBy(*ITINERARY).agg(
        *[F.min(F.when(F.col("score") >= level, alert)).alias(f"_{i}") for i, level in enumerate(levels)]
    )

    def outcome(i: int, level: Column) -> Column:
        found = F.col(f"_{i}")
        count = F.count(found)
        return F.struct(
            level.alias("threshold"),
            F.count("*").alias("itineraries"),
            count.alias("alerts"),
            F.count_if(found["well_timed"]).alias("well_timed"),
            F.try_divide(F.sum(found["score"] - found["last"]).cast("double"), count).alias("mean_gain"),
            F.try_divide(F.sum(found["best"] - found["score"]).cast("double"), count).alias("mean_regret"),
        )

    outcomes = F.array(*[outcome(i, level) for i, level in enumerate(levels)])
    return alerts.agg(outcomes.alias("_outcomes")).select(F.inline("_outcomes"))
