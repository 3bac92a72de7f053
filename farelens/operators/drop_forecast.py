"""Buy now or wait: how likely a watched itinerary gets cheaper within a week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import lead_days, window_factor
from farelens.operators.history import ITINERARY
from farelens.operators.itineraries import poll_prices

WEEK = 168 * 3_600_000_000  # in microseconds
STEPS = 4  # steps of about 10% that a price is told apart from its usual level, either way
CELLS = 2 * (2 * STEPS + 1)
PRIOR_POLLS = 10  # polls by which the overall share counts in each cell


def forecast_price_drops(snapshots: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each poll from ``cutoff`` on, whether a lower price followed within a week, and how likely that was.

    Prices rise as departure nears, so each is first divided by its booking-window factor. A poll then falls
    into a cell by how far its price is from the itinerary's mean so far, and whether it is the lowest
    of the last week. The forecast is the cell's share of drops among polls whose week had ended before
    ``cutoff``, drawn towards the share of all cells; 0.5 if there are none.
    ``drops`` is null for polls that no other followed within a week.
    """
    instant = F.unix_micros("polled_at")
    by_time = Window.partitionBy(*ITINERARY).orderBy(instant)
    so_far, last_week = by_time.rangeBetween(Window.unboundedPreceding, 0), by_time.rangeBetween(-WEEK, 0)
    next_week = by_time.rangeBetween(1, WEEK)
    lead = F.greatest(lead_days("departure_date", "polled_at"), F.lit(0))
    level = F.ln(F.col("price_usd").cast("double") / F.coalesce(window_factor(lead), F.lit(1)).cast("double"))
    away = F.round(10 * (F.col("_level") - F.avg("_level").over(so_far)))
    step = F.greatest(F.least(away, F.lit(STEPS)), F.lit(-STEPS)) + STEPS
    is_low = (F.col("price_usd") <= F.min("price_usd").over(last_week)).cast("long")
    polls = (
        poll_prices(snapshots)
        .withColumn("_level", level)
        .withColumn("_cell", 2 * step.cast("long") + is_low)
        .withColumn("drops", F.min("price_usd").over(next_week) < F.col("price_usd"))
    )
    start = F.lit(cutoff).cast("timestamp")
    known = polls.where((instant < F.unix_micros(start) - WEEK) & F.col("drops").isNotNull())
    counts = known.groupBy("_cell").agg(F.count("*").alias("_polls"), F.count_if("drops").alias("_drops"))
    every_cell = snapshots.sparkSession.range(CELLS).withColumnRenamed("id", "_cell")
    all_cells = Window.partitionBy()
    overall = F.try_divide(F.sum("_drops").over(all_cells), F.sum("_polls").over(all_cells))
    learned = (
        every_cell.join(counts, "_cell", "left")
        .na.fill(0)
        .withColumn("_overall", F.coalesce(overall, F.lit(0.5)))
        .select(
            "_cell",
            ((F.col("_drops") + PRIOR_POLLS * F.col("_overall")) / (F.col("_polls") + PRIOR_POLLS)).alias("drop_probability"),
        )
    )
    asked = polls.where(F.col("polled_at") >= start).join(learned, "_cell")
    return asked.select(*ITINERARY, "polled_at", "price_usd", "drops", "drop_probability")
