"""Daily figures on polling, data quality and deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import utc_date

POLL_HOURS = 6
COUNTS = ["polls", "snapshots", "rejected", "scored", "unscored", "deals"]


def daily_metrics(raw: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per UTC date from the first poll to the last, dates without rows included.

    ``raw`` are quotes as polled, ``scores`` the valid ones scored. ``polls`` counts the
    day's six-hour windows with a row, of which a full day has four; ``rejected`` rows
    are those that staging drops. Rows without a poll time belong to no date. Rows are
    first summed per window and per route, so a busy day is never gathered in one task.
    """
    day = utc_date("polled_at").alias("metric_date")
    window = F.floor(F.unix_micros("polled_at") / F.lit(POLL_HOURS * 3600 * 1_000_000)).alias("_window")
    polled = (
        raw.where(F.col("polled_at").isNotNull())
        .groupBy(day, window)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("metric_date")
        .agg(F.count(F.lit(1)).alias("polls"), F.sum("_rows").alias("snapshots"))
    )
    quoted = (
        scores.groupBy(day, "route_origin", "route_dest")
        .agg(
            F.count("deal_score").alias("_scored"),
            F.count_if(F.col("deal_score").isNull()).alias("_unscored"),
            F.count_if("is_deal").alias("_deals"),
        )
        .groupBy("metric_date")
        .agg(
            F.sum("_scored").alias("scored"),
            F.sum("_unscored").alias("unscored"),
            F.sum("_deals").alias("deals"),
            F.count(F.lit(1)).alias("routes"),
        )
    )
    dates = raw.agg(F.min(day).alias("_first"), F.max(day).alias("_last")).select(
        F.explode(F.sequence("_first", "_last")).alias("metric_date")
    )
    days = dates.join(polled, "metric_date", "left").join(quoted, "metric_date", "left").na.fill(0)
    return days.withColumn("rejected", F.col("snapshots") - F.col("scored") - F.col("unscored")).select(
        "metric_date",
        *COUNTS,
        F.try_divide(F.col("deals").cast("double"), F.col("scored").cast("double")).alias("deal_rate"),
        "routes",
    )
