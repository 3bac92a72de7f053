"""Rankings and their human-readable report lines.

Each ranking is an ordered limit, planned as a top-k that keeps only k rows per
partition before the single final merge; ``position`` numbers the k survivors.
Every ordering ends on key columns so the result is fixed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import grouped_thousands, whole_dollars


def _top(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First k rows in ``order`` with a 1-based ``position``."""
    top = df.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("long")
    return top.withColumn("position", pos)


def top_deals(scores: DataFrame, k: int = 20) -> DataFrame:
    """The k quotes furthest below their seasonal median, among quotes with a baseline.

    Not restricted to flagged deals, so negative scores can appear.
    """
    order = [F.col("deal_score").desc(), F.col("snapshot_id").asc(), F.col("price_usd").asc()]
    return _top(scores.where(F.col("baseline_median_usd").isNotNull()), order, k).select(
        "position",
        "snapshot_id",
        "route_origin",
        "route_dest",
        "carrier",
        "departure_date",
        "days_to_departure",
        "price_usd",
        "baseline_median_usd",
        "deal_score",
        "is_deal",
    )


def well_sampled(baselines: DataFrame, min_sample: int = 100) -> DataFrame:
    """Baselines backed by strictly more than ``min_sample`` records."""
    return baselines.where(F.col("sample_size") > min_sample)


def top_baselines(baselines: DataFrame, k: int = 10, min_sample: int = 100) -> DataFrame:
    """The k busiest well-sampled route-quarters by passengers; a route can repeat per quarter."""
    order = [
        F.col("total_passengers").desc(),
        F.col("route_origin").asc_nulls_first(),
        F.col("route_dest").asc_nulls_first(),
        F.col("quarter_bucket").asc_nulls_first(),
    ]
    return _top(well_sampled(baselines, min_sample), order, k).select(
        "position",
        "route_origin",
        "route_dest",
        "quarter_bucket",
        "median_fare_usd",
        "p25_fare_usd",
        "p75_fare_usd",
        "sample_size",
        "total_passengers",
    )


def route_volumes(baselines: DataFrame, min_sample: int = 100) -> DataFrame:
    """Per route, passengers over its well-sampled quarters and a representative median.

    The representative is the median of the lowest kept quarter, a null quarter
    counting as lowest.
    """
    first_quarter = F.min(
        F.struct(
            F.col("quarter_bucket").isNotNull().alias("known"),
            F.col("quarter_bucket").alias("q"),
            F.col("median_fare_usd").alias("m"),
        )
    )
    return (
        well_sampled(baselines, min_sample)
        .groupBy("route_origin", "route_dest")
        .agg(
            first_quarter.getField("m").alias("median_fare_usd"),
            F.sum("total_passengers").cast("long").alias("total_passengers"),
            F.count(F.lit(1)).alias("quarters"),
        )
    )


def top_routes(baselines: DataFrame, k: int = 10, min_sample: int = 100) -> DataFrame:
    """The k routes with most passengers over their well-sampled quarters."""
    order = [
        F.col("total_passengers").desc(),
        F.col("route_origin").asc(),
        F.col("route_dest").asc(),
    ]
    return _top(route_volumes(baselines, min_sample), order, k).select(
        "position", "route_origin", "route_dest", "median_fare_usd", "total_passengers", "quarters"
    )


def _text(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def deal_report(top: DataFrame) -> DataFrame:
    """Report lines for top deals: route label, whole dollars, percent score, deal marker."""
    score = F.concat(F.round(F.col("deal_score") * 100, 1).cast("string"), F.lit("%"))
    return top.select(
        "position",
        F.concat_ws("-", "route_origin", "route_dest").alias("route"),
        _text("carrier").alias("carrier"),
        _text("departure_date").alias("departs"),
        _text("days_to_departure").alias("days_out"),
        F.coalesce(whole_dollars("price_usd"), F.lit("")).alias("price"),
        F.coalesce(whole_dollars("baseline_median_usd"), F.lit("")).alias("baseline"),
        F.coalesce(score, F.lit("")).alias("score"),
        F.when(F.col("is_deal"), F.lit("✓ DEAL")).otherwise(F.lit("")).alias("deal"),
    )


def baseline_report(top: DataFrame) -> DataFrame:
    """Report lines for top baselines: route and quarter labels, dollars, grouped counts."""
    return top.select(
        "position",
        F.concat_ws("-", "route_origin", "route_dest").alias("route"),
        F.concat(F.lit("Q"), _text("quarter_bucket")).alias("quarter"),
        whole_dollars("median_fare_usd").alias("median"),
        whole_dollars("p25_fare_usd").alias("p25"),
        whole_dollars("p75_fare_usd").alias("p75"),
        grouped_thousands("sample_size").alias("samples"),
        grouped_thousands("total_passengers").alias("passengers"),
    )
