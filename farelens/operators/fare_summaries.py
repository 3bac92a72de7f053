"""Yearly fare summaries that merge into baselines of any span of years.

A summary holds a route's fares of one year and quarter as a quantile sketch with their exact count and passengers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators.baselines import QUARTILES, ROUTE

# Ranks of a sketch this wide are off by about 0.15% of the fares; up to that many fares they are exact.
SKETCH_WIDTH = 2_000
SUMMARY = (
    "route_origin string, route_dest string, quarter_bucket bigint, fares binary, sample_size bigint, "
    "total_passengers bigint, year bigint"
)
GROUP = [*ROUTE, "quarter_bucket"]


def summarise_fares(fares: DataFrame) -> DataFrame:
    """One summary per year, route and quarter; fares without a year are left out."""
    # Whole billionths of a dollar, as which every staged fare is exact.
    billionths = (F.col("fare_usd") * F.lit(10**9)).cast("long")
    return (
        fares.where(F.col("year").isNotNull())
        .groupBy(*ROUTE, F.col("quarter").alias("quarter_bucket"), "year")
        .agg(
            F.kll_sketch_agg_bigint(billionths, SKETCH_WIDTH).alias("fares"),
            F.count("*").alias("sample_size"),
            F.sum("passengers").cast("long").alias("total_passengers"),
        )
        .select(*GROUP, "fares", "sample_size", "total_passengers", "year")
    )


def rolling_baselines(summaries: DataFrame, years: int = 3) -> DataFrame:
    """Baselines over the latest ``years`` years as of each year that has fares.

    Counts are exact. Each quartile is a fare of the group whose rank is off by well under 1% of them.
    """
    known = summaries.select(F.col("year").alias("through_year")).distinct()
    covered = summaries.withColumn("through_year", F.explode(F.sequence("year", F.col("year") + (years - 1))))
    merged = (
        covered.join(known, "through_year", "left_semi")
        .groupBy("through_year", *GROUP)
        .agg(
            F.kll_merge_agg_bigint("fares", SKETCH_WIDTH).alias("fares"),
            F.sum("sample_size").alias("sample_size"),
            F.sum("total_passengers").alias("total_passengers"),
        )
    )

    def at(share: str) -> Column:
        billionths = F.kll_sketch_get_quantile_bigint("fares", F.lit(float(share)))
        return (billionths.cast("decimal(20,0)") * F.lit(Decimal("0.000000001"))).cast("decimal(18,9)")

    quartiles = [at(share).alias(name) for name, share in QUARTILES.items()]
    return merged.select("through_year", *GROUP, *quartiles, "sample_size", "total_passengers")
