"""A price index of air fares that compares like with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.baselines import ROUTE

PERIOD = ["year", "quarter"]


def fare_index(fares: DataFrame) -> DataFrame:
    """Chained Fisher index of fares per year and quarter, 100 in the first.

    A market is a carrier on a route, with its passengers as quantity and their mean fare as price. Only markets
    sold in both of two successive periods are compared, so new and dropped markets change nothing. A period
    without any keeps the index as it is. Fares without a year or quarter are left out.
    """
    dated = fares.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    paid = F.sum(F.col("fare_usd") * F.col("passengers")).cast("double")
    markets = dated.groupBy(*PERIOD, *ROUTE, "carrier").agg(F.sum("passengers").cast("double").alias("q1"), paid.alias("_paid"))
    # One row per period: a few for each year of fares.
    numbered = dated.select(*PERIOD).distinct().withColumn("_n", F.row_number().over(Window.orderBy(*PERIOD)))
    by_time = Window.partitionBy(*ROUTE, "carrier").orderBy("_n")
    follows = F.lag("_n").over(by_time) == F.col("_n") - 1
    priced = markets.join(numbered, PERIOD).withColumn("p1", F.col("_paid") / F.col("q1"))
    pairs = priced.select(
        "_n", "p1", "q1", *[F.when(follows, F.lag(f"{c}1").over(by_time)).alias(f"{c}0") for c in ("p", "q")]
    ).where("q0 IS NOT NULL")
    at_old_quantities = F.sum(F.expr("p1 * q0")) / F.sum(F.expr("p0 * q0"))
    at_new_quantities = F.sum(F.expr("p1 * q1")) / F.sum(F.expr("p0 * q1"))
    ratios = pairs.groupBy("_n").agg(
        F.count("*").alias("matched_markets"), F.sqrt(at_old_quantities * at_new_quantities).alias("price_ratio")
    )
    so_far = Window.orderBy("_n").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.exp(F.sum(F.coalesce(F.ln("price_ratio"), F.lit(0.0))).over(so_far))
    return numbered.join(ratios, "_n", "left").select(
        *PERIOD,
        F.coalesce("matched_markets", F.lit(0)).alias("matched_markets"),
        "price_ratio",
        (100 * growth).alias("fare_index"),
    )
