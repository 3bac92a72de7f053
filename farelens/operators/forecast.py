"""Next-quarter median fare forecast per route from its quarterly series.

The series is the exact median per (route, year, quarter). Each route gets a
least-squares trend over its quarter index and a seasonal factor for the target
quarter (the mean ratio of observed medians to the trend in that quarter).
Both come from sums that combine map-side, so no route's series is ever
gathered in one place; every route is fitted in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE = ["route_origin", "route_dest"]


# Year the quarter index counts from; keeps the least-squares sums well conditioned.
INDEX_ORIGIN_YEAR = 2000


def quarter_index(year: str = "year", quarter: str = "quarter"):
    """Quarters since the start of the origin year: consecutive quarters differ by one."""
    return (F.col(year) - INDEX_ORIGIN_YEAR) * 4 + F.col(quarter) - 1


def fare_forecast(yearly: DataFrame) -> DataFrame:
    """Forecast the median fare of each route's next quarter after its last observed one.

    ``yearly`` holds one row per (route, year, quarter) with ``median_fare_usd``
    (as from ``fare_quartiles``); rows with a null year or quarter are
    skipped. With one observed quarter the trend is flat; a target quarter
    never observed gets a seasonal factor of 1.
    """
    pts = yearly.where(F.col("year").isNotNull() & F.col("quarter").isNotNull()).select(
        *ROUTE,
        quarter_index().cast("double").alias("t"),
        F.col("quarter"),
        F.col("median_fare_usd").cast("double").alias("y"),
    )
    fit = pts.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
        F.max_by("y", "t").alias("last_median"),
    )
    denom = F.col("periods") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(
        denom != 0, (F.col("periods") * F.col("sty") - F.col("st") * F.col("sy")) / denom
    ).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("periods")
    )

    def trend_at(t):
        return F.col("intercept") + F.col("slope") * t

    ratios = (
        pts.join(fit.select(*ROUTE, "slope", "intercept"), ROUTE)
        .withColumn("trend", trend_at(F.col("t")))
        .where(F.col("trend") > 0)
        .groupBy(*ROUTE, "quarter")
        .agg(F.avg(F.col("y") / F.col("trend")).alias("seasonal_factor"))
    )
    target = fit.withColumn("target_t", F.col("last_t") + 1).withColumn(
        "forecast_year", (F.floor(F.col("target_t") / 4) + INDEX_ORIGIN_YEAR).cast("long")
    ).withColumn("forecast_quarter", (F.col("target_t") % 4 + 1).cast("long"))
    joined = target.join(
        ratios.withColumnRenamed("quarter", "forecast_quarter"), [*ROUTE, "forecast_quarter"], "left"
    )
    factor = F.coalesce(F.col("seasonal_factor"), F.lit(1.0))
    forecast = F.greatest(trend_at(F.col("target_t")), F.lit(0.0)) * factor
    return joined.select(
        *ROUTE,
        "forecast_year",
        "forecast_quarter",
        F.col("periods").cast("long").alias("periods"),
        F.col("last_median").alias("last_median_usd"),
        F.col("slope").alias("trend_per_quarter_usd"),
        factor.alias("seasonal_factor"),
        F.round(forecast, 2).cast("decimal(18,2)").alias("forecast_median_usd"),
    )
