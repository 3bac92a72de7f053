"""Deal scores against the finest baseline with enough fares behind it.

A quote is compared with its carrier's fares in its season, else with all fares of the season, else
with all fares of the route. One scan of the fares serves all three.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.columns import deal_flag, deal_score
from farelens.operators.baselines import ROUTE
from farelens.operators.grouped import rank_quantiles, spread
from farelens.operators.scoring import DEFAULT_THRESHOLD

LEVEL = ["quarter", "carrier"]
FOUND = ["baseline_level", "baseline_median_usd", "baseline_sample_size"]


def layered_baselines(fares: DataFrame, min_sample: int = 100) -> DataFrame:
    """Exact median and size of every group of fares that may serve as a baseline.

    ``quarter`` and ``carrier`` are null where a group takes in all of them. Groups other than whole
    routes need more than ``min_sample`` fares. Fares are counted per value first, so only counts
    are repeated for the three levels. Equal fares of a route meet in one part, which serves all these counts.
    """
    counts = spread(fares.select(*ROUTE, *LEVEL, "fare_usd"), *ROUTE, "fare_usd").groupBy(*ROUTE, *LEVEL, "fare_usd").agg(F.count("*").alias("records"))
    every_quarter, every_carrier = F.lit(None).cast("long"), F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("carrier").alias("baseline_level"), *LEVEL),
        F.struct(F.lit("season").alias("baseline_level"), "quarter", every_carrier.alias("carrier")),
        F.struct(
            F.lit("route").alias("baseline_level"), every_quarter.alias("quarter"), every_carrier.alias("carrier")
        ),
    )
    whole_route, season = F.col("baseline_level") == "route", F.col("baseline_level") == "season"
    known = whole_route | (F.col("quarter").isNotNull() & (season | F.col("carrier").isNotNull()))
    groups = counts.select(*ROUTE, "fare_usd", "records", F.inline(levels)).where(known)
    medians = rank_quantiles(
        groups, [*ROUTE, "baseline_level", *LEVEL], "fare_usd", {"baseline_median_usd": "0.5"},
        count_name="baseline_sample_size", weight="records",
    )
    return medians.where(whole_route | (F.col("baseline_sample_size") > min_sample))


def layered_deal_scores(
    snapshots: DataFrame, baselines: DataFrame, threshold: str | Decimal = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each staged quote against the finest of ``layered_baselines`` that fits it.

    A quote without a departure date or carrier falls back to the coarser groups. Baseline columns and score
    are null if the route has no fares. A route's baselines, four seasons of its carriers at most, come
    as one map, so quotes are joined once.
    """
    by_route = baselines.groupBy(F.struct(*ROUTE).alias("_route")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.struct(*LEVEL), F.struct(*FOUND)))).alias("_baselines")
    )
    quarter, every_quarter = F.quarter("departure_date").cast("long"), F.lit(None).cast("long")
    every_carrier = F.lit(None).cast("string")
    finest_first = [(quarter, F.col("carrier")), (quarter, every_carrier), (every_quarter, every_carrier)]
    found = F.coalesce(
        *[F.try_element_at("_baselines", F.struct(q.alias("quarter"), c.alias("carrier"))) for q, c in finest_first]
    )
    joined = snapshots.withColumn("_route", F.struct(*ROUTE)).join(by_route, "_route", "left")
    scored = joined.withColumn("_found", found).select(
        "snapshot_id", "polled_at", *ROUTE, "carrier", "cabin_class", "departure_date", "price_usd",
        *[F.col("_found")[name].alias(name) for name in FOUND],
    )
    return scored.withColumn("deal_score", deal_score("baseline_median_usd", "price_usd")).withColumn(
        "is_deal", deal_flag("deal_score", threshold)
    )
