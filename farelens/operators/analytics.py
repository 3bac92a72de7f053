"""Analytics over scored quotes, baselines and fares.

Per-group choices ("the best quote of each route") are minima over structs that
lead with the ranking columns, so they combine map-side like any sum instead of
sorting whole groups. Medians and quartiles use the distributed rank quantiles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import deal_flag, deal_score, lead_bucket
from farelens.operators.baselines import route_baselines
from farelens.operators.grouped import rank_quantiles

ROUTE = ["route_origin", "route_dest"]


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def best_deal_per_route(scores: DataFrame) -> DataFrame:
    """Best-scored quote per (route, departure quarter), with quote and deal counts.

    Ties on the score go to the smaller snapshot id, then the lower price, then
    the earlier poll, then carrier and departure date, nulls first.
    """
    best = F.min(
        F.struct(
            (-F.col("deal_score")).alias("neg_score"),
            "snapshot_id",
            "price_usd",
            "polled_at",
            "carrier",
            "departure_date",
            "deal_score",
        )
    )
    agg = (
        scores.where(F.col("deal_score").isNotNull())
        .groupBy(*ROUTE, "departure_quarter")
        .agg(
            best.alias("b"),
            F.count(F.lit(1)).alias("quotes"),
            F.count_if(F.col("is_deal")).alias("deals"),
        )
    )
    return agg.select(
        *ROUTE,
        "departure_quarter",
        "b.snapshot_id",
        "b.carrier",
        "b.departure_date",
        "b.price_usd",
        "b.deal_score",
        "quotes",
        "deals",
    )


def deal_frequency(scores: DataFrame) -> DataFrame:
    """Per route: quotes, scored quotes, deals, and deals over scored quotes."""
    return (
        scores.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count("deal_score").alias("scored"),
            F.count_if(F.col("is_deal")).alias("deals"),
        )
        .withColumn("deal_rate", _rate("deals", "scored"))
    )


def carrier_deal_rate(scores: DataFrame) -> DataFrame:
    """Per (carrier, cabin as written): quotes, scored, deals, deal rate and mean score."""
    return (
        scores.groupBy("carrier", "cabin_class")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count("deal_score").alias("scored"),
            F.count_if(F.col("is_deal")).alias("deals"),
            F.avg("deal_score").cast("double").alias("mean_score"),
        )
        .withColumn("deal_rate", _rate("deals", "scored"))
        .select("carrier", "cabin_class", "quotes", "scored", "deals", "deal_rate", "mean_score")
    )


def score_coverage(scores: DataFrame, baselines: DataFrame) -> DataFrame:
    """Route-quarters whose quotes found no baseline, and whether the route has any history."""
    gaps = (
        scores.where(F.col("baseline_median_usd").isNull())
        .groupBy(*ROUTE, "departure_quarter")
        .agg(
            F.count(F.lit(1)).alias("unscored"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    routes = baselines.select(*ROUTE).distinct().withColumn("_known", F.lit(True))
    return gaps.join(routes, ROUTE, "left").select(
        *ROUTE,
        "departure_quarter",
        "unscored",
        "first_polled_at",
        "last_polled_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("has_history"),
    )


def _bucketed(snapshots: DataFrame) -> DataFrame:
    days = F.col("days_to_departure")
    return snapshots.where(days.isNotNull() & (days >= 0)).withColumn(
        "lead_bucket", lead_bucket(days)
    )


def best_time_to_book(snapshots: DataFrame, exact: bool = True) -> DataFrame:
    """Median quoted price per route and booking-lead bucket, ranked cheapest first.

    Uses the reported lead time. Exact mode takes the price at rank ceil(n/2);
    approximate mode reads it from a sketch (rank error at most n / 10,000),
    for very large quote histories. Equal medians share a rank.
    """
    keys = [*ROUTE, "lead_bucket"]
    rows = _bucketed(snapshots)
    if exact:
        stats = rank_quantiles(rows, keys, "price_usd", {"median_price_usd": "0.5"}, "quotes")
    else:
        stats = rows.groupBy(*keys).agg(
            F.percentile_approx("price_usd", 0.5, 10_000).alias("median_price_usd"),
            F.count(F.lit(1)).alias("quotes"),
        )
    ranked = stats.withColumn(
        "price_rank",
        F.rank().over(Window.partitionBy(*ROUTE).orderBy("median_price_usd")).cast("long"),
    )
    return ranked.select(*keys, "quotes", "median_price_usd", "price_rank")


def snapshot_price_profile(snapshots: DataFrame) -> DataFrame:
    """Price quartiles per route, cabin as written, departure weekday (1 = Monday) and lead bucket."""
    rows = _bucketed(snapshots.where(F.col("departure_date").isNotNull())).withColumn(
        "departure_weekday", (F.weekday("departure_date") + 1).cast("long")
    )
    keys = [*ROUTE, "cabin_class", "departure_weekday", "lead_bucket"]
    stats = rank_quantiles(
        rows,
        keys,
        "price_usd",
        {"p25_price_usd": "0.25", "median_price_usd": "0.5", "p75_price_usd": "0.75"},
        "quotes",
    )
    return stats.select(*keys, "quotes", "p25_price_usd", "median_price_usd", "p75_price_usd")


def route_seasonality(baselines: DataFrame) -> DataFrame:
    """Each quarter's median against the plain mean of the route's quarterly medians."""
    per_route = Window.partitionBy(*ROUTE)
    rows = baselines.where(F.col("quarter_bucket").isNotNull())
    return rows.select(
        *ROUTE,
        "quarter_bucket",
        "median_fare_usd",
        F.avg("median_fare_usd").over(per_route).cast("double").alias("route_mean_median_usd"),
        F.count(F.lit(1)).over(per_route).alias("quarters_present"),
    ).select(
        *ROUTE,
        "quarter_bucket",
        "median_fare_usd",
        "route_mean_median_usd",
        (F.col("median_fare_usd").cast("double") / F.col("route_mean_median_usd")).alias(
            "seasonality_index"
        ),
        F.col("quarters_present").cast("long").alias("quarters_present"),
    )


def carrier_pricing(fares: DataFrame, baselines: DataFrame) -> DataFrame:
    """Carrier median per route and quarter against the route median, with passenger share.

    Null quarter and null carrier are values of their own; a null quarter
    matches the null-quarter baseline.
    """
    keys = [*ROUTE, "quarter", "carrier"]
    stats = rank_quantiles(
        fares,
        keys,
        "fare_usd",
        {"carrier_median_usd": "0.5"},
        "records",
        partials=[("passengers", "sum", "passengers")],
    )
    route_key = F.struct(*ROUTE, "quarter")
    base = baselines.select(
        *ROUTE,
        F.col("quarter_bucket").alias("quarter"),
        F.col("median_fare_usd").alias("route_median_usd"),
        F.col("total_passengers").alias("_route_passengers"),
    ).withColumn("_k", route_key)
    joined = stats.withColumn("_k", route_key).join(
        base.drop(*ROUTE, "quarter"), "_k", "left"
    )
    return joined.select(
        *keys,
        "records",
        F.col("passengers").cast("long").alias("passengers"),
        "carrier_median_usd",
        "route_median_usd",
        F.try_divide(
            F.col("carrier_median_usd").cast("double"), F.col("route_median_usd").cast("double")
        ).alias("price_ratio"),
        F.try_divide(
            F.col("passengers").cast("double"), F.col("_route_passengers").cast("double")
        ).alias("passenger_share"),
    )


def backtest_deals(
    fares: DataFrame, cutoff_year: int, threshold: str | Decimal = "0.15"
) -> DataFrame:
    """Deal rule on history: baselines from years before the cutoff score later fares.

    Per route with test fares: fares tested, fares with a baseline, deals, and
    deal rate. Null years are in neither side; a null quarter finds no baseline.
    """
    train = fares.where(F.col("year") < cutoff_year)
    test = fares.where(F.col("year") >= cutoff_year)
    base = route_baselines(train, exact=True).select(
        *ROUTE, F.col("quarter_bucket").alias("quarter"), "median_fare_usd"
    )
    scored = test.join(base, [*ROUTE, "quarter"], "left").withColumn(
        "score", deal_score("median_fare_usd", "fare_usd")
    )
    return (
        scored.groupBy(*ROUTE)
        .agg(
            F.count(F.lit(1)).alias("tested"),
            F.count("score").alias("scored"),
            F.count_if(deal_flag("score", threshold)).alias("deals"),
        )
        .withColumn("deal_rate", _rate("deals", "scored"))
    )


def route_fare_trend(fares: DataFrame) -> DataFrame:
    """Annual fare level per route: records, passengers, exact median, and change on the prior year.

    ``change_vs_prior_year`` is the median over the previous year's median as a
    double, null when the route has no fares that year; null years are skipped.
    """
    yearly = rank_quantiles(
        fares.where(F.col("year").isNotNull()),
        [*ROUTE, "year"],
        "fare_usd",
        {"median_fare_usd": "0.5"},
        "records",
        partials=[("passengers", "sum", "passengers")],
    )
    by_year = Window.partitionBy(*ROUTE).orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    return yearly.withColumn("_prior", F.when(follows, F.lag("median_fare_usd").over(by_year))).select(
        *ROUTE,
        "year",
        "records",
        F.col("passengers").cast("long").alias("passengers"),
        "median_fare_usd",
        F.try_divide(
            F.col("median_fare_usd").cast("double"), F.col("_prior").cast("double")
        ).alias("change_vs_prior_year"),
    )


def carrier_share_shift(fares: DataFrame) -> DataFrame:
    """Each carrier's passenger share of its route per quarter, against the quarter before.

    Periods are calendar quarters (year and quarter both known). ``prev_share``
    is the carrier's share on the route in the immediately preceding quarter,
    null when it carried no one then; ``share_change`` is the difference.
    Null carriers form their own group.
    """
    period = (F.col("year") * 4 + F.col("quarter") - 1).alias("period")
    known = fares.where(F.col("year").isNotNull() & F.col("quarter").isNotNull())
    per_carrier = known.groupBy(*ROUTE, "year", "quarter", period, "carrier").agg(
        F.sum("passengers").cast("long").alias("passengers")
    )
    per_route = per_carrier.groupBy(*ROUTE, "period").agg(
        F.sum("passengers").alias("_route_passengers")
    )
    shares = per_carrier.join(per_route, [*ROUTE, "period"]).withColumn(
        "share", F.col("passengers").cast("double") / F.col("_route_passengers").cast("double")
    )
    key = F.struct(*ROUTE, "carrier", "period")
    before = shares.select(
        F.struct(*ROUTE, "carrier", (F.col("period") + 1).alias("period")).alias("_k"),
        F.col("share").alias("prev_share"),
    )
    return shares.withColumn("_k", key).join(before, "_k", "left").select(
        *ROUTE,
        "year",
        "quarter",
        "carrier",
        "passengers",
        "share",
        "prev_share",
        (F.col("share") - F.col("prev_share")).alias("share_change"),
    )


def booking_curve(snapshots: DataFrame) -> DataFrame:
    """Quoted price per route by reported lead time, from the day of departure on.

    ``median_price_usd`` is the price at rank ceil(n/2); ``mean_price_usd`` the
    plain mean as a double. This is the curve the booking-window factor of the
    expected fare approximates.
    """
    rows = snapshots.where(F.col("days_to_departure") >= 0)
    keys = [*ROUTE, "days_to_departure"]
    stats = rank_quantiles(
        rows,
        keys,
        "price_usd",
        {"median_price_usd": "0.5"},
        "quotes",
        partials=[("_sum", "sum", "price_usd")],
    )
    return stats.select(
        *keys,
        "quotes",
        (F.col("_sum").cast("double") / F.col("quotes")).alias("mean_price_usd"),
        "median_price_usd",
    )


def fare_histogram(fares: DataFrame, band_usd: int = 50) -> DataFrame:
    """Staged fares per route and quarter counted in fixed dollar bands.

    A fare falls in [band_low, band_low + band_usd); a null quarter forms its own
    group. One aggregation, combined map-side, next to the quartiles it explains.
    """
    low = (F.floor(F.col("fare_usd") / F.lit(band_usd)) * F.lit(band_usd)).cast("long")
    return (
        fares.withColumn("band_low", low)
        .groupBy(*ROUTE, F.col("quarter").alias("quarter_bucket"), "band_low")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("passengers").cast("long").alias("passengers"),
        )
        .select(
            *ROUTE,
            "quarter_bucket",
            "band_low",
            (F.col("band_low") + F.lit(band_usd)).alias("band_high"),
            "records",
            "passengers",
        )
    )


def route_competition(fares: DataFrame, baselines: DataFrame) -> DataFrame:
    """Carrier competition per route and quarter, next to the route's median fare.

    ``carriers`` counts carrier values (a null carrier counts as one);
    ``concentration`` is the sum of squared passenger shares (1.0 for a single
    carrier); ``top_carrier`` has the largest share, ties going to the smaller
    code, nulls first. Carriers are summed first, so the per-route step sees one
    row per carrier.
    """
    keys = [*ROUTE, "quarter"]
    per_carrier = fares.groupBy(*keys, "carrier").agg(F.sum("passengers").alias("_p"))
    share = (
        F.col("_p").cast("double") / F.sum("_p").over(Window.partitionBy(*keys)).cast("double")
    )
    shares = per_carrier.withColumn("_s", share)
    per_route = shares.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("carriers"),
        # Sums of whole numbers are the same in any order.
        (F.sum(F.pow(F.col("_p").cast("double"), F.lit(2))) / F.pow(F.sum("_p").cast("double"), F.lit(2))).alias("concentration"),
        F.min(F.struct((-F.col("_s")).alias("neg"), F.col("carrier"))).alias("_top"),
    )
    key = F.struct(*keys)
    medians = baselines.select(
        *ROUTE, F.col("quarter_bucket").alias("quarter"), "median_fare_usd"
    ).withColumn("_k", key)
    joined = per_route.withColumn("_k", key).join(medians.drop(*keys), "_k", "left")
    return joined.select(
        *ROUTE,
        F.col("quarter").alias("quarter_bucket"),
        "carriers",
        "concentration",
        F.col("_top.carrier").alias("top_carrier"),
        (-F.col("_top.neg")).alias("top_share"),
        "median_fare_usd",
    )
