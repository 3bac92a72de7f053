"""Seasonal fare baselines: fare quartiles and volume per route and quarter.

Years and carriers are pooled; each staged record counts once whatever its
passenger count. Quartiles are elements of the data (rank ceil(p * n)), either
exact or from a mergeable sketch. Extra grouping dimensions give the carrier and
year splits.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.columns import surrogate_key
from farelens.operators.grouped import rank_quantiles

QUARTILES = {"p25_fare_usd": "0.25", "median_fare_usd": "0.5", "p75_fare_usd": "0.75"}
ROUTE = ["route_origin", "route_dest"]

BASELINE_COLUMNS = [
    "baseline_id",
    "route_origin",
    "route_dest",
    "quarter_bucket",
    "p25_fare_usd",
    "median_fare_usd",
    "p75_fare_usd",
    "sample_size",
    "total_passengers",
    "earliest_year",
    "latest_year",
]

_VOLUME = [
    ("total_passengers", "sum", "passengers"),
    ("earliest_year", "min", "year"),
    ("latest_year", "max", "year"),
]


def fare_quartiles(
    fares: DataFrame, dims: Sequence[str], exact: bool = True, weight: str | None = None
) -> DataFrame:
    """Quartiles, record count, passengers and year span of ``fare_usd`` per ``dims``.

    Exact mode collapses records to distinct fares per group before ranking;
    approximate mode computes a sketch (rank error at most n / 10,000) and the
    volume in one map-side-combined aggregation, a single shuffle. ``weight``, in exact
    mode, names a column that says how many records a row stands for.
    """
    if exact:
        return rank_quantiles(
            fares, dims, "fare_usd", QUARTILES, count_name="sample_size", partials=_VOLUME, weight=weight
        ).withColumn("total_passengers", F.col("total_passengers").cast("long"))
    names = list(QUARTILES)
    sketch = F.percentile_approx("fare_usd", [float(QUARTILES[n]) for n in names], 10_000)
    agg = fares.groupBy(*dims).agg(
        sketch.alias("_q"),
        F.count(F.lit(1)).alias("sample_size"),
        F.sum("passengers").cast("long").alias("total_passengers"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
    )
    return agg.select(
        *dims,
        *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)],
        "sample_size",
        "total_passengers",
        "earliest_year",
        "latest_year",
    )


def baselines_by(fares: DataFrame, dims: Sequence[str], exact: bool = True) -> DataFrame:
    """Baselines over any grouping of cleaned fares: quartiles, records, passengers, year span.

    ``dims`` may name any fare column (route columns, quarter, carrier, year...);
    null values of a dimension form their own group.
    """
    return fare_quartiles(fares, list(dims), exact=exact)


def route_baselines(fares: DataFrame, exact: bool = False, weight: str | None = None) -> DataFrame:
    """One baseline per (route, quarter) from staged or cleaned fares.

    A null quarter forms its own group. ``baseline_id`` hashes
    route_origin-route_dest-quarter_bucket.
    """
    bucketed = fares.withColumnRenamed("quarter", "quarter_bucket")
    stats = fare_quartiles(bucketed, [*ROUTE, "quarter_bucket"], exact=exact, weight=weight)
    return stats.withColumn(
        "baseline_id", surrogate_key("route_origin", "route_dest", "quarter_bucket")
    ).select(*BASELINE_COLUMNS)


def baselines_by_carrier(fares: DataFrame) -> DataFrame:
    """Exact baselines per (route, quarter, carrier); null carrier is its own group."""
    bucketed = fares.withColumnRenamed("quarter", "quarter_bucket")
    stats = fare_quartiles(bucketed, [*ROUTE, "quarter_bucket", "carrier"])
    return stats.select(
        *ROUTE,
        "quarter_bucket",
        "carrier",
        "p25_fare_usd",
        "median_fare_usd",
        "p75_fare_usd",
        "sample_size",
        "total_passengers",
        "earliest_year",
        "latest_year",
    )


def baselines_by_year(fares: DataFrame) -> DataFrame:
    """Exact baselines per (route, year, quarter), with the change on the prior year.

    ``change_vs_prior_year`` divides the median by the same route and quarter's
    median one year earlier, as a double; null when that year is absent or the
    year or quarter is null.
    """
    stats = fare_quartiles(fares, [*ROUTE, "year", "quarter"])
    by_year = Window.partitionBy(*ROUTE, "quarter").orderBy("year")
    follows = (F.lag("year").over(by_year) == F.col("year") - 1) & F.col("quarter").isNotNull()
    compared = stats.withColumn("_prior_median", F.when(follows, F.lag("median_fare_usd").over(by_year)))
    return compared.select(
        *ROUTE,
        "year",
        "quarter",
        "p25_fare_usd",
        "median_fare_usd",
        "p75_fare_usd",
        "sample_size",
        "total_passengers",
        F.try_divide(
            F.col("median_fare_usd").cast("double"), F.col("_prior_median").cast("double")
        ).alias("change_vs_prior_year"),
    )


def baselines_as_of(fares: DataFrame, cutoffs: Sequence) -> DataFrame:
    """Exact baselines as they stood at each cutoff instant.

    ``fares`` are cleaned fares (see ``clean_fares``); ``cutoffs`` is a list of
    instants. A record counts at every cutoff at or after its ``loaded_at``.
    Records are collapsed per (route, quarter, fare, first cutoff that includes
    them). One ordered pass over those rows keeps a running count for every
    cutoff, so no row is repeated or shuffled per cutoff.
    """
    ordered = sorted(set(cutoffs))
    if not ordered:
        raise ValueError("at least one cutoff is required")
    instants = [F.lit(c).cast("timestamp") for c in ordered]
    first = F.coalesce(*[F.when(F.col("loaded_at") <= c, F.lit(i)) for i, c in enumerate(instants)])
    group = [*ROUTE, "quarter_bucket"]
    collapsed = (
        fares.withColumnRenamed("quarter", "quarter_bucket")
        .withColumn("_first", first)
        .where(F.col("_first").isNotNull() & F.col("fare_usd").isNotNull())
        .groupBy(*group, "fare_usd", "_first")
        .agg(
            F.count(F.lit(1)).alias("_records"),
            F.sum("passengers").alias("_passengers"),
            F.min("year").alias("_from_year"),
            F.max("year").alias("_to_year"),
        )
    )
    by_fare = Window.partitionBy(*group).orderBy("fare_usd")
    # A range frame: rows of one fare that entered at different cutoffs count together.
    up_to_fare = by_fare.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_fares = by_fare.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def included(column: str, i: int) -> Column:
        return F.when(F.col("_first") <= i, F.col(column))

    counted = collapsed.select(
        "*",
        *[F.sum(included("_records", i)).over(up_to_fare).alias(f"_upto_{i}") for i in range(len(ordered))],
        *[F.sum(included("_records", i)).over(all_fares).alias(f"_total_{i}") for i in range(len(ordered))],
    )

    def baseline(i: int) -> Column:
        def at_rank(p: str) -> Column:
            reached = F.col(f"_upto_{i}") >= F.ceil(F.col(f"_total_{i}") * F.lit(Decimal(p)))
            return F.min(F.when(reached, F.col("fare_usd")))

        return F.struct(
            instants[i].alias("cutoff"),
            *[at_rank(p).alias(name) for name, p in QUARTILES.items()],
            F.max(f"_total_{i}").alias("sample_size"),
            F.sum(included("_passengers", i)).alias("total_passengers"),
            F.min(included("_from_year", i)).alias("earliest_year"),
            F.max(included("_to_year", i)).alias("latest_year"),
        )

    stats = (
        counted.groupBy(*group)
        .agg(F.array(*[baseline(i) for i in range(len(ordered))]).alias("_baselines"))
        .select(*group, F.inline("_baselines"))
        .where(F.col("sample_size").isNotNull())
    )
    return stats.select("cutoff", surrogate_key(*group).alias("baseline_id"), *group, *BASELINE_COLUMNS[4:])


def compare_baselines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each baseline of two builds with its ``status``: added, removed, changed or unchanged.

    A baseline has changed if a quartile, its sample, its passengers or its years differ, null equal to
    null. ``median_change`` divides the change of the median by the old one.
    """
    values = BASELINE_COLUMNS[4:]
    sides = {
        side: table.select("baseline_id", F.struct(*BASELINE_COLUMNS[1:4]).alias(f"{side}_key"), F.struct(*values).alias(side))
        for side, table in (("old", old), ("new", new))
    }
    both = sides["old"].join(sides["new"], "baseline_id", "full")
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("unchanged")
    )
    before, after = (F.col(f"{side}.median_fare_usd").cast("double") for side in ("old", "new"))
    return both.withColumn("key", F.coalesce("old_key", "new_key")).select(
        "key.*",
        status.alias("status"),
        F.col("old.median_fare_usd").alias("old_median_usd"),
        F.col("new.median_fare_usd").alias("new_median_usd"),
        F.try_divide(after - before, before).alias("median_change"),
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("sample_size", "total_passengers")
            for side in ("old", "new")
        ],
    )
