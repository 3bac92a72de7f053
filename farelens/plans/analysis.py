"""Analysis jobs over the raw tables: pricing, seasonality, carriers, history and checks.

Each job reads only the columns it needs (the scan is pruned to them) and
composes operators from ``farelens.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import metrics
from farelens.operators import analytics as A
from farelens.operators import baselines as B
from farelens.operators import events as EV
from farelens.operators import history as H
from farelens.operators import layered, price_index
from farelens.operators import quality as Q
from farelens.operators import quotes as QU
from farelens.operators import rankings as R
from farelens.operators import scoring as S
from farelens.plans import core
from farelens.sources.tables import read_table

# The instant the reporting jobs treat as "now" unless told otherwise (UTC).
DEFAULT_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def expected_fares(spark: SparkSession, root: str) -> DataFrame:
    """Each scored quote with the fare expected from its baseline, lead time and weekday."""
    return S.expected_fares(core.scores(spark, root))


def fare_calendar(
    spark: SparkSession,
    root: str,
    start: dt.date = dt.date(2025, 12, 1),
    end: dt.date = dt.date(2026, 2, 28),
    step_days: int = 3,
    as_of: dt.date = dt.date(2025, 11, 15),
    k: int = 10,
) -> DataFrame:
    """Expected fare for each top route and each departure date from ``start`` to ``end``.

    The dates are generated per route row (no join), and each route-date finds
    the exact baseline of its departure quarter, whatever its sample size.
    """
    baselines = core.baselines_exact(spark, root)
    routes = R.top_routes(baselines, k).select("route_origin", "route_dest")
    dates = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {int(step_days)} DAYS"))
    grid = routes.select(
        "route_origin", "route_dest", F.explode(dates).alias("departure_date")
    ).withColumn("departure_quarter", F.quarter("departure_date").cast("long"))
    medians = baselines.select(
        "route_origin",
        "route_dest",
        F.col("quarter_bucket").alias("departure_quarter"),
        "median_fare_usd",
    ).where(F.col("departure_quarter").isNotNull())
    joined = grid.join(medians, ["route_origin", "route_dest", "departure_quarter"], "left")
    lead = F.datediff("departure_date", F.lit(as_of)).cast("long")
    ok = (F.col("lead_days") >= 0) & F.col("median_fare_usd").isNotNull()
    return joined.withColumn("lead_days", lead).select(
        "route_origin",
        "route_dest",
        "departure_date",
        "departure_quarter",
        "median_fare_usd",
        "lead_days",
        F.when(
            ok,
            C.expected_fare(
                "median_fare_usd", C.window_factor("lead_days"), C.weekend_factor("departure_date")
            ),
        ).alias("expected_fare_usd"),
    )


def best_deal_per_route(spark: SparkSession, root: str) -> DataFrame:
    """The best-scored quote per route and departure quarter."""
    return A.best_deal_per_route(core.scores(spark, root))


def deal_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of scored quotes that are deals, per route."""
    return A.deal_frequency(core.scores(spark, root))


def carrier_deal_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of scored quotes that are deals, per carrier and cabin."""
    return A.carrier_deal_rate(core.scores(spark, root))


def score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarters whose quotes have no baseline."""
    return A.score_coverage(core.scores(spark, root), core.baselines_exact(spark, root))


def best_time_to_book(spark: SparkSession, root: str) -> DataFrame:
    """Exact median price per route and lead bucket, cheapest bucket first."""
    return A.best_time_to_book(core.staged_snapshots(spark, root), exact=True)


def best_time_to_book_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch median price per route and lead bucket, for very large quote histories."""
    return A.best_time_to_book(core.staged_snapshots(spark, root), exact=False)


def snapshot_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price quartiles by route, cabin, departure weekday and lead bucket."""
    return A.snapshot_price_profile(core.staged_snapshots(spark, root))


def route_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each quarter's median against the route's mean quarterly median."""
    return A.route_seasonality(core.baselines_exact(spark, root))


def carrier_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Carrier medians against route medians, with passenger shares."""
    return A.carrier_pricing(core.cleaned_fares(spark, root), core.baselines_exact(spark, root))


def baselines_by_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarter baselines split by carrier."""
    return B.baselines_by_carrier(core.cleaned_fares(spark, root))


def baselines_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarter baselines per year, with the change on the prior year."""
    return B.baselines_by_year(core.cleaned_fares(spark, root))


# Monthly load cutoffs replayed by default: the first instant of each month over the last year of loads.
DEFAULT_CUTOFFS = [
    dt.datetime(2025 + (m - 1) // 12, (m - 1) % 12 + 1, 1, tzinfo=dt.timezone.utc)
    for m in range(3, 16)
]


def baselines_as_of_loads(
    spark: SparkSession, root: str, cutoffs: list[dt.datetime] | None = None
) -> DataFrame:
    """Exact baselines as they stood after each load cutoff."""
    return B.baselines_as_of(core.cleaned_fares(spark, root), cutoffs or DEFAULT_CUTOFFS)


def price_anomalies(spark: SparkSession, root: str, k: str = "1.5") -> DataFrame:
    """Quotes outside their baseline's interquartile fence."""
    return S.price_anomalies(core.scores(spark, root), k)


def backtest_deals(
    spark: SparkSession, root: str, cutoff_year: int = 2024, threshold: str = "0.15"
) -> DataFrame:
    """Deal rule tested on history: earlier years' baselines score later fares."""
    return A.backtest_deals(core.cleaned_fares(spark, root), cutoff_year, threshold)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each quote with the previous price of its itinerary."""
    return H.price_history(core.staged_snapshots(spark, root))


def price_drops_vs_previous(spark: SparkSession, root: str, min_drop: str = "0.10") -> DataFrame:
    """Quotes at least ``min_drop`` cheaper than the itinerary's previous quote."""
    return H.price_drops(price_history(spark, root), min_drop)


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """The latest quoted price of every itinerary."""
    return H.current_prices(core.staged_snapshots(spark, root))


def baseline_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "baseline_versions")


def baseline_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of the recorded baselines."""
    return H.baseline_history(baseline_versions(spark, root))


def baseline_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly rebuild: baselines added, changed, unchanged and removed."""
    return H.baseline_changes(baseline_versions(spark, root))


def score_as_of_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every staged quote scored against the baseline version in force at its poll."""
    return H.score_as_of(core.staged_snapshots(spark, root), baseline_versions(spark, root))


def price_drop_events(spark: SparkSession, root: str) -> DataFrame:
    """One price-drop event per deal quote."""
    return EV.price_drop_events(core.scores(spark, root))


def deal_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "deal_events")


def deal_alerts_batch(spark: SparkSession, root: str) -> DataFrame:
    """The alert table rebuilt from the whole event queue."""
    return EV.deal_alerts_batch(deal_events(spark, root))


def event_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Event queue health per publish day."""
    return EV.event_delivery_report(deal_events(spark, root))


def check_baseline_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarters present in only one of staged fares and baselines."""
    return Q.baseline_coverage(core.cleaned_fares(spark, root), core.baselines_exact(spark, root))


def check_quartile_order(spark: SparkSession, root: str) -> DataFrame:
    """Baselines, built and recorded, whose quartiles are null or out of order."""
    built = Q.quartile_order(core.baselines_approx(spark, root), "built", F.col("baseline_id"))
    recorded = Q.quartile_order(baseline_versions(spark, root), "recorded", F.col("version_id"))
    return built.unionByName(recorded)


def check_source_freshness(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    fare_max_age: dt.timedelta = dt.timedelta(days=45),
    snapshot_max_age: dt.timedelta = dt.timedelta(hours=12),
) -> DataFrame:
    """Newest row of each raw source against an age limit."""
    sources = {
        "fares_historical": (core.raw_fares(spark, root), "loaded_at"),
        "price_snapshots": (core.raw_snapshots(spark, root), "polled_at"),
    }
    ages = {
        "fares_historical": int(fare_max_age.total_seconds()),
        "price_snapshots": int(snapshot_max_age.total_seconds()),
    }
    return Q.source_freshness(sources, as_of, ages)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and NaNs in every column of both raw tables."""
    return Q.null_profile(
        {"fares_historical": core.raw_fares(spark, root), "price_snapshots": core.raw_snapshots(spark, root)}
    )


def check_snapshot_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose lead time is missing, past, or disagrees with the dates."""
    return Q.snapshot_lead_times(core.staged_snapshots(spark, root))


def duplicate_snapshot_ids(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot ids on more than one valid quote, with how they differ."""
    return Q.duplicate_snapshot_ids(core.staged_snapshots(spark, root))


def quarter_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Loaded fare rows per year, quarter and load batch."""
    return Q.quarter_row_counts(core.raw_fares(spark, root))


def reloaded_fare_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fare records duplicated by repeated loads or rows, per quarter."""
    return Q.reloaded_fare_duplicates(core.raw_fares(spark, root))


def conformed_quotes(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Observed quotes in snapshot form."""
    return QU.conform_quotes(read_table(spark, root, "observed_quotes"), as_of)


def merged_snapshots(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The snapshot table after inserting conformed quotes with unseen ids."""
    return QU.merge_quotes(core.raw_snapshots(spark, root), conformed_quotes(spark, root, as_of))


def fare_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-quarter median fare per route from its quarterly medians, trend times season."""
    from farelens.operators.forecast import fare_forecast as forecast

    return forecast(B.fare_quartiles(core.cleaned_fares(spark, root), [*B.ROUTE, "year", "quarter"]))


def merge_conformed_quotes(
    spark: SparkSession, root: str, table_path: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> int:
    """Insert the conformed observed quotes into the snapshot table at ``table_path``."""
    from farelens.sources.snapshot_table import merge_into_snapshots

    return merge_into_snapshots(spark, conformed_quotes(spark, root, as_of), table_path)


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Polling, data quality and deals per UTC date."""
    return metrics.daily_metrics(core.raw_snapshots(spark, root), core.scores(spark, root))


def route_fare_trend(spark: SparkSession, root: str) -> DataFrame:
    """Annual median fare per route with its change on the prior year."""
    return A.route_fare_trend(core.cleaned_fares(spark, root))


def carrier_share_shift(spark: SparkSession, root: str) -> DataFrame:
    """Carrier passenger shares per route and quarter against the quarter before."""
    return A.carrier_share_shift(core.cleaned_fares(spark, root))


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median quoted price per route by days to departure."""
    return A.booking_curve(core.staged_snapshots(spark, root))


def fare_histogram(spark: SparkSession, root: str, band_usd: int = 50) -> DataFrame:
    """Fare counts per route and quarter in fixed dollar bands."""
    return A.fare_histogram(core.cleaned_fares(spark, root), band_usd)


def route_competition(spark: SparkSession, root: str) -> DataFrame:
    """Carriers, share concentration and leading carrier per route and quarter."""
    return A.route_competition(core.cleaned_fares(spark, root), core.baselines_exact(spark, root))


def layered_deal_scores(spark: SparkSession, root: str, threshold: str = S.DEFAULT_THRESHOLD, min_sample: int = 100) -> DataFrame:
    """Every quote scored against the finest baseline with more than ``min_sample`` fares."""
    baselines = layered.layered_baselines(core.cleaned_fares(spark, root), min_sample)
    return layered.layered_deal_scores(core.staged_snapshots(spark, root), baselines, threshold)


def fare_index(spark: SparkSession, root: str) -> DataFrame:
    """Price index of fares per quarter over markets sold in successive quarters."""
    return price_index.fare_index(core.cleaned_fares(spark, root))


def reconcile_deal_events(spark: SparkSession, root: str) -> DataFrame:
    """The event queue against the deals that the scored quotes hold."""
    return EV.reconcile_events(price_drop_events(spark, root), deal_events(spark, root))
