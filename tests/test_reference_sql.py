"""Every job with reference SQL returns the same rows as DuckDB, on clean and on odd tables."""

import os

import pytest

from farelens.plans import analysis, core, ingest, marts, route_search, streams, watchlist
from farelens.plans.reference_sql import available, reference_sql
from tests.sql_check import duck, reference_rows, rows_of

JOBS = {
    "stage_fares": core.staged_fares,
    "stage_snapshots": core.staged_snapshots,
    "route_baselines_exact": core.baselines_exact,
    "deal_scores": core.scores,
    "top_deals": core.top_deals,
    "top_baselines": core.top_baselines,
    "top_routes": core.top_routes,
    "deal_report": core.deal_report,
    "baseline_report": core.baseline_report,
    "run_checks": core.declared_checks,
    "quarantine_fares": core.fares_quarantine,
    "quarantine_snapshots": core.snapshots_quarantine,
    "expected_fares": analysis.expected_fares,
    "fare_calendar": analysis.fare_calendar,
    "best_deal_per_route": analysis.best_deal_per_route,
    "deal_frequency": analysis.deal_frequency,
    "carrier_deal_rate": analysis.carrier_deal_rate,
    "score_coverage": analysis.score_coverage,
    "best_time_to_book": analysis.best_time_to_book,
    "snapshot_price_profile": analysis.snapshot_price_profile,
    "route_seasonality": analysis.route_seasonality,
    "carrier_pricing": analysis.carrier_pricing,
    "baselines_by_carrier": analysis.baselines_by_carrier,
    "baselines_by_year": analysis.baselines_by_year,
    "baselines_as_of_loads": analysis.baselines_as_of_loads,
    "price_anomalies": analysis.price_anomalies,
    "backtest_deals": analysis.backtest_deals,
    "price_history": analysis.price_history,
    "price_drops_vs_previous": analysis.price_drops_vs_previous,
    "current_prices": analysis.current_prices,
    "route_search": route_search.route_search,
    "daily_metrics": analysis.daily_metrics,
    "quote_volatility": watchlist.quote_volatility,
    "deal_persistence": watchlist.deal_persistence,
    "baseline_history": analysis.baseline_history,
    "baseline_changes": analysis.baseline_changes,
    "score_incremental": analysis.score_as_of_versions,
    "price_drop_events": analysis.price_drop_events,
    "deal_alerts_batch": analysis.deal_alerts_batch,
    "event_delivery_report": analysis.event_delivery_report,
    "check_baseline_coverage": analysis.check_baseline_coverage,
    "check_quartile_order": analysis.check_quartile_order,
    "check_source_freshness": analysis.check_source_freshness,
    "null_profile": analysis.null_profile,
    "check_snapshot_lead_times": analysis.check_snapshot_lead_times,
    "duplicate_snapshot_ids": analysis.duplicate_snapshot_ids,
    "quarter_row_counts": analysis.quarter_row_counts,
    "reloaded_fare_duplicates": analysis.reloaded_fare_duplicates,
    "conform_quotes": analysis.conformed_quotes,
    "merge_quotes_into_snapshots": analysis.merged_snapshots,
    "write_clustered_snapshots": marts.write_clustered_snapshots,
    "deal_scores_stream": streams.deal_scores_stream,
    "price_drop_events_stream": streams.price_drop_events_stream,
    "route_fare_trend": analysis.route_fare_trend,
    "carrier_share_shift": analysis.carrier_share_shift,
    "archive_header_drift": ingest.archive_header_drift,
    "booking_curve": analysis.booking_curve,
    "fare_histogram": analysis.fare_histogram,
    "route_competition": analysis.route_competition,
    "layered_deal_scores": analysis.layered_deal_scores,
    "fare_index": analysis.fare_index,
    "reconcile_deal_events": analysis.reconcile_deal_events,
    "replay_deal_rule": watchlist.replay_deal_rule,
}


def test_every_reference_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    df = JOBS[name](spark, root)
    cols, expected = reference_rows(duck(root), reference_sql(name))
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
