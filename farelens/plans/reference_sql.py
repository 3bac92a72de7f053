"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<name>.sql`` file beside this module states in plain SQL what one job
returns, over tables registered under their raw names. A file may read other
jobs' results by name; ``reference_sql`` inlines those as common table
expressions, so every statement runs on the raw tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent

# Results that a reference statement reads by name, per statement.
DEPENDS = {
    "deal_scores": ["stage_snapshots", "route_baselines_exact"],
    "top_deals": ["deal_scores"],
    "top_baselines": ["route_baselines_exact"],
    "top_routes": ["route_baselines_exact"],
    "run_checks": ["stage_fares", "stage_snapshots", "route_baselines_exact", "deal_scores"],
    "deal_report": ["top_deals"],
    "baseline_report": ["top_baselines"],
    "expected_fares": ["deal_scores"],
    "fare_calendar": ["top_routes", "route_baselines_exact"],
    "best_deal_per_route": ["deal_scores"],
    "deal_frequency": ["deal_scores"],
    "carrier_deal_rate": ["deal_scores"],
    "score_coverage": ["deal_scores", "route_baselines_exact"],
    "best_time_to_book": ["stage_snapshots"],
    "snapshot_price_profile": ["stage_snapshots"],
    "route_seasonality": ["route_baselines_exact"],
    "carrier_pricing": ["stage_fares", "route_baselines_exact"],
    "baselines_by_carrier": ["stage_fares"],
    "baselines_by_year": ["stage_fares"],
    "baselines_as_of_loads": ["stage_fares"],
    "price_anomalies": ["deal_scores"],
    "backtest_deals": ["stage_fares"],
    "price_history": ["stage_snapshots"],
    "price_drops_vs_previous": ["price_history"],
    "current_prices": ["stage_snapshots"],
    "score_incremental": ["stage_snapshots"],
    "price_drop_events": ["deal_scores"],
    "check_baseline_coverage": ["stage_fares", "route_baselines_exact"],
    "check_snapshot_lead_times": ["stage_snapshots"],
    "duplicate_snapshot_ids": ["stage_snapshots"],
    "merge_quotes_into_snapshots": ["conform_quotes"],
    "write_clustered_snapshots": ["stage_snapshots"],
    "deal_scores_stream": ["deal_scores"],
    "route_fare_trend": ["stage_fares"],
    "carrier_share_shift": ["stage_fares"],
    "booking_curve": ["stage_snapshots"],
    "fare_histogram": ["stage_fares"],
    "route_competition": ["stage_fares", "route_baselines_exact"],
    "price_drop_events_stream": ["price_drop_events"],
    "deal_persistence": ["route_baselines_exact"],
    "daily_metrics": ["deal_scores"],
    "route_search": ["deal_scores"],
    "layered_deal_scores": ["stage_fares", "stage_snapshots"],
    "fare_index": ["stage_fares"],
    "reconcile_deal_events": ["price_drop_events"],
    "replay_deal_rule": ["route_baselines_exact"],
}


@cache
def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _closure(dep, seen)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Standalone SQL for job ``name`` over the raw tables."""
    deps = _closure(name, [])
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
