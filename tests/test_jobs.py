"""Jobs without reference SQL: the forecast against NumPy, the sketch median's rank bound,
and the transform run's tables and failure."""

import math
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.operators import baselines as B
from farelens.operators.forecast import INDEX_ORIGIN_YEAR, fare_forecast
from farelens.plans import analysis, core
from farelens.plans.marts import ChecksFailed, run_deal_marts
from farelens.schemas import DEAL_SCORES, ROUTE_BASELINES


def brute_forecast(series):
    """series: {(year, quarter): median} -> (target year, target quarter, forecast)."""
    ts = {(y - INDEX_ORIGIN_YEAR) * 4 + q - 1: m for (y, q), m in series.items()}
    t = np.array(sorted(ts), dtype=float)
    y = np.array([ts[int(k)] for k in t], dtype=float)
    slope, intercept = (np.polyfit(t, y, 1) if len(t) > 1 else (0.0, y[0]))
    target = t.max() + 1
    quarter = int(target) % 4 + 1
    ratios = [y[i] / (intercept + slope * t[i]) for i in range(len(t)) if int(t[i]) % 4 + 1 == quarter
              and intercept + slope * t[i] > 0]
    factor = sum(ratios) / len(ratios) if ratios else 1.0
    return int(target) // 4 + INDEX_ORIGIN_YEAR, quarter, max(intercept + slope * target, 0.0) * factor


def test_forecast_matches_least_squares(spark):
    # Made-up quarterly medians for the test.
    series = {
        "AAA": {(2023, 1): 100, (2023, 2): 120, (2023, 3): 90, (2023, 4): 110, (2024, 1): 104, (2024, 2): 126},
        "BBB": {(2024, 3): 300},
        "CCC": {(2022, 4): 50, (2024, 1): 80, (2024, 4): 70},
    }
    rows = [(r, "ZZZ", y, q, Decimal(m)) for r, s in series.items() for (y, q), m in s.items()]
    yearly = spark.createDataFrame(
        rows, "route_origin string, route_dest string, year bigint, quarter bigint, median_fare_usd decimal(18,9)"
    )
    got = {r.route_origin: r for r in fare_forecast(yearly).collect()}
    for route, s in series.items():
        year, quarter, value = brute_forecast(s)
        assert (got[route].forecast_year, got[route].forecast_quarter) == (year, quarter)
        assert float(got[route].forecast_median_usd) == pytest.approx(value, abs=0.006)
        assert got[route].periods == len(s)


def test_forecast_runs_on_every_route(spark, data_dir):
    out = analysis.fare_forecast(spark, os.path.join(data_dir, "sf0.001"))
    routes = core.cleaned_fares(spark, os.path.join(data_dir, "sf0.001")).where(
        F.col("year").isNotNull() & F.col("quarter").isNotNull()
    ).select("route_origin", "route_dest").distinct()
    assert out.count() == routes.count()
    assert out.where(F.col("forecast_median_usd") < 0).count() == 0


def test_sketch_median_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = analysis.best_time_to_book_approx(spark, root)
    exact = analysis.best_time_to_book(spark, root)
    keys = ["route_origin", "route_dest", "lead_bucket"]
    assert approx.select(*keys, "quotes").subtract(exact.select(*keys, "quotes")).count() == 0
    rows = core.staged_snapshots(spark, root).where(F.col("days_to_departure") >= 0)
    from farelens.functions.columns import lead_bucket

    rows = rows.withColumn("lead_bucket", lead_bucket("days_to_departure"))
    joined = rows.join(approx, keys).groupBy(*keys, "quotes").agg(
        F.count_if(F.col("price_usd") < F.col("median_price_usd")).alias("lo"),
        F.count_if(F.col("price_usd") <= F.col("median_price_usd")).alias("hi"),
    )
    for r in joined.collect():
        target = math.ceil(r.quotes / 2)
        assert r.lo + 1 - 0.01 * r.quotes <= target <= r.hi + 0.01 * r.quotes


def test_transform_run_writes_tables_then_fails_on_checks(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    with pytest.raises(ChecksFailed) as err:
        run_deal_marts(spark, core.raw_fares(spark, root), core.raw_snapshots(spark, root), scratch)
    assert "deal_score not_null" in str(err.value)
    base = spark.read.schema(ROUTE_BASELINES).parquet(f"{scratch}/raw_intermediate/int_route_baselines")
    scores = spark.read.schema(DEAL_SCORES).parquet(f"{scratch}/raw_analytics/mart_deal_scores")
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(
        map(tuple, B.route_baselines(core.cleaned_fares(spark, root), exact=False).collect()), key=repr)
    assert scores.count() == core.staged_snapshots(spark, root).count()
    assert {t.name for t in spark.catalog.listTables()} >= {"stg_fares_historical", "stg_price_snapshots"}
    # Scores follow the medians actually used.
    wrong = scores.where(
        F.col("baseline_median_usd").isNotNull()
        & (F.col("deal_score") != F.round((F.col("baseline_median_usd") - F.col("price_usd"))
                                          / F.col("baseline_median_usd"), 9))
    )
    assert wrong.count() == 0
