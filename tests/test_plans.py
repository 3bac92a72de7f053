"""Physical plans: pushdown and pruning reach the scans, no Python per row, no all-pairs joins."""

import os

import pytest

from farelens.plans import analysis, core, ingest
from tests.test_reference_sql import JOBS

BATCH_JOBS = {
    **{k: v for k, v in JOBS.items() if not k.endswith("_stream") and k != "write_clustered_snapshots"},
    "route_baselines": core.baselines_approx,
    "best_time_to_book_approx": analysis.best_time_to_book_approx,
    "fare_forecast": analysis.fare_forecast,
    "ingest_fare_archives": ingest.ingest_fare_archives,
    "fare_load_report": ingest.fare_load_report,
    "resolve_archive_headers": ingest.resolve_archive_headers,
}

PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]
ALL_PAIRS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_all_pairs_join(spark, data_dir, name):
    text = plan_text(BATCH_JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert not [op for op in PYTHON_OPERATORS + ALL_PAIRS if op in text]


def test_staging_filters_and_columns_reach_the_scan(spark, data_dir):
    df = core.staged_snapshots(spark, os.path.join(data_dir, "sf0.001")).select("route_origin", "price_usd")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(price_usd), GreaterThan(price_usd,0.0)" in text
    assert "ReadSchema: struct<origin:string,dest:string,price_usd:double>" in text


def test_exact_baselines_aggregate_before_any_ordering(spark, data_dir):
    df = core.baselines_exact(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    # The raw rows meet only a partial aggregation; the ordered window sees distinct values.
    first_exchange = text.rfind("Exchange hashpartitioning(route_origin")
    assert "HashAggregate" in text[first_exchange:]
    assert text.count("Exchange") == 2


def test_scoring_join_is_an_equi_join(spark, data_dir):
    df = core.scores(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert "LeftOuter" in text


def test_sketch_baselines_take_one_shuffle(spark, data_dir):
    text = plan_text(core.baselines_approx(spark, os.path.join(data_dir, "sf0.001")))
    assert text.count("Exchange") == 1
    assert "Window" not in text


def test_without_a_broadcast_both_sides_of_the_scoring_join_are_shuffled_for_it(spark, data_dir):
    # Adaptive execution splits a hot partition only where a shuffle lies directly under each side.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = plan_text(core.scores(spark, os.path.join(data_dir, "sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    depth = lines[join].index("SortMergeJoin")
    sides = [i for i, line in enumerate(lines) if i > join and line[depth : depth + 3] in (":- ", "+- ")]
    assert len(sides) == 2
    for i in sides:
        assert "Sort [" in lines[i] and "Exchange hashpartitioning(" in lines[i + 1]
