"""Table-level jobs: snapshot writes and merges, the versioned baseline history."""

import datetime as dt
import os

from pyspark.sql import functions as F

from farelens.operators import history as H
from farelens.operators import quotes as QU
from farelens.plans import analysis
from farelens.plans.history_table import merge_history_table, read_history
from farelens.schemas import BASELINE_VERSIONS
from farelens.sources import snapshot_table as SN
from farelens.sources.tables import read_table
from tests.sql_check import rows_of


def test_snapshot_table_append_replace_and_merge(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    path = f"{scratch}/snapshots"
    raw = read_table(spark, root, "price_snapshots")
    SN.write_snapshots(raw, path)
    SN.write_snapshots(raw, path)
    assert SN.read_snapshots(spark, path).count() == 2 * raw.count()
    SN.write_snapshots(raw, path, replace=True)
    back = SN.read_snapshots(spark, path)
    assert back.columns == raw.columns and rows_of(back) == rows_of(raw)
    added = analysis.merge_conformed_quotes(spark, root, path)
    expected = QU.unseen_quotes(raw, analysis.conformed_quotes(spark, root)).count()
    assert added == expected > 0
    assert analysis.merge_conformed_quotes(spark, root, path) == 0
    assert rows_of(SN.read_snapshots(spark, path)) == rows_of(analysis.merged_snapshots(spark, root))


def test_history_merge_in_steps_equals_full_history(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    versions = spark.read.schema(BASELINE_VERSIONS).parquet(f"{root}/baseline_versions.parquet")
    instants = sorted(r[0] for r in versions.select("captured_at").distinct().collect())
    cut = instants[len(instants) // 2]
    merge_history_table(spark, versions.where(F.col("captured_at") < cut), f"{scratch}/h")
    merge_history_table(spark, versions, f"{scratch}/h")
    once = rows_of(read_history(spark, f"{scratch}/h"))
    assert once == rows_of(H.baseline_history(versions))
    merge_history_table(spark, versions, f"{scratch}/h")
    assert rows_of(read_history(spark, f"{scratch}/h")) == once


def test_publishing_jobs(spark, data_dir, scratch):
    from farelens.plans import core, publish

    root = os.path.join(data_dir, "sf0.001")
    publish.write_quarantines(spark, root, scratch)
    publish.write_quarantines(spark, root, scratch)
    q = spark.read.parquet(f"{scratch}/quarantine_fares")
    assert q.count() == core.fares_quarantine(spark, root).count()
    first = publish.append_price_drop_events(spark, root, f"{scratch}/events")
    assert first == analysis.price_drop_events(spark, root).count() > 0
    assert publish.append_price_drop_events(spark, root, f"{scratch}/events") == 0
    assert rows_of(publish.read_events(spark, f"{scratch}/events")) == rows_of(analysis.price_drop_events(spark, root))
    publish.rebuild_alerts(spark, root, f"{scratch}/alerts")
    assert spark.read.parquet(f"{scratch}/alerts").count() == analysis.deal_alerts_batch(spark, root).count()


def test_a_late_capture_gives_the_history_of_a_full_rebuild(spark, scratch):
    def captured(baseline, day, median):  # values made up for the test
        at = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
        return (day, at, baseline, "AAA", "BBB", 1, 10.0, median, 30.0, 5, 9, 2020, 2024)

    on_time = [captured("x", 1, 20.0), captured("x", 5, 20.0), captured("x", 9, 25.0), captured("y", 1, 20.0)]
    late = [captured("x", 3, 22.0), captured("y", 2, 20.0)]
    merge_history_table(spark, spark.createDataFrame(on_time, BASELINE_VERSIONS), f"{scratch}/h")
    everything = spark.createDataFrame(on_time + late, BASELINE_VERSIONS)
    merge_history_table(spark, everything, f"{scratch}/h")
    merged = read_history(spark, f"{scratch}/h")
    assert rows_of(merged) == rows_of(H.baseline_history(everything))
    got = [(r.valid_from.day, r.median_fare_usd) for r in merged.where("baseline_id = 'x'").orderBy("valid_from").collect()]
    assert got == [(1, 20.0), (3, 22.0), (5, 20.0), (9, 25.0)]
