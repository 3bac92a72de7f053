"""Streams over arrival batches, stopped and restarted, end where the batch jobs end."""

import os
import time

import pyarrow.parquet as pq
import pytest

from farelens.operators import events as EV
from farelens.operators import history as H
from farelens.operators import scoring as S
from farelens.plans import core, streams
from farelens.schemas import BASELINE_VERSIONS, DEAL_EVENTS, PRICE_SNAPSHOTS, ROUTE_BASELINES, STAGED_SNAPSHOTS
from farelens.streaming import jobs as J
from farelens.streaming.sources import table_stream
from tests.sql_check import rows_of


def split_table(src, folder, parts):
    """Write a table as ``parts`` files in row order, oldest first, as a queue would deliver them."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        t = time.time() - 100 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(inbox, os.path.basename(p))
        if not os.path.exists(dest):
            os.link(p, dest)


def fixed_baselines(spark, root, scratch):
    path = f"{scratch}/baselines"
    core.baselines_exact(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.schema(ROUTE_BASELINES).parquet(path)


def test_deal_scores_stream_equals_batch_across_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    parts = split_table(f"{root}/price_snapshots.parquet", f"{scratch}/parts", 4)
    base = fixed_baselines(spark, root, scratch)
    for upto in (2, 2, 4):
        arrive(parts, f"{scratch}/inbox", upto)
        stream = table_stream(spark, f"{scratch}/inbox", PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_deal_scores_stream(stream, base, f"{scratch}/scores", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/scores")
    assert rows_of(got) == rows_of(core.scores(spark, root))


def test_events_stream_equals_batch_across_restarts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    parts = split_table(f"{root}/price_snapshots.parquet", f"{scratch}/parts", 6)
    base = fixed_baselines(spark, root, scratch)
    for upto in (1, 4, 6, 6):
        arrive(parts, f"{scratch}/inbox", upto)
        stream = table_stream(spark, f"{scratch}/inbox", PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_price_drop_events_stream(stream, base, f"{scratch}/events", f"{scratch}/ck").awaitTermination()
    J.flush_price_drop_events(spark, f"{scratch}/events")
    got = J.read_batched(spark, f"{scratch}/events", J.EVENT_SCHEMA, EV.EVENT_COLUMNS)
    expected = EV.price_drop_events(core.scores(spark, root))
    assert got.count() == got.select("snapshot_id").distinct().count()
    assert rows_of(got) == rows_of(expected)


def run_alerts(spark, root, scratch, tag):
    parts = split_table(f"{root}/deal_events.parquet", f"{scratch}/{tag}/parts", 3)
    for upto in (2, 3, 3):
        arrive(parts, f"{scratch}/{tag}/inbox", upto)
        stream = table_stream(spark, f"{scratch}/{tag}/inbox", DEAL_EVENTS, max_files_per_trigger=1)
        J.start_deal_alerts(stream, f"{scratch}/{tag}/alerts", f"{scratch}/{tag}/ck").awaitTermination()
    alerts = spark.read.parquet(f"{scratch}/{tag}/alerts")
    events = spark.read.schema(DEAL_EVENTS).parquet(f"{root}/deal_events.parquet")
    assert alerts.count() == alerts.select("snapshot_id").distinct().count()
    # Every alert repeats one of its snapshot's events.
    assert alerts.select(*EV.ALERT_COLUMNS).subtract(events.select(*EV.ALERT_COLUMNS)).count() == 0
    return alerts, events


def test_alerts_once_per_snapshot(spark, data_dir, scratch):
    # Deliveries in order, lateness under the delay: every snapshot gets its alert.
    alerts, events = run_alerts(spark, os.path.join(data_dir, "sf0.001"), scratch, "ordered")
    assert alerts.count() == events.select("snapshot_id").distinct().count()
    # Shuffled deliveries: late snapshots may be missing, but none repeats.
    run_alerts(spark, os.path.join(data_dir, "odd"), scratch, "shuffled")


def test_incremental_staging_keeps_one_row_per_id(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    parts = split_table(f"{root}/price_snapshots.parquet", f"{scratch}/parts", 3)
    for upto in (1, 2, 3, 3):
        arrive(parts, f"{scratch}/inbox", upto)
        stream = table_stream(spark, f"{scratch}/inbox", PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_incremental_staging(stream, f"{scratch}/staged", f"{scratch}/ck").awaitTermination()
    got = spark.read.schema(STAGED_SNAPSHOTS).parquet(f"{scratch}/staged").select(*S.SNAPSHOT_COLUMNS)
    staged = core.staged_snapshots(spark, root)
    assert got.count() == got.select("snapshot_id").distinct().count()
    assert got.count() == staged.select("snapshot_id").distinct().count()
    assert got.subtract(staged).count() == 0


def test_incremental_scoring_equals_as_of_rule(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    parts = split_table(f"{root}/price_snapshots.parquet", f"{scratch}/parts", 3)
    versions = f"{root}/baseline_versions.parquet"
    for upto in (2, 3):
        arrive(parts, f"{scratch}/inbox", upto)
        stream = table_stream(spark, f"{scratch}/inbox", PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_incremental_scoring(stream, versions, BASELINE_VERSIONS, f"{scratch}/scores",
                                    f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/scores").drop(J.BATCH_COLUMN)
    expected = H.score_as_of(core.staged_snapshots(spark, root),
                             spark.read.schema(BASELINE_VERSIONS).parquet(versions))
    assert rows_of(got) == rows_of(expected)


def test_events_wait_for_all_rows_of_an_id(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    t0 = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame(
        [("b", "AAA", "BBB", 2, Decimal(150), Decimal(200), Decimal(250), 500, 900, 2024, 2025)], ROUTE_BASELINES
    )

    # Quotes made up for the test.
    def quote(sid, polled, price):
        return (sid, polled, "AAA", "BBB", "AA", "economy", price, 5, dt.date(2026, 5, 1), 30)

    batches = [
        [quote("X", t0, 170.0), quote("Y", t0, 160.0)],
        # A cheaper cabin of X arrives in the next batch, while X still waits.
        [quote("X", t0, 150.0), quote("Z", t0 + dt.timedelta(days=10), 160.0)],
        # Polled long before the newest poll seen: late, dropped.
        [quote("W", t0 - dt.timedelta(days=30), 100.0)],
    ]
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PRICE_SNAPSHOTS).coalesce(1).write.parquet(f"{scratch}/b{i}")
        src = [f for f in os.listdir(f"{scratch}/b{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch}/b{i}/{src}", f"{inbox}/part-{i:03d}.parquet")
        stream = table_stream(spark, inbox, PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_price_drop_events_stream(stream, base, f"{scratch}/events", f"{scratch}/ck").awaitTermination()
    before_flush = {r.snapshot_id for r in J.read_batched(spark, f"{scratch}/events", J.EVENT_SCHEMA, ["snapshot_id"]).collect()}
    assert before_flush == {"X", "Y"}
    J.flush_price_drop_events(spark, f"{scratch}/events")
    got = {r.snapshot_id: r.price_usd for r in J.read_batched(spark, f"{scratch}/events", J.EVENT_SCHEMA, EV.EVENT_COLUMNS).collect()}
    assert got == {"X": Decimal("150"), "Y": Decimal("160"), "Z": Decimal("160")}


def test_events_never_repeat_after_a_flush(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    t0 = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame(
        [("b", "AAA", "BBB", 2, Decimal(150), Decimal(200), Decimal(250), 500, 900, 2024, 2025)], ROUTE_BASELINES
    )
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    # Quotes made up for the test.
    for i, sid in enumerate(["X", "Y", "Z"]):
        row = (sid, t0 + dt.timedelta(days=10 * i), "AAA", "BBB", "AA", "economy", 150.0, 5, dt.date(2026, 5, 1), 30)
        spark.createDataFrame([row], PRICE_SNAPSHOTS).coalesce(1).write.parquet(f"{scratch}/b{i}")
        src = [f for f in os.listdir(f"{scratch}/b{i}") if f.endswith(".parquet")][0]
        os.link(f"{scratch}/b{i}/{src}", f"{inbox}/part-{i:03d}.parquet")
        stream = table_stream(spark, inbox, PRICE_SNAPSHOTS, max_files_per_trigger=1)
        J.start_price_drop_events_stream(stream, base, f"{scratch}/events", f"{scratch}/ck").awaitTermination()
        J.flush_price_drop_events(spark, f"{scratch}/events")
        got = J.read_batched(spark, f"{scratch}/events", J.EVENT_SCHEMA, ["snapshot_id"]).collect()
        assert sorted(r.snapshot_id for r in got) == ["X", "Y", "Z"][: i + 1]


def test_a_replayed_batch_without_rows_replaces_its_output(spark, scratch):
    rows = spark.createDataFrame([("X",)], "snapshot_id string")
    J._write_batch(rows, f"{scratch}/t", 0)
    J._write_batch(rows, f"{scratch}/t", 1)
    J._write_batch(rows.where("false"), f"{scratch}/t", 1)
    assert J.read_batched(spark, f"{scratch}/t", "snapshot_id string", ["snapshot_id"]).count() == 1


@pytest.mark.parametrize("job", [
    streams.deal_alerts, streams.deal_scores_stream, streams.price_drop_events_stream, streams.score_incremental_stream,
    streams.stage_snapshots_incremental,
])
def test_tables_kept_as_folders_are_streamed_like_single_files(spark, data_dir, scratch, job):
    root = os.path.join(data_dir, "sf0.001")
    for name in ("deal_events", "price_snapshots"):
        split_table(f"{root}/{name}.parquet", f"{scratch}/{name}.parquet", 3)
    for name in ("baseline_versions", "fares_historical"):
        os.symlink(f"{root}/{name}.parquet", f"{scratch}/{name}.parquet")
    single = sorted(r.snapshot_id for r in job(spark, root).select("snapshot_id").collect())
    assert single and sorted(r.snapshot_id for r in job(spark, scratch).select("snapshot_id").collect()) == single
