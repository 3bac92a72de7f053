"""Streaming jobs over quotes and deal events.

Baselines used by a stream are read from a written table when the query starts
and stay fixed while it runs; restart the query to pick up a rebuild.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.operators import events as EV
from farelens.operators import history as H
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.session import shared_root
from farelens.sources.paths import path_exists

BATCH_COLUMN = "_batch_id"

EVENT_SCHEMA = (
    "snapshot_id string, polled_at timestamp, route_origin string, route_dest string, "
    "carrier string, price_usd decimal(18,9), baseline_median_usd decimal(18,9), "
    "deal_score decimal(29,9)"
)
PENDING_SCHEMA = EVENT_SCHEMA + ", _id_latest timestamp"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a folder of its own, replacing what a replayed batch left there."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None before the first write."""
    if not path_exists(spark, path):
        return None
    full = f"{schema}, {BATCH_COLUMN} bigint"
    return spark.read.schema(full).parquet(path).where(F.col(BATCH_COLUMN) < batch_id)


def read_batched(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """A table written by micro-batches, without the batch key."""
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path).select(*columns)


def start_deal_scores_stream(
    snapshots: DataFrame,
    baselines: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    threshold: str | Decimal = S.DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Score arriving quotes against fixed baselines and append every row to the scores table.

    A stream-static left join; no deduplication and no watermark, so each raw
    row is scored exactly once. The file sink commits each batch atomically and
    the checkpoint records the files already read, so restarts neither repeat
    nor skip rows.
    """
    scored = S.deal_scores(ST.stage_snapshots(snapshots), baselines, threshold)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start(sink_path)


def _batch_rows(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    """Rows written by exactly one batch, or None when the table does not exist yet."""
    if not path_exists(spark, path):
        return None
    full = f"{schema}, {BATCH_COLUMN} bigint"
    return spark.read.schema(full).parquet(path).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)


def _event_paths(events_path: str) -> tuple[str, str]:
    base = events_path.rstrip("/")
    return f"{base}_pending", f"{base}_progress"


def start_price_drop_events_stream(
    snapshots: DataFrame,
    baselines: DataFrame,
    events_path: str,
    checkpoint_path: str,
    delay: str = "4 days",
    threshold: str | Decimal = S.DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one price-drop event per deal quote id once all its rows can have arrived.

    The newest poll seen so far minus ``delay`` is the watermark. Deal rows
    polled before the watermark of the previous batch are dropped as late;
    the others join the pending candidates, which keep the best row per id (as
    the batch job chooses it). An id is emitted once the watermark passes its
    latest poll, and ids emitted before are never emitted again. Events,
    pending candidates and the watermark are all written keyed by batch id, so a
    replayed batch replaces its own output and a restart resumes from the last
    committed batch. ``flush_price_drop_events`` emits what is still pending
    when the input has ended.
    """
    spark = snapshots.sparkSession
    pending_path, progress_path = _event_paths(events_path)
    scored = S.deal_scores(ST.stage_snapshots(snapshots), baselines, threshold)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _emit(batch, batch_id)
        finally:
            batch.unpersist()

    def _emit(batch: DataFrame, batch_id: int) -> None:
        prev_progress = _batch_rows(spark, progress_path, batch_id - 1, "seen_max timestamp")
        horizon = prev_progress.agg(F.max("seen_max")).first()[0] if prev_progress is not None else None
        fresh = batch.where(F.col("is_deal")).select(*EV.EVENT_COLUMNS)
        if horizon is not None:
            fresh = fresh.where(F.col("polled_at") >= F.lit(horizon) - F.expr(f"INTERVAL {delay}"))
        pool = fresh.withColumn("_id_latest", F.col("polled_at"))
        pending = _batch_rows(spark, pending_path, batch_id - 1, PENDING_SCHEMA)
        if pending is not None:
            pool = pool.unionByName(pending)
        emitted = _earlier_batches(spark, events_path, batch_id, EVENT_SCHEMA)
        if emitted is not None:
            pool = pool.join(emitted.select("snapshot_id"), "snapshot_id", "left_anti")
        latest = pool.groupBy("snapshot_id").agg(F.max("_id_latest").alias("_id_latest"))
        best = EV.price_drop_events(pool.withColumn("is_deal", F.lit(True))).join(latest, "snapshot_id")
        newest = batch.agg(F.max("polled_at")).first()[0]
        seen = max([t for t in (horizon, newest) if t is not None], default=None)
        if seen is None:
            ready = best.where(F.lit(False))
        else:
            mark = F.lit(seen) - F.expr(f"INTERVAL {delay}")
            ready = best.where(F.col("_id_latest") < mark)
        waiting = best.join(ready.select("snapshot_id"), "snapshot_id", "left_anti")
        _write_batch(ready.select(*EV.EVENT_COLUMNS), events_path, batch_id)
        _write_batch(waiting.select(*EV.EVENT_COLUMNS, "_id_latest"), pending_path, batch_id)
        _write_batch(spark.createDataFrame([(seen,)], "seen_max timestamp"), progress_path, batch_id)

    writer = scored.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def flush_price_drop_events(spark: SparkSession, events_path: str) -> None:
    """Emit the candidates still pending after the last batch, once the input has ended.

    The last batch's events and pending candidates are rewritten as its events,
    with nothing left pending; ids flushed this way are never emitted again.
    """
    pending_path, progress_path = _event_paths(events_path)
    if not path_exists(spark, progress_path):
        return
    full = "seen_max timestamp, " + f"{BATCH_COLUMN} bigint"
    last = spark.read.schema(full).parquet(progress_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return
    waiting = _batch_rows(spark, pending_path, last, PENDING_SCHEMA)
    if waiting is None or waiting.limit(1).count() == 0:
        return
    done = _batch_rows(spark, events_path, last, EVENT_SCHEMA)
    merged = waiting.select(*EV.EVENT_COLUMNS)
    if done is not None:
        merged = done.select(*EV.EVENT_COLUMNS).unionByName(merged)
    # Materialised in the shared checkpoint folder: the rewrite replaces partitions it reads.
    shared_root(spark)
    merged = merged.checkpoint(eager=True)
    _write_batch(merged, events_path, last)
    _write_batch(spark.createDataFrame([], PENDING_SCHEMA), pending_path, last)


def start_deal_alerts(
    events: DataFrame,
    alerts_path: str,
    checkpoint_path: str,
    delay: str = "4 days",
    available_now: bool = True,
) -> StreamingQuery:
    """Consume the deal event queue and append one alert per snapshot id.

    Redeliveries and re-detections are dropped by a streaming deduplication on
    the snapshot id whose state expires ``delay`` after the poll time; the
    consumer keeps its own checkpoint, apart from the producer's.
    """
    deduped = events.withWatermark("polled_at", delay).dropDuplicatesWithinWatermark(["snapshot_id"])
    out = deduped.select(*EV.ALERT_COLUMNS)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start(alerts_path)


def start_incremental_staging(
    snapshots: DataFrame,
    staged_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage arriving quotes, adding one row per snapshot id never staged before.

    Streaming deduplication on the snapshot id keeps every id seen in the
    query's state store (one small key per id, disk-backed with RocksDB), so
    each batch checks only its own rows against that state instead of scanning
    the staged table. Which of an id's rows is kept follows arrival. The file
    sink and the checkpoint make restarts neither repeat nor skip rows.
    """
    staged = ST.stage_snapshots(snapshots).dropDuplicates(["snapshot_id"])
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start(staged_path)


def start_incremental_scoring(
    snapshots: DataFrame,
    versions_path: str,
    versions_schema: str,
    scores_path: str,
    checkpoint_path: str,
    threshold: str | Decimal = S.DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each arriving quote once against the baseline version in force at its poll.

    Every batch reads the recorded versions as they stand then; scores already
    written are never revisited.
    """
    spark = snapshots.sparkSession
    staged = ST.stage_snapshots(snapshots)

    def score(batch: DataFrame, batch_id: int) -> None:
        versions = spark.read.schema(versions_schema).parquet(versions_path)
        _write_batch(H.score_as_of(batch, versions, threshold), scores_path, batch_id)

    writer = staged.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
