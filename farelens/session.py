"""Spark session settings and the shared scratch location.

The settings favour the runtime re-planning of adaptive query execution: shuffle
partitions are coalesced after each stage, joins switch to broadcast only once
the materialised size of a side is known to be small, and skewed join
partitions are split. Timestamps are read and written in UTC. Streaming state
lives in RocksDB, on local disk with checkpointed snapshots, so large
deduplication state does not sit on the JVM heap.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Applied only to sizes measured from materialised stages at run time.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "farelens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    explicit = shuffle_partitions or "spark.sql.shuffle.partitions" in (extra_conf or {})
    if not explicit:
        # Several shuffle partitions per core: large shuffles stay within executor
        # memory, and adaptive execution coalesces the small ones after each stage.
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, 4 * cores)))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    This is the folder named by ``spark.checkpoint.dir``. When it is unset and
    Spark runs in local mode, a fresh folder is made and registered, so that
    local runs work; on a cluster the setting is required, because a folder
    local to one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="farelens-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )
