"""The transform run and the clustered snapshot table.

``run_deal_marts`` defines the staged fares and snapshots as views, overwrites
the baselines table, then the deal-scores table built from the baselines just
written, runs the nine declared checks over the results, and fails after
writing when any check fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.columns import utc_date
from farelens.operators import baselines as B
from farelens.operators import quality as Q
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.plans import core
from farelens.schemas import DEAL_SCORES, ROUTE_BASELINES, STAGED_SNAPSHOTS
from farelens.session import shared_root


class ChecksFailed(RuntimeError):
    """Raised after a transform run whose checks reported failures."""

    def __init__(self, message: str, checks: list):
        super().__init__(message)
        self.checks = checks


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables under the shared root."""
    return f"{shared_root(spark)}/farelens/{name}/{uuid.uuid4().hex}"


def run_deal_marts(
    spark: SparkSession,
    raw_fares: DataFrame,
    raw_snapshots: DataFrame,
    warehouse: str,
    threshold: str = S.DEFAULT_THRESHOLD,
    strict: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild baselines and deal scores under ``warehouse``; return (scores, checks).

    Both tables are replaced whole on every run. Baselines use the sketch
    quartiles of the scheduled rebuild. With ``strict``, raises ``ChecksFailed``
    after writing when any check fails.
    """
    staged_fares = ST.stage_fares(raw_fares)
    staged_snaps = ST.stage_snapshots(raw_snapshots)
    staged_fares.createOrReplaceTempView("stg_fares_historical")
    staged_snaps.createOrReplaceTempView("stg_price_snapshots")

    baselines_path = f"{warehouse}/raw_intermediate/int_route_baselines"
    scores_path = f"{warehouse}/raw_analytics/mart_deal_scores"
    B.route_baselines(ST.clean_fares(raw_fares), exact=False).write.mode("overwrite").parquet(
        baselines_path
    )
    baselines = spark.read.schema(ROUTE_BASELINES).parquet(baselines_path)
    S.deal_scores(spark.table("stg_price_snapshots"), baselines, threshold).write.mode(
        "overwrite"
    ).parquet(scores_path)
    scores = spark.read.schema(DEAL_SCORES).parquet(scores_path)

    checks = Q.run_checks(
        {
            "stg_fares_historical": spark.table("stg_fares_historical"),
            "stg_price_snapshots": spark.table("stg_price_snapshots"),
            "int_route_baselines": baselines,
            "mart_deal_scores": scores,
        }
    )
    checks_path = f"{warehouse}/raw_analytics/check_results"
    checks.write.mode("overwrite").parquet(checks_path)
    checks = spark.read.schema(checks.schema).parquet(checks_path)
    if strict:
        failed = checks.where(~F.col("passed")).collect()
        if failed:
            listing = "; ".join(
                f"{r['model']}.{r['column_name']} {r['check']}: {r['failures']}" for r in failed
            )
            raise ChecksFailed(f"{len(failed)} check(s) failed: {listing}", failed)
    return scores, checks


def build_deal_marts(spark: SparkSession, root: str) -> DataFrame:
    """Run the transform into a new warehouse folder and return the rebuilt scores table.

    Check failures (quotes without a baseline, for instance) are reported by
    ``run_deal_marts`` in strict mode; this entry point returns the table either way.
    """
    scores, _ = run_deal_marts(
        spark,
        core.raw_fares(spark, root),
        core.raw_snapshots(spark, root),
        scratch_path(spark, "warehouse"),
        strict=False,
    )
    return scores


CLUSTERED_SCHEMA = STAGED_SNAPSHOTS + ", polled_date date"
CLUSTERED_COLUMNS = [*S.SNAPSHOT_COLUMNS, "polled_date"]


def write_clustered(snapshots: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write staged quotes partitioned by UTC poll day, rows of a route stored together.

    Range partitioning on (day, route, snapshot id) spreads a busy day, and a
    busy route within it, over many tasks while keeping each route's rows
    contiguous; each task sorts its slice by the same keys before writing, so
    files hold route runs whose min/max statistics let readers skip by route.
    """
    n = snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keys = ["polled_date", "route_origin", "route_dest", "snapshot_id"]
    keyed = snapshots.withColumn("polled_date", utc_date("polled_at"))
    (
        keyed.repartitionByRange(int(n), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("polled_date")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered snapshot table with declared column types and order."""
    return spark.read.schema(CLUSTERED_SCHEMA).parquet(path).select(*CLUSTERED_COLUMNS)


def write_clustered_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite staged snapshots clustered by day and route; return the table as read back."""
    path = scratch_path(spark, "snapshots_clustered")
    write_clustered(core.staged_snapshots(spark, root), path)
    return read_clustered(spark, path)
