"""The baseline history table, kept as numbered versions under one folder.

Each merge reads the newest version, merges the recorded baseline versions
into it, and writes the result as the next version; readers take the newest.
A version is never rewritten, so a merge that stops midway leaves the previous
version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators.history import HISTORY_COLUMNS, merge_baseline_history
from farelens.sources.batch_table import committed_batches

HISTORY_SCHEMA = (
    "baseline_id string, route_origin string, route_dest string, quarter_bucket bigint, "
    "p25_fare_usd double, median_fare_usd double, p75_fare_usd double, sample_size bigint, "
    "total_passengers bigint, earliest_year bigint, latest_year bigint, valid_from timestamp, "
    "valid_to timestamp, is_current boolean"
)


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version of the history table, or None before the first merge."""
    versions = committed_batches(spark, root, "version=")
    if not versions:
        return None
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/version={versions[-1]}")


def merge_history_table(spark: SparkSession, versions: DataFrame, root: str) -> DataFrame:
    """Merge recorded baseline versions into the history table; return the new version."""
    existing = committed_batches(spark, root, "version=")
    nxt = (existing[-1] + 1) if existing else 1
    merged = merge_baseline_history(read_history(spark, root), versions)
    merged.select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{root}/version={nxt}")
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/version={nxt}").select(
        *HISTORY_COLUMNS
    )
