"""Jobs that write a table into a new folder under the shared root and return it as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.columns import utc_date
from farelens.plans import analysis, core, ingest, publish
from farelens.plans.history_table import merge_history_table
from farelens.plans.marts import scratch_path
from farelens.sources import fare_table
from farelens.sources.snapshot_table import PARTITION_COLUMN
from farelens.sources.tables import read_table


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantined_fares(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of raw fares, each with the first rule it breaks."""
    return _written(core.fares_quarantine(spark, root), scratch_path(spark, "quarantine_fares"))


def quarantined_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of raw quotes, each with the first rule it breaks."""
    return _written(core.snapshots_quarantine(spark, root), scratch_path(spark, "quarantine_snapshots"))


def conformed_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Observed quotes in snapshot form, written by UTC poll day."""
    quotes = analysis.conformed_quotes(spark, root)
    path = scratch_path(spark, "conformed_quotes")
    dated = quotes.withColumn(PARTITION_COLUMN, utc_date("polled_at"))
    dated.write.partitionBy(PARTITION_COLUMN).parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*quotes.columns)


def price_drop_events(spark: SparkSession, root: str) -> DataFrame:
    """The events table after appending an event for each deal quote."""
    path = scratch_path(spark, "price_drop_events")
    publish.append_price_drop_events(spark, root, path)
    return publish.read_events(spark, path)


def baseline_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table after merging all recorded baseline versions."""
    return merge_history_table(spark, read_table(spark, root, "baseline_versions"), scratch_path(spark, "baseline_history"))


def loaded_fares(spark: SparkSession, root: str) -> DataFrame:
    """The fare table after loading every archive; failed archives are in the load report beside it."""
    folder = scratch_path(spark, "fare_load")
    lines = read_table(spark, root, "archive_lines")
    ingest.load_archives(spark, lines, f"{folder}/fares", f"{folder}/report", ingest.DEFAULT_LOAD_AS_OF, fail_on_error=False)
    return fare_table.read_fare_table(spark, f"{folder}/fares")
