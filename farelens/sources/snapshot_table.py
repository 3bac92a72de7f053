"""The raw snapshot table: Parquet partitioned by the UTC day of ``polled_at``.

Quotes are appended, or the table is replaced whole. The insert-only merge adds
quotes whose snapshot id the table does not hold yet, so replaying a batch adds
nothing and existing rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.functions.columns import utc_date
from farelens.operators.quotes import SNAPSHOT_RAW_COLUMNS, unseen_quotes
from farelens.schemas import PRICE_SNAPSHOTS
from farelens.sources.paths import path_exists

PARTITION_COLUMN = "polled_date"


def ensure_snapshot_table(spark: SparkSession, path: str) -> None:
    """Create the empty, day-partitioned snapshot table at ``path`` unless it exists."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], PRICE_SNAPSHOTS)
        write_snapshots(empty, path, replace=False)


def write_snapshots(quotes: DataFrame, path: str, replace: bool = False) -> None:
    """Append quotes, or replace the whole table, partitioned by UTC poll day."""
    (
        quotes.select(*SNAPSHOT_RAW_COLUMNS)
        .withColumn(PARTITION_COLUMN, utc_date("polled_at"))
        .write.mode("overwrite" if replace else "append")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot table with its declared column types and order."""
    schema = f"{PRICE_SNAPSHOTS}, {PARTITION_COLUMN} date"
    return spark.read.schema(schema).parquet(path).select(*SNAPSHOT_RAW_COLUMNS)


def merge_into_snapshots(spark: SparkSession, conformed: DataFrame, path: str) -> int:
    """Insert conformed quotes whose id is not in the table; return how many were added.

    One quote per new id (the smallest observation id); quotes without an id
    are never inserted; existing rows are untouched.
    """
    from farelens.session import shared_root

    ensure_snapshot_table(spark, path)
    shared_root(spark)
    existing = read_snapshots(spark, path)
    # Materialised in the shared checkpoint folder before writing, because the
    # anti-join reads the very table the inserts are appended to.
    staged = unseen_quotes(existing, conformed).checkpoint(eager=True)
    added = staged.count()
    if added:
        write_snapshots(staged, path)
    return added
