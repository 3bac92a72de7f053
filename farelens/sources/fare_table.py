"""The raw fare table: a Parquet table partitioned by year and quarter.

Appends add files; a reload overwrites only the year-quarter partitions its
rows bring (dynamic partition overwrite), so reloading a quarter never doubles
it and untouched partitions keep their files. Partition columns come back as
the declared ``bigint`` and in the declared order because the table is always
read with its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.schemas import FARES_HISTORICAL
from farelens.sources.archives import FARE_COLUMNS
from farelens.sources.paths import path_exists

PARTITION_COLUMNS = ["year", "quarter"]


def ensure_fare_table(spark: SparkSession, path: str) -> None:
    """Create the empty, partitioned fare table at ``path`` unless it exists."""
    if not path_exists(spark, path):
        empty = spark.createDataFrame([], FARES_HISTORICAL)
        empty.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_fare_table(spark: SparkSession, path: str) -> DataFrame:
    """The fare table with its declared column types and order."""
    return spark.read.schema(FARES_HISTORICAL).parquet(path).select(*FARE_COLUMNS)


def append_fares(rows: DataFrame, path: str) -> None:
    """Append fare rows, partitioned by year and quarter."""
    rows.select(*FARE_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def replace_fare_partitions(rows: DataFrame, path: str) -> None:
    """Overwrite only the year-quarter partitions present in ``rows``."""
    (
        rows.select(*FARE_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
