"""Tables that grow by numbered batches, each visible as a whole or not at all.

A batch is a folder of its own. Spark marks it once all its files are in place, and readers take
marked batches only, so a job that stops midway leaves nothing to see, and its rerun
overwrites what it left. A marked batch is never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def committed_batches(spark: SparkSession, path: str, prefix: str = "batch=") -> list[int]:
    """Numbers of the batches that were written whole, in ascending order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    return sorted(
        int(name.removeprefix(prefix))
        for name in names
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    )


def write_batch(rows: DataFrame, path: str, number: int) -> None:
    """Write one batch, in place of an unfinished one of the same number."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={number}")


def read_batches(spark: SparkSession, path: str, schema: str, numbers: list[int] | None = None) -> DataFrame:
    """The rows of some batches, by default of all that were written whole."""
    numbers = committed_batches(spark, path) if numbers is None else numbers
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{path}/batch={n}" for n in numbers))
