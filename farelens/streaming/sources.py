"""File-stream sources over raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession,
    directory: str,
    schema: str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``directory`` in arrival order.

    ``name_glob`` restricts the files (``price_snapshots.parquet`` picks one
    table out of a folder holding several); ``max_files_per_trigger`` bounds a
    micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)
