"""Named Parquet tables under a root folder, read with their declared schema.

Reading with an explicit schema keeps column types and order fixed whatever the
files carry, and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``root/name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table by name with its declared schema."""
    schema = RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
