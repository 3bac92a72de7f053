"""Baselines of the latest years, built from a stored table of yearly fare summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.baselines import ROUTE
from farelens.operators.fare_summaries import SUMMARY, rolling_baselines, summarise_fares
from farelens.plans import core
from farelens.plans.marts import scratch_path


def store_summaries(spark: SparkSession, fares: DataFrame, path: str, years: list[int] | None = None) -> None:
    """Summarise cleaned fares by year into the table at ``path``.

    ``years`` are those loaded again: only their fares are read and only their summaries replaced, also
    by none. By default each year found in ``fares`` is replaced.
    """
    summaries = summarise_fares(fares if years is None else fares.where(F.col("year").isin(years)))
    # A year left without fares must still replace its earlier summaries, so each has one row of none.
    none = spark.createDataFrame([(None, None, None, None, 0, 0, year) for year in years or []], SUMMARY)
    (
        summaries.unionByName(none)
        .repartitionByRange("year", *ROUTE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries of all years."""
    return spark.read.schema(SUMMARY).parquet(path).where("sample_size > 0")


def latest_years_baselines(spark: SparkSession, root: str, years: int = 3) -> DataFrame:
    """Summarise all fares by year, then build every window of years from the stored summaries."""
    path = scratch_path(spark, "fare_summaries")
    store_summaries(spark, core.cleaned_fares(spark, root), path)
    return rolling_baselines(read_summaries(spark, path), years)
