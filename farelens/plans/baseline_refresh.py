"""The monthly refresh: load released fare archives and rebuild the baselines that they touch.

A folder holds the fare table and, beside it, how many records and passengers each route has at each
fare, per year and quarter. A load replaces whole year-quarters, so only their counts are taken
again. Quartiles of a quarter then follow from its stored counts of all years, without
rereading old fares, and baselines of other quarters are carried over.

The baselines table is a batch of its own per refresh, and the newest one counts. It is written last: a
refresh that stops before leaves the old baselines in force. The next one also takes in all fares
loaded since the baselines that are in force.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import baselines as B
from farelens.operators import staging as ST
from farelens.operators.grouped import shuffle_parts, spread
from farelens.plans import ingest
from farelens.plans.history_table import merge_history_table
from farelens.plans.marts import scratch_path
from farelens.schemas import ROUTE_BASELINES
from farelens.sources import fare_table as FT
from farelens.sources.batch_table import committed_batches, read_batches, write_batch

FARE_COUNTS = (
    "route_origin string, route_dest string, fare_usd decimal(18,9), records bigint, passengers bigint, "
    "quarter bigint, year bigint"
)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
MICROSECOND = dt.timedelta(microseconds=1)


def _among(values: set[tuple], *columns: str) -> Column:
    """Whether the columns hold one of some values, null equal to null; leaves out the folders of others."""
    same = [
        reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v).cast("long")) for c, v in zip(columns, each, strict=True)))
        for each in values
    ]
    return reduce(Column.__or__, same, F.lit(False))


def _store_counts(spark: SparkSession, folder: str, periods: set[tuple]) -> None:
    """Count the fares of some year-quarters anew, in place of their earlier counts."""
    fares = FT.read_fare_table(spark, f"{folder}/fares").where(_among(periods, "year", "quarter"))
    clean = ST.clean_fares(fares).select("year", "quarter", *B.ROUTE, "fare_usd", "passengers")
    counts = spread(clean, *B.ROUTE, "fare_usd").groupBy("year", "quarter", *B.ROUTE, "fare_usd").agg(
        F.count("*").alias("records"), F.sum("passengers").cast("long").alias("passengers")
    )
    # A period without valid fares must still replace its earlier counts, so each has one row of none.
    none = spark.createDataFrame([(None, None, None, 0, 0, quarter, year) for year, quarter in periods], FARE_COUNTS)
    # Sorted into ranges, a period's counts lie in a few files however many tasks write, and a busy one is split.
    (
        counts.unionByName(none)
        .repartitionByRange(shuffle_parts(spark), "quarter", "year", *B.ROUTE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("quarter", "year")
        .parquet(f"{folder}/fare_counts")
    )


def _baselines(spark: SparkSession, folder: str, quarters: set[tuple]) -> DataFrame:
    """Exact baselines of some quarters, over all years."""
    counts = spark.read.schema(FARE_COUNTS).parquet(f"{folder}/fare_counts").where("records > 0")
    counts = spread(counts.where(_among(quarters, "quarter")), *B.ROUTE, "fare_usd")
    return B.route_baselines(counts, exact=True, weight="records")


def _record(spark: SparkSession, baselines: DataFrame, folder: str, captured_at: dt.datetime) -> None:
    """Merge baselines into the history table as captures of one instant."""
    money = {c: F.col(c).cast("double") for c in B.QUARTILES}
    captures = baselines.withColumns({**money, "captured_at": F.lit(captured_at).cast("timestamp")})
    merge_history_table(spark, captures, f"{folder}/baseline_history")


def start_fare_tables(spark: SparkSession, fares: DataFrame, folder: str) -> None:
    """Begin a folder of fare tables with fares that are loaded already."""
    # Writing sorts each task's rows by period, so they come in many small ranges, each within a period or two.
    ranges = fares.repartitionByRange(shuffle_parts(spark), "year", "quarter", "origin", "dest")
    FT.append_fares(ranges, f"{folder}/fares")
    table = FT.read_fare_table(spark, f"{folder}/fares")
    # One row per year and quarter.
    found = table.groupBy("year", "quarter").agg(F.max(F.unix_micros("loaded_at")).alias("loaded_at")).collect()
    if found:
        periods, last = {(p.year, p.quarter) for p in found}, max(p.loaded_at for p in found)
        _store_counts(spark, folder, periods)
        write_batch(_baselines(spark, folder, {(quarter,) for _, quarter in periods}), f"{folder}/baselines", last)
        _record(spark, read_baselines(spark, folder), folder, EPOCH + last * MICROSECOND)


def read_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """The baselines in force."""
    return read_batches(spark, f"{folder}/baselines", ROUTE_BASELINES, committed_batches(spark, f"{folder}/baselines")[-1:])


def refresh_baselines(spark: SparkSession, lines: DataFrame, folder: str, as_of: dt.datetime) -> DataFrame:
    """Load archives, rebuild the baselines that they touch, and return how each baseline changed.

    Archives replace the year-quarters that they bring; a failed one is in the load report and stops no
    other. Changed and new baselines enter the baseline history as of ``as_of``. A second run with the
    same archives finds every baseline unchanged.
    """
    ingest.reload_quarters(spark, lines, f"{folder}/fares", f"{folder}/load_report", as_of)

    # Batches are numbered by the microsecond of their load. File statistics leave only files loaded since.
    last = max(committed_batches(spark, f"{folder}/baselines"), default=-1)
    stamp = F.col("loaded_at")
    since = (stamp > F.timestamp_micros(F.lit(last))) | (stamp == F.lit(as_of).cast("timestamp"))
    table = FT.read_fare_table(spark, f"{folder}/fares")
    periods = {(p.year, p.quarter) for p in table.where(since).select("year", "quarter").distinct().collect()}
    old = read_baselines(spark, folder)
    if not periods:
        return B.compare_baselines(old, old)
    _store_counts(spark, folder, periods)
    quarters = {(quarter,) for _, quarter in periods}
    carried_over = old.where(~_among(quarters, "quarter_bucket"))
    path = scratch_path(spark, "baselines")
    carried_over.unionByName(_baselines(spark, folder, quarters)).write.parquet(path)
    new = spark.read.schema(ROUTE_BASELINES).parquet(path)
    _record(spark, new, folder, as_of)
    write_batch(new, f"{folder}/baselines", max(last + 1, (as_of - EPOCH) // MICROSECOND))
    return B.compare_baselines(old, new)
