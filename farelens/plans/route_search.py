"""The serving table behind route search: one row per route, found by reading one bucket."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.columns import route_dest, route_origin
from farelens.operators.offers import route_offers
from farelens.plans import core
from farelens.plans.marts import scratch_path

#: Routes per bucket stay in the thousands for some millions of routes.
BUCKETS = 64


def route_label(origin: Column, dest: Column) -> Column:
    """The serving table's key: both airports in order, whatever the direction asked for."""
    return F.concat_ws("-", route_origin(origin, dest), route_dest(origin, dest))


def write_serving_table(offers: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Write route offers as the catalog table ``table``, bucketed and sorted by route.

    Rows are shuffled to their buckets first, so each bucket is one file.
    """
    keyed = offers.withColumn("route", route_label(F.col("route_origin"), F.col("route_dest")))
    (
        keyed.repartition(buckets, "route")
        .write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, "route")
        .sortBy("route")
        .saveAsTable(table)
    )


def find_route(spark: SparkSession, table: str, origin: str, dest: str) -> DataFrame:
    """The serving row of a route in either direction; reads one bucket."""
    key = "-".join(sorted((origin, dest), key=str.encode))
    return spark.table(table).where(F.col("route") == key).drop("route")


def route_search(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Build the serving table as of an instant, by default the newest poll, and return it."""
    quotes = core.staged_snapshots(spark, root)
    if as_of is None:
        newest = quotes.agg(F.max(F.unix_micros("polled_at"))).first()[0] or 0
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest)
    table = f"route_search_{uuid.uuid4().hex}"
    write_serving_table(route_offers(quotes, core.baselines_exact(spark, root), as_of), table, scratch_path(spark, "route_search"))
    return spark.table(table).drop("route")
