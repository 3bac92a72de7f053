"""Fare archive jobs: header resolution, parsing, load reports and table loads.

A load parses every selected archive on the executors, keeps the rows of the
archives that parsed whole, writes them to the fare table partitioned by year
and quarter, writes the per-archive report, and then fails the run when any
archive failed, naming each.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from typing import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelens.session import shared_root
from farelens.sources import archives as AR
from farelens.sources import fare_table as FT
from farelens.sources.tables import read_table
from farelens.sources.paths import path_exists
from farelens.sources.zip_archives import read_zip_archives

log = logging.getLogger(__name__)

# Load stamp used when a job is not given one (UTC).
DEFAULT_LOAD_AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


class FareLoadError(RuntimeError):
    """Raised after a load when one or more archives failed; lists each with its cause."""


def _lines(spark: SparkSession, root: str, year=None, quarters=None) -> DataFrame:
    return AR.select_archives(read_table(spark, root, "archive_lines"), year, quarters)


def ingest_fare_archives(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEFAULT_LOAD_AS_OF,
    year: int | None = None,
    quarters: Iterable[int] | None = None,
) -> DataFrame:
    """Fare rows of every selected archive that parsed whole, stamped ``as_of``."""
    rows, _ = AR.archive_fares(_lines(spark, root, year, quarters), as_of)
    return rows


def fare_load_report(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = DEFAULT_LOAD_AS_OF,
    year: int | None = None,
    quarters: Iterable[int] | None = None,
) -> DataFrame:
    """Per selected archive: rows loaded and, for a failed archive, why."""
    _, report = AR.archive_fares(_lines(spark, root, year, quarters), as_of)
    return report


def resolve_archive_headers(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and fare column: the source header used and its position."""
    return AR.resolve_headers(_lines(spark, root))


def load_archives(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    report_path: str,
    as_of: dt.datetime,
    replace_partitions: bool = False,
    fail_on_error: bool = True,
) -> DataFrame:
    """Load archives into the fare table and write the load report; return the report.

    Appends by default; with ``replace_partitions`` only the year-quarter
    partitions the new rows bring are overwritten. Failed archives contribute
    nothing. Raises ``FareLoadError`` after writing when any archive failed.
    """
    FT.ensure_fare_table(spark, table_path)
    rows, report = AR.archive_fares(lines, as_of)
    # Count the rows as they are written, without a second pass over them.
    written_rows = Observation("fare_load")
    rows = rows.observe(written_rows, F.count(F.lit(1)).alias("rows"))
    if replace_partitions:
        FT.replace_fare_partitions(rows, table_path)
    else:
        FT.append_fares(rows, table_path)
    log.info("loaded %s fare rows into %s", written_rows.get["rows"], table_path)
    run_id = uuid.uuid4().hex
    stamped = report.withColumns({"loaded_at": F.lit(as_of).cast("timestamp"), "run_id": F.lit(run_id)})
    stamped.write.mode("append").parquet(report_path)
    written = spark.read.parquet(report_path).where(F.col("run_id") == run_id)
    if fail_on_error:
        failed = written.where(F.col("error").isNotNull()).select("archive", "error").collect()
        if failed:
            listing = "; ".join(f"{r['archive']}: {r['error']}" for r in failed)
            raise FareLoadError(f"{len(failed)} archive(s) failed to load: {listing}")
    return written.drop("loaded_at", "run_id")


def load_zip_folder(
    spark: SparkSession,
    folder: str,
    table_path: str,
    report_path: str,
    as_of: dt.datetime,
    year: int | None = None,
    quarters: Iterable[int] | None = None,
    fail_on_error: bool = True,
) -> DataFrame:
    """Load the ZIP archives of a folder into the fare table; return the load report.

    Each selected archive is opened once: its lines are checkpointed to the shared
    folder, which the parser then reads. A damaged archive fails alone; see
    ``load_archives`` for what is written and raised.
    """
    shared_root(spark)
    lines = read_zip_archives(spark, folder, year=year, quarters=quarters).checkpoint(eager=True)
    return load_archives(spark, lines, table_path, report_path, as_of, fail_on_error=fail_on_error)


LEDGER_SCHEMA = "archive string, run_id string, loaded_at timestamp"


def loaded_archives(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger: one row per archive loaded, with the run that loaded it."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def load_new_archives(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    ledger_path: str,
    run_at: dt.datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Load every archive not loaded by an earlier run; return this run's load report.

    Rows are written under this run's id first; the ledger entry of each
    archive that loaded is appended after, and only rows of runs named in the
    ledger are visible (``read_new_archive_fares``). A run stopped between the
    two writes leaves invisible rows, and its archives load again next run, so
    no archive contributes rows twice. Failed archives stay out of the ledger
    and are reported again by every later run until they load.
    """
    run_id = run_id or uuid.uuid4().hex
    pending = lines.join(loaded_archives(spark, ledger_path).select("archive"), "archive", "left_anti")
    rows, report = AR.archive_fares(pending, run_at)
    (
        rows.withColumn("run_id", F.lit(run_id))
        .write.mode("append")
        .partitionBy("run_id", *FT.PARTITION_COLUMNS)
        .parquet(table_path)
    )
    report_path = f"{ledger_path.rstrip('/')}_reports/run_id={run_id}"
    report.withColumn("run_at", F.lit(run_at).cast("timestamp")).write.mode("overwrite").parquet(
        report_path
    )
    written = spark.read.parquet(report_path)
    done = written.where(F.col("error").isNull()).select(
        "archive", F.lit(run_id).alias("run_id"), F.col("run_at").alias("loaded_at")
    )
    done.write.mode("append").parquet(ledger_path)
    return written.drop("run_at")


def read_new_archive_fares(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """Fare rows of every committed run."""
    from farelens.schemas import FARES_HISTORICAL

    if not path_exists(spark, table_path):
        return spark.createDataFrame([], FARES_HISTORICAL)
    rows = spark.read.schema(FARES_HISTORICAL + ", run_id string").parquet(table_path)
    runs = loaded_archives(spark, ledger_path).select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").select(*AR.FARE_COLUMNS)


def reload_quarters(
    spark: SparkSession, lines: DataFrame, table_path: str, report_path: str, as_of: dt.datetime
) -> DataFrame:
    """Reload archives, replacing only the year-quarter partitions their rows bring.

    Old rows of touched quarters are dropped whatever their load stamp; failed
    archives touch nothing; a rerun with the same input leaves the same table.
    Returns the load report; failures are reported, not raised.
    """
    return load_archives(
        spark, lines, table_path, report_path, as_of, replace_partitions=True, fail_on_error=False
    )


def archive_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which source header each fare column used, over how many archives and releases."""
    return AR.header_drift(_lines(spark, root))
