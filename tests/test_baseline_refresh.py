"""The monthly refresh equals a full rebuild, reads touched quarters only, and recovers from a stop."""

import datetime as dt
import glob
import os

import pytest

from farelens.operators import baselines as B
from farelens.operators import staging as ST
from farelens.plans import baseline_refresh as R
from farelens.plans.history_table import read_history
from farelens.schemas import ARCHIVE_LINES, FARES_HISTORICAL
from farelens.sources import fare_table as FT
from farelens.sources.tables import read_table
from tests.sql_check import rows_of

LOADED = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
HEADER = "Year,Quarter,Origin,Dest,AirlineID,UniqueCarrier,MktFare,Passengers,Distance"


# Fares made up for the tests.
def fare(year, quarter, dest, price):
    return (year, quarter, "AAA", dest, 1, "XX", float(price), 2, 100, LOADED)


OLD = [
    *(fare(2023, 1, "BBB", p) for p in (100, 110, 120)), fare(2024, 1, "BBB", 500), fare(2024, 1, "GONE", 50),
    fare(2024, 3, "BBB", 70), fare(2023, None, "BBB", 80), fare(2022, 1, "SAME", 60),
]


def archive(name, rows):
    return [(name, "a.csv", 1, i, line) for i, line in enumerate([HEADER, *rows], 1)]


LINES = [
    *archive("market_fares_2024_q1_vol1.zip", ["2024,1,BBB,AAA,1,XX,90,3,100", "2024,1,AAA,NEW,1,XX,40,1,100"]),
    ("market_fares_2024_q3_vol1.zip", "readme.txt", 1, 1, "an archive without fares fails and touches nothing"),
]


def statuses(changes):
    return {(r.route_dest, r.quarter_bucket): r.status for r in changes.collect()}


@pytest.fixture()
def folder(spark, scratch):
    R.start_fare_tables(spark, spark.createDataFrame(OLD, FARES_HISTORICAL), scratch)
    return scratch


EXPECTED = {
    ("BBB", 1): "changed", ("GONE", 1): "removed", ("NEW", 1): "added", ("SAME", 1): "unchanged", ("BBB", 3): "unchanged",
    ("BBB", None): "unchanged",
}


def full_rebuild(spark, folder):
    return rows_of(B.route_baselines(ST.clean_fares(FT.read_fare_table(spark, f"{folder}/fares")), exact=True))


def test_only_touched_quarters_are_read_and_rebuilt(spark, folder):
    lines = spark.createDataFrame(LINES, ARCHIVE_LINES)
    # Counts of other quarters, made unreadable for the test.
    for path in glob.glob(f"{folder}/fare_counts/quarter=3/*/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"unreadable")
        os.unlink(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    changes = R.refresh_baselines(spark, lines, folder, AS_OF)
    assert statuses(changes) == EXPECTED
    (row,) = changes.where("status = 'changed'").collect()
    assert (float(row.old_median_usd), float(row.new_median_usd), round(row.median_change, 6)) == (110, 100, -0.090909)
    assert (row.old_sample_size, row.new_sample_size, row.old_total_passengers, row.new_total_passengers) == (4, 4, 8, 9)
    assert rows_of(R.read_baselines(spark, folder)) == full_rebuild(spark, folder)

    history = read_history(spark, f"{folder}/baseline_history").where("valid_from > '2026-01-15'").collect()
    assert {r.route_dest for r in history} == {"BBB", "NEW"}
    for again in (AS_OF, AS_OF + dt.timedelta(days=30)):
        assert set(statuses(R.refresh_baselines(spark, lines, folder, again)).values()) == {"unchanged"}


@pytest.mark.parametrize("step", ["_store_counts", "_record", "write_batch"])
def test_a_stopped_refresh_is_caught_up_by_the_next(spark, folder, monkeypatch, step):
    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped for the test"):
        patched.setattr(R, step, stop)
        R.refresh_baselines(spark, spark.createDataFrame(LINES, ARCHIVE_LINES), folder, AS_OF)
    other = spark.createDataFrame(archive("market_fares_2024_q3_vol1.zip", ["2024,3,AAA,BBB,1,XX,75,1,100"]), ARCHIVE_LINES)
    changes = R.refresh_baselines(spark, other, folder, AS_OF + dt.timedelta(days=30))
    assert statuses(changes) == EXPECTED | {("BBB", 3): "changed"}
    assert rows_of(R.read_baselines(spark, folder)) == full_rebuild(spark, folder)


def test_a_period_left_without_valid_fares_loses_its_baselines(spark, folder):
    # A fare between an airport and itself is loaded, but not valid.
    lines = spark.createDataFrame(archive("market_fares_2024_q3_vol1.zip", ["2024,3,AAA,AAA,1,XX,75,1,100"]), ARCHIVE_LINES)
    assert statuses(R.refresh_baselines(spark, lines, folder, AS_OF))["BBB", 3] == "removed"


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_refresh_of_raw_tables_equals_a_full_rebuild(spark, data_dir, scratch, table):
    root = os.path.join(data_dir, table)
    R.start_fare_tables(spark, read_table(spark, root, "fares_historical"), scratch)
    before = full_rebuild(spark, scratch)
    assert rows_of(R.read_baselines(spark, scratch)) == before
    changes = R.refresh_baselines(spark, read_table(spark, root, "archive_lines"), scratch, AS_OF + dt.timedelta(days=60))
    after = full_rebuild(spark, scratch)
    assert rows_of(R.read_baselines(spark, scratch)) == after != before
    assert changes.where("new_median_usd is not null").count() == len(after)
    assert changes.where("old_median_usd is not null").count() == len(before)
