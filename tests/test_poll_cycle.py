"""The polling cycle: each deal is alerted once, also when runs stop between or within steps."""

import datetime as dt

import pytest

from farelens.plans import poll_cycle
from farelens.schemas import OBSERVED_QUOTES, PRICE_SNAPSHOTS, ROUTE_BASELINES

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 1, 2, tzinfo=UTC)
POLL = dt.datetime(2026, 1, 1, 6, tzinfo=UTC)
DEPARTURE = dt.date(2026, 2, 1)


# Quotes made up for the test. The median of AAA-BBB in the first quarter is 100 dollars.
def quote(number, price, snapshot_id=None, origin="BBB", dest="AAA", carrier="XX"):
    return (number, POLL, origin, dest, carrier, None, price, 3, DEPARTURE, snapshot_id)


FIRST = [
    quote(1, 80.0),                          # a deal
    quote(2, 70.0, carrier="YY"),            # a deal
    quote(3, 60.0, carrier="YY"),            # the same id again; the quote observed first counts
    quote(4, 90.0, "cheap but no deal"),
    quote(5, 10.0, "known before"),
    quote(6, 10.0, "no baseline", dest="CCC"),
    quote(7, -5.0, "invalid"),
]
SECOND = [*FIRST, quote(8, 50.0, "new deal")]


@pytest.fixture()
def baselines(spark):
    from decimal import Decimal

    row = ("id", "AAA", "BBB", 1, *[Decimal(100)] * 3, 200, 300, 2020, 2025)
    return spark.createDataFrame([row], ROUTE_BASELINES)


@pytest.fixture()
def folder(spark, scratch):
    known = ("known before", POLL, "AAA", "BBB", "XX", "economy", 10.0, 1, DEPARTURE, 31)
    poll_cycle.start_poll_tables(spark.createDataFrame([known], PRICE_SNAPSHOTS), scratch)
    return scratch


def prices(alerts):
    return sorted(float(r.price_usd) for r in alerts.collect())


def rows_in(spark, folder, table):
    return poll_cycle.read_batches(spark, f"{folder}/{table}", "snapshot_id string").count()


def test_each_new_deal_is_alerted_once(spark, folder, baselines):
    def run(quotes):
        observed = spark.createDataFrame(quotes, OBSERVED_QUOTES)
        return prices(poll_cycle.run_poll_cycle(spark, observed, baselines, folder, AS_OF))

    assert run(FIRST) == [70.0, 80.0]
    sizes = [rows_in(spark, folder, t) for t in ("snapshots", "scores", "events", "alerts")]
    assert sizes == [6, 4, 2, 2]
    assert run(FIRST) == run([]) == []
    assert [rows_in(spark, folder, t) for t in ("snapshots", "scores", "events", "alerts")] == sizes
    assert run(SECOND) == [50.0]
    assert prices(poll_cycle.read_alerts(spark, folder)) == [50.0, 70.0, 80.0]
    (alert,) = poll_cycle.read_alerts(spark, folder).where("price_usd = 70").collect()
    assert alert.snapshot_id == "BBB-AAA-YY-2026-02-01-2026-01-01T06:00:00.000000+00:00"
    assert (alert.route_origin, alert.route_dest, alert.cabin_class, float(alert.deal_score)) == ("AAA", "BBB", "economy", 0.3)


@pytest.mark.parametrize("done", [0, 1, 2, 3])
@pytest.mark.parametrize("within", [False, True])
def test_a_stopped_run_is_caught_up_by_the_next(spark, folder, baselines, monkeypatch, done, within):
    write, calls = poll_cycle.write_batch, []

    def stopping(rows, path, number):
        if len(calls) == done:
            if within:  # files without the mark that Spark sets last
                rows.union(rows).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                    f"{path}/batch={number}"
                )
            raise RuntimeError("stopped for the test")
        calls.append(path)
        write(rows, path, number)

    monkeypatch.setattr(poll_cycle, "write_batch", stopping)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        poll_cycle.run_poll_cycle(spark, spark.createDataFrame(FIRST, OBSERVED_QUOTES), baselines, folder, AS_OF)
    monkeypatch.setattr(poll_cycle, "write_batch", write)
    assert prices(poll_cycle.read_alerts(spark, folder)) == []
    later = poll_cycle.run_poll_cycle(spark, spark.createDataFrame(SECOND, OBSERVED_QUOTES), baselines, folder, AS_OF)
    assert prices(later) == prices(poll_cycle.read_alerts(spark, folder)) == [50.0, 70.0, 80.0]
