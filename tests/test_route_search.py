"""The serving table of route search: offers worked out by hand, and lookups that read one bucket."""

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from farelens.operators.offers import route_offers
from farelens.plans.route_search import find_route, write_serving_table
from farelens.schemas import ROUTE_BASELINES, STAGED_SNAPSHOTS

DAY = dt.datetime(2026, 1, 10, 6, tzinfo=dt.timezone.utc)


# Quotes made up for the test.
def quote(name, days_ago, price, departs, dest="BBB", carrier="XX"):
    departure = None if departs is None else DAY.date() + dt.timedelta(days=departs)
    return (name, DAY - dt.timedelta(days=days_ago), "AAA", dest, carrier, "economy", Decimal(price), 1, departure, departs)


QUOTES = [
    quote("old low", 2, 40, 5), quote("latest", 0, 90, 5),               # the latest quote of an itinerary is its offer
    quote("later departure", 1, 80, 9, carrier="YY"), quote("b", 1, 80, 7), quote("a", 1, 80, 7, carrier="ZZ"),
    quote("left already", 0, 10, -1), quote("no date", 0, 15, None), quote("after as_of", -1, 5, 5),
    quote("today", 3, 70, 0, dest="CCC"), quote("gone", 3, 70, -2, dest="DDD"),
]


def test_cheapest_offer_and_price_history(spark, scratch):
    baseline = ("id", "AAA", "BBB", 1, *[Decimal(100)] * 3, 200, 300, 2020, 2025)
    offers = route_offers(
        spark.createDataFrame(QUOTES, STAGED_SNAPSHOTS), spark.createDataFrame([baseline], ROUTE_BASELINES), DAY
    )
    got = {r.route_dest: r for r in offers.collect()}
    assert set(got) == {"BBB", "CCC"}
    busy = got["BBB"]
    assert (busy.offers, busy.snapshot_id, busy.price_usd, busy.deal_score, busy.is_deal) == (4, "a", 80, Decimal("0.2"), True)
    day = DAY.date()
    assert [(h.poll_date, h.low_price_usd) for h in busy.price_history] == [
        (day - dt.timedelta(days=2), 40), (day - dt.timedelta(days=1), 80), (day, 10),
    ]
    assert (got["CCC"].offers, got["CCC"].deal_score, got["CCC"].is_deal) == (1, None, None)

    write_serving_table(offers, "offers_for_test", f"{scratch}/offers", buckets=8)
    found = find_route(spark, "offers_for_test", "BBB", "AAA")
    (row,) = found.withColumn("file", F.input_file_name()).collect()
    assert row.snapshot_id == "a"
    # All other buckets are made unreadable for the test.
    others = [f for f in glob.glob(f"{scratch}/offers/*.parquet") if os.path.basename(f) != os.path.basename(row.file)]
    assert others
    for path in others:
        with open(path, "wb") as file:
            file.write(b"unreadable")
    assert [r.snapshot_id for r in find_route(spark, "offers_for_test", "AAA", "BBB").collect()] == ["a"]
