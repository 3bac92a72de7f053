"""Cases at the limits of rules, with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from farelens.operators import analytics as A
from farelens.operators import baselines as B
from farelens.operators import itineraries as I
from farelens.operators import quality as Q
from farelens.operators import scoring as S


def test_booking_curve_counts_quotes_far_ahead(spark):
    rows = [("AAA", "BBB", days, Decimal(price)) for days, price in [(300, 90), (300, 110), (0, 50), (-1, 40), (None, 30)]]
    quotes = spark.createDataFrame(
        rows, "route_origin string, route_dest string, days_to_departure long, price_usd decimal(18,9)"
    )
    got = {r.days_to_departure: (r.quotes, r.mean_price_usd, r.median_price_usd) for r in A.booking_curve(quotes).collect()}
    assert got == {300: (2, 100.0, Decimal(90)), 0: (1, 50.0, Decimal(50))}


def test_a_source_is_stale_as_soon_as_it_exceeds_its_limit(spark):
    newest = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    source = spark.createDataFrame([(newest,)], "at timestamp")
    for age, stale in ((100.0, False), (100.5, True), (99.9, False)):
        as_of = newest + dt.timedelta(seconds=age)
        row = Q.source_freshness({"s": (source, "at")}, as_of, {"s": 100}).first()
        assert (row.age_seconds, row.stale) == (int(age), stale)


FARES = (
    "route_origin string, route_dest string, year long, quarter long, carrier string, "
    "fare_usd decimal(18,9), passengers long, loaded_at timestamp"
)


def fare(usd, year=2024, quarter=1, carrier="XX", passengers=1, day=1):
    loaded = dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)
    return ("AAA", "BBB", year, quarter, carrier, Decimal(usd), passengers, loaded)


def test_a_year_is_compared_only_with_the_year_just_before(spark):
    rows = [fare(100, 2020), fare(150, 2021), fare(300, 2023), fare(90, None), fare(80, 2021, None), fare(40, 2020, None)]
    fares = spark.createDataFrame(rows, FARES)
    got = {(r.year, r.quarter): r.change_vs_prior_year for r in B.baselines_by_year(fares).collect()}
    assert got == {(2020, 1): None, (2021, 1): 1.5, (2023, 1): None, (None, 1): None, (2020, None): None, (2021, None): None}
    trend = {r.year: r.change_vs_prior_year for r in A.route_fare_trend(fares.where("quarter = 1")).collect()}
    assert trend == {2020: None, 2021: 1.5, 2023: None}


def test_baselines_at_a_cutoff_hold_only_the_records_loaded_by_then(spark):
    rows = [fare(10, day=2), fare(10, day=4), fare(30, day=2, passengers=5), fare(20, 2019, day=3), fare(50, day=9), fare(7, quarter=2, day=3)]
    cutoffs = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3, 4)]
    got = {
        (r.cutoff.day, r.quarter_bucket): (
            int(r.p25_fare_usd), int(r.median_fare_usd), int(r.p75_fare_usd), r.sample_size, r.total_passengers, r.earliest_year
        )
        for r in B.baselines_as_of(spark.createDataFrame(rows, FARES), cutoffs).collect()
    }
    assert got == {
        (2, 1): (10, 10, 30, 2, 6, 2024),
        (3, 1): (10, 20, 30, 3, 7, 2019),
        (4, 1): (10, 10, 20, 4, 8, 2019),
        (3, 2): (7, 7, 7, 1, 1, 2024),
        (4, 2): (7, 7, 7, 1, 1, 2024),
    }


def test_checks_count_null_rows_and_repeated_values(spark):
    rows = [("a", 1), ("a", None), ("a", 2), ("b", 2), (None, None), (None, 3), ("c", 4)]
    model = spark.createDataFrame(rows, "id string, score long")
    empty = model.where("false")
    checks = [(m, c, k) for m in ("full", "empty") for c, k in
              (("id", "not_null"), ("id", "unique"), ("score", "not_null"), ("score", "unique"))]
    got = {(r.model, r.column_name, r.check): (r.failures, r.passed) for r in
           Q.run_checks({"full": model, "empty": empty}, checks).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "full"} == {
        ("id", "not_null"): (2, False), ("id", "unique"): (1, False),
        ("score", "not_null"): (2, False), ("score", "unique"): (1, False),
    }
    assert {v for k, v in got.items() if k[0] == "empty"} == {(0, True)}


def test_carriers_are_priced_against_the_median_of_all_carriers(spark):
    fares = spark.createDataFrame(
        [fare(100, passengers=3), fare(200, carrier="YY"), fare(400, carrier=None), fare(60, quarter=None)], FARES
    )
    rows = A.carrier_pricing(fares, B.route_baselines(fares, exact=True)).collect()
    got = {(r.quarter, r.carrier): (r.price_ratio, r.passenger_share) for r in rows}
    assert got == {(1, "XX"): (0.5, 0.6), (1, "YY"): (1.0, 0.2), (1, None): (2.0, 0.2), (None, "XX"): (1.0, 1.0)}


def test_a_price_on_a_fence_is_no_anomaly(spark):
    quartiles = (Decimal(100), Decimal(140))  # fences at 40 and 200
    rows = [(str(usd), Decimal(usd), *quartiles) for usd in ("39.99", "40", "200", "200.01")] + [("none", Decimal(1), None, None)]
    scores = spark.createDataFrame(
        rows,
        "snapshot_id string, price_usd decimal(18,9), baseline_p25_usd decimal(18,9), baseline_p75_usd decimal(18,9)",
    ).selectExpr(
        "*", "timestamp'2026-01-01' polled_at", "'AAA' route_origin", "'BBB' route_dest",
        "'XX' carrier", "'economy' cabin_class", "1L departure_quarter",
    )
    got = {r.snapshot_id: r.direction for r in S.price_anomalies(scores).collect()}
    assert got == {"39.99": "low", "200.01": "high"}


def test_a_price_changes_direction_only_against_its_last_move(spark):
    def polls(carrier, prices):
        return [(carrier, dt.datetime(2026, 1, 1 + i, tzinfo=dt.timezone.utc), Decimal(p)) for i, p in enumerate(prices)]

    rows = polls("XX", [100, 120, 120, 110, 130]) + polls("YY", [100, 120, 120, 130]) + polls(None, [90])
    quotes = spark.createDataFrame(rows + rows[:2], "carrier string, polled_at timestamp, price_usd decimal(18,9)").selectExpr(
        "*", "'AAA' route_origin", "'BBB' route_dest", "'economy' cabin_class", "date'2026-03-01' departure_date"
    )
    got = {r.carrier: (r.polls, int(r.spread_usd), r.direction_changes) for r in I.quote_volatility(quotes).collect()}
    assert got == {"XX": (5, 30, 2), "YY": (4, 30, 0), None: (1, 0, 0)}

    scored = quotes.selectExpr("*", "carrier snapshot_id", "0.2BD deal_score", "price_usd = 110 or price_usd = 120 is_deal")
    held = {(r.carrier, r.polled_at.day): (r.later_polls, r.held_polls, r.rose_at and r.rose_at.day)
            for r in I.deal_persistence(scored).collect()}
    assert held == {("XX", 2): (3, 2, 5), ("XX", 3): (2, 1, 5), ("XX", 4): (1, 0, 5), ("YY", 2): (2, 1, 4), ("YY", 3): (1, 0, 4)}
