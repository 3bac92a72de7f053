"""Small hand-built fares and quotes with known baselines, keys, scores and expected fares."""

import datetime as dt
from decimal import Decimal


from farelens.operators import baselines as B
from farelens.operators import quality as Q
from farelens.operators import rankings as R
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.schemas import FARES_HISTORICAL, PRICE_SNAPSHOTS

# Fares and quotes below are made up for the test, each row chosen to exercise one rule.
NOW = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
NAN = float("nan")

FARES = [
    (2025, 2, "JFK", "LAX", 1, "AA", 100.0, 1, 2475, NOW),  # kept
    (2025, 2, "LAX", "JFK", 1, "AA", 200.0, 2, 2475, NOW),  # kept: reversed direction
    (2024, 2, "JFK", "LAX", 2, "DL", 300.0, 1, 2475, NOW),  # kept: years pooled
    (2025, 2, "LAX", "JFK", 3, None, 400.0, 50, 2475, NOW),  # kept: null carrier
    (2025, 1, "ORD", "ATL", 4, "UA", 1000.0, 1, 606, NOW),  # kept: group of one
    (2025, 2, "JFK", "JFK", 1, "AA", 100.0, 1, 0, NOW),  # dropped: same airport
    (2025, 2, None, "LAX", 1, "AA", 100.0, 1, 0, NOW),  # dropped: null airport
    (2025, 2, "JFK", "LAX", 1, "AA", 0.0, 1, 0, NOW),  # dropped: zero fare
    (2025, 2, "JFK", "LAX", 1, "AA", 100.0, 0, 0, NOW),  # dropped: no passengers
    (2025, 2, "JFK", "LAX", 1, "AA", NAN, 1, 0, NOW),  # dropped: not a number
]


def snap(i, origin, dest, price, dep):
    return (f"s{i}", NOW, origin, dest, "AA", "economy", price, 9, dep, 10)


SNAPS = [
    snap(1, "LAX", "JFK", 170.0, dt.date(2025, 5, 2)),
    snap(2, "JFK", "LAX", 170.01, dt.date(2025, 5, 2)),
    snap(3, "JFK", "LAX", 300.0, dt.date(2026, 6, 30)),
    snap(4, "JFK", "LAX", 100.0, dt.date(2025, 7, 1)),
    snap(5, "ATL", "ORD", 850.0004, dt.date(2025, 2, 1)),
    snap(6, "SEA", "SFO", 90.0, dt.date(2025, 5, 2)),
    snap(7, "JFK", "JFK", 100.0, dt.date(2025, 5, 2)),
    snap(8, "JFK", "LAX", 0.0, dt.date(2025, 5, 2)),
]


def frames(spark):
    return spark.createDataFrame(FARES, FARES_HISTORICAL), spark.createDataFrame(SNAPS, PRICE_SNAPSHOTS)


def test_staging_keeps_valid_rows(spark):
    fares, snaps = frames(spark)
    assert ST.stage_fares(fares).count() == 5
    assert sorted(r.snapshot_id for r in ST.stage_snapshots(snaps).collect()) == [f"s{i}" for i in range(1, 7)]
    reasons = {r.reason for r in ST.quarantine_fares(fares).collect()}
    assert reasons == {"same_airport", "origin_null", "fare_invalid", "passengers_invalid"}


def test_baselines_and_keys(spark):
    fares, _ = frames(spark)
    for exact in (True, False):
        rows = {
            (r.route_origin, r.route_dest, r.quarter_bucket): r
            for r in B.route_baselines(ST.clean_fares(fares), exact=exact).collect()
        }
        jfk = rows[("JFK", "LAX", 2)]
        assert (jfk.p25_fare_usd, jfk.median_fare_usd, jfk.p75_fare_usd) == (
            Decimal("100"), Decimal("200"), Decimal("300"))
        assert (jfk.sample_size, jfk.total_passengers, jfk.earliest_year, jfk.latest_year) == (4, 54, 2024, 2025)
        assert jfk.baseline_id == "7b3b614b298c485e4bb6cc61ecec02fb"
        atl = rows[("ATL", "ORD", 1)]
        assert atl.p25_fare_usd == atl.median_fare_usd == atl.p75_fare_usd == Decimal("1000")
    ids = {(r.carrier, r.fare_usd): r.fare_id for r in ST.stage_fares(fares).collect()}
    assert ids[("AA", Decimal("100"))] == "727770f538abf6a999c7d0158ea30f54"
    assert ids[(None, Decimal("400"))] == "bcc406c9c848103cc56d694bd825cc77"


def test_scores_ranking_and_checks(spark):
    fares, snaps = frames(spark)
    base = B.route_baselines(ST.clean_fares(fares), exact=True)
    scores = S.deal_scores(ST.stage_snapshots(snaps), base)
    got = {r.snapshot_id: (r.deal_score, r.is_deal) for r in scores.collect()}
    assert got["s1"] == (Decimal("0.150000000"), True)
    assert got["s2"] == (Decimal("0.149950000"), False)
    assert got["s3"] == (Decimal("-0.500000000"), False)
    assert got["s4"] == (None, None)
    assert got["s5"] == (Decimal("0.149999600"), False)
    assert got["s6"] == (None, None)
    top = [r.snapshot_id for r in R.top_deals(scores).orderBy("position").collect()]
    assert top == ["s1", "s5", "s2", "s3"]
    assert R.top_baselines(base).count() == 0
    checks = Q.run_checks(
        {
            "stg_fares_historical": ST.stage_fares(fares),
            "stg_price_snapshots": ST.stage_snapshots(snaps),
            "int_route_baselines": base,
            "mart_deal_scores": scores,
        }
    ).collect()
    assert len(checks) == 9
    failing = [(r.model, r.column_name, r.check, r.failures) for r in checks if not r.passed]
    assert failing == [("mart_deal_scores", "deal_score", "not_null", 2)]


def test_sample_size_gate(spark):
    rows = [(2025, 1, "AAA", "BBB", 1, "AA", 100.0, 1, 1, NOW)] * 100 + [
        (2025, 2, "AAA", "BBB", 1, "AA", 100.0, 1, 1, NOW)
    ] * 101
    base = B.route_baselines(ST.clean_fares(spark.createDataFrame(rows, FARES_HISTORICAL)), exact=True)
    kept = [(r.quarter_bucket, r.sample_size) for r in R.top_baselines(base).collect()]
    assert kept == [(2, 101)]
    assert [r.quarters for r in R.top_routes(base).collect()] == [1]


def test_expected_fares(spark):
    polled = dt.datetime(2025, 4, 22, 12, tzinfo=dt.timezone.utc)
    cases = [
        (dt.date(2025, 5, 2), polled, Decimal("322.00")),  # Friday, 10 days out
        (dt.date(2025, 5, 17), dt.datetime(2025, 4, 17, tzinfo=dt.timezone.utc), Decimal("230.00")),  # Saturday, 30 out
        (dt.date(2025, 5, 11), dt.datetime(2025, 3, 27, tzinfo=dt.timezone.utc), Decimal("200.00")),  # Sunday, 45 out
        (dt.date(2025, 5, 5), dt.datetime(2025, 5, 5, 23, tzinfo=dt.timezone.utc), Decimal("320.00")),  # Monday, on the day
        (dt.date(2025, 5, 5), dt.datetime(2025, 5, 10, tzinfo=dt.timezone.utc), None),  # 5 days past
    ]
    rows = [(f"x{i}", p, "A", "B", "AA", "economy", Decimal("100"), 1, d, 0, 2, Decimal("200"), None, None, 1, None, None)
            for i, (d, p, _) in enumerate(cases)]
    from farelens.schemas import DEAL_SCORES

    out = {r.snapshot_id: r.expected_fare_usd for r in S.expected_fares(spark.createDataFrame(rows, DEAL_SCORES)).collect()}
    assert [out[f"x{i}"] for i in range(len(cases))] == [c[2] for c in cases]
