"""Properties of the distributed order statistics and the staging laws, on generated rows."""

import datetime as dt
import math
import random
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelens.operators import baselines as B
from farelens.operators import grouped as G
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.schemas import FARES_HISTORICAL

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
AIRPORTS = ["AAA", "BBB", "ccc", "DDD"]


def brute_quantile(values, p):
    ordered = sorted(values)
    rank = math.ceil(Decimal(str(p)) * len(ordered))
    return ordered[max(rank, 1) - 1]


groups = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(min_value=1, max_value=30)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=groups, p=st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9, 1.0]))
def test_rank_quantiles_match_brute_force(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, v long")
    out = G.rank_quantiles(df, ["g"], "v", {"q": p})
    got = {r.g: (r.q, r.n) for r in out.collect()}
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    assert got == {g: (brute_quantile(vs, p), len(vs)) for g, vs in by.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(
    st.tuples(st.sampled_from(["a", None]), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))),
    min_size=1, max_size=50))
def test_grouped_row_number_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long, t long")
    got = sorted((tuple(r) for r in G.grouped_row_number(df, ["g"], "v", ["t"]).collect()), key=repr)
    expected = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for g, rs in by.items():
        rs = sorted(rs, key=lambda r: (r[1], r[2] is not None, r[2] or 0))
        expected += [(*r, i + 1) for i, r in enumerate(rs)]
    assert got == sorted(expected, key=repr)


def random_fares(n, seed):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        o, d = rnd.choice(AIRPORTS), rnd.choice(AIRPORTS + [None])
        fare = rnd.choice([rnd.randint(1, 50000) / 100, 0.0, -5.0, float("nan"), None, 2e9])
        out.append((rnd.choice([2023, 2024, None]), rnd.choice([1, 2, None]), o, d, rnd.choice([1, None]),
                    rnd.choice(["AA", "NA", None]), fare, rnd.choice([1, 2, 0, None]), 100, NOW))
    return out


def test_direction_does_not_matter(spark):
    rows = random_fares(400, 1)
    swapped = [(y, q, d, o, *rest) for (y, q, o, d, *rest) in rows]
    a = B.route_baselines(ST.clean_fares(spark.createDataFrame(rows, FARES_HISTORICAL)), exact=True)
    b = B.route_baselines(ST.clean_fares(spark.createDataFrame(swapped, FARES_HISTORICAL)), exact=True)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert all(r.p25_fare_usd <= r.median_fare_usd <= r.p75_fare_usd for r in a.collect())


def test_staged_plus_quarantined_is_everything(spark):
    raw = spark.createDataFrame(random_fares(300, 2), FARES_HISTORICAL)
    assert ST.stage_fares(raw).count() + ST.quarantine_fares(raw).count() == raw.count()
    ids = ST.stage_fares(raw).select("fare_id")
    assert ids.distinct().count() == ids.count()


def test_repartitioning_changes_no_exact_result(spark):
    raw = spark.createDataFrame(random_fares(500, 3), FARES_HISTORICAL)
    a = B.route_baselines(ST.clean_fares(raw), exact=True)
    b = B.route_baselines(ST.clean_fares(raw.repartition(7, "carrier")), exact=True)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    sa = ST.stage_fares(raw)
    sb = ST.stage_fares(raw.repartition(5))
    assert sorted(map(tuple, sa.collect()), key=repr) == sorted(map(tuple, sb.collect()), key=repr)


def test_approximate_quartiles_within_rank_bound(spark, data_dir):
    import os

    from farelens.plans import core

    root = os.path.join(data_dir, "sf0.01")
    fares = core.cleaned_fares(spark, root).withColumnRenamed("quarter", "quarter_bucket")
    approx = core.baselines_approx(spark, root).alias("a")
    # Rank of each approximate quartile among its group's fares: values strictly below, and at or below.
    keys = ["route_origin", "route_dest", "quarter_bucket"]
    joined = fares.alias("f").join(approx, keys)
    checks = []
    for name, p in B.QUARTILES.items():
        below = F.count_if(F.col("f.fare_usd") < F.col(f"a.{name}"))
        upto = F.count_if(F.col("f.fare_usd") <= F.col(f"a.{name}"))
        checks += [below.alias(f"{name}_lo"), upto.alias(f"{name}_hi")]
    stats = joined.groupBy(*keys, "a.sample_size").agg(*checks).collect()
    for r in stats:
        n = r.sample_size
        for name, p in B.QUARTILES.items():
            target = math.ceil(Decimal(p) * n)
            lo, hi = r[f"{name}_lo"] + 1, r[f"{name}_hi"]
            assert lo <= hi
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_scoring_keeps_every_quote(spark, data_dir):
    import os

    from farelens.plans import core

    root = os.path.join(data_dir, "sf0.001")
    assert core.scores(spark, root).count() == core.staged_snapshots(spark, root).count()
    plan = S.deal_scores(core.staged_snapshots(spark, root), core.baselines_exact(spark, root))
    assert plan.where(F.col("deal_score").isNotNull() & F.col("baseline_median_usd").isNull()).count() == 0
