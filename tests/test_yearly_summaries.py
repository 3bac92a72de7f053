"""Baselines over the latest years, from stored yearly summaries alone."""

import os

import pytest
from pyspark.sql import functions as F

from farelens.plans import core
from farelens.plans.reference_sql import reference_sql
from farelens.plans.yearly_summaries import latest_years_baselines, read_summaries, store_summaries
from tests.sql_check import duck

SHARES = {"p25_fare_usd": 0.25, "median_fare_usd": 0.5, "p75_fare_usd": 0.75}

# Every fare's first and last rank in its window, and how many there are.
RANKS = """
WITH windows AS (
    SELECT y.year AS through_year, f.* EXCLUDE (year)
    FROM (SELECT DISTINCT year FROM fares WHERE year IS NOT NULL) y JOIN fares f ON f.year > y.year - 3 AND f.year <= y.year
)
SELECT through_year, route_origin, route_dest, quarter, list(fare_usd ORDER BY fare_usd), CAST(sum(passengers) AS BIGINT)
FROM windows GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_are_fares_near_their_rank(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck(root)
    con.execute(f"CREATE TEMP TABLE fares AS {reference_sql('stage_fares')}")
    expected = {row[:4]: row[4:] for row in con.execute(RANKS).fetchall()}
    got = latest_years_baselines(spark, root).collect()
    assert {tuple(r[:4]) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        fares, passengers = expected[tuple(r[:4])]
        assert (r.sample_size, r.total_passengers) == (len(fares), passengers)
        for name, share in SHARES.items():
            ranks = [i for i, fare in enumerate(fares, 1) if fare == r[name]]
            wanted = -int(-share * len(fares) // 1)
            assert ranks and ranks[0] - 0.01 * len(fares) <= wanted <= ranks[-1] + 0.01 * len(fares)


def test_loading_a_year_again_replaces_only_its_summaries(spark, data_dir, scratch):
    fares = core.cleaned_fares(spark, os.path.join(data_dir, "sf0.001"))
    path = f"{scratch}/summaries"
    store_summaries(spark, fares, path)

    def sizes():
        totals = read_summaries(spark, path).groupBy("year").agg(F.sum("sample_size").alias("n"))
        return {r.year: r.n for r in totals.collect()}

    before = sizes()
    changed, emptied = sorted(before)[-2:]
    files = {y: sorted(os.listdir(f"{path}/year={y}")) for y in before}
    again = fares.where(F.col("year") == changed)
    store_summaries(spark, again.unionByName(again), path, years=[changed, emptied])
    assert sizes() == {y: n * (2 if y == changed else 1) for y, n in before.items() if y != emptied}
    for year in set(before) - {changed, emptied}:
        assert sorted(os.listdir(f"{path}/year={year}")) == files[year]
