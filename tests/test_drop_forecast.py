"""Forecasts of price drops: their truth against DuckDB, their error, and what they may know."""

import os

import pytest
from pyspark.sql import functions as F

from farelens.operators.drop_forecast import forecast_price_drops as forecast
from farelens.plans.watchlist import DEFAULT_CUTOFF, forecast_price_drops, watched_quotes
from tests.sql_check import duck, reference_rows, rows_of

TRUTH = """
WITH polls AS (
    SELECT least(origin, dest) AS route_origin, greatest(origin, dest) AS route_dest, carrier, cabin_class, departure_date,
           polled_at, min(CAST(price_usd AS DECIMAL(18,9))) AS price_usd
    FROM watchlist_snapshots
    WHERE price_usd > 0 AND price_usd < 1e9 AND NOT isnan(price_usd) AND origin != dest GROUP BY ALL
)
SELECT * FROM (
    SELECT *, min(price_usd) OVER (
        PARTITION BY route_origin, route_dest, carrier, cabin_class, departure_date ORDER BY polled_at
        RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 168 HOUR FOLLOWING) < price_usd AS drops
    FROM polls
) WHERE polled_at >= '2026-07-01 00:00:00+00'
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_poll_has_its_truth_and_a_probability(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = forecast_price_drops(spark, root)
    _, expected = reference_rows(duck(root), TRUTH)
    assert rows_of(got.drop("drop_probability")) == expected
    assert got.where("drop_probability IS NULL OR drop_probability NOT BETWEEN 0 AND 1").count() == 0


def test_beats_the_constant_forecast(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    known = F.col("drops").isNotNull()
    learned = forecast(watched_quotes(spark, root), DEFAULT_CUTOFF.replace(year=2020)).where(known)
    share = learned.where(F.col("polled_at") < F.lit(DEFAULT_CUTOFF) - F.expr("INTERVAL 168 HOURS")).agg(
        F.avg(F.col("drops").cast("int"))
    ).first()[0]
    truth = F.col("drops").cast("int")
    rows, error, constant = (
        forecast_price_drops(spark, root).where(known)
        .agg(F.count("*"), F.avg((F.col("drop_probability") - truth) ** 2), F.avg((F.lit(share) - truth) ** 2))
        .first()
    )
    assert rows >= 5_000 and error <= 0.9 * constant


def test_later_prices_change_no_forecast(spark, data_dir):
    quotes = watched_quotes(spark, os.path.join(data_dir, "sf0.01"))
    middle = F.lit("2026-08-10 00:00:00+00").cast("timestamp")
    # Prices changed on purpose for the test.
    later = F.when(F.col("polled_at") >= middle, F.col("price_usd") * 3).otherwise(F.col("price_usd"))
    changed = quotes.withColumn("price_usd", later.cast("decimal(18,9)"))
    before, after = (
        rows_of(forecast(q, DEFAULT_CUTOFF).where(F.col("polled_at") < middle).drop("drops")) for q in (quotes, changed)
    )
    assert before and before == after
