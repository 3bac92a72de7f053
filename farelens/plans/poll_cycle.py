"""The polling cycle: new quotes are taken in, scored, published as deal events, and alerted.

Four tables under one folder, ``snapshots``, ``scores``, ``events`` and ``alerts``, grow by batches of the
same number. Each step handles the batches that the step before it has written and that it
hasn't handled yet, those of earlier runs first. A run that stops anywhere therefore loses and repeats
nothing: the tables written so far stand, and the next run goes on from there. Only one run may
work on a folder at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import quotes as QU
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.plans.marts import scratch_path
from farelens.schemas import DEAL_SCORES, PRICE_SNAPSHOTS
from farelens.sources.batch_table import committed_batches, read_batches, write_batch

ALERT_FIELDS = {
    "snapshot_id": "string", "polled_at": "timestamp", "route_origin": "string", "route_dest": "string",
    "carrier": "string", "cabin_class": "string", "departure_date": "date", "price_usd": "decimal(18,9)",
    "baseline_median_usd": "decimal(18,9)", "deal_score": "decimal(29,9)",
}
ALERTS = ", ".join(f"{name} {kind}" for name, kind in ALERT_FIELDS.items())
#: The batch that holds the quotes known before the first cycle. They are never scored here.
HISTORY = 0


def start_poll_tables(known: DataFrame, folder: str) -> None:
    """Begin a folder of poll tables with the raw snapshots that are known already."""
    write_batch(known.select(*QU.SNAPSHOT_RAW_COLUMNS), f"{folder}/snapshots", HISTORY)


def take_in_quotes(spark: SparkSession, observed: DataFrame, folder: str, as_of: dt.datetime) -> int:
    """Write the observed quotes with unseen ids as the next snapshot batch; return how many there are.

    The history of snapshots is much larger than a poll. Its ids are read where they lie and
    compared with those of the poll, which join planning can broadcast once it sees their written size;
    only ids seen before then meet the new quotes.
    """
    path, poll = f"{folder}/snapshots", scratch_path(spark, "poll")
    conformed = QU.conform_quotes(observed, as_of)
    conformed.write.parquet(poll)
    conformed = spark.read.schema(conformed.schema).parquet(poll)
    known = read_batches(spark, path, PRICE_SNAPSHOTS).select("snapshot_id")
    seen = known.join(conformed.select("snapshot_id").distinct(), "snapshot_id", "left_semi").distinct()
    fresh = QU.unseen_quotes(seen, conformed).select(*QU.SNAPSHOT_RAW_COLUMNS)
    fresh.write.parquet(f"{poll}-new")
    fresh = spark.read.schema(PRICE_SNAPSHOTS).parquet(f"{poll}-new")
    count = fresh.count()
    if count:
        write_batch(fresh, path, max(committed_batches(spark, path), default=HISTORY) + 1)
    return count


def _follow(
    spark: SparkSession, folder: str, source: str, schema: str, target: str, step: Callable[[DataFrame], DataFrame]
) -> list[int]:
    """Write ``step`` of each batch of ``source`` that ``target`` lacks; return the batches' numbers."""
    handled = {HISTORY, *committed_batches(spark, f"{folder}/{target}")}
    waiting = [number for number in committed_batches(spark, f"{folder}/{source}") if number not in handled]
    for number in waiting:
        write_batch(step(read_batches(spark, f"{folder}/{source}", schema, [number])), f"{folder}/{target}", number)
    return waiting


def run_poll_cycle(
    spark: SparkSession,
    observed: DataFrame,
    baselines: DataFrame,
    folder: str,
    as_of: dt.datetime,
    threshold: str | Decimal = S.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run one cycle over newly observed quotes; return the alerts that it wrote.

    A quote is new if its snapshot id is in no batch yet; a poll that repeats an id counts the
    quote observed first. Each new quote that is a deal gives one event and one alert. Quotes whose id was known,
    invalid quotes and quotes without a baseline give none. Alerts that an earlier, stopped run still
    owed are among those returned.
    """
    take_in_quotes(spark, observed, folder, as_of)

    def score(snapshots: DataFrame) -> DataFrame:
        return S.deal_scores(ST.stage_snapshots(snapshots), baselines, threshold)

    def publish(scores: DataFrame) -> DataFrame:
        return scores.where("is_deal").select(*ALERT_FIELDS)

    _follow(spark, folder, "snapshots", PRICE_SNAPSHOTS, "scores", score)
    _follow(spark, folder, "scores", DEAL_SCORES, "events", publish)
    alerted = _follow(spark, folder, "events", ALERTS, "alerts", lambda events: events)
    return read_batches(spark, f"{folder}/alerts", ALERTS, alerted)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts written so far."""
    return read_batches(spark, f"{folder}/alerts", ALERTS)
