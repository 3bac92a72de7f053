"""Results depend on instants, never on the session time zone."""

import os

import pytest

from farelens.plans import analysis, core
from tests.sql_check import rows_of

JOBS = {
    "conform_quotes": analysis.conformed_quotes,
    "check_snapshot_lead_times": analysis.check_snapshot_lead_times,
    "event_delivery_report": analysis.event_delivery_report,
    "expected_fares": analysis.expected_fares,
    "baselines_as_of_loads": analysis.baselines_as_of_loads,
    "deal_scores": core.scores,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_any_session_zone(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(JOBS[name](spark, root))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = rows_of(JOBS[name](spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
