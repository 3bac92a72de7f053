"""A quote meets the baseline version in force at its poll, and few others."""

import os

import pytest
from pyspark.sql import functions as F

from farelens.operators.history import score_as_of
from farelens.plans import core
from farelens.plans.analysis import baseline_versions
from tests.sql_check import rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_width_of_time_slices_changes_nothing(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    quotes, versions = core.staged_snapshots(spark, root), baseline_versions(spark, root)
    whole, month, day = (rows_of(score_as_of(quotes, versions, slice_days=days)) for days in (100_000, 30, 1))
    assert whole == month == day
    assert len(whole) == quotes.count()


def test_no_quotes_give_no_scores(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    none = core.staged_snapshots(spark, root).where(F.lit(False))
    assert score_as_of(none, baseline_versions(spark, root)).count() == 0
