"""Fares are counted in as many parts as shuffles have, however few bytes they take."""

from farelens.operators.layered import layered_baselines
from farelens.plans import baseline_refresh, core


def given_parts(df, capsys):
    """Whether a plan deals rows into a given number of parts, which adaptive execution leaves alone."""
    df.explain()
    return "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_layered_baselines_count_fares_in_many_parts(spark, data_dir, capsys):
    assert given_parts(layered_baselines(core.cleaned_fares(spark, f"{data_dir}/sf0.001")), capsys)


def test_refresh_counts_fares_in_many_parts(spark, data_dir, scratch, capsys):
    baseline_refresh.start_fare_tables(spark, core.raw_fares(spark, f"{data_dir}/sf0.001"), scratch)
    assert given_parts(baseline_refresh._baselines(spark, scratch, {(1,), (2,)}), capsys)
