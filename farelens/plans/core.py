"""The core chain: staging, baselines, deal scores, rankings, reports and checks.

``deal_scores(stage_snapshots(s), route_baselines(stage_fares(f)))`` is one
logical plan; staging views are inlined, the unused fare numbering is never
computed for baselines, and the one join is planned at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import baselines as B
from farelens.operators import quality as Q
from farelens.operators import rankings as R
from farelens.operators import scoring as S
from farelens.operators import staging as ST
from farelens.sources.tables import read_table


def raw_fares(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fares_historical")


def raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_snapshots")


def staged_fares(spark: SparkSession, root: str) -> DataFrame:
    """Valid fares with their surrogate ``fare_id``."""
    return ST.stage_fares(raw_fares(spark, root))


def cleaned_fares(spark: SparkSession, root: str) -> DataFrame:
    """Valid fares without the key, the input of every fare aggregation."""
    return ST.clean_fares(raw_fares(spark, root))


def staged_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Valid quotes on direction-free routes."""
    return ST.stage_snapshots(raw_snapshots(spark, root))


def baselines_approx(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarter baselines with sketch quartiles, as the scheduled rebuild computes them."""
    return B.route_baselines(cleaned_fares(spark, root), exact=False)


def baselines_exact(spark: SparkSession, root: str) -> DataFrame:
    """Route-quarter baselines with exact rank quartiles."""
    return B.route_baselines(cleaned_fares(spark, root), exact=True)


def scores(spark: SparkSession, root: str, threshold: str = S.DEFAULT_THRESHOLD) -> DataFrame:
    """Every valid quote scored against the exact baseline of its departure quarter."""
    return S.deal_scores(staged_snapshots(spark, root), baselines_exact(spark, root), threshold)


def top_deals(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k quotes furthest below their route's seasonal median."""
    return R.top_deals(scores(spark, root), k)


def top_baselines(spark: SparkSession, root: str, k: int = 10, min_sample: int = 100) -> DataFrame:
    """The k busiest route-quarters backed by more than ``min_sample`` fares."""
    return R.top_baselines(baselines_exact(spark, root), k, min_sample)


def top_routes(spark: SparkSession, root: str, k: int = 10, min_sample: int = 100) -> DataFrame:
    """The k routes with most passengers over their well-sampled quarters."""
    return R.top_routes(baselines_exact(spark, root), k, min_sample)


def deal_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Readable lines for the top deals."""
    return R.deal_report(top_deals(spark, root, k))


def baseline_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Readable lines for the top baselines."""
    return R.baseline_report(top_baselines(spark, root, k))


def declared_checks(spark: SparkSession, root: str) -> DataFrame:
    """The nine not-null and unique assertions over staged and built tables."""
    models = {
        "stg_fares_historical": staged_fares(spark, root),
        "stg_price_snapshots": staged_snapshots(spark, root),
        "int_route_baselines": baselines_exact(spark, root),
        "mart_deal_scores": scores(spark, root),
    }
    return Q.run_checks(models)


def fares_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw fares that staging drops, with the first rule each breaks."""
    return ST.quarantine_fares(raw_fares(spark, root))


def snapshots_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshots that staging drops, with the first rule each breaks."""
    return ST.quarantine_snapshots(raw_snapshots(spark, root))
