"""Data-quality assertions and profiles, each returned as a small DataFrame.

Every check is an aggregation: a failing-row count computed where the data
lives, so no row leaves the executors. A result of one row per assertion can be
written, joined or unioned like any other table.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.columns import lead_days

# The declared assertions over the staged and built tables: (model, column, check).
DECLARED_CHECKS = [
    ("stg_fares_historical", "fare_id", "not_null"),
    ("stg_fares_historical", "fare_id", "unique"),
    ("stg_price_snapshots", "snapshot_id", "not_null"),
    ("stg_price_snapshots", "snapshot_id", "unique"),
    ("int_route_baselines", "baseline_id", "not_null"),
    ("int_route_baselines", "baseline_id", "unique"),
    ("mart_deal_scores", "snapshot_id", "not_null"),
    ("mart_deal_scores", "snapshot_id", "unique"),
    ("mart_deal_scores", "deal_score", "not_null"),
]


def _label(model: str, column: str, check: str, failures: Column) -> list[Column]:
    return [
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check"),
        failures.cast("long").alias("failures"),
    ]


def _failures(df: DataFrame, model: str, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``(column, check)`` of a model, all counted in one aggregation.

    With a column to test for uniqueness, rows are first counted per value of it,
    and those groups carry the nulls of the other columns along.
    """
    keys = [c for c, check in checks if check == "unique"]
    if keys:
        nulls = {c: f"_nulls_{i}" for i, (c, check) in enumerate(checks) if check == "not_null"}
        df = df.groupBy(F.col(keys[0]).alias("_value")).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(name) for c, name in nulls.items()],
        )
    counts = []
    for column, check in checks:
        if check == "unique":
            count = F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1))
        elif keys:
            count = F.coalesce(F.sum(nulls[column]), F.lit(0))
        else:
            count = F.count_if(F.col(column).isNull())
        counts.append(F.struct(*_label(model, column, check, count)))
    return df.agg(F.array(*counts).alias("_checks")).select(F.inline("_checks"))


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Iterable[tuple[str, str, str]] = DECLARED_CHECKS,
) -> DataFrame:
    """One row per assertion: ``model, column_name, check, failures, passed``.

    ``models`` maps a model name to its DataFrame; ``checks`` lists
    ``(model, column, check)`` with check ``not_null`` (failures: rows where the
    column is null) or ``unique`` (failures: distinct non-null values in more than
    one row). A model is read once, and once more for each further unique column.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    for model in dict.fromkeys(m for m, _, _ in checks):
        own = [(c, k) for m, c, k in checks if m == model]
        unique = [x for x in own if x[1] == "unique"]
        parts.append(_failures(models[model], model, [x for x in own if x not in unique[1:]]))
        parts.extend(_failures(models[model], model, [x]) for x in unique[1:])
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def baseline_coverage(fares: DataFrame, baselines: DataFrame) -> DataFrame:
    """Route-quarters found on only one side of staged fares versus baselines.

    ``side`` is ``baseline_only`` or ``fares_only``; null quarters compare equal.
    An empty result passes.
    """
    key = F.struct("route_origin", "route_dest", "quarter")
    staged = (
        fares.groupBy("route_origin", "route_dest", "quarter")
        .agg(F.count(F.lit(1)).alias("staged_records"))
        .withColumn("_k", key)
    )
    built = (
        baselines.select(
            "route_origin", "route_dest", F.col("quarter_bucket").alias("quarter")
        )
        .withColumn("_k", key)
        .withColumn("_built", F.lit(True))
    )
    joined = staged.join(built.select("_k", "_built"), "_k", "full_outer")
    return joined.where(F.col("_built").isNull() | F.col("staged_records").isNull()).select(
        F.col("_k.route_origin").alias("route_origin"),
        F.col("_k.route_dest").alias("route_dest"),
        F.col("_k.quarter").alias("quarter"),
        F.when(F.col("staged_records").isNull(), "baseline_only")
        .otherwise("fares_only")
        .alias("side"),
        F.coalesce(F.col("staged_records"), F.lit(0)).cast("long").alias("staged_records"),
    )


def quartile_order(baselines: DataFrame, relation: str, row_ref: Column) -> DataFrame:
    """Baseline rows whose quartiles are null or not ordered p25 <= median <= p75."""
    p25, med, p75 = F.col("p25_fare_usd"), F.col("median_fare_usd"), F.col("p75_fare_usd")
    problem = F.when(p25.isNull() | med.isNull() | p75.isNull(), "null_quartile").when(
        (p25 > med) | (med > p75), "out_of_order"
    )
    return (
        baselines.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            F.lit(relation).alias("relation"),
            row_ref.cast("string").alias("row_ref"),
            "route_origin",
            "route_dest",
            "quarter_bucket",
            "problem",
        )
    )


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]], as_of, max_ages: Mapping[str, int]
) -> DataFrame:
    """One row per source: newest stamp, its age at ``as_of`` in whole seconds, and staleness.

    ``sources`` maps a name to (DataFrame, stamp column); ``max_ages`` gives the
    limit in seconds, which the exact age must exceed. An empty source is stale.
    """
    parts = []
    for name, (df, col) in sources.items():
        newest = df.agg(F.max(col).alias("newest"))
        instant = F.lit(as_of).cast("timestamp")
        age = (F.unix_micros(instant) - F.unix_micros("newest")) / F.lit(1_000_000)
        parts.append(
            newest.select(
                F.lit(name).alias("source"),
                "newest",
                F.floor(age).cast("long").alias("age_seconds"),
                F.coalesce(age > F.lit(int(max_ages[name])), F.lit(True)).alias("stale"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: row count, nulls and, for floating columns, NaNs.

    Each table is scanned once; the wide one-row aggregate is then unpivoted.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"x__{f.name}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"x__{f.name}"))
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.col(f"n__{f.name}").alias("nulls"),
                        F.col(f"x__{f.name}").alias("nans"),
                    )
                    for f in df.schema.fields
                ]
            )
        )
        parts.append(
            wide.select(F.col("__rows").alias("rows"), stacked.alias("c")).select(
                F.lit(name).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("rows").cast("long").alias("rows"),
                F.col("c.nulls").cast("long").alias("nulls"),
                F.col("c.nans").cast("long").alias("nans"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_lead_times(snapshots: DataFrame) -> DataFrame:
    """Staged quotes whose lead time is missing, already past, or disagrees with the dates."""
    expected = lead_days("departure_date", "polled_at")
    problem = (
        F.when(F.col("departure_date").isNull() | F.col("days_to_departure").isNull(), "missing")
        .when(F.col("expected_days") < 0, "departed")
        .when(F.col("days_to_departure") != F.col("expected_days"), "mismatch")
    )
    return (
        snapshots.withColumn("expected_days", expected)
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "snapshot_id", "polled_at", "departure_date", "days_to_departure", "expected_days", "problem"
        )
    )


def duplicate_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Snapshot ids on more than one staged row, with how the rows differ.

    Rows are first collapsed to distinct full rows per id (combining map-side),
    so copies of one quote never travel twice.
    """
    cols = snapshots.columns
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("snapshot_id")
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("cabin_class").alias("cabins"),
            F.min("price_usd").alias("min_price_usd"),
            F.max("price_usd").alias("max_price_usd"),
        )
        .where(F.col("copies") > 1)
        .select("snapshot_id", "copies", "distinct_rows", "cabins", "min_price_usd", "max_price_usd")
    )


def quarter_row_counts(raw_fares: DataFrame) -> DataFrame:
    """Raw rows and passengers per (year, quarter, load stamp), with loads per quarter."""
    per_load = raw_fares.groupBy("year", "quarter", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("passengers").cast("long").alias("passengers")
    )
    loads = per_load.groupBy("year", "quarter").agg(F.count(F.lit(1)).alias("loads_in_quarter"))
    key = F.struct("year", "quarter")
    joined = per_load.withColumn("_k", key).join(
        loads.withColumn("_k", key).drop("year", "quarter"), "_k"
    )
    return joined.select("year", "quarter", "loaded_at", "rows", "passengers", "loads_in_quarter")


def reloaded_fare_duplicates(raw_fares: DataFrame) -> DataFrame:
    """Per (year, quarter): raw rows, loads, distinct records ignoring the load stamp, repeats.

    Records compare null-safely, and NaN equals NaN, as grouping does.
    """
    record_cols = [c for c in raw_fares.columns if c != "loaded_at"]
    per_record = raw_fares.groupBy(*record_cols).agg(F.count(F.lit(1)).alias("_n"))
    records = per_record.groupBy("year", "quarter").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_records")
    )
    loads = raw_fares.groupBy("year", "quarter").agg(F.count_distinct("loaded_at").alias("loads"))
    key = F.struct("year", "quarter")
    joined = records.withColumn("_k", key).join(
        loads.withColumn("_k", key).drop("year", "quarter"), "_k"
    )
    return joined.select(
        "year",
        "quarter",
        "rows",
        "loads",
        "distinct_records",
        (F.col("rows") - F.col("distinct_records")).alias("duplicate_rows"),
    )
