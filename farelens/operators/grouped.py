"""Per-group order statistics computed without sending a whole group to one task.

A route can hold a large share of all records, so a window partitioned by the
route alone would make one task sort and scan that share on its own. Both
operators here first collapse rows to distinct (group, value) pairs with counts,
an aggregation that combines map-side and spreads a hot group over all tasks by
value. Only the distinct values of a group then meet in one task, to be
accumulated in order.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How a partial aggregate is merged when rows are first collapsed per distinct value.
_MERGE = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.sum}
_PARTIAL = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count}


def shuffle_parts(spark: SparkSession) -> int:
    """Into how many parts shuffles deal their rows.

    Adaptive execution merges parts by their compressed size, unless their number is given. Fares compress so
    well that aggregating or sorting a merged part can take fifty times that size in one task's memory.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows by columns into as many parts as shuffles have, none of them merged."""
    return df.repartition(shuffle_parts(df.sparkSession), *columns)


def grouped_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    lead_col: str,
    tie_cols: Sequence[str],
    name: str = "row_num",
) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group.

    Rows are ordered by ``lead_col`` then ``tie_cols``, all ascending with nulls
    first; null group values form their own group. The position is the number
    of the group's rows with a smaller ``lead_col`` value, plus the row's place
    among rows sharing its value. Rows sharing a value are shuffled together, so
    only rows with one exact lead value ever meet in one task.
    """
    key = F.struct(F.struct(*group_cols).alias("g"), F.col(lead_col).alias("v"))
    keyed = df.withColumn("_key", key)
    before = Window.partitionBy(F.col("_key.g")).orderBy(F.col("_key.v").asc_nulls_first())
    offsets = (
        keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_before",
            F.coalesce(
                F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .drop("_n")
    )
    within = Window.partitionBy("_key").orderBy(*[F.col(c).asc_nulls_first() for c in tie_cols])
    return (
        keyed.withColumn("_local", F.row_number().over(within))
        .join(offsets, "_key")
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_key", "_before", "_local")
    )


def rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, str | float],
    count_name: str = "n",
    partials: Iterable[tuple[str, str, str]] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact rank quantiles of ``value_col`` per group.

    For each ``name -> p`` in ``quantiles`` the result holds the value at rank
    ceil(p * n) in ascending order, n being the number of non-null values of the
    group: always an element of the data, never an average of two. ``count_name``
    holds n. ``partials`` adds aggregates as ``(output, function, input)`` with
    function one of sum, min, max or count; they are computed per distinct value
    first and merged per group, so the raw rows are read once. With ``weight``, a row stands for
    as many records as that column says, so stored counts give the same quantiles as the records.

    The ordered pass holds one group's distinct values in one task: bounded by
    the value domain (cents, for money), not by the record count.

    Null group values form their own group; rows with a null value are skipped.
    """
    probs = {k: Decimal(str(v)) for k, v in quantiles.items()}
    partials = list(partials)
    g = list(group_cols)
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, value_col)
        .agg(
            (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"),
            *[_PARTIAL[fn](F.col(src)).alias(out) for out, fn, src in partials],
        )
    )
    ordered = Window.partitionBy(*g).orderBy(F.col(value_col).asc())
    ranked = counted.withColumn(
        "_upto", F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_total",
        F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    )

    def at_rank(p: Decimal) -> Column:
        target = F.ceil(F.col("_total") * F.lit(p))
        return F.min(F.when(F.col("_upto") >= target, F.col(value_col)))

    return ranked.groupBy(*g).agg(
        *[at_rank(p).alias(name) for name, p in probs.items()],
        F.max("_total").cast("long").alias(count_name),
        *[_MERGE[fn](F.col(out)).alias(out) for out, fn, _ in partials],
    )
