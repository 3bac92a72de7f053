"""Mix sources to target weights over a training run whose weights change with time.

Each source has a weight at the start and one at the end of training, linear in between.
The integral of its schedule is its share of all words. A source is repeated
``max_repeats`` times at most; what it can't supply is shared among the others by weight.

A source's documents, in a fixed shuffled order, are laid along its word count, pass
after pass. Inverting the source's cumulative demand turns a place on that line into a
moment of training, and sorting all copies by their moments gives the training order.
The last pass covers part of a source only. Short documents fill what long ones leave, so
the words taken come close to the target.

Null text has no words; such documents are taken in no pass but whole ones. A null source
is a source of its own, after all others. Documents that are equal in id, source and
size are dealt alike. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import WORD, materialise

#: Documents of so many words at most even out the last pass.
SHORT_WORDS = 250
#: Running totals of a source are taken over so many parts, each within one task.
PARTS = 1024


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for sources in code-point order, null last.

    Every other source gains weight during training, the rest lose it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = (place % 3 + 1).cast("double")
    rising = place % 2 == 0
    return sizes.select(
        "source", "source_size",
        (weight * F.when(rising, 0.5).otherwise(1.5)).alias("start_weight"),
        (weight * F.when(rising, 1.5).otherwise(0.5)).alias("end_weight"),
    )


def source_targets(weighted: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words that training takes from each source, to one row per source.

    Sources are taken in the order in which growing shares hit their limits. Each is
    held against the share left for it once those before it are at their limits.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    limit = (F.col("source_size") * max_repeats).cast("double")
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = weighted.withColumns({"weight": weight, "limit": limit}).withColumn(
        "fills_at", F.col("limit") / F.col("weight")
    ).withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(onwards),
    )
    open_level = F.max(F.when(F.col("fills_at") > F.col("level"), F.col("level"))).over(everything)
    return levels.withColumn(
        "target", F.least("limit", F.coalesce(F.col("weight") * open_level, F.col("limit")))
    ).select(*weighted.columns, "target")


def moment(done: Column, start: Column, end: Column) -> Column:
    """When a source with these weights has met the share ``done`` of its demand, from 0 to 1."""
    slope, total = end - start, (start + end) / 2
    root = F.sqrt(start * start + 2 * slope * total * done)
    return F.least(F.lit(1.0), 2 * total * done / (start + root))


def training_mix(docs: DataFrame, weigh=cyclic_weights, max_repeats: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """When training takes each document: one row per document, ``moments`` one per copy.

    Columns: doc_id, source, size, source_size, target, moments (array of doubles, empty
    if the document isn't taken). ``weigh`` adds ``start_weight`` and ``end_weight`` to the
    rows ``source, source_size``. Columns of ``docs`` named in ``keep`` come last.
    """
    rows = docs.select(F.col("doc_id"), F.col("source"), word_count().alias("size"), *keep)
    rows = materialise(
        rows.withColumns({
            "short": F.col("size") <= SHORT_WORDS,
            "place": F.xxhash64("doc_id"),
            "part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"),
        }),
        "sizes",
    )
    key = ["source", "short", "part"]
    parts = rows.groupBy(*key).agg(F.sum("size").alias("words"))
    line = Window.partitionBy("source", "short")
    parts = parts.withColumns({
        "before": F.sum("words").over(line.orderBy("part")) - F.col("words"),
        "of_kind": F.sum("words").over(line),
    })
    sizes = parts.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = source_targets(weigh(sizes), max_repeats).withColumn(
        "passes", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )

    def match(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
        """Join on columns that may be null."""
        other = right.withColumnsRenamed({name: f"_{name}" for name in names})
        condition = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names]
        return left.join(other, condition).drop(*(f"_{name}" for name in names))

    within = Window.partitionBy(*key).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = match(rows, match(parts, sources, ["source"]).drop("words"), key).withColumns({
        "whole": F.floor("passes"),
        "offset": F.col("before") + F.sum("size").over(within) - F.col("size"),
    }).withColumn("left", F.col("passes") - F.col("whole"))
    middle = F.col("offset") + F.col("size") / 2
    placed = materialise(
        placed.withColumn("again", ~F.col("short") & (middle < F.col("left") * F.col("of_kind"))).drop("place", "part"),
        "placed",
    )
    rest = placed.groupBy("source").agg(
        (F.first("left") * F.first("source_size") - F.sum(F.when(F.col("again"), F.col("size")).otherwise(0)))
        .alias("for_short")
    )
    mixed = match(placed, rest, ["source"]).withColumn(
        "copies", F.col("whole") + (F.col("again") | (F.col("short") & (middle < F.col("for_short")))).cast("int")
    )
    share = F.when(F.col("of_kind") > 0, F.col("offset") / F.col("of_kind")).otherwise(0.0)
    done = F.transform(
        F.expr("if(copies > 0, sequence(0, cast(copies as int) - 1), array())"),
        lambda copy: moment(
            F.least(F.lit(1.0), (copy + share) / F.greatest("passes", F.lit(1e-12))),
            F.col("start_weight"), F.col("end_weight"),
        ),
    )
    return mixed.select("doc_id", "source", "size", "source_size", "target", done.alias("moments"), *keep)


def training_order(mix: DataFrame) -> DataFrame:
    """A row per copy of ``training_mix``, with ``words_before``: how many words training reads before it.

    Copies are sorted by their moments in ranges, and each range starts where those before it end.
    """
    copies = mix.withColumn("moment", F.explode("moments")).drop("moments")
    copies = materialise(copies.repartitionByRange("moment", "doc_id").withColumn("range", F.spark_partition_id()), "copies")
    ranges = copies.groupBy("range").agg(F.sum("size").alias("words"))
    starts = ranges.select("range", (F.sum("words").over(Window.orderBy("range")) - F.col("words")).alias("start"))
    upto = Window.partitionBy("range").orderBy("moment", "doc_id", "source", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.sum("size").over(upto) - F.col("size")
    return copies.join(F.broadcast(starts), "range").withColumn("words_before", before).drop("range", "start")


def in_training_order(docs: DataFrame) -> DataFrame:
    """``docs`` as training reads them: a row per copy, files and rows in order of time.

    A written number tells rows apart, since ids may be null or repeated.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    times = training_mix(rows, keep=("_row",)).select("_row", F.explode("moments").alias("_moment"))
    taken = rows.join(times, "_row")
    return taken.repartitionByRange("_moment", "doc_id").sortWithinPartitions("_moment", "doc_id").select(*docs.columns)
