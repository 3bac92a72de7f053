"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are leaves of one tree per group, in key order; the groups' roots are leaves of a last
tree, whose root stands for the dataset. Every level is a table. Each node meets its
siblings by equality joins on their computed places (the place with its last bit flipped if nodes
come in pairs, otherwise an offset within the run), and the first node of each run emits the parent. So
a level costs a few shuffles of its nodes, and no task ever holds a tree.

A proof lists, from leaf to root, what stands before and after the node in its run. Whoever has a
row and its proof can fold them into the root without reading any other row.

Defined results on odd input: a null value has a digest input of its own, different from any text.
Null groups form one group, placed first. Rows with null keys come first in their group, and rows with
equal keys follow each other by digest; equal rows are leaves of their own. An empty
table gives no rows. Other columns pass through unread, unless named like a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import materialise

PROOF = "array<struct<ahead:string,behind:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of texts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: list[Column]) -> Column:
    """Digest of several values: each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda below, run: digest(run["ahead"], below, run["behind"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda run: F.concat(run["ahead"], run["behind"])), ""))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their ``place`` in their tree, from 0, and the tree's number of leaves, ``nodes``.

    One range shuffle sorts all leaves. A leaf's place follows from its place in its partition and from
    the counts of its tree's leaves in the partitions before, so a large tree spreads over many tasks.
    """
    dealt = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_leaves = materialise(dealt.withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)
    runs = sorted_leaves.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    runs = runs.selectExpr(
        "tree", "part", "sum(n) over (partition by tree order by part) - n - first as shift",
        "sum(n) over (partition by tree) as nodes",
    )
    placed = sorted_leaves.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes with ``ahead`` and ``behind``: the digests that stand before and after each in its run."""
    slot = F.col("place") % fanout
    known = [F.struct("place", "digest")]
    for k in range(1, fanout):
        place = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + k) % fanout
        other = nodes.select("tree", F.col("place").alias(f"place_{k}"), F.col("digest").alias(f"digest_{k}"))
        nodes = nodes.withColumn(f"place_{k}", place).join(other, ["tree", f"place_{k}"], "left")
        known.append(F.struct(F.col(f"place_{k}").alias("place"), F.col(f"digest_{k}").alias("digest")))
    run = F.array_sort(F.filter(F.array(*known), lambda x: x["digest"].isNotNull()))

    def joined(side) -> Column:
        return F.array_join(F.transform(F.filter(run, side), lambda x: x["digest"]), "")

    here = F.col("place")
    nodes = nodes.withColumns({"ahead": joined(lambda x: x["place"] < here), "behind": joined(lambda x: x["place"] > here)})
    return nodes.drop(*(f"{name}_{k}" for k in range(1, fanout) for name in ("place", "digest")))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The nodes of every level, leaves first. Trees end at the level where they have a single node."""
    levels, most = [], None
    while True:
        level = materialise(_with_siblings(leaves, fanout), "level")
        levels.append(level)
        most = -(-most // fanout) if most else level.agg(F.max("nodes")).first()[0] or 0
        if most <= 1:
            return levels
        leaves = level.where(f"nodes > 1 and place % {fanout} = 0").select(
            "tree",
            F.expr(f"place div {fanout}").alias("place"),
            F.expr(f"(nodes + {fanout - 1}) div {fanout}").alias("nodes"),
            digest(F.col("ahead"), F.col("digest"), F.col("behind")).alias("digest"),
        )


def _proofs(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their proofs, from ``tops``: what each tree's single last node has."""
    given = [c for c in tops.columns if c not in ("tree", "proof")]
    below = None
    for level in reversed(levels):
        ended = level.where("nodes = 1").join(tops, "tree")
        if below is None:
            below = ended
            continue
        above = below.select("tree", F.col("place").alias("parent"), *given, F.col("proof").alias("rest"))
        open_ = level.where("nodes > 1").withColumn("parent", F.expr(f"place div {fanout}")).join(above, ["tree", "parent"])
        step = F.array(F.struct("ahead", "behind")).cast(PROOF)
        below = open_.withColumn("proof", F.concat(step, "rest")).drop("parent", "rest").unionByName(ended)
    return below


def build_manifest(rows: DataFrame, leaf: Column, group: str, key: str, fanout: int = 3) -> DataFrame:
    """``rows`` with ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is a row's digest, ``subroot`` that of its group and ``root`` that of the dataset. The rows'
    columns are kept with every level of leaves, so leave out long texts before.
    """
    if taken := {"leaf", "subroot", "root", "proof"}.intersection(rows.columns):
        raise ValueError(f"the table already has {', '.join(sorted(taken))}")
    # Byte order puts the null group's name before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(F.struct(*rows.columns).alias("row"), tree.alias("tree"), leaf.alias("digest"), F.col(key).alias("key"))
    leaves = materialise(leaves, "digests")
    levels = _levels(_placed(leaves, ["key", "digest"]), fanout)

    ends = levels[0].select("tree", "digest", "nodes").where("nodes = 1")
    for level in levels[1:]:
        ends = ends.union(level.select("tree", "digest", "nodes").where("nodes = 1"))
    subroots = ends.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _levels(_placed(subroots, ["group"]), fanout)
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = _proofs(upper, top, fanout).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(levels, materialise(groups, "groups"), fanout).select(
        "row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def check_rows(manifest: DataFrame, received: Column) -> DataFrame:
    """``manifest`` with ``folded_root``, which the rows' digests as received lead to, and ``verified``: whether it is the root."""
    folded = manifest.withColumn("folded_root", fold(received, F.col("proof")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
