"""Exact top-k search by inner product with two cover trees.

A block of queries and a block of vectors each form a cover tree: a node holds a point and the
largest distance to any point below it, and its children cover it at half that distance.
Both trees are searched together. The product of two points below a pair of nodes can't
exceed the centres' product by more than the covering radii allow, so a pair of nodes is
dropped if that bound is below the worst k-th best score among the node's queries.

Every query block meets every block of vectors, and the best scores of the blocks are
merged. Equal vectors are one point. Points without clusters end up in one leaf,
which is searched by a plain matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.vectors import is_finite, to_matrix

QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384
LEAF = 32
#: Centres tried at once; if they cover few points, the points have no clusters at this scale.
CENTRES = 64


@dataclass
class Node:
    """A point, the radius that covers all points below it, and those points or its children."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def build(rows: np.ndarray, points: np.ndarray) -> Node:
    """Cover tree of the ``rows`` at the positions ``points``."""
    centre = rows[points[0]]
    away = np.linalg.norm(rows[points] - centre, axis=1)
    node = Node(centre, float(away.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    scale = node.radius / 2
    groups, rest = [points[away <= scale]], points[away > scale]
    while len(rest):
        tried = rest[:CENTRES]
        gap = np.sqrt(np.maximum(
            (rows[rest] ** 2).sum(1)[:, None] + (rows[tried] ** 2).sum(1) - 2 * rows[rest] @ rows[tried].T, 0
        ))
        covers = gap <= scale * (1 - 1e-9)
        covers[np.arange(len(tried)), np.arange(len(tried))] = True
        owner = covers.argmax(1)  # the first centre that covers a point has it
        owner[~covers.any(1)] = -1
        mine = [rest[owner == c] for c in range(len(tried))]
        groups += [x for x in mine if len(x) > 1]
        alone = [x for x in mine if len(x) == 1]
        few = len(tried) == CENTRES and len(alone) > CENTRES // 2
        left = rest[owner < 0]
        if alone or few:
            loose = np.concatenate([*alone, left]) if few else np.concatenate(alone)
            spread = np.linalg.norm(rows[loose] - centre, axis=1)
            node.children.append(Node(centre, float(spread.max()), loose))
        rest = left[:0] if few else left
    node.children += [build(rows, x) for x in groups if len(x)]
    return node


class Best:
    """The k best scores of each query so far; ties go to the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, member: np.ndarray) -> None:
        """Take in ``scores`` of queries by points; point p has the ids where ``member`` is p."""
        floor = self.scores[queries, -1]
        if scores.shape[1] > self.k + 1:  # one more, as a query may be among the points
            floor = np.maximum(floor, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        row, point = np.nonzero(scores >= floor[:, None])
        starts = np.searchsorted(member, np.arange(scores.shape[1] + 1))
        sizes = np.diff(starts)[point]
        at = np.repeat(starts[point] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        row, value, found = np.repeat(row, sizes), np.repeat(scores[row, point], sizes), ids[at]
        kept = found != self.query_ids[queries[row]]
        row, value, found = row[kept], value[kept], found[kept]
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.k)])
        value = np.concatenate([value, self.scores[queries[touched]].ravel()])
        found = np.concatenate([found, self.ids[queries[touched]].ravel()])
        order = np.lexsort((found, -value, row))
        row, value, found = row[order], value[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < self.k
        self.scores[queries[row[top]], place[top]] = value[top]
        self.ids[queries[row[top]], place[top]] = found[top]


def search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` best-scoring ids among ``rows`` for each query but its own."""
    order = np.lexsort((ids, *rows.T))
    rows, ids = rows[order], ids[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])
    points, point_of = rows[new], np.cumsum(new) - 1
    # Among equal vectors only the k + 1 smallest ids can be in a result.
    early = np.arange(len(ids)) - np.searchsorted(point_of, point_of) <= k
    ids, point_of = ids[early], point_of[early]
    starts = np.searchsorted(point_of, np.arange(len(points) + 1))

    best = Best(query_ids, k)
    stack = [(np.inf, build(queries, np.arange(len(queries))), build(points, np.arange(len(points))))]
    while stack:
        bound, q, r = stack.pop()
        if bound < best.scores[q.points, -1].min():
            continue
        if not q.children and not r.children:
            sizes = np.diff(starts)[r.points]
            at = np.repeat(starts[r.points] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            best.add(q.points, queries[q.points] @ points[r.points].T, ids[at], np.repeat(np.arange(len(sizes)), sizes))
            continue
        split_queries = bool(q.children) and (not r.children or q.radius > r.radius)
        pairs = [(x, r) for x in q.children] if split_queries else [(q, x) for x in r.children]
        ranked = [(_bound(a, b), i) for i, (a, b) in enumerate(pairs)]
        stack += [(value, *pairs[i]) for value, i in sorted(ranked)]  # the most promising is next
    return best


def _bound(q: Node, r: Node) -> float:
    product = q.centre @ r.centre + q.radius * np.linalg.norm(r.centre) + r.radius * np.linalg.norm(q.centre)
    value = product + q.radius * r.radius
    return float(value + 1e-9 * abs(value) + 1e-6)


def top_matches(
    table: DataFrame, is_query: Column, k: int, scale: int = 256, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows by inner product, its own excepted.

    Components become the integers floor(scale * x), so scores are exact. Ties go to the
    smaller id. Vectors that are null or hold a null or a number that isn't finite
    take no part; a vector shorter than another counts as filled up with zeros. Rows that share an id
    are all searched, but never for each other.
    """
    rows = table.where(is_finite(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    vector_blocks, query_blocks = max(1, -(-counts[0] // VECTOR_BLOCK)), max(1, -(-counts[1] // QUERY_BLOCK))

    def dealt(part: DataFrame, own: str, blocks: int, others: str, other_blocks: int, asks: bool) -> DataFrame:
        """Each row in its own block, once for every block on the other side."""
        return part.withColumns({
            own: F.pmod(F.xxhash64("id"), F.lit(blocks)),
            others: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))),
            "asks": F.lit(asks),
        }).select("query_block", "vector_block", "asks", "id", "vector")

    both = dealt(rows.where("asks"), "query_block", query_blocks, "vector_block", vector_blocks, True).union(
        dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks, False)
    )

    def run(blocks: pa.Table) -> pa.Table:
        values, _ = to_matrix(blocks["vector"])
        values = np.floor(scale * values)
        asks, ids = blocks["asks"].to_numpy(), blocks["id"].to_numpy()
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
        best = search(values[asks], ids[asks], values[~asks], ids[~asks], k)
        full = best.scores > -np.inf
        return pa.table({
            "query_id": np.repeat(ids[asks], k).reshape(-1, k)[full],
            "vec_id": best.ids[full],
            "score": best.scores[full].astype(np.int64),
        })

    found = both.groupBy("query_block", "vector_block").applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
