"""Approximate nearest vectors by cosine, found through a few stable projections.

Vectors are scaled to unit length and projected onto a few random normal directions. Of two
vectors at distance d, the projected distance squared over d squared follows a chi-square
distribution. So once the next projected neighbour is so far that a vector at the k-th best
distance would have come before it with the wanted confidence, the search stops: each true
neighbour is missed with at most the remaining probability. Nothing else limits how many vectors are looked at.

The projections are indexed by kd-trees. A first tree, fitted on a bounded sample, deals all vectors to cells.
Each query first searches its own cell, which bounds its k-th best distance, and then every
cell that the stopping test leaves open. Within a cell, a second tree hands out projected
neighbours by increasing distance, and their cosines are computed from the original vectors.

Large cells are cut into pieces and their queries into groups, so one task never holds more than
a piece and a group. Equal vectors are searched once, with their smallest ids.

Defined results on odd input: vectors that are null, zero, or hold a null or a number that isn't
finite take no part, as query or candidate. Short
vectors count as filled up with zeros. Rows that repeat an id and its vector count once. No row is a
candidate for a query of the same id. Rows with a null id are candidates, the first among
equal cosines, and ask nothing. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import materialise
from farelens.llm.vectors import is_finite, spans, to_matrix

#: Directions to project on; even, which gives the chi-square distribution a closed form.
DIRECTIONS = 12
#: Vectors that the tree of cells is fitted on; all vectors are dealt by it.
SAMPLE = 65_536
#: Vectors that a cell should hold, the most cells, and what one task holds of a cell and its queries.
CELL, MOST_CELLS, PIECE, QUERIES = 8192, 4096, 16_384, 4096
LEAF = 128
NO_ID = np.iinfo(np.int64).min
#: Covers the rounding of distances between vectors of the same direction.
ROUNDING = 1e-7
#: Covers the rounding of cosines in single precision.
ROUNDING_SHORT = 1e-5


def chi_square(x: np.ndarray | float) -> np.ndarray | float:
    """Probability that a chi-square variable with ``DIRECTIONS`` degrees of freedom is at most ``x``."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2))


@cache
def stop_ratio(confidence: float) -> float:
    """The ratio of projected to true distance that is exceeded with probability 1 - confidence."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < confidence else (low, middle)
    return math.sqrt(high)


class KdTree:
    """A complete kd-tree: every level halves each node at the median of its widest side."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.sides = np.zeros(2**depth, np.int32)
        self.cuts = np.zeros(2**depth)
        inside = {1: np.arange(len(points))}
        for node in range(1, 2**depth):
            rows = inside.pop(node)
            mine = points[rows]
            if len(mine):
                self.sides[node] = np.ptp(mine, axis=0).argmax()
                self.cuts[node] = np.median(mine[:, self.sides[node]])
            right = mine[:, self.sides[node]] > self.cuts[node]
            inside[2 * node], inside[2 * node + 1] = rows[~right], rows[right]

    def place(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each point belongs to."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.sides[node]] > self.cuts[node])
        return node - 2**self.depth


def gaps(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distance from a point to each box."""
    return np.linalg.norm(np.maximum(np.maximum(lows - point, point - highs), 0), axis=-1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def distance(cosine: float) -> float:
    """Distance between unit vectors of a cosine."""
    return math.sqrt(max(0.0, 2 - 2 * cosine))


class Cell:
    """Vectors of one cell, found by the distance of their projections."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray, directions: np.ndarray) -> None:
        points = unit(vectors) @ directions
        leaf = KdTree(points, max(0, math.ceil(math.log2(len(points) / LEAF)))).place(points)
        order = np.argsort(leaf, kind="stable")
        self.directions = directions
        self.vectors, self.points = vectors[order], points[order]
        self.units = unit(self.vectors).astype(np.float32)  # only to choose what is computed in full
        self.ids, self.copies = ids[spans((np.cumsum(copies) - copies)[order], copies[order])], copies[order]
        self.first_id = np.cumsum(self.copies) - self.copies
        self.starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        self.sizes = np.diff(self.starts, append=len(leaf))
        self.lows = np.minimum.reduceat(self.points, self.starts)
        self.highs = np.maximum.reduceat(self.points, self.starts)
        self.looked_at = 0

    def nearest(self, query: np.ndarray, query_id: int, most: float, k: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest vectors found, of those nearer than ``most``."""
        direction = unit(query)
        point = direction @ self.directions
        away = gaps(point, self.lows, self.highs)
        order = np.argsort(away, kind="stable")
        # As many vectors more as could hold nothing but the query's own id.
        own = int(np.count_nonzero(self.ids == query_id))
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 1
        while at < len(order) and away[order[at]] <= ratio * most + ROUNDING:
            leaves = order[at : at + step]
            at, step = at + step, 2 * step
            rows = spans(self.starts[leaves], self.sizes[leaves])
            rows = rows[np.linalg.norm(self.points[rows] - point, axis=1) <= ratio * most + ROUNDING]
            self.looked_at += len(rows)
            near = self.units[rows] @ direction.astype(np.float32)
            if len(rows) > k + own:
                top = near >= np.partition(near, -k - own)[-k - own] - ROUNDING_SHORT
                rows = rows[top]
            lengths = np.linalg.norm(self.vectors[rows], axis=1) * np.linalg.norm(query)
            near = (self.vectors[rows] * query).sum(1) / lengths
            found = self.ids[spans(self.first_id[rows], self.copies[rows])]
            near = np.repeat(near, self.copies[rows])
            ids, scores = np.append(ids, found[found != query_id]), np.append(scores, near[found != query_id])
            kept = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[kept], scores[kept]
            if len(ids) == k:
                most = min(most, distance(scores[-1]))
        return ids, scores


def _dealt(placed: DataFrame, visits: DataFrame) -> DataFrame:
    """Each piece of a cell together with each group of the queries that visit the cell."""
    # One row per cell, of which there are ``MOST_CELLS`` at most.
    plan = placed.groupBy("cell").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces")).join(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("groups")), "cell"
    )

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vector"), F.col(own)).cast("int")
        rows = rows.join(F.broadcast(plan), "cell").withColumn("mine", mine)
        return rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    vectors = spread(placed, "pieces", "groups").select(
        "cell", F.col("mine").alias("piece"), F.col("met").alias("group"), F.lit(None).cast("long").alias("ask"),
        F.lit(None).cast("long").alias("query_id"), F.lit(None).cast("double").alias("most"), "ids", "vector",
    )
    asks = spread(visits, "groups", "pieces").select(
        "cell", F.col("met").alias("piece"), F.col("mine").alias("group"), "ask", "query_id", "most",
        F.array().cast("array<long>").alias("ids"), "vector",
    )
    return vectors.unionByName(asks).groupBy("cell", "piece", "group")


def nearest_vectors(
    table: DataFrame, is_query: Column, k: int, confidence: float = 0.95, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest vectors found, by cosine.

    ``confidence`` is the least probability with which a true neighbour is found. Equal cosines are ranked
    by ascending id.
    """
    spark = table.sparkSession
    usable = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    rows = table.where(usable).select(
        F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        (F.coalesce(is_query, F.lit(False)) & F.col(key).isNotNull()).alias("asks"),
    )
    rows = materialise(rows, "vectors")
    # Of equal vectors, only the smallest ids can be in a result: k, and the query's own.
    copies = rows.select("vector", "id").distinct().withColumn(
        "copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    nodes = copies.where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = materialise(nodes, "nodes")
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    directions = np.random.default_rng(12).normal(size=(width, DIRECTIONS))
    sample = nodes.where(F.pmod(F.xxhash64("vector"), F.lit(count)) < SAMPLE).select("vector").toArrow()
    cells = min(MOST_CELLS, count / CELL)
    tree = KdTree(unit(to_matrix(sample["vector"], width)[0]) @ directions, max(0, math.ceil(math.log2(cells))))
    ratio = stop_ratio(confidence)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit(to_matrix(batch["vector"], width)[0]) @ directions
            cell = pa.array(tree.place(points), pa.int32())
            points = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIRECTIONS).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell, points], names=[*batch.schema.names, "cell", "point"])

    added = "cell int, point array<double>"
    placed = materialise(nodes.mapInArrow(place, f"vector array<double>, ids array<long>, {added}"), "cells")
    asked = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    asked = asked.select(F.monotonically_increasing_id().alias("ask"), "query_id", "vector")
    asked = materialise(asked.mapInArrow(place, f"ask long, query_id long, vector array<double>, {added}"), "queries")

    def search(group: pa.Table) -> pa.Table:
        asks = group["ask"].is_valid().to_numpy()
        vectors, _ = to_matrix(group["vector"], width)
        found = [(np.zeros(0, np.int64), np.zeros(0))]
        questions = group.filter(group["ask"].is_valid()).select(["ask", "query_id", "most"]).to_pylist()
        if questions and not asks.all():
            held = group["ids"].combine_chunks()
            copies = np.diff(held.offsets.to_numpy())[~asks]
            cell = Cell(vectors[~asks], held.flatten().to_numpy(), copies, directions)
            found += [
                cell.nearest(query, row["query_id"], row["most"], k, ratio)
                for query, row in zip(vectors[asks], questions, strict=True)
            ]
        sizes = [len(ids) for ids, _ in found[1:]]
        return pa.table({
            "ask": np.repeat(np.array([row["ask"] for row in questions[: len(sizes)]], np.int64), sizes),
            "query_id": np.repeat(np.array([row["query_id"] for row in questions[: len(sizes)]], np.int64), sizes),
            "vec_id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found]),
        })

    result = "ask long, query_id long, vec_id long, score double"
    own_cell = asked.select("ask", "query_id", "vector", "cell", F.lit(float("inf")).alias("most"))
    first = materialise(_dealt(placed, own_cell).applyInArrow(search, result), "neighbours")

    sides = [F.array(*(side(F.col("point")[i]) for i in range(DIRECTIONS))) for side in (F.min, F.max)]
    boxes = placed.groupBy("cell").agg(sides[0].alias("low"), sides[1].alias("high")).collect()
    numbers = np.array([box["cell"] for box in boxes], np.int32)
    lows, highs = np.array([box["low"] for box in boxes]), np.array([box["high"] for box in boxes])

    def open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, _ = to_matrix(batch["point"], DIRECTIONS)
            left = [
                numbers[(gaps(point, lows, highs) <= ratio * most + ROUNDING) & (numbers != cell)]
                for point, most, cell in zip(points, batch["most"].to_pylist(), batch["cell"].to_pylist(), strict=True)
            ]
            kept = batch.select(["ask", "query_id", "vector", "most"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(left, pa.list_(pa.int32()))], names=[*kept.schema.names, "cells"]
            )

    kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1))
    reached = first.groupBy("ask").agg(F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * kth)).alias("most"))
    bounded = asked.join(reached, "ask", "left").withColumn("most", F.coalesce("most", F.lit(float("inf"))))
    visits = bounded.mapInArrow(open_cells, "ask long, query_id long, vector array<double>, most double, cells array<int>")
    visits = materialise(visits.withColumn("cell", F.explode("cells")).drop("cells"), "visits")
    found = first.union(_dealt(placed, visits).applyInArrow(search, result))

    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", F.when(F.col("vec_id") != NO_ID, F.col("vec_id")).alias("vec_id"), "score"
    )
