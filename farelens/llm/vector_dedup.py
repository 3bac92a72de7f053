"""Near-duplicate vectors by cosine similarity, with no link lost.

Equal vectors are compared once. The others are dealt to cells around sampled pivots and cut
into tiles, and tiles are multiplied pair by pair. A pair of cells is left out if their
pivots are so far apart, for the cells' radii, that no two members can link.

Inside a pair of tiles, vectors are quantised to signed bytes. The length of what a vector
loses by that bounds the error of its products, so most pairs are settled by the
quantised product; only those whose bounds enclose the threshold are computed again in
double precision. A pair of tiles returns its members' link counts and a spanning forest of the
links, not the links.

Work grows with the number of tile pairs that can hold a link: near the square of the number
of vectors if they have no clusters at all.

Vectors that are null, zero, or hold a null or a number that isn't finite link with
nothing. So do vectors of different lengths with each other. Rows with the same id are vectors of their own
and count as links of each other if they are alike. A row without an id takes part in links like any
other; a group has a null id only if none of its rows has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.storage import materialise
from farelens.llm.vectors import is_finite, to_matrix

TILE = 8192
#: Pivots are held by the driver and every task, so their number has a bound.
MOST_PIVOTS = 4096
STRIP = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signed bytes, the scale of each row, and the length of each row's error."""
    scale = np.abs(unit).max(1, initial=0) / 127
    scale[scale == 0] = 1
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked_pairs(
    a: np.ndarray, b: np.ndarray, small_a: tuple, small_b: tuple, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the rows of ``a`` and ``b``, of unit length, whose cosine reaches the threshold.

    With error lengths e and f, a product is off by e + (1 + e) f at most, besides the rounding
    of single-precision sums.
    """
    (qa, sa, ea), (qb, sb, eb) = small_a, small_b
    near = (qa.astype(np.float32) @ qb.astype(np.float32).T) * sa[:, None].astype(np.float32) * sb.astype(np.float32)
    rounding = 1e-6 * (4 + a.shape[1] / 16)
    reach = ea + (1 + ea) * eb.max(initial=0) + rounding
    i, j = np.nonzero(near >= (threshold - reach)[:, None])
    error = ea[i] + (1 + ea[i]) * eb[j] + rounding
    value = near[i, j]
    linked = value >= threshold + error
    open_pairs = np.flatnonzero(~linked & (value >= threshold - error))
    exact = np.einsum("ij,ij->i", a[i[open_pairs]], b[j[open_pairs]])
    linked[open_pairs] = exact >= threshold
    return i[linked], j[linked]


def compare_tiles(tiles: pa.Table, threshold: float) -> pa.Table:
    """Link counts and a spanning forest of the links between two tiles, or within one."""
    rows, sizes = to_matrix(tiles["embedding"])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    node, copies = tiles["node"].to_numpy(), tiles["copies"].to_numpy()
    own = tiles["tile"].to_numpy()
    left = np.flatnonzero(own == tiles["first"][0].as_py())
    right = np.flatnonzero(own == tiles["second"][0].as_py())
    within = len(left) == len(right) == len(own)
    small = quantise(unit)
    other = tuple(x[right] for x in small)

    links = np.zeros(len(own), np.int64)
    group = np.arange(len(own))
    for start in range(0, len(left), STRIP):
        strip = left[start : start + STRIP]
        i, j = linked_pairs(unit[strip], unit[right], tuple(x[strip] for x in small), other, threshold)
        i, j = strip[i], right[j]
        kept = (sizes[i] == sizes[j]) & (i != j)
        i, j = i[kept], j[kept]
        np.add.at(links, i, copies[j])
        if not within:
            np.add.at(links, j, copies[i])
        for at, end in zip(*(x.tolist() for x in _runs(i)), strict=True):
            labels = group[j[at:end]]
            own_label = group[i[at]]
            if (labels != own_label).any():
                met = np.union1d(labels, own_label)
                group[np.isin(group, met)] = met[0]
    found = np.flatnonzero(links)
    return pa.table({"node": node[found], "links": links[found], "anchor": node[group[found]]})


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    if not len(values):
        return cuts, cuts
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [len(values)]])


def _deal(nodes: DataFrame, threshold: float) -> DataFrame:
    """Each vector once for every pair of tiles that it belongs to."""
    count = nodes.count()
    wanted = min(MOST_PIVOTS, -(-count // TILE))
    sample = nodes.orderBy(F.xxhash64("node")).limit(wanted).select("embedding").toArrow()
    pivots, _ = to_matrix(sample["embedding"])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = to_matrix(batch.column(2), pivots.shape[1])
            near = rows[:, : pivots.shape[1]] @ pivots.T / np.linalg.norm(rows, axis=1, keepdims=True)
            cell = near.argmax(1).astype(np.int32)
            angle = np.arccos(np.clip(near.max(1), -1, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(angle)], names=[*batch.schema.names, "cell", "angle"]
            )

    placed = nodes.mapInArrow(assign, "node long, copies long, embedding array<float>, cell int, angle double")
    placed = materialise(placed, "cells")
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("r")).collect()}
    numbers = sorted(cells)
    radius = np.array([cells[c]["r"] for c in numbers])
    between = np.arccos(np.clip(pivots[numbers] @ pivots[numbers].T, -1, 1))
    meets = between - radius[:, None] - radius <= np.arccos(threshold) + 1e-6
    tiles = [-(-cells[c]["n"] // TILE) for c in numbers]
    ends = np.cumsum(tiles)
    spans = [list(range(end - n, end)) for end, n in zip(ends.tolist(), tiles, strict=True)]
    plan = placed.sparkSession.createDataFrame(
        [(c, spans[i][0], tiles[i], [t for j in np.flatnonzero(meets[i]) for t in spans[j]]) for i, c in enumerate(numbers)],
        "cell int, base int, tiles int, partners array<int>",
    )
    # One row per pivot at most.
    own = placed.join(F.broadcast(plan), "cell").withColumn(
        "tile", (F.col("base") + F.pmod(F.xxhash64("node"), F.col("tiles"))).cast("int")
    )
    return own.withColumn("partner", F.explode("partners")).select(
        F.least("tile", "partner").alias("first"), F.greatest("tile", "partner").alias("second"),
        "tile", "node", "copies", "embedding",
    )


def near_duplicate_vectors(
    table: DataFrame, threshold: float = 0.9, vector: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vector.

    ``n_links`` counts the other vectors whose cosine reaches the threshold, which is above zero;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that vector.
    """
    rows = table.select(F.col(key).alias("vec_id"), F.col(vector).cast("array<float>").alias("embedding"))
    usable = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    nodes = rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies")
    )
    # Vectors get a number of their own, since ids may repeat or be missing.
    nodes = materialise(nodes.select(F.monotonically_increasing_id().alias("node"), "least", "copies", "embedding"), "vectors")
    schema = "node long, links long, anchor long"
    if nodes.isEmpty():
        found = table.sparkSession.createDataFrame([], schema)
    else:
        tiles = _deal(nodes.drop("least"), threshold).groupBy("first", "second")
        found = materialise(tiles.applyInArrow(lambda pair: compare_tiles(pair, threshold), schema), "tile-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("anchor").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.join(linked, "node", "left").join(components, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(names, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable")
    )
    return rows.join(groups, "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
