"""Exact ranked search over whole texts with geometrically blocked posting lists.

One pass over the texts counts terms; only terms that a query asks for are kept. Documents
are then searched in shards, each held by one task. Within a shard, a term's posting list is
clustered by document similarity into small blocks, and a block stores the
largest impact that any of its documents has on each term. The query's score of that
summary bounds the score of every document in the block, so a block is skipped only if
none of its documents can reach the best ``k``. Lists are blocked when a query first opens them, so those of
terms too common to matter never are, and summaries leave out terms that no query asks for together
with the list's. Lists of a few documents are scored without a summary, which would cost more.

A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), for N documents with terms of which df
hold it. A document's score sums weight * (10^9 tf div (1000 tf + 12 m)) over the query's terms, repeats
included, with m = 75 + 25 n N div L for a document of n terms where all documents have L.

Defined results on odd input: a null or empty text has no terms, so it is neither found nor
finds anything. Documents or queries with the same id are ranked as the separate rows they are. A null
document id comes before all others among equal scores. An empty table gives no rows. Other
columns of the tables are not read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.storage import materialise, sliced
from farelens.llm.vectors import spans

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII. In UTF-8, that is a
#: rule on single bytes: the others become spaces, and capital letters small ones.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of query text that one pass over the documents answers.
QUERY_CHARS = 16_000_000
#: Postings searched together; a task holds a few dozen bytes for each.
SHARD_POSTINGS = 1_000_000
#: Documents in a block of a posting list.
BLOCK = 32
SKETCH = 16
NO_ID = np.iinfo(np.int64).min


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class Rows:
    """Sparse rows: for each row, the terms that it holds and their values."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        self.sizes, self.terms, self.values = sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes

    def products(self, query: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector; no row is empty."""
        return np.add.reduceat(query[self.terms] * self.values, self.starts)

    def take(self, rows: np.ndarray) -> Rows:
        """Some of the rows, in the order given."""
        at = spans(self.starts[rows], self.sizes[rows])
        return Rows(self.sizes[rows], self.terms[at], self.values[at])

    def only(self, terms: np.ndarray) -> Rows:
        """The rows' values for some terms, of which every row holds one at least."""
        wanted = np.zeros(max(int(terms.max()), int(self.terms.max())) + 1, bool)
        wanted[terms] = True
        kept = wanted[self.terms]
        return Rows(np.add.reduceat(kept.astype(np.int64), self.starts), self.terms[kept], self.values[kept])

    def largest(self, groups: np.ndarray) -> Rows:
        """The coordinatewise maximum of each run of rows with the same group number."""
        width = int(self.terms.max()) + 1
        cells = np.repeat(groups, self.sizes) * width + self.terms
        order = np.argsort(cells, kind="stable")
        cells = cells[order]
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        return Rows(np.bincount(cells[first] // width), cells[first] % width, np.maximum.reduceat(self.values[order], first))


class Shard:
    """Documents as rows of term impacts, with the posting lists that lead to them."""

    def __init__(self, ids: np.ndarray, docs: Rows, width: int, asked: list[np.ndarray]) -> None:
        self.ids, self.docs = ids, docs
        self.asked = asked
        self.asking: dict[int, list[int]] = {}
        for i, terms in enumerate(asked):
            for term in terms.tolist():
                self.asking.setdefault(term, []).append(i)
        order = np.argsort(docs.terms, kind="stable")
        self.postings = np.repeat(np.arange(len(ids)), docs.sizes)[order]
        self.ends = np.cumsum(np.bincount(docs.terms, minlength=width))
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, docs.terms, docs.values)
        # Similar documents have similar sums of their terms' random signs.
        signs = np.random.default_rng(0).choice(np.float32([-1, 1]), (width, SKETCH))
        weighed = signs[docs.terms] * docs.values[:, None].astype(np.float32)
        sketches = np.add.reduceat(weighed, docs.starts)
        self.sketches = sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.blocked: dict[int, tuple[np.ndarray, np.ndarray, Rows | None]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, Rows | None]:
        """A term's documents in order of their blocks, the blocks' limits, and their summaries."""
        if term not in self.blocked:
            listed = self.postings[self.ends[term - 1] if term else 0 : self.ends[term]]
            if len(listed) <= 2 * BLOCK:
                return listed, np.array([0, len(listed)]), None
            centres = listed[:: max(BLOCK, len(listed) // 256)]
            near = (self.sketches[listed] @ self.sketches[centres].T).argmax(1)
            order = np.argsort(near, kind="stable")
            listed, near = listed[order], near[order]
            place = np.arange(len(near)) - np.searchsorted(near, near)
            new = (place % BLOCK == 0).astype(np.int64)
            together = np.concatenate([self.asked[i] for i in self.asking[term]])
            summaries = self.docs.take(listed).only(together).largest(np.cumsum(new) - 1)
            self.blocked[term] = listed, np.append(np.flatnonzero(new), len(listed)), summaries
        return self.blocked[term]

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for a query that score ``least``, as positions and scores, best first."""
        query = np.zeros(len(self.most), np.int64)
        query[terms] = times
        most = times * self.most[terms]
        order = np.argsort(-most, kind="stable")
        # What a document can score that holds none of the terms before.
        reach = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, bound in zip(terms[order].tolist(), reach.tolist(), strict=True):
            if bound < least:
                break
            listed, limits, summaries = self.blocks(term)
            bounds = np.array([bound]) if summaries is None else summaries.products(query)
            order = np.argsort(-bounds, kind="stable")
            at, step = 0, 4
            while at < len(order) and bounds[order[at]] >= least:
                opened = order[at : at + step]
                opened = opened[bounds[opened] >= least]
                at, step = at + step, 2 * step
                found = listed[spans(limits[opened], limits[opened + 1] - limits[opened])]
                found = found[~seen[found]]
                if not len(found):
                    continue
                seen[found] = True
                best = np.append(best, found)
                scores = np.append(scores, self.docs.take(found).products(query))
                kept = np.lexsort((self.ids[best], -scores))[:k]
                best, scores = best[kept], scores[kept]
                if len(best) == k:
                    least = max(least, int(scores[-1]))
        return best[scores >= least], scores[scores >= least]


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds those that have a number."""
    known = docs.sparkSession.sparkContext.broadcast(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in sliced(batches, 1):
            totals, held = [], []
            for text in texts:
                terms = terms_of(text)
                totals.append(len(terms))
                held.append(Counter(filter(known.value.__contains__, terms)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column(0),
                "n": pa.array(totals, pa.int64()),
                "terms": pa.array([[known.value[t] for t in x] for x in held], pa.list_(pa.int32())),
                "times": pa.array([list(x.values()) for x in held], pa.list_(pa.int64())),
            })

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


def _answer(docs: DataFrame, queries: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    """The ``k`` best documents of each query in every shard."""
    spark = docs.sparkSession
    number = {term: i for i, term in enumerate(sorted(set().union(*(held for _, held in queries))))}
    counted = materialise(_count_terms(docs, number), "terms")
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(number), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * holders + 1)))
    asked = [
        (item, np.array([number[t] for t in held], np.int64), np.array(list(held.values()), np.int64))
        for item, held in queries
        if held
    ]
    shared = spark.sparkContext.broadcast((weights, asked))

    def search(batches: list[pa.RecordBatch], least: list[int]) -> pa.RecordBatch:
        weights, asked = shared.value
        rows = pa.Table.from_batches(batches).combine_chunks()
        terms, times = (rows[c].combine_chunks() for c in ("terms", "times"))
        sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        norm = np.repeat(75 + 25 * rows["n"].to_numpy() * total // length, sizes)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm))
        ids = pc.fill_null(rows["doc_id"], NO_ID).to_numpy()
        shard = Shard(ids, Rows(sizes, terms, impacts), len(weights), [query for _, query, _ in asked])
        items, found, scores = [], [], []
        for i, (item, query, repeats) in enumerate(asked):
            best, score = shard.search(query, repeats, k, least[i])
            if len(best) == k:
                least[i] = int(score[-1])
            items += [item] * len(best)
            found.append(ids[best])
            scores.append(score)
        found = np.concatenate(found)
        return pa.RecordBatch.from_pydict({
            "item_id": pa.array(items, pa.int64()),
            "doc_id": pa.array(found, pa.int64(), mask=found == NO_ID),
            "score": pa.array(np.concatenate(scores), pa.int64()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        least = [1] * len(shared.value[1])  # what a query's k-th best document so far scores
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= SHARD_POSTINGS:
                yield search(held, least)
                held, size = [], 0
        if held:
            yield search(held, least)

    holding = counted.where(F.size("terms") > 0)
    return holding.mapInArrow(run, "item_id long, doc_id long, score long")


def search_texts(
    docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", doc_id: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each query.

    Equal scores are ranked by ascending document id. Queries are answered in blocks of
    ``QUERY_CHARS`` characters, each with one pass over the documents, so what a task holds of the
    queries has a bound.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    chars = queries.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-chars // QUERY_CHARS)
    found = spark.createDataFrame([], "item_id long, query long, doc_id long, score long")
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        # Queries get a number of their own, since two may share an id.
        part = _answer(docs, [(i, Counter(terms_of(row.text))) for i, row in enumerate(mine)], k)
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(mine)], "query long, item long")
        part = part.withColumnRenamed("item_id", "query").join(F.broadcast(names), "query")
        found = found.unionByName(
            part.select(F.col("item").alias("item_id"), (F.col("query") * blocks + block).alias("query"), "doc_id", "score")
        )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
