"""Ranked text search, projected neighbours and the dataset manifest against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import dataset_manifest, projected_neighbours, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, queries, k):
    """The documented formula, one document and query at a time."""
    held = [(i, lowered(t)) for i, t in docs]
    n_docs = sum(bool(t) for _, t in held)
    length = sum(len(t) for _, t in held)
    holders = Counter(t for _, terms in held for t in set(terms))
    result = []
    for item, text in queries:
        scores = []
        for doc_id, terms in held:
            tf, score = Counter(terms), 0
            for term in lowered(text):
                if tf[term]:
                    m = 75 + 25 * len(terms) * n_docs // length
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 12 * m))
            if score > 0:
                scores.append((-score, -math.inf if doc_id is None else doc_id, doc_id))
        result += [(item, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return result


def some_texts(rng, count, most):
    common = ["The", "of", "à", "x1", "São", "ÉTÉ", "été"]
    rare = [f"w{i}" for i in range(150)]
    return [
        rng.choice([" ", "-", "_", "\n"]).join(rng.choices(common, k=rng.randrange(8)) + rng.choices(rare, k=rng.randrange(most)))
        for _ in range(count)
    ]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_POSTINGS", 3000)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 600)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rng = random.Random(3)
    texts = [*some_texts(rng, 700, 12), *["the same w7 w9 text"] * 60, None, "", "... !", "w3 " * 5000]
    docs = [*enumerate(texts), (None, "w7 w9"), (5, "w7 w9 w9")]
    queries = [*enumerate(some_texts(rng, 25, 9)), (30, "w7 w9 same"), (31, None), (32, "nowhere"), (3, "w1 W1 w2"), (33, "w3")]
    found = ranked_search.search_texts(
        # A column named like one of the result's must not matter.
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
        spark.createDataFrame(queries, "item_id long, text string"),
        k=7,
    )
    key = repr
    assert sorted(map(tuple, found.collect()), key=key) == sorted(ranked(docs, queries, 7), key=key)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert ranked_search.search_texts(none, some).count() == 0
    assert ranked_search.search_texts(some, none).count() == 0


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(leaves, fanout):
    """A tree's root, and each leaf's path of (digests ahead, digests behind)."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = i - i % fanout
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + fanout])))
        at = [i // fanout for i in at]
        level = [sha(*level[i : i + fanout]) for i in range(0, len(level), fanout)]
    return level[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_hashing_tree_by_tree(spark, fanout):
    rng = random.Random(fanout)
    rows = [(i, rng.choice(["web", "web", "web", "a", "é", "-"]), rng.choice(["", "x\ny", None, "é"])) for i in range(130)]
    rows += [(500, None, "n"), (500, None, "n"), (None, "web", "null key"), (7, "web", "same key"), (3, "lone", None), (4, "=", "t")]

    def leaf(*values):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], leaf(*r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    subroots = [tree_of([leaf(*r) for r in groups[g]], fanout) for g in order]
    root, upper = tree_of([x[0] for x in subroots], fanout)
    expected = [
        (*row, leaf(*row), subroot, root, sha(*(a + b for a, b in [*path, *rest])), "\n" not in (row[2] or ""))
        for g, (subroot, paths), rest in zip(order, subroots, upper, strict=True)
        for row, path in zip(groups[g], paths, strict=True)
    ]

    # A line break is deleted from some texts to stand for damage.
    columns = [F.col("id"), F.col("source"), F.col("text")]
    damaged = dataset_manifest.row_digest([*columns[:2], F.replace("text", F.lit("\n"), F.lit(""))])
    table = spark.createDataFrame(rows, "id long, source string, text string").withColumn("received", damaged)
    manifest = dataset_manifest.build_manifest(table, dataset_manifest.row_digest(columns), "source", "id", fanout)
    found = dataset_manifest.check_rows(manifest, F.col("received"))
    proof = dataset_manifest.proof_digest(F.col("proof"))
    found = found.select("id", "source", "text", "leaf", "subroot", "root", proof, "verified").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_manifest_of_an_empty_table(spark):
    none = spark.createDataFrame([], "id long, source string")
    assert dataset_manifest.build_manifest(none, F.lit("x"), "source", "id").count() == 0


def nearest(rows, k, divisor):
    """Cosines of all pairs, one query at a time."""
    kept = {(i, tuple(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = [i for i, _ in kept]
    vectors = np.array([[*v, *[0] * (16 - len(v))] for _, v in kept], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    result = {}
    for i, v in zip(ids, vectors, strict=True):
        if i is not None and i % divisor == 0:
            scores = [(-round(s, 9), -1 if j is None else j, j) for j, s in zip(ids, (vectors @ v).tolist(), strict=True) if j != i]
            result[i] = [(j, -s) for s, _, j in sorted(scores)[:k]]
    return result


@pytest.mark.parametrize("clustered", [False, True])
def test_projected_neighbours_find_the_nearest(spark, monkeypatch, clustered):
    for name, value in {"CELL": 300, "PIECE": 200, "QUERIES": 20, "LEAF": 16}.items():
        monkeypatch.setattr(projected_neighbours, name, value)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    if clustered:
        vectors = vectors[rng.integers(0, 30, 1500)] + 0.1 * vectors
    rows = [(i, v) for i, v in enumerate(vectors.astype(np.float32).tolist())]
    rows += [(2000 + i, rows[10][1]) for i in range(300)]  # many copies
    rows += [(3000, None), (3010, [0.0] * 16), (3020, [float("nan")] * 16), (3030, [None] * 16), (None, rows[20][1]), (3040, [1.0, 2.0])]
    rows += [rows[30]]
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<float>, score double")
    found = {}
    for row in projected_neighbours.nearest_vectors(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, round(row.score, 9)))
        assert row.rank == len(found[row.query_id])
    expected = nearest(rows, 5, 10)
    assert found.keys() == expected.keys()
    hits = sum(len({j for j, _ in found[i]} & {j for j, _ in expected[i]}) for i in expected)
    assert hits >= 0.95 * sum(map(len, expected.values()))
    assert found[10] == expected[10] and found[20][0] == (None, 1.0)


def test_projected_neighbours_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    none = spark.createDataFrame([], schema)
    assert projected_neighbours.nearest_vectors(none, F.lit(True), 5).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    assert sorted(r[:3] for r in projected_neighbours.nearest_vectors(two, F.lit(True), 5).collect()) == [(1, 1, 2), (2, 1, 1)]


def test_stopping_ratio_matches_projected_distances():
    """The share of projections that exceed the ratio is what the confidence leaves open."""
    ratio = projected_neighbours.stop_ratio(0.9)
    lengths = np.linalg.norm(np.random.default_rng(0).normal(size=(200_000, projected_neighbours.DIRECTIONS)), axis=1)
    assert abs((lengths > ratio).mean() - 0.1) < 0.005
