"""Near-duplicate documents and vectors, components and searches against brute force."""

import random

import numpy as np

from farelens.llm import cover_tree, simhash, vector_dedup
from farelens.llm.components import connected_components


def components(near: np.ndarray) -> np.ndarray:
    labels = np.arange(len(near))
    near = near | np.eye(len(near), dtype=bool)
    while True:
        new = np.array([labels[row].min() for row in near])
        if (new == labels).all():
            return labels
        labels = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (3, 2), (3, 2)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert len(got) == 71


def fingerprints(rng: random.Random) -> list[int]:
    """Chains of fingerprints that differ by 1 to 6 bits, in all segments, among random ones."""
    found = [0]
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 8)):
            found.append(at)
            for bit in rng.sample(range(64), rng.randrange(0, 7)):
                at ^= 1 << bit
    return found


def test_fingerprint_links_lose_none(spark, monkeypatch):
    for block, small in ((20_000, 64), (6, 2)):  # also with crowded variants dealt out in blocks
        monkeypatch.setattr(simhash, "BLOCK", block)
        monkeypatch.setattr(simhash, "SMALL_GROUP", small)
        base = random.Random(9).getrandbits(64)
        dense = [base ^ (1 << i) ^ (1 << j) for i in range(8) for j in range(i)]
        prints = sorted(set(fingerprints(random.Random(3)) + dense))
        signed = np.array(prints, np.uint64).view(np.int64).tolist()
        nodes = spark.createDataFrame(list(zip(signed, range(len(signed)))), "fingerprint long, node long")
        got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes, 4)).collect()}
        values = np.array(prints, np.uint64)
        expected = components(np.bitwise_count(values[:, None] ^ values) <= 4)
        assert [got.get(i, i) for i in range(len(prints))] == expected.tolist()


def test_document_groups(spark):
    text = "one two three four five six seven eight nine ten"  # made up for the test
    rows = [(5, text, 1), (3, text.upper(), 1), (9, None, 1), (7, " \n", 1), (8, "quite another text about other things", 1), (3, text, 1)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def vectors(rng: np.random.Generator) -> list:
    rows = rng.normal(size=(150, 12))
    near = np.repeat(rng.normal(size=(12, 12)), 15, 0) + 0.25 * rng.normal(size=(180, 12))
    rows = [*rows.astype(np.float32).tolist(), *near.astype(np.float32).tolist()]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11], [None, *[1.0] * 11], [1.0, 2.0], [2.0, 4.0]]
    return [*rows, *rows[:3], rows[0], *odd]


def usable(v) -> bool:
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 40)
    rows = vectors(np.random.default_rng(2))
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>"))
    near = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable(a) and usable(b) and len(a) == len(b) and any(a) and any(b):
                near[i, j] = np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    expected = list(zip(range(len(rows)), near.sum(1).tolist(), components(near).tolist()))
    assert near.any()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got.collect()) == expected


def test_vectors_with_missing_and_repeated_ids(spark):
    a, b, c, d, e = ([float(i == j) for i in range(5)] for j in range(5))
    near_a, near_b, near_e = ([x + 0.1 for x in v] for v in (a, b, e))
    rows = [(1, a), (2, near_a), (1, b), (3, near_b), (None, c), (None, c), (4, d), (4, d), (None, e), (9, near_e), (None, None)]
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    expected = [
        (1, 1, 1, True), (2, 1, 1, False), (1, 1, 1, True), (3, 1, 1, False), (None, 1, None, True), (None, 1, None, True),
        (4, 1, 4, True), (4, 1, 4, True), (None, 1, 9, False), (9, 1, 9, True), (None, 0, None, True),
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_dedup.near_duplicate_vectors(none).count() == 0


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "VECTOR_BLOCK", 100)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 30)
    monkeypatch.setattr(cover_tree, "LEAF", 4)
    rows = [v for v in vectors(np.random.default_rng(4)) if v is None or len(v) == 12]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = cover_tree.top_matches(table, table.vec_id % 3 == 0, k=5).collect()
    whole = {i: np.floor(256 * np.array(v)) for i, v in enumerate(rows) if usable(v)}
    expected = []
    for q in whole:
        if q % 3 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
