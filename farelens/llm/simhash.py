"""Near-duplicate documents by SimHash, joined on deletion variants.

A document's fingerprint has 64 bits, each set if it is set in over half of its word
shingles' hashes. Two documents link when few bits differ, ``max_bits`` at most. The bits
are cut into just so many segments that one of them must differ by one bit at most, and each
fingerprint is indexed under every segment with one bit left out. Fingerprints that link
share such a variant, so an equality join on the variants finds them, and the bits
are then counted.

Equal fingerprints are one node of the graph, however many documents have them. A
variant's fingerprints yield a spanning forest of their links, never all pairs. Variants
shared by very many fingerprints are dealt out as pairs of blocks.

The expected number of candidates per variant is the number of distinct fingerprints
over 2 to the power of a segment's length, about a million for four bits.

Null text counts as empty; all texts without a word have fingerprint zero and link like
any others. Documents that share an id count as one document of several fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import connected_components
from farelens.llm.storage import materialise, texts_of

#: Fingerprints of one variant that are compared in one task.
BLOCK = 20_000
#: Groups of so many fingerprints are first searched for links all at once.
SMALL_GROUP = 64
ALL_BITS = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False)
    shingles = map(b" ".join, runs) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(ALL_BITS, np.int64)
    for start in range(0, len(hashes), 255):  # 255 bits still fit a byte's sum
        bits = np.unpackbits(hashes[start : start + 255].astype(">u8").view(np.uint8)).reshape(-1, ALL_BITS)
        counts += bits.sum(0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and end of each segment; one of them differs by one bit at most."""
    count = max_bits // 2 + 1
    cuts = [ALL_BITS * i // count for i in range(count + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def _mask(start: int, end: int) -> int:
    return (1 << end) - (1 << start)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _variants(bits: Column, max_bits: int) -> Column:
    """The bit left out and the rest of its segment, for every bit."""
    return F.array(*(
        F.struct(F.lit(bit).alias("bit"), bits.bitwiseAND(_signed(_mask(start, end) & ~(1 << bit))).alias("rest"))
        for start, end in segments(max_bits)
        for bit in range(start, end)
    ))


class LinkTest:
    """Tells which pairs of fingerprints link under the variant that leaves out a given bit.

    Close fingerprints share many variants. Their link counts under one alone: that of the
    first segment to differ by one bit at most, without that bit, or without the
    segment's first bit if it doesn't differ.
    """

    def __init__(self, max_bits: int) -> None:
        parts = segments(max_bits)
        self.max_bits = max_bits
        self.masks = np.array([_mask(*part) for part in parts], np.uint64)
        self.segment = np.repeat(np.arange(len(parts)), [end - start for start, end in parts])
        self.first = np.isin(np.arange(ALL_BITS), [start for start, _ in parts])

    def __call__(self, apart: np.ndarray, bit: np.ndarray | int) -> np.ndarray:
        """``apart`` holds the differing bits; ``bit`` is one for all or one for each."""
        own = self.segment[bit]
        inside = apart & self.masks[own]
        near = np.bitwise_count(apart) <= self.max_bits
        near &= (inside == np.uint64(1) << np.uint64(bit)) | ((inside == 0) & self.first[bit])
        for i, mask in enumerate(self.masks):
            near &= (np.bitwise_count(apart & mask) > 1) | (own <= i)
        return near


def forest(prints: np.ndarray, bit: int, test: LinkTest) -> list[tuple[int, int]]:
    """Links that connect all that the links between ``prints`` connect, as pairs of positions.

    ``prints`` share the variant without ``bit``.
    """
    side = (prints >> np.uint64(bit) & np.uint64(1)) != 0
    fewer = side if 2 * side.sum() <= len(side) else ~side
    # Links under any but a segment's first bit run between the sides, so the smaller side finds them all.
    starts = range(len(prints)) if test.first[bit] else np.flatnonzero(fewer).tolist()
    unseen = np.arange(len(prints))
    waiting = np.ones(len(prints), bool)
    links = []
    for start in starts:
        if not waiting[start]:
            continue
        waiting[start] = False
        unseen = unseen[waiting[unseen]]
        queue = [start]
        while queue and len(unseen):
            at = queue.pop()
            near = test(prints[unseen] ^ prints[at], bit)
            if near.any():
                found = unseen[near]
                waiting[found] = False
                unseen = unseen[~near]
                links.extend((at, other) for other in found.tolist())
                queue.extend(found.tolist())
    return links


def _linked_groups(prints: np.ndarray, bits: np.ndarray, starts: np.ndarray, ends: np.ndarray, test: LinkTest) -> np.ndarray:
    """Which groups can hold a link: all large ones, and the small ones where a pair links."""
    size = ends - starts
    linked = size > SMALL_GROUP
    group = np.repeat(np.arange(len(starts)), size)
    rows = np.flatnonzero((size[group] > 1) & ~linked[group])
    for lag in range(1, SMALL_GROUP):
        rows = rows[rows + lag < ends[group[rows]]]
        if not len(rows):
            break
        near = test(prints[rows] ^ prints[rows + lag], bits[rows])
        linked[group[rows[near]]] = True
    return linked


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (bit, rest, pair); rows come sorted by them."""
    held = np.zeros((0, 5), np.int64)
    test = LinkTest(max_bits)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        changes = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(1)) + 1
        starts = np.concatenate([[0], changes])
        ends = np.concatenate([changes, [len(rows)]])
        prints = rows[:, 3].copy().view(np.uint64)
        many = _linked_groups(prints, rows[:, 0], starts, ends, test)
        a, b = [], []
        for start, end in zip(starts[many].tolist(), ends[many].tolist(), strict=True):
            nodes = rows[start:end, 4]
            for i, j in forest(prints[start:end], int(rows[start, 0]), test):
                a.append(nodes[i])
                b.append(nodes[j])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], 1)
        rows = np.concatenate([held, rows])
        last = int(np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(1))[-1:].sum()) + 1
        last = 0 if (rows[0, :3] == rows[-1, :3]).all() else last
        held = rows[last:]
        if last:
            yield from linked(rows[:last])
    if len(held):
        yield from linked(held)


def fingerprint_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the ``nodes(fingerprint, node)`` within ``max_bits`` of each other."""
    variants = nodes.select("fingerprint", "node", F.inline(_variants(F.col("fingerprint"), max_bits)))
    # A variant is two segment values at most, so whole segments show which variants are crowded.
    whole = F.array(*(
        F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"),
                 F.col("fingerprint").bitwiseAND(_signed(_mask(start, end))).alias("segment"))
        for start, end in segments(max_bits)
    ))
    crowded = (
        nodes.select(F.inline(whole)).groupBy("start", "end", "segment").count().where(F.col("count") > BLOCK // 2)
        .select("segment", "count", F.explode(F.sequence("start", F.col("end") - 1)).alias("bit"))
        .withColumn("rest", F.expr("segment & ~shiftleft(1L, bit)"))
        .groupBy("bit", "rest").agg(F.ceil((F.sum("count") + BLOCK // 2) / BLOCK).cast("int").alias("blocks"))
    )
    dealt = variants.join(crowded, ["bit", "rest"], "left").withColumn(
        "pair",
        F.explode(F.expr(
            "if(blocks is null, array(0L), transform(sequence(0L, blocks - 1L), other -> "
            "least(other, pmod(xxhash64(fingerprint), blocks)) * blocks "
            "+ greatest(other, pmod(xxhash64(fingerprint), blocks))))"
        )),
    )
    keys = ["bit", "rest", "pair"]
    sorted_rows = dealt.select(F.col("bit").cast("long"), "rest", "pair", "fingerprint", "node").repartition(
        *keys
    ).sortWithinPartitions(*keys)
    return sorted_rows.mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    """
    prints = materialise(fingerprints(docs, shingle_words, text, doc_id), "fingerprints")
    nodes = materialise(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes"
    )
    components = connected_components(fingerprint_links(nodes, max_bits))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(materialise(groups, "groups"), "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )
