"""Toxic passages by maximum-scoring segments of token log-odds.

A token is the first letters of a word, so that its inflections meet. Its log-odds compare the share
of its uses in toxic documents with the share of all tokens there, under a Dirichlet prior
worth a few uses at the background share. A text is scanned once for its maximal
segments, the passages that can't be extended or cut without losing score (Ruzzo and
Tompa's algorithm).

By chance alone, the best segments of clean texts follow an extreme-value distribution.
Its two parameters come from clean labelled documents, turn every segment's score into
a number comparable across texts of any length, and tell which passages are significant.
Their sum, less what so many passages would reach by chance, gives the document's score
through a logistic curve fitted on labelled documents that the log-odds didn't see.

The model learns from at most ``SAMPLE`` labelled documents; it is applied to every whole
text. Null and empty texts have no passage and get the score of such. Without labelled
documents of both kinds every score is zero.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import fixed_sample, sliced, texts_of

SAMPLE = 20_000
#: Letters of a word that make a token.
TOKEN_LETTERS = 5
#: Uses that the prior is worth.
PRIOR = 5.0
#: What every token costs, so that clean text scores below zero.
COST = 0.5
#: A passage counts if fewer than this many of its score are expected in a clean text.
EXPECTED = 0.05
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-|/\\"
SCORED = "score double, passages array<struct<start: int, end: int, score: double>>"


def token(word: str) -> str:
    return word.strip(PUNCTUATION)[:TOKEN_LETTERS].lower()


def maximal_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """Score, start and end of every maximal segment, in order, in one pass.

    Only positive scores can begin or end one. ``link`` leads from a candidate to the last one
    before it that begins at a lower running total, so no candidate is passed twice.
    """
    after = np.cumsum(scores)
    places = np.flatnonzero(scores > 0)
    found: list[tuple[float, float, int, int]] = []  # totals before and after, start, end
    link: list[int] = []
    for place, right, own in zip(places.tolist(), after[places].tolist(), scores[places].tolist(), strict=True):
        left, start = right - own, place
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= left:
                at = link[at]
            if at < 0 or found[at][1] >= right:
                break
            left, start = found[at][0], found[at][2]
            del found[at:], link[at:]
            at = at - 1
        found.append((left, right, start, place + 1))
        link.append(at)
    return [(right - left, start, end) for left, right, start, end in found]


@dataclass
class ToxicityModel:
    """Token scores and calibration. A broadcast model stays with its Python worker."""

    log_odds: dict[str, float]
    decay: float = 1.0  # of the extreme-value distribution
    excess: float = 0.0  # logarithm of its scale factor
    intercept: float = -math.inf
    slope: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def __reduce__(self) -> tuple:
        return ToxicityModel, (self.log_odds, self.decay, self.excess, self.intercept, self.slope)

    def token_scores(self, words: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > 300_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.log_odds.get(token(word), 0.0) - COST
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def surprises(self, words: list[str]) -> list[tuple[float, int, int]]:
        """Maximal segments as the negative logarithm of how many a clean text would have."""
        shift = math.log(max(len(words), 1)) + self.excess
        return [(self.decay * s - shift, a, b) for s, a, b in maximal_segments(self.token_scores(words))]

    def evidence(self, passages: list[tuple[float, int, int]]) -> float:
        """Sum over significant passages, less what so many reach by chance."""
        return max(0.0, sum(s for s, _, _ in passages) - math.lgamma(len(passages) + 1))

    def significant(self, words: list[str]) -> list[tuple[float, int, int]]:
        return [x for x in self.surprises(words) if x[0] >= -math.log(EXPECTED)]

    def score(self, evidence: float) -> float:
        if self.intercept == -math.inf:
            return 0.0
        return 1 / (1 + math.exp(min(700.0, -self.intercept - self.slope * math.log1p(evidence))))


def _labelled_words(rows: DataFrame, read, schema: str) -> DataFrame:
    """Apply ``read(words, toxic)``, which yields rows, to every labelled text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marked, texts in sliced(batches, 0):
            yield pa.RecordBatch.from_pydict(read([t.split() for t in texts], marked.column(1).to_pylist()))

    return rows.select("text", "toxic").mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels(doc_id, toxic)`` marks 0 or 1."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    chosen = fixed_sample(marked, sample).withColumn("fold", F.crc32(F.concat(F.lit("fold"), "doc_id")) % 4)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(words: list[list[str]], toxic: list[int]) -> dict:
        uses: tuple[Counter, Counter] = (Counter(), Counter())
        for each, label in zip(words, toxic, strict=True):
            uses[label].update(each)
        tokens: dict[str, list[int]] = {}
        for label in (0, 1):
            for word, n in uses[label].items():
                tokens.setdefault(token(word), [0, 0])[label] += n
        both = list(tokens.values())
        return {
            "token": pa.array(list(tokens), pa.string()),
            "clean": pa.array([x[0] for x in both], pa.int64()),
            "toxic": pa.array([x[1] for x in both], pa.int64()),
        }

    counts = _labelled_words(rows.where("fold > 0"), count, "token string, clean long, toxic long").groupBy("token").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).toArrow()
    clean = counts["clean"].to_numpy().astype(float)
    toxic = counts["toxic"].to_numpy().astype(float)
    if not clean.sum() or not toxic.sum():
        return ToxicityModel({})
    share = toxic.sum() / (clean.sum() + toxic.sum())
    weight = np.log((toxic + PRIOR * share) / (clean + PRIOR * (1 - share))) - math.log(share / (1 - share))
    model = ToxicityModel({t: w for t, w in zip(counts["token"].to_pylist(), weight.tolist(), strict=True) if abs(w) > 0.1})

    # The decay at which a clean token's score has an expected exponential of one.
    low, high = 1e-3, 20.0
    for _ in range(60):
        model.decay = (low + high) / 2
        mean = np.average(np.exp(np.clip(model.decay * (weight - COST), -700, 700)), weights=clean)
        low, high = (model.decay, high) if mean < 1 else (low, model.decay)

    def best(words: list[list[str]], toxic: list[int]) -> dict:
        top = [max((s for s, _, _ in model.surprises(x)), default=None) for x in words]
        return {"best": pa.array(top, pa.float64()), "toxic": pa.array(toxic, pa.int64())}

    held = rows.where("fold = 0")
    tops = _labelled_words(held, best, "best double, toxic long").where("toxic = 0 and best is not null").toArrow()
    if len(tops):
        # Half of all clean texts stay below the distribution's median.
        model.excess = float(np.median(tops["best"].to_numpy())) + math.log(math.log(2))

    def weigh(words: list[list[str]], toxic: list[int]) -> dict:
        evidence = [model.evidence(model.significant(x)) for x in words]
        return {"evidence": pa.array(evidence, pa.float64()), "toxic": pa.array(toxic, pa.int64())}

    held = _labelled_words(held, weigh, "evidence double, toxic long").toArrow()
    model.intercept, model.slope = _logistic(np.log1p(held["evidence"].to_numpy()), held["toxic"].to_numpy())
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a weak pull towards zero."""
    design = np.stack([np.ones(len(x)), x], 1)
    at, pull = np.zeros(2), np.array([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -500, 500)))
        slope = design.T @ (y - p) - pull * at
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(max(at[1], 0.0))


def score_texts(docs: DataFrame, model: ToxicityModel, keys: list[str], text: str = "text") -> DataFrame:
    """``keys``, ``score`` from 0 to 1, and ``passages``: start, end and score of toxic passages in code points."""
    import re

    shared = docs.sparkSession.sparkContext.broadcast(model)
    word = re.compile(r"\S+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, passages = [], []
            for value in texts_of(batch.column(len(keys))):
                found = model.significant(value.split())
                scores.append(model.score(model.evidence(found)))
                spans = []
                if found:
                    places = [m.span() for m in islice(word.finditer(value), found[-1][2])]
                    spans = [{"start": places[a][0], "end": places[b - 1][1], "score": s} for s, a, b in found]
                passages.append(spans)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            columns = [*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, "score", "passages"])

    rows = docs.select(*keys, text)
    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keys)
    return rows.mapInArrow(run, f"{kinds}, {SCORED}")
