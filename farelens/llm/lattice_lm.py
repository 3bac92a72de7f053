"""Language-model scores of documents from a lattice of words and subword pieces.

A word can be drawn whole, with its share of the training words, or as a row of pieces from an
existing subword vocabulary. Every way to cut it is a path through a lattice; a forward
recursion in log space adds up all of them, so unseen words have a probability too. The
pieces' weights come from all distinct training words, cut by the vocabulary's own
scores. Whole words count apart for the largest groups of documents, such as languages. A text's group isn't
looked at: its score is the sum over all groups, weighted by their size.

A plain word model with additive smoothing stands beside it for comparison. Both need the
training count of every word. The ``FREQUENT`` most frequent words go to every task, which
settles most of a text; the rest are joined on the word.

Words are runs of anything but ASCII white space, with A to Z lowered. Null text counts as
empty and has the end mark only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import materialise, sliced, texts_of

FREQUENT = 300_000
#: Added to every piece's count, so that none is impossible.
SMOOTHING = 0.1
#: Longer words are scored on their own instead of in bulk.
BULK_BYTES = 48
HASH_BITS = 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Groups of documents that have word shares of their own; smaller ones are taken together.
GROUPS = 8
SCORED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, by_group array<double>, "
    "rare array<struct<word: string, pieces: double>>"
)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def word_counts(docs: DataFrame, groups: list) -> DataFrame:
    """``word, n, by_group`` over all texts of ``docs(text, kind)``; ``groups`` lists the kinds counted apart."""
    place = {kind: i for i, kind in enumerate(groups)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [Counter() for _ in range(len(groups) + 1)]

        def tables() -> Iterator[pa.RecordBatch]:
            for i, each in enumerate(counts):
                words = pa.array([w.decode() for w in each], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array([i] * len(each), pa.int32()), pa.array(each.values(), pa.int64())],
                    names=["word", "kind", "n"],
                )
                each.clear()

        for batch in batches:
            for text, kind in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[place.get(kind, len(groups))].update(words_of(text))
                if sum(map(len, counts)) > 300_000:
                    yield from tables()
        yield from tables()

    counted = docs.select("text", "kind").mapInArrow(run, "word string, kind int, n long")
    by_group = [F.sum(F.when(F.col("kind") == i, F.col("n")).otherwise(0)) for i in range(len(groups) + 1)]
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.array(*by_group).alias("by_group"))


def piece_log_probabilities(words: DataFrame, model_path: str) -> dict[bytes, float]:
    """Natural logarithm of each piece's share in distinct words; a word begins with a space.

    Distinct words stand for the unseen ones better than running text does.
    """
    import sentencepiece

    with open(model_path, "rb") as file:
        model = words.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        totals = np.zeros(cutter.vocab_size())
        for batch in batches:
            cut = cutter.encode(batch.column(0).to_pylist(), num_threads=1)
            totals += np.bincount([piece for pieces in cut for piece in pieces], minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], names=["piece", "n"])

    counts = words.select("word").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n"))
    cutter = sentencepiece.SentencePieceProcessor(model_proto=model.value)
    uses = np.full(cutter.vocab_size(), SMOOTHING)
    for piece, n in counts.collect():  # one row per piece of the vocabulary
        uses[piece] += n
    pieces: dict[bytes, float] = {}
    for i, n in enumerate(uses.tolist()):
        if cutter.is_control(i) or cutter.is_unknown(i):
            continue
        value = bytes([int(cutter.id_to_piece(i)[3:5], 16)]) if cutter.is_byte(i) else cutter.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in value[1:]:
            pieces[value] = pieces.get(value, 0.0) + n
    total = sum(pieces.values())
    return {piece: math.log(n / total) for piece, n in pieces.items()}


class Lattice:
    """Marginal log probabilities of words under independent pieces."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        by_hash = {self._hash(piece): value for piece, value in pieces.items()}
        self.keys = np.array(sorted(by_hash), np.uint64)
        self.values = np.array([by_hash[key] for key in self.keys.tolist()])
        self.maybe = np.zeros(1 << HASH_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - HASH_BITS)] = True
        self.powers = np.array([pow(int(MULTIPLIER), i, 1 << 64) for i in range(BULK_BYTES + 2)], np.uint64)

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(MULTIPLIER) + byte + 1) % (1 << 64)
        return value

    def word(self, word: bytes) -> float:
        """Forward recursion over one word: the log of the sum over all its segmentations."""
        text = b" " + word
        total = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            ways = [
                total[start] + self.pieces[text[start:end]]
                for start in range(max(0, end - self.longest), end)
                if text[start:end] in self.pieces
            ]
            if ways:
                most = max(ways)
                total[end] = most + math.log(sum(math.exp(x - most) for x in ways)) if most > -math.inf else most
        return total[-1]

    def words(self, words: list[bytes]) -> np.ndarray:
        """The same recursion over many words at once."""
        result = np.zeros(len(words))
        sizes = np.array([len(w) + 1 for w in words])
        for i in np.flatnonzero(sizes > BULK_BYTES).tolist():
            result[i] = self.word(words[i])
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] <= BULK_BYTES]
        for start in range(0, len(order), 20_000):
            rows = order[start : start + 20_000]
            result[rows] = self._bulk([b" " + words[i] for i in rows.tolist()], sizes[rows])
        return result

    def _bulk(self, texts: list[bytes], sizes: np.ndarray) -> np.ndarray:
        width = int(sizes.max())
        chars = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)
        prefix = np.zeros((width + 1, len(texts)), np.uint64)
        for i in range(width):
            prefix[i + 1] = prefix[i] * MULTIPLIER + chars[:, i] + np.uint64(1)
        total = np.full((width + 1, len(texts)), -np.inf)
        total[0] = 0
        first = np.searchsorted(sizes, np.arange(width + 1))  # words shorter than ``end`` come before
        for end in range(1, width + 1):
            skip = first[end]
            for start in range(max(0, end - self.longest), end):
                keys = prefix[end, skip:] - prefix[start, skip:] * self.powers[end - start]
                rows = np.flatnonzero(self.maybe[keys >> np.uint64(64 - HASH_BITS)])
                at = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
                hit = self.keys[at] == keys[rows]
                rows, at = rows[hit] + skip, at[hit]
                total[end, rows] = np.logaddexp(total[end, rows], total[start, rows] + self.values[at])
        return total[sizes, np.arange(len(texts))]


@dataclass
class DocumentScorer:
    """Scores texts as far as frequent words go. A broadcast scorer stays with its Python worker.

    The arrays of logarithms have a column for each group of documents.
    """

    pieces: dict[bytes, float]
    frequent: dict[bytes, int]
    base: np.ndarray  # score of each frequent word, and then of the end mark, in the word model
    shares: np.ndarray  # of each frequent word, and then of the end mark
    groups: np.ndarray
    lattice: Lattice | None = None
    known: dict[bytes, float] = field(default_factory=dict)

    def __reduce__(self) -> tuple:
        return DocumentScorer, (self.pieces, self.frequent, self.base, self.shares, self.groups)

    def piece_scores(self, words: set[bytes]) -> dict[bytes, float]:
        self.lattice = self.lattice or Lattice(self.pieces)
        if len(self.known) + len(words) > 300_000:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.lattice.words(new).tolist(), strict=True))
        return self.known

    def score_all(self, texts: list[str]) -> list[tuple[int, int, float, list[float], list[dict]]]:
        """Tokens, known tokens, word-model score, lattice score by group, and the words left to look up."""
        cut = [words_of(text) for text in texts]
        pieces = self.piece_scores(set().union(*cut).difference(self.frequent))
        result = []
        for words in cut:
            places = [self.frequent.get(w, -1) for w in words]
            rare = [{"word": w.decode(), "pieces": pieces[w]} for w, i in zip(words, places, strict=True) if i < 0]
            found = np.array([i for i in places if i >= 0] + [len(self.base) - 1])
            by_group = self.groups + self.shares[found].sum(0)
            result.append((len(words) + 1, len(found), float(self.base[found].sum()), by_group.tolist(), rare))
        return result


def score_documents(docs: DataFrame, model_path: str, group: str = "lang") -> DataFrame:
    """Scores of ``docs(doc_id, text, held_out)``; the models learn from rows not held out.

    ``group`` names a column of kinds of documents. Columns: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score. Scores are base-10 logarithms of probabilities:
    ``base_score`` of the word model, ``score`` of the lattice.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col(group).cast("string").alias("kind"),
    )
    train = docs.where(~F.col("held_out"))
    kinds = train.groupBy("kind").count().where("kind is not null").orderBy(F.desc("count"), "kind").limit(GROUPS).collect()
    texts = train.count()
    ends = np.array([r["count"] for r in kinds] + [texts - sum(r["count"] for r in kinds)], float)
    words = materialise(word_counts(train, [r["kind"] for r in kinds]), "words")
    sums = words.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1),
        *(F.coalesce(F.sum(F.col("by_group")[i]), F.lit(0)) for i in range(len(ends))),
    ).first()
    distinct, total, once = sums[:3]
    tokens = total + texts
    scale = tokens + 0.1 * (distinct + (texts > 0) + 1)

    # The most frequent words, by the count from which there are no more than FREQUENT: no task ranks them.
    height = F.floor(64 * F.log2("n"))
    least, held = math.inf, 0
    for row in sorted(words.groupBy(height.alias("height")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["height"]
    top = words.where(height >= F.lit(least)).toArrow()
    frequent = [w.encode() for w in top["word"].to_pylist()]
    counts = np.array([*top["n"].to_pylist(), texts], float)
    by_group = np.array([*top["by_group"].to_pylist(), ends])
    # Words seen once tell how much of a new text is unseen (Good and Turing).
    unseen = min(max(once, 1) / max(tokens, 2), 0.5)
    of_group, of_all = (1 - unseen) * 0.999 / np.maximum(ends + sums[3:], 1), (1 - unseen) * 0.001 / max(tokens, 1)
    share = by_group * of_group + counts[:, None] * of_all
    new = 1 - (ends + sums[3:]) * of_group - tokens * of_all  # what each group leaves to words made of pieces
    pieces = piece_log_probabilities(words, model_path)
    subwords = np.append(np.exp(Lattice(pieces).words(frequent)), 0)
    with np.errstate(divide="ignore"):
        scorer = docs.sparkSession.sparkContext.broadcast(DocumentScorer(
            pieces, {w: i for i, w in enumerate(frequent)}, np.log10((counts + 0.1) / scale),
            np.log(share + subwords[:, None] * new), np.log(np.maximum(ends, 1e-9) / max(texts, 1)),
        ))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        rare_type = pa.list_(pa.struct([("word", pa.string()), ("pieces", pa.float64())]))
        for own, texts in sliced(batches, 1):
            n_tokens, n_known, base, by_group, rare = zip(*scorer.value.score_all(texts), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(row, row + len(texts)), pa.int64()), own.column(0), own.column(2),
                    pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                    pa.array(by_group, pa.list_(pa.float64())), pa.array(rare, rare_type),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "by_group", "rare"],
            )
            row += len(texts)

    scored = materialise(docs.mapInArrow(run, SCORED), "scores")
    looked_up = scored.select("row", F.inline("rare")).join(words, "word", "left")
    count = F.coalesce("n", F.lit(0))

    def marginal(i: int) -> Column:
        """Logarithm of a word's probability in one group, by the formula of frequent words."""
        whole = F.col("by_group")[i] * float(of_group[i]) + F.col("n") * float(of_all)
        return F.when(F.col("n").isNull(), F.col("pieces") + math.log(new[i])).otherwise(
            F.log(whole + F.exp("pieces") * float(new[i]))
        )

    rest_of_text = looked_up.groupBy("row").agg(
        F.sum(F.log10((count + 0.1) / scale)).alias("rest"), F.count("n").alias("rest_known"),
        F.array(*(F.sum(marginal(i)) for i in range(len(ends)))).alias("rest_by_group"),
    )
    added = F.zip_with("by_group", "rest_by_group", lambda a, b: a + b)
    most = F.array_max("by_group")
    others = F.aggregate("by_group", F.lit(0.0), lambda total, x: total + F.exp(x - most))
    return scored.drop("rare").join(rest_of_text, "row", "left").withColumn(
        "by_group", F.coalesce(added, "by_group")
    ).select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rest_known", F.lit(0)) - int(texts == 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.when(most == -math.inf, most).otherwise(most + F.log(others)) / math.log(10)).alias("score"),
    )
