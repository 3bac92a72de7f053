"""Secrets in texts: fixed patterns, and a conditional random field that tags what they miss.

Three patterns find assigned passwords and keys, access keys, and long hexadecimal strings. A
linear-chain conditional random field learns from them what a secret looks like: from the
shape of a token, its neighbouring words and marks, and the text around it. It tags each
token as the begin or inside of a secret or as outside, decoded by Viterbi's algorithm,
so it also finds secrets that no pattern covers.

A token is a run of ASCII letters and digits. Every token of every text is scored, wherever it
stands. The scores prove for most tokens that the best tags leave them outside; only the others are
decoded, which gives the same tags as decoding the whole text.

The field is trained on all texts. Tokens near a keyword, such as "password", or near a token of
``LEAST`` characters or more with a digit or a long run of capitals are learned in runs, with the order
of their tags; all others are learned one by one. Equal features and tags count as one kind, so training
is bounded by the number of kinds. Null text counts as empty. If the patterns find no secret at all, the
field adds nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.storage import materialise, slices, texts_of

#: The kinds of spans, in the order in which they are listed at one start.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Training takes so many kinds of runs at most with a secret, as many without, and as many kinds of tokens elsewhere.
KINDS_TO_LEARN = 4_000
LEAST = 8
#: What a token that looks like a secret by itself has somewhere.
SIGN = re.compile(r"[0-9]|[A-Z]{8}")
TOKEN = re.compile(r"[A-Za-z0-9]+")
#: How far around keywords and look-alikes tokens are learned in runs, and how far the context of a token reaches.
AROUND = 24
#: Longer runs are cut for training, with the tags on both sides of a cut known.
LONGEST = 32
KEYWORDS = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "bearer")
KEYWORD = re.compile("|".join(KEYWORDS), re.IGNORECASE | re.ASCII)
OUTSIDE, BEGIN, INSIDE = range(3)
FEATURES = (
    "any", "digits", "letters", "hexadecimal", "lower", "upper", "mixed case", "many changes", "over 12", "over 16", "over 24",
    "over 32", "after =", "after :", "after quote", "before quote", "after space", "after other mark",
    "joined to next", "keyword before", "keyword after", "keyword in text", "code in text",
    "joined to previous", "under 8", "keyword inside", "looks secret",
)
#: Scores are looked up by so many of the features, and by the others.
HALF = 14


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find; short values are no secrets."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if KEYWORD.search(text) else []
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans by start, with those that overlap made one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start < found[-1][1]:
            found[-1] = (found[-1][0], max(found[-1][1], end))
        else:
            found.append((start, end))
    return found


def touched(spans: list[tuple[int, int]], start: int, end: int) -> int | None:
    """The place of the first of these united spans that shares characters with start to end."""
    i = bisect_right(spans, start, key=lambda span: span[1])
    return i if i < len(spans) and spans[i][0] < end else None


def look_alikes(text: str) -> Iterator[tuple[int, int]]:
    """Tokens that look like a secret by themselves."""
    at = 0
    while sign := SIGN.search(text, at):
        start = sign.start()
        while start > at and text[start - 1].isascii() and text[start - 1].isalnum():
            start -= 1
        at = TOKEN.match(text, start).end()
        if at - start >= LEAST:
            yield start, at


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of all tokens that lie near a keyword or a look-alike, at least in part."""
    first = last = 0
    for start, end in merge(look_alikes(text), (m.span() for m in KEYWORD.finditer(text))):
        if start - AROUND > last:
            if last:
                yield [m.span() for m in TOKEN.finditer(text, first, last)]
            first = start - AROUND
            while first > last and text[first - 1].isascii() and text[first - 1].isalnum():
                first -= 1
        if end + AROUND > last:
            last = min(end + AROUND, len(text))
            if rest := TOKEN.match(text, last - 1):
                last = rest.end()
    if last:
        yield [m.span() for m in TOKEN.finditer(text, first, last)]


def bits(**flags: bool) -> int:
    """The named FEATURES that hold, as the bits of a number; underscores stand for spaces."""
    return sum(1 << FEATURES.index(name.replace("_", " ")) for name, flag in flags.items() if flag)


#: What a character says about its token. The last two are set where a long run of capitals or a keyword starts.
DIGIT, LOWER, UPPER, NOT_HEXADECIMAL, CAPITALS, NAMED = (1 << i for i in range(6))
KIND = np.array([
    0 if not TOKEN.match(c) else (DIGIT if c.isdigit() else LOWER if c.islower() else UPPER)
    | (0 if c in "0123456789abcdef" else NOT_HEXADECIMAL)
    for c in map(chr, range(256))
], np.uint8)
#: The features of a token by all that its characters say, by its length, and by the characters on both sides.
OWN = np.array([
    bits(
        any=True, digits=not kind & (LOWER | UPPER), letters=not kind & DIGIT, hexadecimal=not kind & NOT_HEXADECIMAL,
        lower=kind & LOWER and not kind & UPPER, upper=kind & UPPER and not kind & LOWER, mixed_case=kind & LOWER and kind & UPPER,
        keyword_inside=kind & NAMED,
    )
    for kind in range(64)
], np.int32)
SIZES = np.array([
    bits(over_12=n > 12, over_16=n > 16, over_24=n > 24, over_32=n > 32, under_8=n < LEAST) for n in range(34)
], np.int32)
PREVIOUS = np.array([
    bits(**{"after =": c == "=", "after :": c == ":"}, after_quote=c in "\"'", after_space=c.isspace(),
         after_other_mark=not c.isspace() and c not in "=:\"'", joined_to_previous=c in "+/=_-.")
    for c in map(chr, range(256))
], np.int32)
FOLLOWING = np.array([bits(before_quote=c in "\"'", joined_to_next=c in "+/=_-.") for c in map(chr, range(256))], np.int32)


@dataclass
class Tokens:
    """All tokens of some texts: the number of their text, their place in it, and their FEATURES as the bits of a number."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray


def places(text: bytes, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the words wherever they stand, also where they overlap."""
    found = []
    for word in words:
        at = text.find(word.encode())
        while at >= 0:
            found.append((at, at + len(word)))
            at = text.find(word.encode(), at + 1)
    return tuple(np.array(found, np.int64).reshape(-1, 2).T)


def within(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of these ascending values lie in any of the ranges from first to last, both included."""
    opened = np.bincount(np.searchsorted(values, first), minlength=len(values) + 1)
    closed = np.bincount(np.searchsorted(values, last, "right"), minlength=len(values) + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def tokens_of(texts: list[str]) -> Tokens:
    """The tokens of all texts at once; gaps between the texts keep their contexts apart."""
    gap = " " * AROUND
    data = "".join([gap, *(part for text in texts for part in (text, gap))]).encode("latin-1", "replace")
    chars = np.frombuffer(data, np.uint8)
    begins = np.cumsum([AROUND, *(len(text) + AROUND for text in texts)])
    kind = KIND[chars]
    inside = kind != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Tokens(starts, starts, ends, starts)

    capitals = kind & UPPER
    for step in (1, 2, 4):
        capitals = capitals[:-step] & capitals[step:]
    kind[: len(capitals)] |= capitals // UPPER * CAPITALS
    first, last = places(data.lower(), KEYWORDS)
    kind[first] |= NAMED
    said, sizes = np.bitwise_or.reduceat(kind, starts), ends - starts
    codes = OWN[said] | SIZES[np.minimum(sizes, 33)] | PREVIOUS[chars[starts - 1]] | FOLLOWING[chars[ends]]
    codes[(sizes >= LEAST) & (said & (DIGIT | CAPITALS) != 0)] |= bits(looks_secret=True)
    codes[within(starts, last, first + AROUND)] |= bits(keyword_before=True)
    codes[within(ends, last - AROUND, first)] |= bits(keyword_after=True)
    mixed = np.flatnonzero((said & DIGIT != 0) & (said & (LOWER | UPPER) != 0))
    digit = kind & DIGIT
    turns = np.flatnonzero((digit[1:] != digit[:-1]) & inside[1:] & inside[:-1])
    codes[mixed[np.searchsorted(turns, ends[mixed]) - np.searchsorted(turns, starts[mixed]) > 3]] |= bits(many_changes=True)

    everywhere = np.array([bits(code_in_text="{" in text or ";" in text) for text in texts], np.int32)
    everywhere[np.searchsorted(begins, first, "right") - 1] |= bits(keyword_in_text=True)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, begins)))
    return Tokens(text, starts - begins[text], ends - begins[text], codes | everywhere[text])


def unpacked(codes: list[int] | np.ndarray) -> np.ndarray:
    """A row of FEATURES for each number."""
    return (np.asarray(codes)[:, None] >> np.arange(len(FEATURES)) & 1).astype(float)


@dataclass
class ChainModel:
    """Weights of features by tag, and of each tag after another; a run begins after an outside token."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, rows: np.ndarray) -> list[int]:
        """The best tags of a run of FEATURES."""
        return self.best_tags(rows @ self.weights)

    def best_tags(self, scores: np.ndarray) -> list[int]:
        """The best tags of a run between outside tokens by the scores of its tags, by Viterbi's algorithm."""
        total, back = self.steps[OUTSIDE] + scores[0], []
        for each in scores[1:]:
            ways = total[:, None] + self.steps
            back.append(ways.argmax(0))
            total = ways.max(0) + each
        tags = [int((total + self.steps[:, OUTSIDE]).argmax())]  # an outside token follows
        for best in reversed(back):
            tags.append(int(best[tags[-1]]))
        return tags[::-1]

    @cached_property
    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """The scores of all values of the lower ``HALF`` bits of FEATURES, and of the bits above."""
        low, high = self.weights[:HALF], self.weights[HALF:]
        return tuple(unpacked(np.arange(1 << len(part)))[:, : len(part)] @ part for part in (low, high))

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Which tokens may be in a secret; the scores prove that the best tags leave all others outside.

        A secret is only tagged if that scores more than leaving its tokens outside. ``gain`` is the most that a
        token can add to this, so a token is outside if no stretch around it has a sum of gains that pays.
        """
        steps = self.steps - self.steps[OUTSIDE, OUTSIDE]
        gain = (scores + steps.max(0))[:, [BEGIN, INSIDE]].max(1) - scores[:, OUTSIDE]
        total = np.concatenate([[0.0], np.cumsum(gain)])
        most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        return most + steps[[BEGIN, INSIDE], OUTSIDE].max() > -1e-3  # sums are rounded

    def spans_of(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Start and end of each secret that the tags mark, for each text."""
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        tokens = tokens_of(texts)
        if not len(tokens.codes):
            return found
        low, high = self.halves
        scores = low[tokens.codes & (1 << HALF) - 1] + high[tokens.codes >> HALF]
        left = np.flatnonzero(self.undecided(scores))
        cuts = np.flatnonzero((np.diff(left) > 1) | (np.diff(tokens.text[left]) > 0)) + 1
        for run in np.split(left, cuts) if len(left) else []:
            spans = found[tokens.text[run[0]]]
            for i, tag in zip(run, self.best_tags(scores[run]), strict=True):
                if tag == INSIDE:
                    spans[-1] = (spans[-1][0], int(tokens.ends[i]))
                elif tag == BEGIN:
                    spans.append((int(tokens.starts[i]), int(tokens.ends[i])))
        return found

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each secret that the tags mark in one text."""
        return self.spans_of([text])[0]


def _steps(free: np.ndarray) -> np.ndarray:
    """Weights of one tag after another; the inside of a secret can't follow the outside."""
    steps = free.copy()
    steps[OUTSIDE, INSIDE] = -1e4
    return steps


def train(kinds: list[tuple[list[int], list[int], float]], passes: int = 300, pull: float = 1.0) -> ChainModel:
    """Maximise the tags' conditional likelihood, less a penalty on large weights.

    A kind of run has its tokens' features, their tags between those of its neighbours, and the
    number of times it counts.
    The gradient is what the tags show less what the model expects, which the forward
    and backward recursions give for all kinds at once, place by place.
    """
    kinds = sorted(kinds, key=lambda kind: -len(kind[0]))  # those that reach a place come first
    times = np.array([n for _, _, n in kinds], float)
    sizes = np.array([len(codes) for codes, _, _ in kinds])
    reach = [int((sizes > i).sum()) for i in range(sizes[0])]
    shapes, at = np.unique([codes[i] for i, n in enumerate(reach) for codes, _, _ in kinds[:n]], return_inverse=True)
    at = np.split(at, np.cumsum(reach)[:-1])
    table = unpacked(shapes)

    shown, shown_steps = np.zeros((len(shapes), 3)), np.zeros((3, 3))
    first, final = (np.array([tags[end] for _, tags, _ in kinds]) for end in (0, -1))
    last = first.copy()
    for i, n in enumerate(reach):
        tags = np.array([tags[i + 1] for _, tags, _ in kinds[:n]])
        np.add.at(shown, (at[i], tags), times[:n])
        np.add.at(shown_steps, (last[:n], tags), times[:n])
        last[:n] = tags
    np.add.at(shown_steps, (last, final), times)

    weights, free = np.zeros((len(FEATURES), 3)), np.zeros((3, 3))
    speed_w, speed_s = np.full_like(weights, 1e-8), np.full_like(free, 1e-8)
    for _ in range(passes):
        scores = table @ weights
        each = np.exp(scores - scores.max(1, keepdims=True))
        step = np.exp(_steps(free))
        ahead = [step[first] * each[at[0]]]
        for i, n in enumerate(reach[1:], 1):
            ahead.append(ahead[-1][:n] @ step * each[at[i]])
            ahead[-1] /= ahead[-1].sum(1, keepdims=True)
        expected, expected_steps = np.zeros_like(shown), np.zeros_like(free)
        behind = step.T[final[: reach[-1]]]
        for i in range(len(reach) - 1, -1, -1):
            n = reach[i]
            tags = ahead[i] * behind
            tags *= (times[:n] / tags.sum(1))[:, None]
            for tag in range(3):
                expected[:, tag] += np.bincount(at[i], tags[:, tag], len(shapes))
            ends = slice(reach[i + 1] if i + 1 < len(reach) else 0, n)
            np.add.at(expected_steps.T, final[ends], tags[ends])
            if i == 0:
                np.add.at(expected_steps, first, tags)
                break
            onwards = each[at[i]] * behind
            back = onwards @ step.T
            whole = (ahead[i - 1][:n] * back).sum(1)
            expected_steps += step * (ahead[i - 1][:n].T @ (onwards * (times[:n] / whole)[:, None]))
            behind = step.T[final[: reach[i - 1]]]
            behind[:n] = back / back.sum(1, keepdims=True)
        slope_w = table.T @ (shown - expected) - pull * weights
        slope_s = shown_steps - expected_steps - pull * free
        speed_w += slope_w**2
        speed_s += slope_s**2
        weights += 0.5 * slope_w / np.sqrt(speed_w)
        free += 0.5 * slope_s / np.sqrt(speed_s)
    return ChainModel(weights, _steps(free))


def chosen_kinds(kinds: DataFrame, most: int) -> list[tuple[list[int], list[int], float]]:
    """``most`` rows at most of ``kinds(codes, tags, n)``, the same ones in every run.

    Frequent kinds are likelier to be taken, and each rare one that is taken counts for those left out, so
    that the expected counts of all features and tags stay those of the whole (priority sampling).
    """
    chance = F.xxhash64("codes", "tags") / F.lit(2.0**64) + 0.5
    ranked = kinds.withColumn("rank", F.col("n") / F.greatest(chance, F.lit(1e-12)))
    rows = ranked.orderBy(F.desc("rank"), "codes", "tags").limit(most + 1).collect()
    least = rows[most]["rank"] if len(rows) > most else 0.0
    return [(r["codes"], r["tags"], max(float(r["n"]), least)) for r in rows[:most]]


def kinds_of_runs(docs: DataFrame) -> DataFrame:
    """``codes, tags, n``: how often each kind of run stands in ``docs(text)``, tagged by what the patterns find.

    Tokens that are neither near a keyword or look-alike nor in a secret are runs of their own.
    """

    def count(texts: list[str], kinds: Counter) -> None:
        tokens = tokens_of(texts)
        alone = np.ones(len(tokens.codes), bool)
        bounds = np.searchsorted(tokens.text, np.arange(len(texts) + 1))
        for text, low, high in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assigned = list(ASSIGN.finditer(text)) if KEYWORD.search(text) else []
            # Of an assignment, only the value is secret.
            secret = united(
                [m.span(2) for m in assigned if len(m[2]) >= 12]
                + [(start, end) for start, end, kind in pattern_spans(text) if kind != "assign"]
            )
            # Values too short for the pattern may be secrets or not, so they teach nothing.
            unsure = united([m.span() for m in assigned if len(m[2]) < 12])
            starts, ends = tokens.starts[low:high], tokens.ends[low:high]
            near = [(run[0][0], run[-1][1]) for run in runs(text) if run]
            for start, end in united(near + secret + unsure):
                first, last = low + np.searchsorted(ends, start, "right"), low + np.searchsorted(starts, end)
                alone[first:last] = False
                each = zip(tokens.starts[first:last].tolist(), tokens.ends[first:last].tolist(), tokens.codes[first:last].tolist())
                for known, part in groupby(each, lambda token: touched(unsure, *token[:2]) is None):
                    if not known:
                        continue
                    part = list(part)
                    owner = [touched(secret, *token[:2]) for token in part]
                    tags = (OUTSIDE, *(
                        OUTSIDE if own is None else INSIDE if i and owner[i - 1] == own else BEGIN
                        for i, own in enumerate(owner)
                    ), OUTSIDE)
                    codes = tuple(code for _, _, code in part)
                    for i in range(0, len(codes), LONGEST):
                        kinds[codes[i : i + LONGEST], tags[i : i + LONGEST + 2]] += 1
        for code, n in zip(*(x.tolist() for x in np.unique(tokens.codes[alone], return_counts=True)), strict=True):
            kinds[(code,), (OUTSIDE,) * 3] += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds: Counter = Counter()
            for texts in slices(texts_of(batch.column(0))):
                count(texts, kinds)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([codes for codes, _ in kinds], pa.list_(pa.int64())),
                    pa.array([tags for _, tags in kinds], pa.list_(pa.int32())), pa.array(kinds.values(), pa.int64()),
                ],
                names=["codes", "tags", "n"],
            )

    found = docs.select("text").mapInArrow(run, "codes array<long>, tags array<int>, n long")
    return found.groupBy("codes", "tags").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> ChainModel | None:
    """Learn from what the patterns find in all texts of ``docs(text)``.

    Single outside tokens are most of any text. Together they count as much as all tokens in runs at most, so
    that secrets weigh the same however much plain text surrounds them.
    """
    kinds = materialise(kinds_of_runs(docs), "secret-kinds")
    secret = F.array_contains("tags", BEGIN)
    alone = (F.size("codes") == 1) & ~F.array_contains("tags", BEGIN) & ~F.array_contains("tags", INSIDE)
    shown = chosen_kinds(kinds.where(secret), KINDS_TO_LEARN)
    if not shown:
        return None
    in_runs = shown + chosen_kinds(kinds.where(~secret & ~alone), KINDS_TO_LEARN)
    single = chosen_kinds(kinds.where(alone), KINDS_TO_LEARN)
    share = min(1.0, sum(n * len(codes) for codes, _, n in in_runs) / max(1.0, sum(n for _, _, n in single)))
    return train(in_runs + [(codes, tags, n * share) for codes, tags, n in single])


def find_secrets(
    docs: DataFrame, model: ChainModel | None, text: str = "text", spans: str = "secrets", clean: str | None = None,
    mark: str = "[secret]",
) -> DataFrame:
    """``docs`` with the spans of all secrets: kind, start and end in code points, by start, then kind.

    Tagged spans that lie within what the patterns find are left out. A name in ``clean`` adds a column of
    that name: the text with ``mark`` in place of each secret, null for a null text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def all_spans(value: str, tagged: list[tuple[int, int]]) -> list[dict]:
        found = pattern_spans(value)
        known = united([(start, end) for start, end, _ in found])
        for start, end in tagged:
            i = touched(known, start, end)
            if i is None or start < known[i][0] or known[i][1] < end:
                found.append((start, end, "tagged"))
        found.sort(key=lambda x: (x[0], KINDS.index(x[2])))
        return [{"kind": kind, "start": start, "end": end} for start, end, kind in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = texts_of(batch.column(at))
            found = [
                all_spans(value, tagged)
                for part in slices(texts)
                for value, tagged in zip(part, shared.value.spans_of(part) if shared.value else [[]] * len(part), strict=True)
            ]
            columns, names = [*batch.columns, pa.array(found, kind)], [*batch.schema.names, spans]
            if clean:
                changed = [
                    masked(value, [(s["start"], s["end"]) for s in each], mark) for value, each in zip(texts, found, strict=True)
                ]
                absent = batch.column(at).is_null().to_numpy(zero_copy_only=False)
                columns, names = [*columns, pa.array(changed, pa.string(), mask=absent)], [*names, clean]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    if taken := {spans, clean}.intersection(docs.columns):
        raise ValueError(f"the table already has {', '.join(sorted(taken))}")
    added = {spans: F.lit(None).cast("array<struct<kind: string, start: int, end: int>>")}
    added |= {clean: F.lit(None).cast("string")} if clean else {}
    return docs.mapInArrow(run, docs.withColumns(added).schema)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame) -> DataFrame:
    """Per document, how many secrets each pattern found, a digest of those, and all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def masked(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    """``text`` with ``mark`` in place of the spans; those that overlap share one."""
    parts, at = [], 0
    for start, end in united(spans):
        parts += text[at:start], mark
        at = end
    return "".join([*parts, text[at:]])
