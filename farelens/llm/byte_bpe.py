"""Byte-level BPE encoding and decoding by merge replay over many words at once.

A text is cut by the vocabulary's split pattern, and each distinct piece is encoded once
a worker. New pieces of a batch are encoded together: an inverted index leads from each
token pair's rank to the positions that hold the pair, the lowest rank is replayed over all of
them, and only the neighbours of a merged pair are looked at again.

Null text counts as empty and has no ids. Decoding returns bytes, since a run of ids need
not end at a character.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from farelens.llm.storage import sliced

#: The split pattern that goes with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that the pattern's \s stands for.
SPACES = "\t-\r \x85\xa0  -     　"
#: Chunks and pieces remembered by a Python worker; beyond that it forgets them all and starts again.
REMEMBERED = 400_000
#: Characters of text whose new pieces are merged together; more of them cost less each.
MERGED_TOGETHER = 10_000_000
#: The rank of a pair that doesn't join; the marks between words and in place of merged tokens.
NONE, GAP, GONE = np.int32(2**31 - 1), np.int32(-1), np.int32(-2)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in file if x.strip())}


class Merges:
    """Every pair of tokens that joins into a third, as sorted arrays for lookup in bulk."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (ranks[token[:cut]] << 32 | ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[key] for key in self.keys.tolist()], np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE where it doesn't join or a side is no token."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], NONE)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: join the lowest-ranked pair, leftmost first, until none joins."""
    tokens = [word[i : i + 1] for i in range(len(word))]
    before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
    queue = [(ranks[pair], i) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        rank, at = heapq.heappop(queue)
        right = after[at]
        # A merge leaves entries of pairs that are gone; they no longer lead to a pair of their rank.
        if not tokens[at] or right == len(word) or ranks.get(tokens[at] + tokens[right]) != rank:
            continue
        tokens[at], tokens[right], after[at] = tokens[at] + tokens[right], b"", after[right]
        if after[at] < len(word):
            before[after[at]] = at
        for left in (before[at], at):
            if left >= 0 and after[left] < len(word) and (pair := tokens[left] + tokens[after[left]]) in ranks:
                heapq.heappush(queue, (ranks[pair], left))
    return [ranks[token] for token in tokens if token]


def merge_words(words: list[bytes], ranks: dict[bytes, int], merges: Merges) -> list[bytes]:
    """Token ids of each word, as bytes of unsigned 32-bit integers.

    All words lie in one array of tokens, kept apart by a gap. The inverted index leads
    from a rank to the positions where a pair of that rank begins. Ranks are replayed in
    order, each at all its positions together, and only the pairs beside a merged one
    are looked up again. That equals merging word by word, unless two
    pairs of one rank overlap or a merge makes a pair of lower rank; the few words where
    this happens are merged on their own.
    """
    if not words:
        return []
    raw = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    tokens = merges.single[raw]
    tokens[ends] = GAP
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=-1))
    following = np.arange(1, len(tokens) + 1, dtype=np.int32)
    following[-1] = 0  # what comes before the first word is read as the last gap
    before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
    apart = np.zeros(len(words), bool)

    pair = np.full(len(tokens), NONE, np.int32)
    pair[:-1] = merges.find(tokens[:-1], tokens[1:])
    index: dict[int, list[np.ndarray]] = {}

    def enter(places: np.ndarray, found: np.ndarray) -> list[int]:
        """Add places to the index by rank; returns the ranks that are new in it."""
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
        starts = [0, *cuts.tolist()]
        fresh = []
        for rank, start, end in zip(found[starts].tolist(), starts, [*starts[1:], len(places)], strict=True):
            if rank not in index:
                index[rank] = []
                fresh.append(rank)
            index[rank].append(places[start:end])
        return fresh

    joined = np.flatnonzero(pair != NONE)
    queue = enter(joined, pair[joined]) if len(joined) else []
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        entered = index.pop(rank)
        at = entered[0] if len(entered) == 1 else np.unique(np.concatenate(entered))
        at = at[pair[at] == rank]
        right = following[at]
        if (overlap := pair[right] == rank).any():
            apart[word_of[at[overlap]]] = True
            keep = ~apart[word_of[at]]
            at, right = at[keep], right[keep]
        if not len(at):
            continue
        after = following[right]
        tokens[at], tokens[right] = rank, GONE
        pair[right] = NONE
        following[at], before[after] = after, at
        starts = np.concatenate([before[at], at])
        found = merges.find(tokens[starts], tokens[following[starts]])
        pair[starts] = found
        if (lower := found < rank).any():
            apart[word_of[starts[lower]]] = True
        joins = found != NONE
        if joins.any():
            for new in enter(starts[joins], found[joins]):
                heapq.heappush(queue, new)

    kept = tokens >= 0
    sizes = np.bincount(word_of[kept], minlength=len(words))
    ids = tokens[kept].astype("<u4").tobytes()
    stops = 4 * np.cumsum(sizes)
    result = [ids[a:b] for a, b in zip((stops - 4 * sizes).tolist(), stops.tolist(), strict=True)]
    for i in np.flatnonzero(apart).tolist():
        result[i] = np.array(merge_word(words[i], ranks), "<u4").tobytes()
    return result


class ByteBpe:
    """Encoder and decoder for one table of ranks.

    A broadcast codec stays with its Python worker, and so do the pieces that it knows.
    """

    def __init__(self, ranks: dict[bytes, int], merges: Merges | None = None) -> None:
        import re

        import regex

        self.ranks = ranks
        self.merges = merges or Merges(ranks)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        # No piece crosses the end of a run of other characters, so such chunks can be cut apart first.
        self.chunks = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return ByteBpe, (self.ranks, self.merges)

    def _learn(self, chunks: list[str]) -> None:
        cut = [self.split.findall(chunk) for chunk in chunks]
        pieces = self.pieces
        new = list({piece for each in cut for piece in each if piece not in pieces})
        if len(pieces) + len(new) > REMEMBERED:
            pieces.clear()
            new = list({piece for each in cut for piece in each})
        raw = [piece.encode("utf-8", "replace") for piece in new]
        rare = []
        for piece, value in zip(new, raw, strict=True):
            if (rank := self.ranks.get(value)) is None:
                rare.append((piece, value))
            else:
                pieces[piece] = rank.to_bytes(4, "little")
        merged = merge_words([value for _, value in rare], self.ranks, self.merges)
        pieces.update((piece, ids) for (piece, _), ids in zip(rare, merged, strict=True))
        for chunk, each in zip(chunks, cut, strict=True):
            self.known[chunk] = pieces[each[0]] if len(each) == 1 else b"".join(map(pieces.__getitem__, each))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.chunks.findall(text) for text in texts]
        known = self.known
        distinct = set().union(*cut)
        new = [chunk for chunk in distinct if chunk not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(distinct)
        self._learn(new)
        return [b"".join(map(known.__getitem__, each)) for each in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _with_columns(df: DataFrame, source: str, added: list[str], path: str, compute, keep: bool = True) -> DataFrame:
    """``df`` with binary columns that ``compute(codec, values)`` makes from the column ``source``."""
    if taken := set(added).intersection(df.columns):
        raise ValueError(f"the table already has {', '.join(taken)}")
    codec = df.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(path)))
    at = df.columns.index(source)
    kept = [i for i in range(len(df.columns)) if keep or i != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in sliced(batches, at, MERGED_TOGETHER):
            made = [pa.array(column, pa.binary()) for column in compute(codec.value, values)]
            names = [*(rows.schema.names[i] for i in kept), *added]
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), *made], names=names)

    fields = [df.schema.fields[i] for i in kept]
    return df.mapInArrow(run, StructType([*fields, *(StructField(name, BinaryType()) for name in added)]))


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole text, as little-endian unsigned 32-bit integers."""
    return _with_columns(docs, text, [ids], ranks_path, lambda codec, texts: [codec.encode_all(texts)])


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's ids stand for."""
    return _with_columns(docs, ids, [decoded], ranks_path, lambda codec, rows: [list(map(codec.decode, rows))])


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` and what they decode to, ``decoded``, in one pass over the texts."""

    def both(codec: ByteBpe, texts: list[str]) -> list[list[bytes]]:
        ids = codec.encode_all(texts)
        return [ids, list(map(codec.decode, ids))]

    return _with_columns(docs, text, ["token_ids", "decoded"], ranks_path, both, keep_text)


def digest(encoded: DataFrame) -> DataFrame:
    """Per document, its number of ids and the SHA-256 of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
