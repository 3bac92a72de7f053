"""Token-id files: documents as frequency-ranked ids in byte-aligned variable-length code.

Documents are range-partitioned by id and tokenised where they land, so the files hold
them in ascending order. Each block of documents ranks its own token ids by frequency
and stores the rank of every token in one to four bytes. The byte lengths stand apart, two bits
a token, in control bytes; a reader looks them up in a table and decodes a whole
block with a few array operations, without a loop over tokens.

A block is one Parquet row. Spark's writer commits it, so a lost executor leaves no
partial file, and any store that Spark reaches will do.

Null text counts as empty: such a document has the end id only. Documents that share
an id follow each other, ordered by text. An empty table gives an empty folder.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.storage import sliced

BLOCK_TOKENS = 2_000_000
#: Characters encoded together, so that a word common to their texts is looked up once.
SLICE_CHARS = 10_000_000
#: Words remembered by a Python worker; beyond that it forgets them all and starts again.
REMEMBERED_WORDS = 1_200_000

BLOCK_SCHEMA = (
    "part int, block int, first_token long, n_tokens long, doc_ids array<long>, "
    "doc_tokens array<int>, ranked_ids binary, control binary, payload binary"
)
TOKEN_SCHEMA = "part int, doc_id long, offset long, n_tokens long, ids_crc32 long, token_ids binary"

#: Byte-level vocabularies write bytes as letters. From byte 127 on, those without a printable
#: character of their own take the next free letters, after the 33 for bytes 0 to 32.
BYTE_LETTERS = {byte: 256 + 33 + i for i, byte in enumerate([*range(127, 161), 173])}

#: For each control byte, the byte lengths of its four values.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)
#: For each byte length, the bits of a 32-bit read that belong to the value.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and payload of unsigned 32-bit values."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-len(values) % 4 + len(values), np.uint8)
    codes[: len(values)] = size - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    kept = np.arange(4, dtype=np.uint8) < size[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: bytes, payload: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(size, dtype=np.int64) - size
    padded = payload + b"\0\0\0"
    # A 32-bit read at every byte offset; the mask drops what belongs to later values.
    reads = np.ndarray((len(padded) - 3,), "<u4", padded, strides=(1,))
    return reads[starts] & MASKS[size] if count else np.zeros(0, np.uint32)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops case and white space, each distinct word once.

    Such a tokenizer never lets a token cross a space, so a text's ids are those of its
    words in order. A broadcast tokenizer stays with its Python worker, and so do the words
    that it knows.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        a, b, stop, both = (x.ids for x in self._encode(["a", "b", ".", " A  b. "]))
        if a + b + stop != both:
            raise ValueError("the tokenizer keeps case or white space; its words can't be encoded apart")

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self.definition,)

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _learn(self, words: list[str]) -> None:
        known = self.known
        cut = {}
        for word in words:
            # Words keep their case unless they are ASCII: the tokenizer composes accents before it
            # lowers letters, and some accents can be composed with small letters only.
            lowered = word.lower() if word.isascii() else word
            stem = lowered.rstrip(string.punctuation)
            # Punctuation after letters is always a token run of its own.
            if stem != word and stem.lower().isalpha():
                cut[word] = stem, lowered[len(stem) :]
        parts = {part for pair in cut.values() for part in pair}.union(w for w in words if w not in cut)
        merge = self.tokenizer.model.tokenize
        others = []
        for part in parts.difference(known):
            # Nothing but the merges is left to do for small letters.
            if part.isalpha() and part.islower() and (part.isascii() or max(part) <= "\xff"):
                letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = [token.id for token in merge(letters)]
                known[part] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                others.append(part)
        for part, found in zip(others, self._encode(others), strict=True):
            known[part] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        for word, (stem, tail) in cut.items():
            known[word] = known[stem] + known[tail]

    def encode_all(self, texts: list[str], end: bytes = b"") -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers, followed by ``end``."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = distinct
        self._learn(new)

        # Each word's place in a list of all distinct words' ids, and ``end`` as one more word after each text.
        ids = [*map(self.known.__getitem__, distinct), end]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        ends = split.offsets.to_numpy()[1:] + np.arange(len(texts))
        order = np.full(len(words) + len(texts), len(distinct), np.int64)
        order[np.delete(np.arange(len(order)), ends)] = words.indices.to_numpy()
        taken = sizes[order]
        after = np.cumsum(taken)
        places = np.repeat(starts[order] - after + taken, taken) + np.arange(after[-1] if len(after) else 0)
        flat = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        stops = [0, *(4 * after[ends]).tolist()]
        return [flat[a:b] for a, b in pairwise(stops)]


def _block(part: int, number: int, first: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    flat = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(flat)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    control, payload = pack(rank[flat])
    row = {
        "part": pa.array([part], pa.int32()),
        "block": pa.array([number], pa.int32()),
        "first_token": pa.array([first], pa.int64()),
        "n_tokens": pa.array([len(flat)], pa.int64()),
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "doc_tokens": pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
        "ranked_ids": pa.array([order.astype("<u4").tobytes()], pa.binary()),
        "control": pa.array([control], pa.binary()),
        "payload": pa.array([payload], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(row)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Tokenise every whole text, append ``end_id`` and write the ids to ``path`` in order of id."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(file.read()))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        number = first = size = 0
        doc_ids, ids = [], []
        for rows, texts in sliced(batches, 1, SLICE_CHARS):
            for key, value in zip(rows.column(0).to_pylist(), tokenizer.value.encode_all(texts, end), strict=True):
                doc_ids.append(key)
                ids.append(value)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield _block(part, number, first, doc_ids, ids)
                    number, first, size, doc_ids, ids = number + 1, first + size, 0, [], []
        if ids:
            yield _block(part, number, first, doc_ids, ids)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token-id files: doc_id, start, n_tokens, ids_crc32, token_ids.

    ``start`` counts the tokens of all documents before; ``token_ids`` holds little-endian
    unsigned 32-bit integers, and ``ids_crc32`` is their unsigned crc32.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, _, first, count, doc_ids, sizes, ranked, control, payload = (
                    batch.column(k)[i].as_py() for k in range(9)
                )
                ids = np.frombuffer(ranked, "<u4")[unpack(control, payload, count)].tobytes()
                ends = np.cumsum(sizes, dtype=np.int64)
                starts = ends - sizes
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(texts), pa.int32()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "offset": pa.array(starts + first, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                    "token_ids": pa.array(texts, pa.binary()),
                })

    # One row per file: a running total over them places each file in the whole stream.
    files = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select(
        F.col("part").alias("file"),
        F.expr("sum(tokens) over (order by part) - tokens").alias("before"),
    )
    docs = blocks.mapInArrow(decode, TOKEN_SCHEMA).join(F.broadcast(files), F.col("part") == F.col("file"))
    return docs.select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", "token_ids"
    )
