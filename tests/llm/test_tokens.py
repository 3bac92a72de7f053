"""Token-id files and byte-level BPE against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from farelens.llm import byte_bpe, token_files
from farelens.llm.storage import tokenizer_file

# Texts made up for the tests: odd white space, runs, accents, broken words, control strings.
TEXTS = [
    None, "", " ", "a", "The cat's hat, isn't it?", "aaaa aaaaaaa abababab", "  two  spaces\n\n tab\t", "été Été Ünï  ",
    "x" * 3000, "12345 1/2 ½ ٣", "<|endoftext|> <|startoftext|>", "\x1c!\x1f \x85  é", "The cat's hat", "A. B, c.,",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "  ab'stréÉ1½.,\n\t　😀\x1cΣς"
    return [*TEXTS, *("".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(300))]


def test_variable_length_code_round_trip():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1] * 3, np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()


def test_token_files_hold_every_text_in_order(spark, scratch, texts, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").withColumnRenamed(
        "text", "body"
    )
    token_files.write_token_files(docs, f"{scratch}/ids", path, 2, text="body")
    got = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids) // 4)
        assert bytes(row.token_ids) == ids and row.ids_crc32 == zlib.crc32(ids)
        start += row.n_tokens


def test_words_are_encoded_as_the_library_encodes_them():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        words = token_files.WordTokenizer(file.read())
    rng = random.Random(7)
    # Capitals before separate accents: some of these pairs have a composed form for the small letter only.
    letters = "aTYHJWtyh .,'sS\u0331\u0308\u030c\u030a\x85\xa0éÉßªµİıΣς一9!_\u0338≮\n\x1c\xad"
    texts = ["T\u0308ag", "", *("".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(20_000))]
    expected = words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    got = words.encode_all(texts, b"\2\0\0\0")
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [[*x.ids, 2] for x in expected]


def test_empty_table_gives_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_byte_bpe_equals_the_library_and_decodes(spark, texts):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [np.array(library.encode_ordinary(t or ""), "<u4").tobytes() for t in texts]
    one_pass = byte_bpe.encode_and_decode(docs, path, keep_text=False)
    two_passes = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path)
    for got in (one_pass, two_passes):
        rows = got.orderBy("doc_id").collect()
        assert [bytes(r.token_ids) for r in rows] == expected
        assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]
    digest = byte_bpe.digest(one_pass).orderBy("doc_id").collect()
    assert [r.ids_sha256 for r in digest] == [hashlib.sha256(x).hexdigest() for x in expected]


def test_one_very_long_piece_is_merged_as_the_library_merges_it():
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    # The time must grow in proportion: at the square of the length, these would take hours.
    for piece in ("a" * 300_000, "".join(rng.choices("abcdeths", k=300_000))):
        assert byte_bpe.merge_word(piece.encode(), ranks) == library.encode_ordinary(piece)
    for _ in range(2000):
        piece = "".join(rng.choices("aabnin", k=rng.randrange(1, 30)))
        assert byte_bpe.merge_word(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_a_column_is_never_replaced(spark):
    docs = spark.createDataFrame([("a", "b")], "text string, token_ids string")
    with pytest.raises(ValueError):
        byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
