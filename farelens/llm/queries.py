"""Jobs over the text tables: each applies one operator to a whole table and sums up its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import (
    byte_bpe, cover_tree, lattice_lm, mixing, projected_neighbours, ranked_search, secret_tagger, simhash, token_files,
    toxicity, vector_dedup,
)
from farelens.llm.storage import materialise, remainder, tokenizer_file
from farelens.session import shared_root
from farelens.sources.tables import read_table

END_OF_DOCUMENT = 2


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and describe each from what the files hold."""
    path = f"{shared_root(spark)}/llm/token-files-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_byte_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode the ids, and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.digest(byte_bpe.encode_and_decode(docs, ranks, keep_text=False))


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training run reads that mixes sources 1 : 2 : 3, and when it starts to.

    Both come from the copies in training order. A number tells rows apart, since ids may be null or repeated.
    """
    docs = read_table(spark, root, "documents").withColumn("_row", F.monotonically_increasing_id())
    mix = materialise(mixing.training_mix(docs, keep=("_row",)), "mix")
    read = mixing.training_order(mix).groupBy("_row").agg(
        F.sum("size").alias("taken"), F.min("moment").alias("first_read_at"), F.min("words_before").alias("words_before")
    )
    return mix.join(read, "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_read_at", "words_before"
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, root, "embeddings"), threshold=0.9)


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings that score highest with every fiftieth one."""
    return cover_tree.top_matches(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learnt from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_texts(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under models of nine tenths of them."""
    docs = read_table(spark, root, "documents").withColumn("held_out", remainder("doc_id", 10) == 0)
    return lattice_lm.score_documents(docs, tokenizer_file("piece_bpe_32k.model"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, by pattern and by tagging."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return secret_tagger.digest(secret_tagger.find_secrets(docs, secret_tagger.fit(docs)))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return ranked_search.search_texts(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=20)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return projected_neighbours.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
