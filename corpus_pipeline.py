"""The corpus pipeline: from raw documents to token ids in training order.

Toxic documents go, one document of each near-duplicate group stays, secrets are masked, sources
are mixed to their target weights, and the texts are encoded. Each stage takes all rows that
the stage before it kept. A row whose id is null is never a near-duplicate of another; mixing
deals it like any other row. Further columns of the documents are carried to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import byte_bpe, mixing, secret_tagger, simhash, toxicity
from farelens.llm.storage import materialise, tokenizer_file
from farelens.sources.tables import read_table

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_SCORE``."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.select(F.struct("*").alias("document"), "text")
    return toxicity.score_texts(whole, model, ["document"]).where(F.col("score") < TOXIC_SCORE).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    others = [name for name in docs.columns if name not in ("text", "n_chars")]
    apart = docs.select(F.struct(*others).alias("document"), F.col("text").alias("found"))
    clean = secret_tagger.find_secrets(apart, secret_tagger.fit(docs), text="found", clean="text").select("document.*", "text")
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as training reads them, as often as their source's weight asks for."""
    return mixing.in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, checked by decoding them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_and_decode(docs.select("doc_id", "source", "text"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "source", "token_ids", same.alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
