"""From landed documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, with the table that the stage
before it kept, and returns the table for the next one.  Documents of low
quality go, repeated blocks of lines go, one of each group of near-duplicates
stays, repeated passages go, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import bpe, lines, packing, passages, quality, simhash
from farelens.runtime import land


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and text lengths that fit the new texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with the labelled good ones as trusted text."""
    return quality.keep_good(docs, quality.trusted_documents(spark.read.parquet(f"{folder}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without three-line blocks that stand earlier in the corpus."""
    return _as_documents(lines.dedup_lines(docs), docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document has."""
    return _as_documents(passages.remove_repeats(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document's tokens goes in the training sequences."""
    spec = bpe.spec_from_json(bpe.tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(packing.document_pieces(docs, spec))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's table is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
