"""Turn raw documents into token ids for training.

The stages drop poor text, keep one document of each near-duplicate group, cut
out passages that repeat, balance the sources and encode the rest. Each stage
takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last keep
the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import compression_rules, mixing, piece_codec, simhash, suffix_dedup
from quarry.session import materialized, read_table


def plainly_named(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id and text renamed, so that none has the name of a result."""
    return docs.toDF(*[c if c.lower() in ("doc_id", "text") else f"column_{k}" for k, c in enumerate(docs.columns)])


def good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the compression quality rules."""
    plain = plainly_named(docs)
    return compression_rules.quality_rules(plain).filter("kept").select(*plain.columns).toDF(*docs.columns)


def distinct_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes and more that occur elsewhere; those with nothing left go."""
    plain = plainly_named(docs)
    left = suffix_dedup.without_repeats(plain, readable=True).filter("kept != ''").withColumn("text", F.col("kept"))
    return left.select(*plain.columns).toDF(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target size asks for."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids."""
    return piece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_text),
    ("near-duplicate removal", distinct_text),
    ("repeated-passage removal", without_repeated_passages),
    ("source mixing", balanced_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
