"""The operators applied to whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    compression_rules,
    filter_audit,
    labelled,
    language,
    mixing,
    neighbours,
    piece_codec,
    quality_model,
    ranked_search,
    simhash,
    suffix_dedup,
    token_files,
    topk,
    toxicity,
)
from quarry.session import read_table


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with balanced sources takes."""
    return mixing.mixed_copies(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes and more that occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = suffix_dedup.without_repeats(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compression_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and symbol counts of each document, and whether it passes the quality rules."""
    return compression_rules.quality_rules(read_table(spark, tables_dir, "documents"), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = labelled.part_of("doc_id", 5) == 0
    found = language.identified(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned from three quarters of the labels."""
    held_out = labelled.part_of("doc_id", 4) == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    found = quality_model.scored(read_table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from four fifths of the labels."""
    held_out = labelled.part_of("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").filter(~held_out).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    found = toxicity.scored(read_table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), "id % 50 = 0")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten nearest neighbours of every hundredth embedding among all others."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), "id % 100 = 0")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"), "toxic")
    return filter_audit.audited(read_table(spark, tables_dir, "documents"), labels)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def token_checksums(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, number and checksum of each document's token ids, read back from the files that hold them."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_tokens(read_table(spark, tables_dir, "documents"), tokenizer)
    return token_files.read_tokens(spark, files, token_files.checksum, "ids_crc32 long")


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_pieces(read_table(spark, tables_dir, "documents"), model, keep=["doc_id"])
