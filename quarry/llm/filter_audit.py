"""How five text filters interact, whatever their order, from a sparse document-term matrix.

The matrix holds how often each word occurs in each document. Documents are cut into
shards; a shard is a block of rows in compressed sparse row (CSR) form. A dictionary of all words
of the table numbers the matrix's columns, the same in every shard. A row's sum is the
document's number of words and its nonzero entries are its different words.

The filters' verdicts on a document form a mask of five bits. There are 32 masks, so
counts for each mask are all that the 120 orders of the filters need.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import utf8
from quarry.session import materialized

FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
CONTINUED = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
SHARD_BYTES = 16 << 20
DOCUMENT = "struct<id: long, part: string, capitals: boolean, symbols: boolean, digest: binary>"


def stored(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: the steps between them are small and compress well."""
    return zstandard.compress(np.diff(values, prepend=0).astype(np.int32).tobytes(), 1)


def loaded(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int32), dtype=np.int64)


def sparse_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row starts, columns and counts of the texts' matrix, and the words that its columns stand for."""
    # Splitting looks for ASCII white space only, so binary data serves as text and needn't be valid UTF-8.
    lists = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string(), safe=False))
    coded = lists.flatten().dictionary_encode()
    words, column = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    empty = pc.index(words, "").as_py()  # white space at either end leaves an empty word
    if empty >= 0:
        row, column = row[column != empty], column[column != empty]
        column -= column > empty
        words = pa.concat_arrays([words[:empty], words[empty + 1 :]])
    entry, counts = np.unique(row * max(1, len(words)) + column, return_counts=True)
    starts = np.searchsorted(entry, np.arange(len(texts) + 1) * max(1, len(words)))
    return starts, entry % max(1, len(words)), counts, words


def local_shards(docs: DataFrame) -> DataFrame:
    """Shards of ``docs`` (``id``, ``part``, ``text``), each with its own list of words."""

    def shard(ids: list, parts: list, texts: list[bytes]) -> tuple:
        starts, columns, counts, words = sparse_rows(texts)
        about = [
            {
                "id": i, "part": p, "digest": hashlib.blake2b(t, digest_size=16).digest(),
                "capitals": 100 * (len(t) - len(t.translate(None, CAPITALS))) > 10 * len(t.translate(None, CONTINUED)),
                "symbols": len(t.translate(None, SYMBOLS)) < len(t),
            }
            for i, p, t in zip(ids, parts, texts, strict=True)
        ]
        return [uuid.uuid4().int >> 65], [about], *([stored(x)] for x in (starts, columns, counts)), pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist(), [t or b"" for t in utf8(batch.column(2))]
            size, start = 0, 0
            for end in range(1, len(texts) + 1):
                size += len(texts[end - 1])
                if size >= SHARD_BYTES or end == len(texts):
                    columns = shard(ids[start:end], parts[start:end], texts[start:end])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
                    size, start = 0, end

    about = pa.struct([("id", pa.int64()), ("part", pa.string()), ("capitals", pa.bool_()), ("symbols", pa.bool_()), ("digest", pa.binary())])
    names = ["shard", "documents", "starts", "columns", "counts", "words"]
    types = pa.int64(), pa.list_(about), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())
    return docs.select("id", "part", "text").mapInArrow(
        run, f"shard long, documents array<{DOCUMENT}>, starts binary, columns binary, counts binary, words array<binary>"
    )


def document_terms(docs: DataFrame) -> DataFrame:
    """The document-term matrix of ``docs``: a row for each shard, whose ``terms`` number its columns across all shards."""
    spark = docs.sparkSession
    shards = materialized(spark, local_shards(docs), "document-term-shards")
    words = shards.select("shard", F.posexplode("words").alias("place", "word")).withColumn("row", F.monotonically_increasing_id())
    # A word's number is that of its first row in the list of all shards' words.
    terms = words.withColumn("term", F.min("row").over(Window.partitionBy("word")))
    numbered = terms.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("place", "term"))).alias("terms"))
    return shards.drop("words").join(numbered.select("shard", F.col("terms.term").alias("terms")), "shard", "left")


def row_statistics(matrix: DataFrame) -> DataFrame:
    """``DOCUMENT``'s fields with ``words`` (row sum) and ``different`` (nonzero entries) of each row of the matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                about = batch.column(0).slice(k, 1).flatten()
                starts, columns, counts = (loaded(batch.column(c)[k].as_py()) for c in (1, 2, 3))
                terms = np.array(batch.column(4)[k].as_py() or [], np.int64)[columns]
                row = np.repeat(np.arange(len(about)), np.diff(starts))
                first = np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])][: len(row)]
                sums = np.bincount(row, weights=counts, minlength=len(about)).astype(np.int64)
                different = np.bincount(row[first], minlength=len(about))
                yield pa.RecordBatch.from_arrays([*about.flatten(), pa.array(sums), pa.array(different)], names=names)

    names = ["id", "part", "capitals", "symbols", "digest", "words", "different"]
    return matrix.select("documents", "starts", "columns", "counts", "terms").mapInArrow(
        run, "id long, part string, capitals boolean, symbols boolean, digest binary, words long, different long"
    )


def verdicts(rows: DataFrame) -> DataFrame:
    """``(id, part, mask)``: bit k of ``mask`` is set if the document fails filter k of ``FILTERS``."""
    # Ids spread evenly, so joining the first document of each text by id has no hot key, however many copies a text has.
    first = rows.filter("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    fails = [
        F.col("words") < 100, 100 * F.col("different") < 80 * F.col("words"), F.col("capitals"), F.col("symbols"),
        F.col("first").isNull() & F.col("id").isNotNull(),
    ]
    mask = sum((F.when(f, 2**k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))
    return rows.join(first, ["id", "digest"], "left").select("id", "part", mask.alias("mask"))


def interactions(judged: DataFrame) -> DataFrame:
    """Counts for every part, order of the filters and step, from ``(part, mask, good, toxic)`` of each document."""
    sizes = judged.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = sizes.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    bit = "shiftleft(1, ascii({}) - ascii('A'))"
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn("own", F.expr(bit.format("filter")))
    earlier = F.expr(f"aggregate(slice(split(filter_order, ''), 1, step - 1), 0, (total, x) -> total + {bit.format('x')})")
    steps = steps.withColumn("before", earlier)
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0

    def total(condition, value="n"):
        return F.sum(F.when(condition, F.coalesce(F.col(value), F.lit(0))).otherwise(0)).cast("long")

    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("mask") == F.col("own")).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    shares = counted.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return counted.join(shares, ["part", "filter"]).drop("filter")


def audited(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each of five filters removes, in each of their 120 orders and in each part of the documents.

    The filters reject texts with under 100 words (A), with under 80 % different words (B),
    with over 10 % capitals among their characters (C), with a symbol of ``#$%&*|`` (D), and
    copies of the text of a smaller id (E). ``labels`` has ``id``, ``good`` and ``toxic``
    (1 if so). There is one row for each value of ``part_col``, order and step, with counts within the part: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (would fail, but went before), ``unique_fails`` (fails
    no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, the filter's removals in all orders together.

    Null texts are empty and a null part is the empty string. A row with a null id counts, but is never a copy. Repeated rows
    count each, and aren't copies of each other, as their ids are equal. Repeated labels count once. No documents give no rows. Other
    columns don't matter, whatever their names.
    """
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit(""))
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), part.alias("part"), F.col(f"`{text_col}`").cast("string").alias("text"))
    judged = verdicts(materialized(df.sparkSession, row_statistics(document_terms(docs)), "row-statistics"))
    marks = labels.groupBy("id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(c) for c in ("good", "toxic")])
    return interactions(judged.join(marks, "id", "left"))
