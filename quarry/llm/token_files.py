"""Token ids of a corpus in binary files of shuffled planes, and back.

A file holds the ids of consecutive documents as unsigned 32-bit integers in
blocks of fixed size. Each block is transposed into four byte planes (or 32 bit
planes), so that the nearly constant high bytes lie together, and each plane is
compressed with zstandard on its own. At the end stand the documents' ids and
token counts, the index of the planes, and the sizes of both:

    planes of block 0, planes of block 1, ... | documents (Arrow) | index (int64) | 3 x int64

The index has a row for each block: its number of ids, its offset and the
compressed size of each plane, so any block can be read alone.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.text import utf8
from quarry.session import materialized, run_dir

SPACES = re.compile("[ \t\n\v\f\r]+")
STOPS = ".,;:!?"
LATIN = [chr(c) for c in range(0x250) if chr(c).isalpha()]
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 25
CACHED_WORDS = 1_000_000
TEXT_AT_ONCE = 8_000_000


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a plain local path."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """One row for each byte (or bit) plane of the 32-bit ``ids``."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if not bits:
        return np.ascontiguousarray(planes)
    return np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1).reshape(32, -1), axis=1)


def from_planes(planes: np.ndarray, n: int) -> np.ndarray:
    if len(planes) == 32:
        bits = np.unpackbits(planes, axis=1, count=n).reshape(4, 8, n).transpose(0, 2, 1)
        planes = np.packbits(bits, axis=2, bitorder="little")[:, :, 0]
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class TokenFile:
    """Writes one file. ``add`` documents in order, then ``close``."""

    def __init__(self, path: str, bits: bool = False) -> None:
        system, name = opened(path)
        system.create_dir(os.path.dirname(name), recursive=True)
        self.path, self.bits, self.out = path, bits, system.open_output_stream(name)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.held: list[np.ndarray] = []
        self.n_held = self.n_ids = self.offset = 0
        self.docs: list = []
        self.counts: list[int] = []
        self.index: list[list[int]] = []

    def add(self, doc: object, ids: np.ndarray) -> None:
        self.docs.append(doc)
        self.counts.append(len(ids))
        self.held.append(ids)
        self.n_held += len(ids)
        self.n_ids += len(ids)
        if self.n_held >= BLOCK_IDS:
            self.write(self.n_held // BLOCK_IDS * BLOCK_IDS)

    def write(self, n: int) -> None:
        ids = np.concatenate([*self.held, np.zeros(0, np.uint32)])
        for k in range(0, n, BLOCK_IDS):
            block = ids[k : min(k + BLOCK_IDS, n)]
            planes = [self.pack.compress(p.tobytes()) for p in to_planes(block, self.bits)]
            self.index.append([len(block), self.offset, *map(len, planes)])
            self.offset += self.out.write(b"".join(planes))
        self.held, self.n_held = [ids[n:]], len(ids) - n

    def close(self, doc_type: pa.DataType) -> None:
        self.write(self.n_held)
        table = pa.record_batch([pa.array(self.docs, doc_type), pa.array(self.counts, pa.int64())], names=["doc", "n"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_batch(table)
        docs, index = sink.getvalue().to_pybytes(), np.array(self.index, "<i8").tobytes()
        self.out.write(docs + index + np.array([len(docs), len(index), len(self.index)], "<i8").tobytes())
        self.out.close()


def read_file(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """Each document's id and token ids, in order, holding one block and one document at a time."""
    system, name = opened(path)
    with system.open_input_file(name) as file:
        end = file.size() - 24
        n_docs, n_index, n_blocks = np.frombuffer(file.read_at(24, end), "<i8").tolist()
        index = np.frombuffer(file.read_at(n_index, end - n_index), "<i8").reshape(n_blocks, -1)
        table = pa.ipc.open_stream(file.read_at(n_docs, end - n_index - n_docs)).read_all()
        unpack, blocks, left = zstandard.ZstdDecompressor(), iter(index.tolist()), np.zeros(0, np.uint32)
        for doc, n in zip(table["doc"].to_pylist(), table["n"].to_pylist(), strict=True):
            parts, missing = [left[:n]], n - len(left)
            left = left[n:]
            while missing > 0:
                size, offset, *lengths = next(blocks)
                data, at, planes = file.read_at(sum(lengths), offset), 0, []
                for length in lengths:
                    planes.append(np.frombuffer(unpack.decompress(data[at : at + length]), np.uint8))
                    at += length
                ids = from_planes(np.array(planes), size)
                parts.append(ids[:missing])
                left, missing = ids[missing:], missing - size
            yield doc, np.concatenate(parts)


class WordEncoder:
    """Token ids of texts from a tokenizer that never joins text across white space.

    Words are encoded once and then looked up. Most are Latin letters with a few
    stops behind them. If the tokenizer treats such letters one by one before its
    merges, these words go straight to its merging model; all others take its
    whole way.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        if self.ids("a b \n\tc") != self.ids("a") + self.ids("b") + self.ids("c"):
            raise ValueError("the tokenizer keeps white space, so words can't be encoded one by one")
        self.letters = self.prepared_letters()
        self.latin_word = re.compile(f"([{''.join(map(chr, self.letters))}]+)([{STOPS}]*)") if self.letters else None
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def prepared(self, text: str) -> list[str]:
        """The pieces of ``text`` that the tokenizer hands to its model."""
        text = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def prepared_letters(self) -> dict[int, str]:
        """What the model gets for each Latin letter; empty if it doesn't get words of letters letter by letter."""
        pieces = {c: self.prepared(c) for c in LATIN}
        letters = {ord(c): p[0] for c, p in pieces.items() if len(p) == 1}
        words = ["".join(map(chr, order)) for order in (letters, reversed(letters))]
        whole = all(self.prepared(w) == [w.translate(letters)] for w in words)
        stops = all(self.prepared(f"a{s}") == self.prepared("a") + self.prepared(s) for s in (*STOPS, STOPS))
        added = any(t.content.strip(STOPS).isalpha() for t in self.tokenizer.get_added_tokens_decoder().values())
        return letters if whole and stops and not added else {}

    def letter_ids(self, word: str) -> bytes | None:
        """The ids of a word of Latin letters and stops, or None if it must take the whole way."""
        match = self.latin_word and self.latin_word.fullmatch(word)
        if not match:
            return None
        letters, stops = match.groups()
        if not stops:
            return array("I", [t.id for t in self.merge(letters.translate(self.letters))]).tobytes()
        for part in (letters, stops):
            if part not in self.known:
                self.known[part] = self.letter_ids(part) or array("I", self.ids(part)).tobytes()
        return self.known[letters] + self.known[stops]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [SPACES.split(t) for t in texts]
        words = set().union(*split)
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, words
        others = []
        for word in new:
            ids = self.letter_ids(word)
            if ids is None:
                others.append(word)
            else:
                self.known[word] = ids
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, found, strict=True))
        for parts in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This Python worker's encoder; its known words serve later tasks too."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def write_tokens(
    df: DataFrame, tokenizer_file: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1,
    bits: bool = False,
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids in ascending order of ``id_col``.

    Returns the list of files in order: ``path``, ``docs``, ``ids`` and ``start``, the
    number of ids before the file. Only listed files count; a task that was lost
    and run again may leave an unlisted one. Null texts count as empty, null ids
    come first, and rows that repeat an id lie next to each other.
    """
    spark = df.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    folder = folder or run_dir(spark, "token-files")
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text").select("id", "text", F.spark_partition_id().alias("part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done, end = None, [], np.array([end_id], np.uint32)
        part, kind = 0, None
        for batch in batches:
            kind = batch.column(0).type
            for docs, texts in in_groups(batch):
                for doc, ids in zip(docs, encoder(tokenizer.value).encode(texts), strict=True):
                    if file is None:
                        part = batch.column(2)[0].as_py()
                        file = TokenFile(f"{folder}/part-{part:05d}-{len(done):04d}-{uuid.uuid4().hex}.tokens", bits)
                    file.add(doc, np.concatenate([ids, end]))
                    if file.n_ids >= FILE_IDS:
                        file.close(kind)
                        done.append(file)
                        file = None
        if file is not None:
            file.close(kind)
            done.append(file)
        columns = [f.path for f in done], [part] * len(done), list(range(len(done))), [len(f.docs) for f in done], [f.n_ids for f in done]
        types = pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["path", "part", "number", "docs", "ids"])

    files = materialized(spark, ordered.mapInArrow(run, "path string, part int, number int, docs long, ids long"), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file of up to 2^25 ids
    return materialized(spark, files.select("path", "docs", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start")), "token-files")


def in_groups(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of a batch, a bounded amount of text at a time."""
    docs, texts, size = [], [], 0
    for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
        docs.append(doc)
        texts.append((text or b"").decode("utf-8", "replace"))
        size += len(texts[-1])
        if size > TEXT_AT_ONCE:
            yield docs, texts
            docs, texts, size = [], [], 0
    yield docs, texts


def read_tokens(
    spark: SparkSession, files: DataFrame, describe: Callable[[np.ndarray], tuple] | None = None, fields: str = "ids array<long>", id_type: str = "long"
) -> DataFrame:
    """``(doc_id, start, n_tokens)`` and what ``describe`` makes of each document's ids (by default the ids), from the files."""
    describe = describe or (lambda ids: (ids.tolist(),))
    schema = f"doc_id {id_type}, start long, n_tokens long, {fields}"
    arrow = pa.schema(spark.createDataFrame([], schema).toArrow().schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows, start, held = [], file["start"], 0
                for doc, ids in read_file(file["path"]):
                    rows.append((doc, start, len(ids), *describe(ids)))
                    start, held = start + len(ids), held + len(ids)
                    if held > 4_000_000 or len(rows) >= 10_000:
                        yield packed(rows, arrow)
                        rows, held = [], 0
                if rows:
                    yield packed(rows, arrow)

    spread = files.select("path", "start").repartition(max(1, files.count()))  # a task for each file
    return spread.mapInArrow(run, schema)


def packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def checksum(ids: np.ndarray) -> tuple[int]:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)
