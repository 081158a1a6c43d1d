"""Remove passages that occur more than once anywhere, found with suffix arrays.

A suffix array over a whole corpus doesn't fit one machine, so text first goes
to where its possible copies are:

1. Every window of ``length`` bytes is keyed by its anchor, the 16-byte gram
   with the lowest hash in it. Equal windows have equal anchors. Neighbouring
   windows mostly share theirs, so a document is a list of short strings, one
   for each stretch of windows with the same anchor.
2. Anchors that occur once can't be in a repeated window and are dropped. Equal
   strings are counted and go on as one.
3. All strings of an anchor meet in one task, which sorts their suffixes in two
   stages: it directly sorts only those smaller than their successors and
   induces the rest by scanning the buckets of first bytes. Starts whose common
   prefix with a neighbour is long enough, or whose string was counted more
   than once, are repeated. An anchor with too many different strings is first
   split by more of the text around it, as often as needed. Parts that have
   become equal are counted and go on as one.
4. The repeated windows return to their documents and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import utf8
from quarry.session import materialized

GRAM = 16
PIECE = 1 << 20
GROUP_LIMIT = 20_000


def anchors_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows that share an anchor: first start, number of starts, anchor position and anchor hash."""
    data, width = np.frombuffer(text, np.uint8), length - GRAM + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)).astype(np.uint64)
    grams = eight[:-8] * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams += eight[8:]
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    lowest = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)  # ties go to the left
    span = 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < width:
        lowest = np.minimum(lowest[: len(lowest) - (width - span)], lowest[width - span :])
    where = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(where[1:] != where[:-1]) + 1])
    return first, np.diff(first, append=len(where)), where[first], grams[where[first]].view(np.int64)


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row for each stretch of windows with the same anchor, in every text of ``docs``.

    ``doc`` is the document, ``anchor`` the anchor's hash, ``string`` the hash of all
    text that the windows cover, and ``place`` holds the first start, the number
    of starts and the bytes from the first start to the anchor in one number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                for k in range(0, len(text or b"") - length + 1, PIECE):
                    piece = text[k : k + PIECE + length - 1]
                    at, starts, where, anchor = anchors_of(piece, length)
                    ends = (at + starts + length - 1).tolist()
                    string = [xxhash.xxh3_64_intdigest(piece[a:b]) for a, b in zip(at.tolist(), ends, strict=True)]
                    place = (at + k) << 32 | starts << 16 | (where - at)
                    columns = np.full(len(at), doc), anchor, np.array(string, np.uint64).view(np.int64), place
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "anchor", "string", "place"])

    return docs.select("doc", "text").mapInArrow(run, "doc long, anchor long, string long, place long")


def sorted_suffixes(text: bytes, spans: list[tuple[int, int, int]], length: int) -> list[int]:
    """Positions of ``text`` ordered by the up to ``length`` bytes that follow, in two stages.

    A span (begin, starts, end) is one string; its first ``starts`` positions are
    wanted, and those after them only as far as the second stage needs them. Stage
    one sorts the suffixes that are smaller than their successors. Stage two scans
    the buckets of first bytes in order: a suffix that is larger than its successor
    takes the next free place in its own bucket when the successor is passed. The
    last position of a string is larger than the end that follows, so it comes first
    in its bucket and induces the rest of a run of its byte.
    """
    letters = text.decode("latin-1")  # one character for each byte, which Python compares fastest
    direct, keys, begins = [], [], set()
    induced: list[list[int]] = [[] for _ in range(256)]
    for begin, starts, end in spans:
        begins.add(begin)
        last = begin + starts - 1
        while last < end - 1 and not rises(text, last, end):
            last += 1
        smaller = rises(text, last, end)
        if smaller:
            direct.append(last)
            keys.append(letters[last : min(last + length, end)])
        else:
            induced[text[last]].append(last)
        for p in range(last - 1, begin - 1, -1):
            smaller = text[p] < text[p + 1] or (smaller and text[p] == text[p + 1])
            if smaller:
                direct.append(p)
                keys.append(letters[p : min(p + length, end)])
    sorted_of: list[list[int]] = [[] for _ in range(256)]
    for k in sorted(range(len(keys)), key=keys.__getitem__):
        sorted_of[text[direct[k]]].append(direct[k])
    order: list[int] = []
    for byte in range(max(text, default=-1) + 1):
        bucket = induced[byte]
        for p in bucket:  # grows while it is read: runs of one byte induce one another
            if p not in begins and text[p - 1] >= byte:
                induced[text[p - 1]].append(p - 1)
        for p in sorted_of[byte]:
            if p not in begins and text[p - 1] > byte:
                induced[text[p - 1]].append(p - 1)
        order += bucket
        order += sorted_of[byte]
    return order


def rises(text: bytes, p: int, end: int) -> bool:
    """Whether the suffix at ``p`` is smaller than its successor; a string's end is smaller than any byte."""
    q = p + 1
    while q < end and text[q] == text[p]:
        q += 1
    return q < end and text[q] > text[p]


def repeated_starts(strings: list[bytes], starts: list[int], counts: list[int], length: int) -> list[np.ndarray]:
    """For each string whether each of its starts has a copy, in another string or in a copy of the string itself."""
    found = [np.full(n, c > 1) for n, c in zip(starts, counts, strict=True)]
    if len(strings) == 1:
        return found  # windows of one string share an anchor at different distances, so no two are equal
    text, spans, at = b"".join(strings), [], 0
    owner = np.zeros(len(text), np.int64)
    wanted = np.zeros(len(text), bool)
    for k, (string, n) in enumerate(zip(strings, starts, strict=True)):
        spans.append((at, n, at + len(string)))
        owner[at : at + len(string)] = k
        wanted[at : at + n] = True
        at += len(string)
    order = np.array(sorted_suffixes(text, spans, length))
    order = order[wanted[order]]
    places = order.tolist()
    same = np.array([text[a : a + length] == text[b : b + length] for a, b in zip(places, places[1:], strict=False)], bool)
    copied = np.zeros(len(text), bool)
    copied[order[:-1][same]] = True
    copied[order[1:][same]] = True
    return [f | copied[a : a + n] for f, (a, n, _) in zip(found, spans, strict=True)]


def ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


STRING = "key long, anchor long, string long, copies long, skipped int, starts int, ahead int, low int, high int, text binary"


def fetched(docs: DataFrame, strings: DataFrame, length: int) -> DataFrame:
    """The text of each of ``strings``, cut from the document that it was first seen in."""
    per_doc = strings.groupBy("doc").agg(F.collect_list(F.struct("anchor", "string", "copies", "place")).alias("strings"))
    found = docs.join(per_doc, "doc")
    n = found.columns.index("text"), found.columns.index("strings")
    names = [f.split()[0] for f in STRING.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(utf8(batch.column(n[0])), batch.column(n[1]), strict=True):
                anchor, string, copies, place = (wanted.values.field(k).to_numpy() for k in range(4))
                at, starts, ahead = place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF
                cut = [text[a:b] for a, b in zip(at.tolist(), (at + starts + length - 1).tolist(), strict=True)]
                none, full = np.zeros(len(at), np.int32), np.full(len(at), length - GRAM, np.int32)
                small = starts.astype(np.int32), ahead.astype(np.int32)
                columns = [pa.array(c) for c in (anchor, anchor, string, copies, none, *small, none, full)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(cut, pa.binary())], names=names)

    return found.mapInArrow(run, STRING)


def narrowed(strings: DataFrame, length: int) -> DataFrame:
    """Every string cut in two by how far ahead its windows' anchor is, each keyed by all text its windows then share.

    Equal windows have the anchor equally far ahead, so they still meet. After at most
    eight cuts a key stands for one window, and all its parts are equal.
    """
    names = strings.columns

    def halves(row: dict) -> Iterator[dict]:
        middle = (row["low"] + row["high"]) // 2
        upper = min(max(row["ahead"] - middle, 0), row["starts"])  # starts with the anchor more than ``middle`` ahead
        for first, n, low, high in ((0, upper, middle + 1, row["high"]), (upper, row["starts"] - upper, row["low"], middle)):
            if n:
                shared = row["text"][row["ahead"] - low : row["ahead"] - high + length]
                yield row | {
                    "key": xxhash.xxh3_64_intdigest(shared, low) - 2**63, "skipped": row["skipped"] + first, "starts": n,
                    "ahead": row["ahead"] - first, "low": low, "high": high, "text": row["text"][first : first + n - 1 + length],
                }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [half for row in batch.to_pylist() for half in halves(row)]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return strings.mapInArrow(run, STRING).select(*names)


def bounded_groups(strings: DataFrame, length: int, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """``strings`` with at most ``limit`` to a key, and tables like those of ``repeated_ranges`` of what that already settled.

    Larger groups are narrowed. Every window of parts with equal text is repeated, so
    all of them are settled, and one goes on for the others in its group to compare with.
    """
    spark, settled = strings.sparkSession, []
    strings = materialized(spark, strings, "repeat-texts")
    while True:
        large = strings.filter("low < high").groupBy("key").count().filter(F.col("count") > limit).select("key")
        large = materialized(spark, large, "repeat-large-groups")
        if large.isEmpty():
            return strings, settled
        parts = materialized(spark, narrowed(strings.join(large, "key", "left_semi"), length), "repeat-parts")
        one = [F.first(c).alias(c) for c in ("anchor", "string", "skipped")]
        merged = parts.groupBy("key", "starts", "ahead", "low", "high", "text").agg(F.count("*").alias("parts"), F.sum("copies").alias("copies"), *one)
        merged = materialized(spark, merged, "repeat-merged-parts")
        equal = parts.join(merged.filter("parts > 1").select("key", "text"), ["key", "text"], "left_semi")
        settled.append(equal.selectExpr("anchor", "string", "skipped first", "skipped + starts - 1 last"))
        strings = strings.join(large, "key", "left_anti").unionByName(merged.drop("parts"))
        strings = materialized(spark, strings, "repeat-texts")


def repeated_ranges(strings: DataFrame, length: int) -> DataFrame:
    """``(anchor, string, first, last)``: the runs of starts in each string whose windows have copies."""
    names = ["anchor", "string", "first", "last"]

    def compared(group: list[dict]) -> pa.RecordBatch:
        flags = repeated_starts([r["text"] for r in group], [r["starts"] for r in group], [r["copies"] for r in group], length)
        out: list[tuple[int, int, int, int]] = []
        for row, flag in zip(group, flags, strict=True):
            for first, last in zip(*ranges(flag), strict=True):
                out.append((row["anchor"], row["string"], row["skipped"] + int(first), row["skipped"] + int(last)))
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if group and row["key"] != group[0]["key"]:
                    yield compared(group)
                    group = []
                group.append(row)
        if group:
            yield compared(group)

    together = strings.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(run, "anchor long, string long, first int, last int")


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that ``spans`` cover, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for begin, end in sorted(spans):
        if begin > at or not runs:
            kept.append(text[at:begin])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs


def without_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, group_limit: int = GROUP_LIMIT,
    readable: bool = False,
) -> DataFrame:
    """All rows and columns of ``df``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the UTF-8 bytes of the text without every byte that a ``length``-byte
    string covers which also starts anywhere else, in the same text or another.
    With ``readable`` it is text, without the characters that a cut has split.
    Matches are judged on the input and never cross documents. Null counts as
    empty. Repeated rows are copies of each other. Input columns with the names of
    results are replaced.
    """
    spark = df.sparkSession
    made = {"n_bytes", "n_removed", "n_spans", "kept", "doc", "text", "spans"}
    others = [c for c in df.columns if c.lower() not in made]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    docs = df.select(F.xxhash64(F.col(f"`{id_col}`"), text).alias("doc"), text.alias("text"), *[F.col(f"`{c}`") for c in others])
    seen = materialized(spark, anchors(docs, length), "repeat-anchors")
    strings = seen.groupBy("anchor", "string").agg(F.count("*").alias("copies"), F.first("doc").alias("doc"), F.first("place").alias("place"))
    totals = strings.groupBy("anchor").agg(F.sum("copies").alias("uses"), F.count("*").alias("strings")).filter("uses > 1")
    strings = materialized(spark, strings.join(totals, "anchor"), "repeat-strings")
    ready = fetched(docs, strings.drop("uses", "strings"), length)
    settled: list[DataFrame] = []
    if not strings.filter(F.col("strings") > group_limit).isEmpty():
        ready, settled = bounded_groups(ready, length, group_limit)
    repeated = reduce(DataFrame.unionByName, settled, repeated_ranges(ready, length))
    at = F.shiftright("place", 32)
    spans = seen.join(repeated, ["anchor", "string"]).select("doc", F.struct((at + F.col("first")).alias("begin"), (at + F.col("last") + length).alias("end")).alias("span"))
    found = docs.join(spans.groupBy("doc").agg(F.collect_set("span").alias("spans")), "doc", "left")
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.select(*others).dtypes)
    schema = f"{schema}{', ' if schema else ''}n_bytes long, n_removed long, n_spans long, kept {'string' if readable else 'binary'}"
    names = [*others, "n_bytes", "n_removed", "n_spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(1))
            lists = batch.column(batch.num_columns - 1).to_pylist()
            cuts = [cut(t, [(s["begin"], s["end"]) for s in spans or []]) for t, spans in zip(texts, lists, strict=True)]
            sizes = np.array([len(t) for t in texts], np.int64)
            left = np.array([len(k) for k, _ in cuts], np.int64)
            kept = pa.array([k.decode("utf-8", "ignore") if readable else k for k, _ in cuts], pa.string() if readable else pa.binary())
            made = [pa.array(sizes), pa.array(sizes - left), pa.array([r for _, r in cuts], pa.int64()), kept]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:-1], *made], names=names)

    return found.mapInArrow(run, schema)
