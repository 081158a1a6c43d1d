"""Exact ranked search: the best documents for each query text, with sparse ball trees.

A document is a sparse vector of how much each of its terms counts in it, and a query one
of its terms' weights. A document's score is their inner product, in whole numbers.

Documents are searched in blocks. Each block forms a ball tree: a node stands for some
documents, with their centroid and how far they lie from it, in all and along each term. A query's inner
product with any of them is at most that with the centroid plus the query's length times the
radius, and also at most that with the centroid moved outwards by each term's own radius. The second
bound is far lower where documents differ in many terms that the query doesn't have. The search takes the
node with the highest bound first and stops once no bound reaches the k-th best score. Bounds
are rounded up, so that rounding loses nothing, and documents in leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text import utf8
from quarry.session import materialized

TERM_BYTES = bytes.maketrans(
    bytes(b for b in range(128) if not chr(b).isalnum()) + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b" " * sum(not chr(b).isalnum() for b in range(128)) + b"abcdefghijklmnopqrstuvwxyz",
)
BLOCK = 4096
LEAF = 32
QUERY_BYTES = 256 << 10


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A-Z become lower-case."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``(id, size, places, times)`` of each document that has a term: all its terms' number, and its counts of the terms in ``places``."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            out = []
            for i, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                if terms := terms_of(text):
                    found = np.array([known[t] for t in terms if t in known], np.int32)
                    place, times = np.unique(found, return_counts=True)
                    out.append((i, len(terms), place.astype(np.int32).tobytes(), times.astype(np.int32).tobytes()))
            columns = list(zip(*out, strict=True)) or [()] * 4
            types = pa.int64(), pa.int64(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["id", "size", "places", "times"])

    return docs.select("id", "text").mapInArrow(run, "id long, size long, places binary, times binary")


def holders(counts: DataFrame, n_places: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_places, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_places)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["place", "n"])

    found = counts.select("places").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    out = np.zeros(n_places, np.int64)
    for place, n in found:
        out[place] = n
    return out


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + size``, one range after another."""
    return np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())


class Documents:
    """A block of documents as rows of a sparse matrix, with its ball tree. No row is empty."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, places: np.ndarray, values: np.ndarray, n_places: int) -> None:
        self.starts, self.places, self.values, self.n_places = starts, places, values, n_places
        self.sizes = np.diff(starts)
        self.squares = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        order = self.grow()
        self.ids = ids[order]
        # Each leaf's entries by term, so that a query reads only those of its own terms.
        entries, row = ranges(starts[:-1][order], self.sizes[order]), np.repeat(np.arange(len(ids)), self.sizes[order])
        leaf = np.zeros(len(ids), np.int64)
        for k, (start, end) in enumerate(self.nodes):
            if not self.below[k]:
                leaf[start:end] = k
        key = leaf[row] * n_places + places[entries]
        by_term = np.argsort(key, kind="stable")
        self.key, self.row, self.value = key[by_term], row[by_term], values[entries][by_term]

    def inner(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        entries = ranges(self.starts[:-1][rows], self.sizes[rows])
        return np.add.reduceat(self.values[entries] * vector[self.places[entries]], np.r_[0, np.cumsum(self.sizes[rows])[:-1]])

    def grow(self) -> np.ndarray:
        """Halve the documents again and again along the line between two that are far apart; the order in which nodes are ranges."""
        order, self.nodes, self.below, self.radius, means, outer = np.arange(len(self.sizes)), [(0, len(self.sizes))], [], [], [], []
        for start, end in self.nodes:  # grows while it is read
            here = order[start:end]
            entries = ranges(self.starts[:-1][here], self.sizes[here])
            place, value = self.places[entries], self.values[entries]
            mean = np.bincount(place, value, minlength=self.n_places) / len(here)
            highest = np.zeros(self.n_places)
            np.maximum.at(highest, place, value)
            away = np.maximum(self.squares[here] - 2 * self.inner(here, mean) + mean @ mean, 0)
            self.radius.append(math.sqrt(away.max() + 1e-9 * (self.squares[here].max() + mean @ mean)))
            means.append(mean)
            outer.append(highest)  # the centroid and each term's radius towards higher values, together
            if len(here) <= LEAF or self.radius[-1] ** 2 < 1e-6 * self.squares[here].max():
                self.below.append(None)
                continue
            ends = []
            for _ in range(2):
                far, vector = here[away.argmax()], np.zeros(self.n_places)
                entry = slice(self.starts[far], self.starts[far + 1])
                vector[self.places[entry]] = self.values[entry]
                ends.append(vector)
                away = self.squares[here] - 2 * self.inner(here, vector) + self.squares[far]
            order[start:end] = here[np.argsort(self.inner(here, ends[1] - ends[0]), kind="stable")]
            self.below.append((len(self.nodes), len(self.nodes) + 1))
            self.nodes += [(start, (start + end) // 2), ((start + end) // 2, end)]
        self.means, self.outer = np.array(means), np.array(outer)
        return order

    def search(self, places: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Improve ``best``, a heap of up to ``k`` pairs (score, -id), and return how many documents were scored."""
        factors = weights.astype(float)
        ball = self.means[:, places] @ factors + np.array(self.radius) * math.sqrt(factors @ factors)
        bounds = np.minimum(ball, self.outer[:, places] @ factors) * (1 + 1e-9) + 1  # rounding may not lose a document
        bounds = bounds.tolist()
        todo, scored = [(-bounds[0], 0)], 0
        while todo:
            bound, node = heapq.heappop(todo)
            if len(best) == k and -bound < best[0][0]:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(todo, (max(bound, -bounds[child]), child))
                continue
            start, end = self.nodes[node]
            low, high = np.searchsorted(self.key, np.stack([places, places + 1]) + node * self.n_places)
            entries, scores = ranges(low, high - low), np.zeros(end - start, np.int64)
            np.add.at(scores, self.row[entries] - start, self.value[entries] * np.repeat(weights, high - low))
            scored += end - start
            least = max(1, best[0][0]) if len(best) == k else 1
            for place in np.flatnonzero(scores >= least).tolist():
                found = int(scores[place]), -int(self.ids[start + place])
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return scored


def best_documents(
    counts: DataFrame, items: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, n_documents: int, n_terms: int, k: int
) -> DataFrame:
    """``(item_id, doc_id, score)``: the ``k`` best documents of each partition for each item ``(id, places, times)``."""
    shared = counts.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, sizes, places, times = (c.to_pylist() for c in batch.slice(start, BLOCK).columns)
                lengths = [len(p) // 4 for p in places]
                place, tf = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in (places, times))
                length = np.array([100 - 75 + 75 * n * n_documents // n_terms for n in sizes], np.int64)
                values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, lengths))
                block = Documents(np.array(ids, np.int64), np.r_[0, np.cumsum(lengths)], place, values, len(weights))
                for (_, item_places, item_times), heap in zip(items, best, strict=True):
                    block.search(item_places, item_times * weights[item_places], heap, k)
        found = [(item[0], -i, score) for item, heap in zip(items, best, strict=True) for score, i in heap]
        columns = list(zip(*found, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    # Documents without any term of the items can't score.
    some = counts.filter("id IS NOT NULL AND length(places) > 0")
    return some.mapInArrow(run, "item_id long, doc_id long, score long")


def searched_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The search for queries ``(id, text)`` whose texts the driver and each task can hold."""
    rows = sorted((r["id"], terms_of(r["text"].encode("utf-8", "surrogatepass"))) for r in queries.collect())
    places = {t: n for n, t in enumerate(sorted({t for _, terms in rows for t in terms}))}
    counts = materialized(docs.sparkSession, term_counts(docs, places), "term-counts")
    n_documents, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = holders(counts, len(places)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    items = [(i, *np.unique(np.array([places[t] for t in terms], np.int64), return_counts=True)) for i, terms in rows if terms]
    return best_documents(counts, items, weights, n_documents, max(1, n_terms), k)


def search(
    df: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
    query_text_col: str = "text", k: int = 10,
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents with the highest scores above 0 for each query text.

    A term counts for more the fewer documents hold it, and in a document the more often it occurs there and the
    shorter the document is. Equal scores go by ascending document id. Null texts
    have no terms. Documents with a null id count in the statistics, but aren't
    found; queries with a null id have no result. Repeated documents are documents
    of their own; of several queries with one id, the first text in order counts. Other
    columns don't matter, whatever their names. Queries are searched in blocks of about 256 KB of text, as the bounds of a block's nodes take memory for each term.
    """
    docs = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    asked = queries.select(F.col(f"`{query_id_col}`").cast("long").alias("id"), F.col(f"`{query_text_col}`").cast("string").alias("text"))
    asked = asked.filter("id IS NOT NULL AND text IS NOT NULL").groupBy("id").agg(F.min("text").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = searched_block(docs, asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == 0), k)
    for b in range(1, blocks):
        found = found.unionByName(searched_block(docs, asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
