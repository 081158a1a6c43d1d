"""Exact top-k search by inner product with a pivot-distance index.

Vectors are whole numbers. An extra coordinate gives all of them the same
length, and then a larger inner product with a query means a smaller distance
to it. The index keys each vector by its nearest pivot and its distance from that,
sorted, and cuts each pivot's vectors into rings of distance. By the
triangle inequality no vector of a ring is nearer to a query than the query's
own distance from the pivot allows.

A search first compares each query with the ring it would lie in itself. The
k-th best score found there bounds what is still needed, and the search goes on
only to the rings that can beat it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialized

PIVOTS = 32
RINGS = 16
SLICE = 1024
QUERIES = 256


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, factor: float = 256.0) -> DataFrame:
    """``(id, vector)`` with every component x as floor(factor * x), packed as doubles; without null or non-finite ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [(i, np.floor(factor * np.array(v, np.float64))) for i, v in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            kept = [(i, v.tobytes()) for i, v in kept if np.isfinite(v).all()]
            columns = [i for i, _ in kept], [v for _, v in kept]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary())], names=["id", "vector"])

    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    usable = rows.filter("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return usable.mapInArrow(run, "id long, vector binary")


def matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """The vectors as rows; shorter ones go on with zeros."""
    if all(len(v) == 8 * width for v in vectors):
        return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), width)
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in vectors), np.float64).reshape(len(vectors), width)


class Pivots:
    """Pivots in the space in which all vectors have squared length ``square``."""

    def __init__(self, vectors: list[bytes], width: int, square: float) -> None:
        self.width, self.square = width, square
        self.at = matrix(vectors, width)
        self.rest = np.sqrt(square - (self.at**2).sum(axis=1))

    def distances(self, rows: np.ndarray, indexed: bool) -> np.ndarray:
        """From each row to each pivot; queries have zero as their extra coordinate."""
        squares = (rows**2).sum(axis=1)
        inner = rows @ self.at.T
        if indexed:
            return np.sqrt(np.maximum(2 * self.square - 2 * (inner + np.sqrt(np.maximum(self.square - squares, 0))[:, None] * self.rest), 0))
        return np.sqrt(np.maximum(squares[:, None] + self.square - 2 * inner, 0))

    def keys(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest pivot, distance from it, and cell: the pivot's ring for that distance."""
        distance = self.distances(rows, indexed=True)
        pivot = distance.argmin(axis=1)
        nearest = distance[np.arange(len(rows)), pivot]
        ring = np.minimum(nearest / (2 * np.sqrt(self.square) + 1e-9) * RINGS * 2, RINGS - 1).astype(np.int64)
        return pivot, nearest, pivot * RINGS + ring


def indexed(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """The index: slices of vectors sorted by cell and distance, with ``cell``, ``low``, ``high``, ``ids`` and ``vectors``."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, distance, cell = pivots.keys(matrix(batch.column(1).to_pylist(), pivots.width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], names=["id", "vector", "cell", "distance"])

    keyed = vectors.mapInArrow(key, "id long, vector binary, cell long, distance double")
    return packed(keyed.repartitionByRange("cell", "distance", "id").sortWithinPartitions("cell", "distance", "id"), SLICE, pivots.width)


def packed(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Up to ``size`` consecutive rows ``(id, vector, cell, distance)`` of one cell in one row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cell, distance = (batch.column(k).to_numpy() for k in (0, 2, 3))
            vectors, out = batch.column(1).to_pylist(), []
            edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
            for a, b in zip(edges, edges[1:], strict=False):
                for k in range(a, b, size):
                    e = min(k + size, b)
                    out.append((int(cell[k]), float(distance[k:e].min()), float(distance[k:e].max()), ids[k:e].tobytes(), matrix(vectors[k:e], width).tobytes()))
            columns = list(zip(*out, strict=True)) or [()] * 5
            types = pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["cell", "low", "high", "ids", "vectors"])

    return rows.mapInArrow(run, "cell long, low double, high double, ids binary, vectors binary")


def visits(queries: DataFrame, pivots: Pivots, cells: dict[int, tuple[float, float]], home: bool) -> DataFrame:
    """Each query once for every cell it has to visit: its own, or all others that may hold a score of ``least`` or more."""
    names = np.array(sorted(cells), np.int64)
    low, high = (np.array([cells[c][k] for c in names.tolist()]) for k in (0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                some = batch.slice(k, 1024)
                rows = matrix(some.column(1).to_pylist(), pivots.width)
                own = names[None, :] == pivots.keys(rows)[2][:, None]
                if not home:
                    away = pivots.distances(rows, indexed=False)[:, names // RINGS]
                    gap = np.maximum(np.maximum(low - away, away - high) - 1e-6, 0)
                    best = ((rows**2).sum(axis=1)[:, None] + pivots.square - gap**2) / 2
                    own = ~own & (best + 1e-3 >= some.column(2).to_numpy()[:, None])
                query, cell = np.nonzero(own)
                took = some.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([took.column(0), took.column(1), pa.array(names[cell]), took.column(2)], names=["id", "vector", "cell", "distance"])

    return queries.select("id", "vector", "least").mapInArrow(run, "id long, vector binary, cell long, distance double")


def compared(index: DataFrame, visiting: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best of each slice for each query that visits it, queries in blocks: ``(query_id, vec_id, score)``."""
    blocks = packed(visiting.repartition("cell").sortWithinPartitions("cell"), QUERIES, width)
    pairs = index.join(blocks.select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, vectors, query_ids, queries = (batch.column(c)[row].as_py() for c in range(4))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                scores = np.frombuffer(queries).reshape(-1, width) @ np.frombuffer(vectors).reshape(-1, width).T
                scores[query_ids[:, None] == ids] = -np.inf
                order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :k]
                best = np.take_along_axis(scores, order, axis=1)
                found = np.isfinite(best)
                columns = np.repeat(query_ids, found.sum(axis=1)), ids[order][found], best[found].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.select("ids", "vectors", "query_ids", "queries").mapInArrow(run, "query_id long, vec_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(df: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each row that ``is_query`` selects.

    ``is_query`` is a condition on ``id``. Components are whole numbers,
    floor(256 * x). A query isn't its own candidate; ties go to the smaller id.
    Rows with a null id, a null vector or a null or non-finite component take no
    part. Repeated rows count once. Shorter vectors go on with zeros. Of equal
    vectors only the ``k + 1`` smallest ids can be in a result, so only these are
    indexed.
    """
    spark = df.sparkSession
    vectors = materialized(spark, whole_vectors(df, id_col, vector_col).distinct(), "topk-vectors")
    equal = Window.partitionBy("vector").orderBy("id")
    candidates = materialized(
        spark, vectors.withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= k + 1).drop("place"), "topk-candidates"
    )
    width = (vectors.agg(F.max(F.length("vector"))).first()[0] or 8) // 8

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = max(((np.frombuffer(v) ** 2).sum() for v in batch.column(0).to_pylist()), default=0.0)
            yield pa.RecordBatch.from_arrays([pa.array([float(most)])], names=["square"])

    square = candidates.select("vector").mapInArrow(squares, "square double").agg(F.max("square")).first()[0] or 0.0
    sample = candidates.orderBy(F.xxhash64("vector"), "id").limit(PIVOTS).collect() or [{"vector": bytes(8 * width)}]
    pivots = Pivots([bytes(r["vector"]) for r in sample], width, square)
    index = materialized(spark, indexed(candidates, pivots), "topk-index")
    bounds = index.groupBy("cell").agg(F.min("low"), F.max("high")).collect()  # at most PIVOTS * RINGS rows
    cells = {r[0]: (r[1], r[2]) for r in bounds}
    queries = vectors.filter(is_query)
    first = compared(index, visits(queries.withColumn("least", F.lit(0.0)), pivots, cells, home=True), k, width)
    first = materialized(spark, ranked(first, k), "topk-nearest-ring")
    least = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    bounded = queries.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    second = compared(index, visits(bounded, pivots, cells, home=False), k, width)
    return ranked(first.drop("rank").unionByName(second), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
