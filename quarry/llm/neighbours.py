"""Approximate nearest neighbours by Euclidean distance, with a vantage-point tree for each shard.

A vantage-point tree splits vectors by their distance from one of them. The triangle
inequality says how near any vector of either half can be to a query, and a half that can't
beat the neighbours found so far is left out. In many dimensions distances are much
alike and this rule leaves out little, so ``factor`` relaxes it: a half is left out once
``factor`` times the least possible distance exceeds the radius. Factor 1 searches exactly. By
default the factor is measured: it is as large as the distances between near neighbours of a sample allow.

One small tree, built from a bounded sample, divides the space into regions. Every vector is
stored in its region, in shards of bounded size with a tree each. A query first searches
its own region; the distance of the k-th neighbour found there tells which other regions to search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.topk import matrix, packed
from quarry.session import materialized

DEPTH = 5  # 32 regions
SAMPLE = 4096
SHARD = 2048
LEAF = 256
SHARDS_TOGETHER = 16  # shards of a region that share a copy of the queries
SLACK = 1e-9  # for rounding, as vectors may be long


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` with the components as doubles; without null, zero and non-finite vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((i, np.array(v, np.float64)) for i, v in zip(*(c.to_pylist() for c in batch.columns), strict=True))
            kept = [(i, v.tobytes()) for i, v in rows if v.any() and np.isfinite(v).all()]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.int64()), pa.array([v for _, v in kept], pa.binary())], names=["id", "vector"])

    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    return rows.filter("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").mapInArrow(run, "id long, vector binary")


def lowest_ids(vectors: DataFrame, most: int) -> DataFrame:
    """Of each set of equal vectors the rows with the ``most`` lowest ids; large sets are first reduced in parts."""
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    for keys in (["vector", part], ["vector"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
        vectors = vectors.withColumn("place", place).filter(F.col("place") <= most).drop("place")
    return vectors


def squared(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, up to rounding."""
    return np.maximum((rows**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * rows @ others.T, 0)


@dataclass
class Regions:
    """The upper tree: ``2**depth - 1`` vantage points, heap-ordered, and the distance at which each one divides."""

    at: np.ndarray
    cut: np.ndarray
    depth: int = DEPTH

    @staticmethod
    def of(sample: np.ndarray, depth: int = DEPTH) -> Regions:
        inner = 2**depth - 1
        at, cut, members = np.zeros((inner, sample.shape[1])), np.zeros(inner), [sample]
        for node in range(inner):
            rows = members[node]
            if len(rows):
                at[node] = rows[0]
                away = np.sqrt(squared(rows, rows[:1])[:, 0])
                cut[node] = np.median(away)
                members += [rows[away <= cut[node]], rows[away > cut[node]]]
            else:
                members += [rows, rows]
        return Regions(at, cut, depth)

    def within(self, rows: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """Whether each region can hold vectors nearer to each row than its ``reach``; with reach 0 the row's own region."""
        away = np.sqrt(squared(rows, self.at)) - self.cut
        open_ = np.ones((len(rows), 1), bool)
        for level in range(self.depth):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            inside = np.where(reach[:, None] > 0, away[:, nodes] <= reach[:, None], away[:, nodes] <= 0)
            outside = np.where(reach[:, None] > 0, -away[:, nodes] <= reach[:, None], away[:, nodes] > 0)
            open_ = np.stack([open_ & inside, open_ & outside], axis=2).reshape(len(rows), -1)
        return open_


def measured_factor(sample: np.ndarray, k: int, kept: float = 0.98) -> float:
    """How far the rule can be relaxed so that a share ``kept`` of near neighbours passes a test that it could fail.

    Seen from a vantage point, a query and its neighbour lie apart by some share of the
    distance between them. A factor up to one over that share loses no such neighbour.
    """
    queries, vantage = sample[:256], sample[-64:]
    between = np.sqrt(squared(queries, sample))
    near = np.argsort(between, axis=1)[:, 1 : k + 1]
    apart = np.take_along_axis(between, near, axis=1)
    away, away_near = np.sqrt(squared(queries, vantage)), np.sqrt(squared(sample, vantage))[near]
    far_enough = apart > 1e-6
    shares = (np.abs(away_near - away[:, None]) / np.maximum(apart, 1e-6)[:, :, None])[far_enough]
    return max(1.0, 1 / max(1e-3, float(np.quantile(shares, kept)))) if shares.size else 1.0


def halves(start: int, end: int) -> int:
    """Where the outer half of a node begins. The node's vantage point is its first row."""
    return start + 1 + (end - start) // 2


def grown(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A vantage-point tree: ids and rows in tree order, and for each vantage point the least and greatest distance in both halves."""
    order, bounds, todo = np.lexsort((ids,)), np.zeros((len(ids), 4)), [(0, len(ids))]
    while todo:
        start, end = todo.pop()
        if end - start <= LEAF:
            continue
        here = order[start:end]
        centre = rows[here].mean(axis=0, keepdims=True)
        far = int(squared(rows[here], centre)[:, 0].argmax())
        here[[0, far]] = here[[far, 0]]
        away = np.sqrt(squared(rows[here[1:]], rows[here[:1]])[:, 0])
        nearest = np.argsort(away, kind="stable")
        order[start + 1 : end] = here[1:][nearest]
        away, middle = away[nearest], halves(start, end)
        inner, outer = away[: middle - start - 1], away[middle - start - 1 :]
        bounds[start] = inner[0], inner[-1], outer[0], outer[-1]
        todo += [(start + 1, middle), (middle, end)]
    return ids[order], rows[order], bounds


@dataclass
class Search:
    """The ``k`` nearest rows of one tree for each query of a block."""

    ids: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray
    query_ids: np.ndarray
    queries: np.ndarray
    radius: np.ndarray  # a neighbour farther away isn't needed
    k: int
    factor: float
    compared: int = 0
    best: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.best = np.full((len(self.queries), self.k), np.inf)
        self.found = np.full((len(self.queries), self.k), np.iinfo(np.int64).max)
        self.visit(0, len(self.ids), np.arange(len(self.queries)))

    def reach(self, who: np.ndarray) -> np.ndarray:
        return np.minimum(self.radius[who], self.best[who, -1])

    def compare(self, start: int, end: int, who: np.ndarray) -> None:
        """Measure rows ``start`` to ``end``: all roughly, then the ones that may count component by component."""
        self.compared += (end - start) * len(who)
        rough = squared(self.queries[who], self.rows[start:end])
        rough[self.query_ids[who][:, None] == self.ids[start:end]] = np.inf
        limit = self.reach(who) ** 2
        if end - start > self.k:
            limit = np.minimum(limit, np.partition(rough, self.k - 1, axis=1)[:, self.k - 1])
        scale = (self.queries[who] ** 2).sum(axis=1) + (self.rows[start:end] ** 2).sum(axis=1).max()
        query, row = np.nonzero((rough <= (limit + SLACK * scale)[:, None]) & np.isfinite(rough))
        if not len(query):
            return
        hit, query_row = np.unique(query, return_inverse=True)
        exact = np.full((len(hit), end - start), np.inf)
        exact[query_row, row] = np.sqrt(((self.queries[who[query]] - self.rows[start + row]) ** 2).sum(axis=1))
        who = who[hit]
        away = np.concatenate([self.best[who], exact], axis=1)
        names = np.concatenate([self.found[who], np.broadcast_to(self.ids[start:end], exact.shape)], axis=1)
        order = np.lexsort((names, away))[:, : self.k]
        self.best[who], self.found[who] = np.take_along_axis(away, order, 1), np.take_along_axis(names, order, 1)

    def visit(self, start: int, end: int, who: np.ndarray) -> None:
        """Search a node for the queries ``who``: the half that is nearer to a query first."""
        if not len(who) or start == end:
            return
        if end - start <= LEAF:
            return self.compare(start, end, who)
        self.compare(start, start + 1, who)
        middle = halves(start, end)
        away = np.sqrt(squared(self.queries[who], self.rows[start : start + 1])[:, 0])
        low, high, low_out, high_out = self.bounds[start]
        gaps = np.maximum(np.maximum(low - away, away - high), 0), np.maximum(np.maximum(low_out - away, away - high_out), 0)
        sides, inner_first = ((start + 1, middle), (middle, end)), gaps[0] <= gaps[1]
        for side, chosen in ((0, inner_first), (1, ~inner_first), (1, inner_first), (0, ~inner_first)):
            near = self.factor * gaps[side] <= self.reach(who) * (1 + SLACK) + SLACK
            self.visit(*sides[side], who[chosen & near])


def indexed(vectors: DataFrame, regions: Regions) -> DataFrame:
    """Shards ``(region, ids, rows, bounds)``: up to ``SHARD`` vectors of one region in tree order."""
    width = regions.at.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(1).to_pylist(), width)
                region = regions.within(rows, np.zeros(len(rows))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region)], names=["id", "vector", "region"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region, ids, vectors = batch.column(2).to_numpy(), batch.column(0).to_numpy(), batch.column(1).to_pylist()
            edges = [0, *(np.flatnonzero(region[1:] != region[:-1]) + 1).tolist(), len(region)]
            cuts = [(k, min(k + SHARD, b)) for a, b in zip(edges, edges[1:], strict=False) for k in range(a, b, SHARD)]
            trees = [(int(region[a]), *(x.tobytes() for x in grown(ids[a:b], matrix(vectors[a:b], width)))) for a, b in cuts]
            columns = list(zip(*trees, strict=True)) or [()] * 4
            types = pa.int64(), pa.binary(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["region", "ids", "rows", "bounds"])

    placed = vectors.mapInArrow(place, "id long, vector binary, region long").withColumn("turn", F.xxhash64("id"))
    dealt = placed.repartitionByRange("region", "turn").sortWithinPartitions("region", "turn").drop("turn")
    return dealt.mapInArrow(grow, "region long, ids binary, rows binary, bounds binary")


def searched(index: DataFrame, parts: dict[int, int], queries: DataFrame, regions: Regions, k: int, factor: float, home: bool) -> DataFrame:
    """``(query_id, vec_id, score)``: up to ``k`` neighbours from each shard of a query's own region, or of the others within its radius.

    ``queries`` has ``id``, ``vector`` and ``radius``. Each query is copied once for
    each part of a region, and ``parts`` says how many these are.
    """
    width = regions.at.shape[1]
    part_numbers = np.array([(r, p) for r, n in sorted(parts.items()) for p in range(n)], np.int64).reshape(-1, 2)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                rows, radius = matrix(some.column(1).to_pylist(), width), some.column(2).to_numpy()
                open_ = regions.within(rows, np.zeros(len(rows)))
                if not home:
                    open_ = ~open_ & regions.within(rows, np.maximum(radius / factor, SLACK) * (1 + SLACK))
                query, part = np.nonzero(open_[:, part_numbers[:, 0]])
                took = some.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([took.column(0), took.column(1), pa.array(part), took.column(2)], names=["id", "vector", "cell", "distance"])

    routed = queries.select("id", "vector", "radius").mapInArrow(route, "id long, vector binary, cell long, distance double")
    blocks = packed(routed.repartition("cell").sortWithinPartitions("cell", "distance"), 1024, width)
    first = {r: int(np.flatnonzero(part_numbers[:, 0] == r)[0]) for r in parts}
    places = queries.sparkSession.createDataFrame([(r, n, first[r]) for r, n in parts.items()], "region long, parts int, first int")
    shards = index.join(F.broadcast(places), "region").withColumn("cell", F.col("first") + F.pmod(F.xxhash64("ids"), F.col("parts")))
    pairs = shards.join(blocks.select("cell", "high", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, rows, bounds, query_ids, vectors, high = (batch.column(c)[row].as_py() for c in range(6))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                tree = ids, np.frombuffer(rows).reshape(-1, width), np.frombuffer(bounds).reshape(-1, 4)
                radius = np.full(len(query_ids), high)  # the block's largest: queries are in the order of their radius
                done = Search(*tree, query_ids, np.frombuffer(vectors).reshape(-1, width), radius, k, factor)
                query, place = np.nonzero(np.isfinite(done.best))
                columns = query_ids[query], done.found[query, place], done.best[query, place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.select("ids", "rows", "bounds", "query_ids", "queries", "high").mapInArrow(run, "query_id long, vec_id long, score double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(
    df: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, factor: float | None = None
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` nearest vectors of each row that ``is_query`` selects, nearest first.

    ``is_query`` is a condition on ``id``. ``score`` is the Euclidean distance in double
    precision. Ties go to the smaller id, and a query isn't its own neighbour. With ``factor`` 1 the
    result is exact; larger factors search less, and None takes ``measured_factor``. Rows with a null id, a null or zero vector, or a null
    or non-finite component take no part. Repeated rows count once. Shorter vectors go on
    with zeros. Of equal vectors only those with the ``k + 1`` lowest ids can be in a result, so only
    these are indexed. Other columns don't matter, whatever their names.
    """
    spark = df.sparkSession
    vectors = materialized(spark, usable_vectors(df, id_col, vector_col).distinct(), "neighbour-vectors")
    candidates = materialized(spark, lowest_ids(vectors, k + 1), "neighbour-candidates")
    width = (vectors.agg(F.max(F.length("vector"))).first()[0] or 8) // 8
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sampled = matrix([bytes(r["vector"]) for r in sample], width)
    regions, factor = Regions.of(sampled), factor or measured_factor(sampled, k)
    index = materialized(spark, indexed(candidates, regions), "neighbour-index")
    counts = index.groupBy("region").count().collect()  # a row for each region
    parts = {r["region"]: -(-r["count"] // SHARDS_TOGETHER) for r in counts}
    queries = vectors.filter(is_query)
    first = searched(index, parts, queries.withColumn("radius", F.lit(float("inf"))), regions, k, factor, home=True)
    first = materialized(spark, ranked(first, k), "neighbours-at-home")
    reach = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("radius"))
    bounded = queries.join(reach, "id", "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    second = searched(index, parts, bounded, regions, k, factor, home=False)
    return ranked(first.drop("rank").unionByName(second), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
