"""Pairs of polygons that cover a common position, touching ones included.

Two polygons have a position in common if their edges meet, or else if one lies in the
other. Edges are joined on grid cells and tested for meeting. If none meet, each
ring lies wholly inside or outside the other polygon, so one vertex of each
ring decides.

An edge belongs to the grid level that suits its length. It is compared with edges of its own
level and with shorter ones, in the cells of its own level, so a long edge doesn't
fill thousands of cells and short edges don't meet all others in a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.geometry import ring_edges
from quarry.operators.grid_join import HOT_ROWS, contains_join, grid_level, salted
from quarry.session import materialized

CELLS = 9  # that an edge may cover at its own level


def _levelled_edges(polygons: DataFrame, key: str, rings: str) -> DataFrame:
    """One row for each edge with its bounding box. A lone vertex is an edge without length."""
    lone = F.size(F.flatten(rings)) == 1
    edges = polygons.select(F.col(key).alias("key"), lone.alias("lone"), F.explode(ring_edges(F.col(rings))).alias("e")).select("key", "lone", "e.*")
    return edges.where("lone OR x1 != x2 OR y1 != y2").select(
        "key", "x1", "y1", "x2", "y2", F.least("x1", "x2").alias("__minx"), F.least("y1", "y2").alias("__miny"),
        F.greatest("x1", "x2").alias("__maxx"), F.greatest("y1", "y2").alias("__maxy"),
    )


def _in_cells(edges: DataFrame, size: float) -> DataFrame:
    """A row for each cell of side ``size`` * 2^``at`` that an edge's box touches."""
    side = F.lit(size) * F.pow(F.lit(2.0), F.col("at"))

    def cells(low: str, high: str):
        return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))

    return edges.withColumn("cx", cells("__minx", "__maxx")).withColumn("cy", cells("__miny", "__maxy"))


def _turn(a: str, b: str, p: str):
    """On which side of the line from ``a`` to ``b`` the point ``p`` lies: -1, 0 or 1."""
    (ax, ay), (bx, by), (px, py) = ((F.col(f"{q[0]}x{q[1]}"), F.col(f"{q[0]}y{q[1]}")) for q in (a, b, p))
    return F.signum((bx - ax) * (py - ay) - (px - ax) * (by - ay))


def _edges_meet():
    """Whether edges l and r have a position in common: their boxes overlap, and each line has the other edge's ends not both on one side."""
    boxes = [F.greatest(f"l{c}1", f"l{c}2") >= F.least(f"r{c}1", f"r{c}2") for c in "xy"]
    boxes += [F.greatest(f"r{c}1", f"r{c}2") >= F.least(f"l{c}1", f"l{c}2") for c in "xy"]
    apart = [_turn("l1", "l2", "r1") * _turn("l1", "l2", "r2") <= 0, _turn("r1", "r2", "l1") * _turn("r1", "r2", "l2") <= 0]
    return boxes[0] & boxes[1] & boxes[2] & boxes[3] & apart[0] & apart[1]


def overlapping_pairs(polygons: DataFrame, key: str, rings: str = "rings", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``(a, b)`` with a < b: each pair of different ``key`` values whose geometries cover a common position.

    A geometry covers its inside by the even-odd rule over all rings, and its edges. A ring
    of one vertex covers that position. ``key`` values are unique.
    """
    spark = polygons.sparkSession
    stored = materialized(spark, polygons.select(F.col(key).alias("key"), F.col(rings).alias("rings")), "overlap_polygons")
    edges = _levelled_edges(stored, "key", "rings")
    longer = F.greatest(F.col("__maxx") - F.col("__minx"), F.col("__maxy") - F.col("__miny"))
    size = edges.agg(F.percentile_approx(longer, 0.5, 1000)).first()[0] or 1.0
    edges = materialized(spark, edges.withColumn("level", grid_level(size, CELLS)), "overlap_edges")
    levels = sorted(r["level"] for r in edges.select("level").distinct().collect())  # a few dozen at most

    def named(df: DataFrame, side: str) -> DataFrame:
        return df.select("at", "cx", "cy", *[F.col(c).alias(f"{side}{c}") for c in ("key", "x1", "y1", "x2", "y2")])

    own = named(_in_cells(edges.withColumn("at", F.col("level")), size), "l")
    higher = F.filter(F.array(*[F.lit(x) for x in levels]).cast("array<int>"), lambda x: x >= F.col("level"))
    shorter = named(_in_cells(edges.withColumn("at", F.explode(higher)), size), "r")
    cell = ["at", "cx", "cy"]
    left, right = salted(own, shorter, cell, ["lkey", "lx1", "ly1", "lx2", "ly2"], hot_rows)
    meeting = left.join(right, [*cell, "__salt"]).where((F.col("lkey") != F.col("rkey")) & _edges_meet()).select("lkey", "rkey")

    corners = stored.select(F.col("key").alias("rkey"), F.posexplode("rings").alias("ring", "r")).select(
        "rkey", "ring", F.get("r", F.lit(0))["x"].alias("x"), F.get("r", F.lit(0))["y"].alias("y")
    )
    within = contains_join(stored.withColumnRenamed("key", "lkey"), corners, ["lkey"], ["rkey", "ring"])
    pairs = meeting.unionByName(within.where("lkey != rkey").select("lkey", "rkey"))
    return pairs.select(F.least("lkey", "rkey").alias("a"), F.greatest("lkey", "rkey").alias("b")).distinct()
