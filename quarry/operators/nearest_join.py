"""Nearest-neighbour join: the closest site of every point, however far away.

Sites are counted in a pyramid of grid cells. A cell with more than ``leaf_sites``
sites is cut into 8 x 8 smaller ones, again and again, so dense areas get small
cells and empty ones none. Points descend the pyramid twice, one level at a time. The first
time each point follows one cell, down to a site close by. The second time it keeps the
cells that can hold a closer site, judged by the bounding boxes of the sites inside.
Only sites in the last cells left are compared. Every step is an equi-join on a cell's
number that brings all smaller cells in one row, so points aren't copied for cells too far away.

Distances bound the search only through real coordinates, so a coordinate that
rounding puts into the neighbouring cell does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.grid_join import BROADCAST_BYTES, require_skew_join
from quarry.session import materialized

LEAF_SITES = 32
BITS = 3  # of each coordinate that a level reads: 8 x 8 cells
DEPTH = 48  # bits of each coordinate in all
NODE_BYTES = 80


def _finite(df: DataFrame) -> DataFrame:
    """Rows whose ``x`` and ``y`` are numbers; NULL, NaN and infinite ones go."""
    return df.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))


def _cell(level: int):
    """Number of the cell at ``level`` that holds a site, from its scaled coordinates ``__ix`` and ``__iy``."""
    drop = DEPTH - BITS * level
    return F.struct(F.shiftright("__ix", drop).alias("cx"), F.shiftright("__iy", drop).alias("cy"))


class SitePyramid:
    """Distinct site positions in cells of at most ``leaf_sites``, and the boxes of all cells above them.

    ``levels[k]`` has the cells of level k: ``parent``, ``cell``, their sites'
    bounding box and ``leaf``. ``sites`` names each position's last cell by ``level``
    and ``cell``.
    """

    def __init__(self, sites: DataFrame, keys: Sequence[str], leaf_sites: int = LEAF_SITES):
        spark = sites.sparkSession
        # Of sites on one spot only the first key can win.
        spots = _finite(sites).groupBy("x", "y").agg(F.min(F.struct(*keys)).alias("site"))
        spots = materialized(spark, spots, "site_spots")
        lo_x, lo_y, hi_x, hi_y, self.count = spots.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y"), F.count("*")).first()
        self.levels: list[DataFrame] = []
        self.sizes: list[int] = []
        self.sites = spots
        if not self.count:
            return
        # Halving first keeps the span finite for any coordinates.
        half = max(hi_x / 2 - lo_x / 2, hi_y / 2 - lo_y / 2) or 1.0

        def scaled(c: str, low: float):
            part = (F.col(c) / 2 - F.lit(low / 2)) / F.lit(half)
            return F.least((part * float(2**DEPTH)).cast("long"), F.lit(2**DEPTH - 1))

        left = spots.withColumn("__ix", scaled("x", lo_x)).withColumn("__iy", scaled("y", lo_y))
        placed = None
        for level in range(DEPTH // BITS + 1):
            here = left.withColumn("cell", _cell(level)).withColumn("parent", _cell(max(0, level - 1)))
            cells = here.groupBy("parent", "cell").agg(
                F.count("*").alias("n"), F.min("x").alias("x0"), F.min("y").alias("y0"), F.max("x").alias("x1"), F.max("y").alias("y1")
            )
            # Equal scaled coordinates can't be told apart any further.
            last = F.col("n") <= (leaf_sites if level < DEPTH // BITS else 2**62)
            cells = materialized(spark, cells.withColumn("leaf", last).drop("n"), f"site_cells_{level}")
            self.levels.append(cells)
            self.sizes.append(cells.count())
            marked = here.join(cells.select("cell", "leaf"), "cell")
            done = marked.where("leaf").select("x", "y", "site", F.lit(level).alias("level"), "cell")
            placed = done if placed is None else placed.unionByName(done)
            if not self.sizes[-1] or cells.where("NOT leaf").isEmpty():
                break
            left = materialized(spark, marked.where("NOT leaf").select("x", "y", "site", "__ix", "__iy"), f"sites_below_{level}")
        self.sites = materialized(spark, placed, "placed_sites")


def _gap(p: str, low: Column, high: Column) -> Column:
    return F.greatest(low - F.col(p), F.col(p) - high, F.lit(0.0))


def _reach(p: str, low: Column, high: Column) -> Column:
    return F.greatest(F.abs(F.col(p) - low), F.abs(F.col(p) - high))


def _least(c: Column) -> Column:
    """Distance below which the cell ``c`` has no site."""
    return F.hypot(_gap("x", c["x0"], c["x1"]), _gap("y", c["y0"], c["y1"]))


def _most(c: Column) -> Column:
    """Distance within which the cell ``c`` surely has a site."""
    return F.hypot(_reach("x", c["x0"], c["x1"]), _reach("y", c["y0"], c["y1"]))


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    point_keys: Sequence[str],
    site_keys: Sequence[str],
    leaf_sites: int = LEAF_SITES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """``point_keys``, ``site_keys`` and ``distance``: the nearest site of each point.

    Both inputs have their keys and double columns ``x`` and ``y``; the names of the
    keys differ, and ``point_keys`` are unique. Of several sites at the smallest distance
    the one with the lowest keys wins. Points and sites with a coordinate that is
    no finite number take no part. Without sites there are no rows.
    """
    spark = points.sparkSession
    pyramid = SitePyramid(sites, site_keys, leaf_sites)
    if not pyramid.count:
        fields = [points.schema[k] for k in point_keys] + [sites.schema[k] for k in site_keys]
        return spark.createDataFrame([], T.StructType([*fields, T.StructField("distance", T.DoubleType())]))

    def side(df: DataFrame, rows: int) -> DataFrame:
        if rows * NODE_BYTES <= broadcast_bytes:
            return F.broadcast(df)
        require_skew_join(spark)
        return df

    # The top cell is number 0, 0. As part of each row, not a constant, it leaves Spark an equi-join.
    zero = (F.col("x") * 0).cast("long")
    start = zero.cast("int").alias("level"), F.struct(zero.alias("cx"), zero.alias("cy")).alias("cell")
    box = F.struct("cell", "x0", "y0", "x1", "y1")
    below = [  # up to 64 smaller cells for each cell that isn't a last one
        side(cells.groupBy(F.lit(level).alias("level"), "parent").agg(F.collect_list(box).alias("inner")).withColumnRenamed("parent", "cell"), size)
        for level, (cells, size) in enumerate(zip(pyramid.levels[1:], pyramid.sizes[1:], strict=True))
    ]
    spots = pyramid.sites.groupBy("level", "cell").agg(F.collect_list(F.struct("x", "y", "site")).alias("spots"))  # up to leaf_sites
    spots = side(spots, pyramid.count)

    def away(s: Column) -> Column:
        return F.hypot(F.col("x") - s["x"], F.col("y") - s["y"])

    # One way down for each point ends at a site close by, whose distance bounds the search.
    near = _finite(points).select(*point_keys, "x", "y", *start)
    for level, inner in enumerate(below):
        closest = F.array_min(F.transform("inner", lambda c: F.struct(_most(c).alias("most"), c["cell"].alias("cell"))))["cell"]
        deeper = F.when(F.col("inner").isNotNull(), level + 1).otherwise(F.col("level")).alias("level")
        near = near.join(inner, ["level", "cell"], "left").select(*point_keys, "x", "y", deeper, F.coalesce(closest, "cell").alias("cell"))
    near = near.join(spots, ["level", "cell"]).select(*point_keys, "x", "y", F.array_min(F.transform("spots", away)).alias("within"))
    reached = materialized(spark, near, "nearest_bounds").select(*point_keys, "x", "y", "within", *start)
    for level, inner in enumerate(below):
        close = F.filter("inner", lambda c: _least(c) <= F.col("within") * (1 + 1e-12))
        deeper = F.lit(level + 1).alias("level")
        cells = F.transform(close, lambda c: F.struct(deeper, c["cell"].alias("cell")))
        cells = F.coalesce(cells, F.array(F.struct("level", "cell")))
        reached = reached.join(inner, ["level", "cell"], "left").select(*point_keys, "x", "y", "within", F.inline(cells))
    best = F.array_min(F.transform("spots", lambda s: F.struct(away(s).alias("distance"), s["site"].alias("site"))))
    best = reached.join(spots, ["level", "cell"]).select(*point_keys, best.alias("b")).groupBy(*point_keys).agg(F.min("b").alias("b"))
    return best.select(*point_keys, *[F.col(f"b.site.{k}").alias(k) for k in site_keys], F.col("b.distance").alias("distance"))
