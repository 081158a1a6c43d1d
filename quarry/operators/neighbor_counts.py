"""How many points lie close to each point, without listing the pairs.

Points on one spot are counted together. Space is cut into small cells, and a cell that
lies wholly within the radius of a spot counts by its total. Only cells that
the circle crosses are looked into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.grid_join import HOT_ROWS, salted
from quarry.session import materialized

FINE = 4  # small cells along a radius


def neighbor_counts(points: DataFrame, keys: Sequence[str], radius: float, hot_rows: int = HOT_ROWS) -> DataFrame:
    """``keys`` and ``neighbors``: how many other points lie closer than ``radius`` to each point.

    ``points`` has ``keys`` and double columns ``x`` and ``y``. Points with a coordinate that is no
    finite number are left out.
    """
    spark = points.sparkSession
    located = points.where((F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))).select(*keys, "x", "y")
    small = radius / FINE
    spots = located.groupBy("x", "y").agg(F.count("*").alias("n"))
    spots = spots.withColumn("sx", F.floor(F.col("x") / small)).withColumn("sy", F.floor(F.col("y") / small))
    spots = materialized(spark, spots, "spots")
    cells = spots.groupBy("sx", "sy").agg(
        F.sum("n").alias("total"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    )

    def large(c: str):
        return F.floor(F.col(c) / FINE)

    # Each small cell is copied to the 3 x 3 large ones around its own, so it meets every spot within the radius once.
    around = cells.withColumn("cx", F.explode(F.sequence(large("sx") - 1, large("sx") + 1)))
    around = around.withColumn("cy", F.explode(F.sequence(large("sy") - 1, large("sy") + 1)))
    own = spots.select("x", "y", large("sx").alias("cx"), large("sy").alias("cy"))
    left, right = salted(own, around, ["cx", "cy"], ["x", "y"], hot_rows)
    gap = [F.greatest(F.col(f"{c}0") - F.col(c), F.col(c) - F.col(f"{c}1"), F.lit(0.0)) for c in "xy"]
    reach = [F.greatest(F.abs(F.col(c) - F.col(f"{c}0")), F.abs(F.col(c) - F.col(f"{c}1"))) for c in "xy"]
    met = left.join(right, ["cx", "cy", "__salt"]).select("x", "y", "sx", "sy", "total", F.hypot(*gap).alias("least"), F.hypot(*reach).alias("most"))
    met = met.where(F.col("least") <= radius * (1 + 1e-12))
    whole = F.col("most") < radius * (1 - 1e-12)  # rounding can't matter
    crossed = met.where(~whole).select(F.col("x").alias("px"), F.col("y").alias("py"), "sx", "sy")
    left, right = salted(crossed, spots, ["sx", "sy"], ["px", "py"], hot_rows)
    near = left.join(right, ["sx", "sy", "__salt"]).where(F.hypot(F.col("px") - F.col("x"), F.col("py") - F.col("y")) < radius)
    parts = met.where(whole).select("x", "y", "total").unionByName(near.select(F.col("px").alias("x"), F.col("py").alias("y"), F.col("n").alias("total")))
    counts = parts.groupBy("x", "y").agg((F.sum("total") - 1).alias("neighbors"))  # less the point itself
    return located.join(counts, ["x", "y"]).select(*keys, "neighbors")
