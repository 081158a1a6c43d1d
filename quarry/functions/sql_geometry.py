"""Spatial functions for SQL text: geometries from numbers and WKT, containment, distance, envelopes and grid cells.

A geometry is its rings, as elsewhere in the library; a point is one ring of one
position. ``register`` makes the functions callable in a session:

    st_point(x, y)                  a point
    st_geom_from_wkt(text)          a geometry, or NULL if the text isn't a valid POINT, POLYGON or MULTIPOLYGON
    st_contains(area, point)        strict containment; a point on an edge or in a hole is outside
    st_geom_distance(a, b)          planar distance of two points
    st_envelope(x0, y0, x1, y1)     a rectangle as one closed ring
    st_min_x(g) ... st_max_y(g)     limits of a geometry
    st_cells(g, size)               the grid cells that a geometry's box touches
    st_cells_around(point, size)    the 3 x 3 cells around a point
    st_pieces(area, size)           an area by grid cell: each cell with the edges that decide containment in it

SQL functions can't aggregate, so the envelope of a column is st_envelope(min(st_min_x(g)),
min(st_min_y(g)), max(st_max_x(g)), max(st_max_y(g))), which combines partial results on all nodes.
A condition on two geometries alone makes Spark compare all pairs of rows. Join on cells
as well, and only rows that share a cell are compared. An area's piece is an area to ``st_contains`` for
points of the piece's cell, and has few edges even where the whole area has thousands. Spark explodes no
SQL function's result directly; compute the cells in an inner query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.functions.geometry import POSITION

GEOMETRY = "ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>"
CELLS = "ARRAY<STRUCT<cx: BIGINT, cy: BIGINT>>"
PIECES = f"ARRAY<STRUCT<cell: STRUCT<cx: BIGINT, cy: BIGINT>, edges: {GEOMETRY}>>"

#: The text without coordinates: every ring is (P).
_FRAME = rf"""regexp_replace(regexp_replace(regexp_replace(upper(wkt), r'{POSITION}', 'P'), r'\s+', ''), r'(?<=P),P', '')"""
_RINGS = r"""
transform(regexp_extract_all(upper(wkt), r'\(([^()]*)\)', 1), ring -> transform(split(ring, ','), position ->
  named_struct('x', try_cast(get(split(trim(BOTH FROM regexp_replace(position, r'\s+', ' ')), ' '), 0) AS DOUBLE),
               'y', try_cast(get(split(trim(BOTH FROM regexp_replace(position, r'\s+', ' ')), ' '), 1) AS DOUBLE))))"""
#: Polygon rings have four positions or more and end where they start.
_VALID = """
forall(rings, ring -> forall(ring, p -> p.x IS NOT NULL AND p.y IS NOT NULL)
  AND (size(ring) = 1 OR size(ring) >= 4 AND element_at(ring, 1) = element_at(ring, -1)))"""
_EDGES = """
flatten(transform(area, ring -> transform(slice(ring, 1, size(ring) - 1), (p, k) ->
  named_struct('x1', p.x, 'y1', p.y, 'x2', get(ring, k + 1).x, 'y2', get(ring, k + 1).y))))"""

# Rings of two positions are single edges, and those above or below the point are left out first.
_NEAR = """
get(transform(array(get(get(point, 0), 0).y), py ->
  filter(area, ring -> size(ring) != 2 OR (ring[0].y >= py OR ring[1].y >= py) AND (ring[0].y <= py OR ring[1].y <= py))), 0)"""
# -1 once the point is known to lie on an edge, else the number of edges that a ray towards +x crosses.
_CROSSED = f"""
aggregate(transform({_EDGES.replace("area", _NEAR)}, e -> named_struct('e', e, 'p', get(get(point, 0), 0))), 0, (n, c) -> CASE
  WHEN n < 0 THEN n
  WHEN (c.e.x2 - c.e.x1) * (c.p.y - c.e.y1) = (c.p.x - c.e.x1) * (c.e.y2 - c.e.y1)
    AND c.p.x BETWEEN least(c.e.x1, c.e.x2) AND greatest(c.e.x1, c.e.x2)
    AND c.p.y BETWEEN least(c.e.y1, c.e.y2) AND greatest(c.e.y1, c.e.y2) THEN -1
  WHEN (c.e.y1 > c.p.y) != (c.e.y2 > c.p.y)
    AND ((c.e.x2 - c.e.x1) * (c.p.y - c.e.y1) - (c.p.x - c.e.x1) * (c.e.y2 - c.e.y1)) * (c.e.y2 - c.e.y1) > 0 THEN n + 1
  ELSE n END)"""


# Every edge as a ring of two positions, with the rows it reaches and its last column. A ray towards +x from a
# cell meets no other edges than those that reach the cell's row and end in its column or further on.
# Spark evaluates transform(array(v), name -> ...) with v computed once.
_PIECES = f"""
flatten(transform(array(transform({_EDGES}, e -> named_struct(
    'edge', array(named_struct('x', e.x1, 'y', e.y1), named_struct('x', e.x2, 'y', e.y2)), 'column', floor(greatest(e.x1, e.x2) / size),
    'first', floor(least(e.x1, e.x2) / size), 'low', floor(least(e.y1, e.y2) / size), 'high', floor(greatest(e.y1, e.y2) / size)))),
  edges -> flatten(transform(sequence(array_min(edges.low), array_max(edges.high)), cy ->
    coalesce(flatten(transform(array(filter(edges, e -> cy BETWEEN e.low AND e.high)), reached ->
      transform(sequence(array_min(reached.first), array_max(reached.column)), cx ->
        named_struct('cell', named_struct('cx', cx, 'cy', cy), 'edges', transform(filter(reached, e -> e.column >= cx), e -> e.edge))))), array())))))"""


def _limit(of: str, axis: str) -> str:
    return f"array_{of}(transform(flatten(g), p -> p.{axis}))"


def _cells(x0: str, x1: str, y0: str, y1: str) -> str:
    """Every cell from column ``x0`` to ``x1`` and row ``y0`` to ``y1``."""
    return f"""flatten(transform(sequence({x0}, {x1}), cx -> transform(sequence({y0}, {y1}), cy -> named_struct('cx', cx, 'cy', cy))))"""


def _cell(limit: str) -> str:
    return f"floor({limit} / size)"


FUNCTIONS = {
    "st_point(x DOUBLE, y DOUBLE)": (GEOMETRY, "array(array(named_struct('x', x, 'y', y)))"),
    "st_geom_from_wkt(wkt STRING)": (
        GEOMETRY,
        rf"""CASE WHEN upper(wkt) RLIKE r'^\s*(?:POINT|POLYGON|MULTIPOLYGON)\s*\('
        AND {_FRAME} RLIKE r'^(?:POINT\(P\)|POLYGON\(\(P\)(?:,\(P\))*+\)|MULTIPOLYGON\(\(\(P\)(?:,\(P\)|\),\(\(P\))*+\)\))$'
        THEN get(filter(array({_RINGS}), rings -> {_VALID} AND (upper(wkt) LIKE '%POINT%') = (size(flatten(rings)) = 1)), 0) END""",
    ),
    "st_contains(area " + GEOMETRY + ", point " + GEOMETRY + ")": ("BOOLEAN", f"{_CROSSED} % 2 = 1"),
    "st_geom_distance(a " + GEOMETRY + ", b " + GEOMETRY + ")": (
        "DOUBLE", "hypot(get(get(a, 0), 0).x - get(get(b, 0), 0).x, get(get(a, 0), 0).y - get(get(b, 0), 0).y)",
    ),
    "st_envelope(x0 DOUBLE, y0 DOUBLE, x1 DOUBLE, y1 DOUBLE)": (
        GEOMETRY,
        "CASE WHEN x0 IS NOT NULL THEN array(transform(array(array(x0, y0), array(x0, y1), array(x1, y1), array(x1, y0), array(x0, y0)),"
        " c -> named_struct('x', c[0], 'y', c[1]))) END",
    ),
    **{f"st_{of}_{axis}(g {GEOMETRY})": ("DOUBLE", _limit(of, axis)) for of in ("min", "max") for axis in "xy"},
    f"st_cells(g {GEOMETRY}, size DOUBLE)": (CELLS, _cells(*(_cell(_limit(of, axis)) for axis in "xy" for of in ("min", "max")))),
    f"st_pieces(area {GEOMETRY}, size DOUBLE)": (PIECES, _PIECES),
    f"st_cells_around(g {GEOMETRY}, size DOUBLE)": (
        CELLS, _cells(*(_cell(_limit("min", axis)) + shift for axis in "xy" for shift in (" - 1", " + 1"))),
    ),
}


def register(spark: SparkSession) -> None:
    """Make the functions callable from SQL text in this session."""
    for name, (kind, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} RETURNS {kind} RETURN {body}")
