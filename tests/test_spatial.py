"""Spatial parsing, predicates and grid joins on small hand-built rows."""

import math
import random
import struct

import pytest
from quarry.plans import spatial
from quarry.sources.points import decimal_points, scan_lines

RINGS = "array<array<struct<x:double,y:double>>>"


def zones_df(spark, rows):
    return spark.createDataFrame(rows, "zone_id bigint, zone_name string, wkt string")


def test_wkt_grammar(spark):
    rows = [
        (1, "square with hole", "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"),
        (2, "lower case, odd spacing", "  polygon((0 0,0 1 , 1 1,1 0,0 0))\n"),
        (3, "multi", "MULTIPOLYGON (((0 0, 0 1, 1 1, 0 0)), ((5 5, 5 6, 6 6, 6 5, 5 5), (5.2 5.2, 5.4 5.2, 5.4 5.4, 5.2 5.2)))"),
        (4, "point", "POINT (1.5 -2)"),
        (5, "empty", "POLYGON EMPTY"),
        (6, "truncated", "POLYGON ((0 0, 0 1, 1 1, 1 0"),
        (7, "unclosed ring", "POLYGON ((0 0, 0 1, 1 1, 1 0))"),
        (8, "stray letter", "POLYGON ((0 0, 0 1, 1x 1, 1 0, 0 0))"),
        (9, "null", None),
        (10, "too few positions", "POLYGON ((0 0, 1 1, 0 0))"),
        (11, "polygon keyword, multipolygon body", "POLYGON (((0 0, 0 1, 1 1, 0 0)))"),
        (12, "bare position after ring", "POLYGON ((0 0, 0 1, 1 1, 0 0), 5 5)"),
        (13, "two points", "POINT (1 2, 3 4)"),
        (14, "missing separator", "POLYGON ((0 0 0 1, 1 1, 1 0, 0 0))"),
    ]
    got = {r["zone_id"]: r for r in spatial.parse_zones(zones_df(spark, rows)).collect()}
    assert (got[1]["kind"], got[1]["polygons"], got[1]["vertices"], len(got[1]["rings"])) == ("POLYGON", 1, 10, 2)
    assert (got[2]["kind"], got[2]["vertices"]) == ("POLYGON", 5)
    assert (got[3]["kind"], got[3]["polygons"], got[3]["vertices"], len(got[3]["rings"])) == ("MULTIPOLYGON", 2, 13, 3)
    assert (got[4]["kind"], got[4]["polygons"], got[4]["vertices"]) == ("POINT", 0, 1)
    assert got[4]["rings"][0][0]["x"] == 1.5 and got[4]["rings"][0][0]["y"] == -2.0
    for bad in range(5, 15):
        r = got[bad]
        assert (r["kind"], r["rings"], r["polygons"], r["vertices"]) == (None, None, None, None), rows[bad - 1]


def _contains_py(rings, x, y):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            x1, y1 = ring[i]
            x2, y2 = ring[(i + 1) % n]
            cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return False
            if (y1 > y) != (y2 > y) and cross * (y2 - y1) > 0:
                inside = not inside
    return inside


def _ring_struct(ring):
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def _star(rnd, cx, cy, r, n):
    pts = []
    for i in range(n):
        a = 2 * math.pi * i / n
        rr = r * rnd.uniform(0.3, 1.0)
        pts.append((round(cx + rr * math.cos(a), 2), round(cy + rr * math.sin(a), 2)))
    return pts + [pts[0]]


def test_distance_join_diagonal_golden(spark):
    lines = spark.createDataFrame(
        [("testpoint.csv", i, f"{i}.1,{i + 100}.1") for i in range(1, 1001)], "file_name string, line_no bigint, line string"
    )
    pts = spatial.points_of(lines)
    assert spatial.point_pairs(pts).count() == 2998
    env = spatial.envelope_of(pts).first()
    assert (env["min_x"], env["min_y"], env["max_x"], env["max_y"]) == (1.1, 101.1, 1000.1, 1100.1)
    assert [(p["x"], p["y"]) for p in env["envelope"]] == [
        (1.1, 101.1), (1.1, 1100.1), (1000.1, 1100.1), (1000.1, 101.1), (1.1, 101.1)
    ]


def test_envelope_of_no_points_is_null(spark):
    empty = spark.createDataFrame([], "file_name string, line_no bigint, x double, y double")
    row = spatial.envelope_of(empty).first()
    assert row["min_x"] is None and row["envelope"] is None


def test_scan_and_decimal_cast(spark):
    rows = [
        ("f", 1, "1.5,2.5"), ("f", 2, ""), ("f", 3, " 12.5 , -3 "), ("f", 4, "7;8"), ("f", 5, "9,n/a"),
        ("f", 6, "10000,1"), ("f", 7, "9999.99,1,extra"), ("f", 8, "5,"), ("f", 9, '"4,5",6'), ("f", 10, "1e3,2"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    scanned = {r["line_no"]: (r["_c0"], r["_c1"]) for r in scan_lines(lines).collect()}
    assert 2 not in scanned
    assert scanned[3] == (" 12.5 ", " -3 ") and scanned[4] == ("7;8", None) and scanned[8] == ("5", None)
    assert scanned[9] == ("4,5", "6")
    cast = {r["line_no"]: (r["x"], r["y"]) for r in decimal_points(scan_lines(lines)).collect()}
    f = lambda v: None if v is None else float(v)
    assert (f(cast[1][0]), f(cast[1][1])) == (1.5, 2.5)
    assert (f(cast[3][0]), f(cast[3][1])) == (12.5, -3.0)
    assert cast[4] == (None, None) and cast[5][1] is None and cast[6][0] is None and cast[10][0] is None
    assert f(cast[7][0]) == 9999.99


def _shp(shape_type, records, declared_words=None, code=9994):
    """Build .shp bytes: records are (number, content bytes)."""
    body = b"".join(struct.pack(">ii", n, len(c) // 2) + c for n, c in records)
    total = 100 + len(body)
    header = struct.pack(">i", code) + b"\0" * 20 + struct.pack(">i", declared_words or total // 2)
    header += struct.pack("<ii", 1000, shape_type) + b"\0" * 64
    return header + body


def _polygon(parts):
    pts = [p for part in parts for p in part]
    offsets, k = [], 0
    for part in parts:
        offsets.append(k)
        k += len(part)
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    c = struct.pack("<i", 5) + struct.pack("<4d", min(xs), min(ys), max(xs), max(ys))
    c += struct.pack("<ii", len(parts), len(pts)) + struct.pack(f"<{len(parts)}i", *offsets)
    return c + b"".join(struct.pack("<2d", x, y) for x, y in pts)


def test_sql_over_named_views(spark, sf0001):
    out = spatial.sql_over_named_views(spark, sf0001, "SELECT COUNT(*) AS n, SUM(CASE WHEN st_distance(0, 0, 3, 4) = 5 THEN 1 ELSE 0 END) AS ok FROM zones")
    row = out.first()
    assert row["n"] == row["ok"] and row["n"] > 0


def test_keyword_must_be_whole(spark):
    rows = [(1, "x", "POLY GON ((0 0, 0 1, 1 1, 0 0))"), (2, "x", "POLYGON((0 0, 0 1, 1 1, 0 0))")]
    got = {r["zone_id"]: r["kind"] for r in spatial.parse_zones(zones_df(spark, rows)).collect()}
    assert got == {1: None, 2: "POLYGON"}


def _parse_wkt_reference(text):
    """Independent recursive-descent reading of the accepted WKT grammar: returns
    (kind, rings, polygons) or None."""
    import re

    if text is None:
        return None
    s = text.strip().upper()
    m = re.match(r"(MULTIPOLYGON|POLYGON|POINT)\s*(?=\()", s)
    if not m:
        return None
    kind, pos = m.group(1), m.end()
    number = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")

    def ws(i):
        while i < len(s) and s[i].isspace():
            i += 1
        return i

    def expect(i, ch):
        i = ws(i)
        if i >= len(s) or s[i] != ch:
            raise ValueError
        return i + 1

    def position(i):
        i = ws(i)
        a = number.match(s, i)
        if not a:
            raise ValueError
        j = a.end()
        if j >= len(s) or not s[j].isspace():
            raise ValueError
        b = number.match(s, ws(j))
        if not b:
            raise ValueError
        return (float(a.group()), float(b.group())), b.end()

    def ring(i):
        i = expect(i, "(")
        pts = []
        while True:
            p, i = position(i)
            pts.append(p)
            i = ws(i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            return pts, expect(i, ")")

    def polygon(i):
        i = expect(i, "(")
        rings = []
        while True:
            r, i = ring(i)
            rings.append(r)
            i = ws(i)
            if i < len(s) and s[i] == ",":
                i += 1
                continue
            return rings, expect(i, ")")

    try:
        if kind == "POINT":
            i = expect(pos, "(")
            p, i = position(i)
            i = expect(i, ")")
            rings, polys = [[p]], 0
        elif kind == "POLYGON":
            rings, i = polygon(pos)
            polys = 1
        else:
            i = expect(pos, "(")
            rings, polys = [], 0
            while True:
                r, i = polygon(i)
                rings += r
                polys += 1
                i = ws(i)
                if i < len(s) and s[i] == ",":
                    i += 1
                    continue
                i = expect(i, ")")
                break
        if ws(i) != len(s):
            return None
    except ValueError:
        return None
    if kind != "POINT" and any(len(r) < 4 or r[0] != r[-1] for r in rings):
        return None
    return kind, rings, polys


def test_parse_zone_wkt_matches_independent_parser(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        zones = spark.read.parquet(f"{folder}/zone_wkt.parquet")
        got = {r["zone_id"]: r for r in spatial.parse_zones(zones).collect()}
        for z in zones.collect():
            want = _parse_wkt_reference(z["wkt"])
            g = got[z["zone_id"]]
            if want is None:
                assert g["kind"] is None, z["wkt"][:80]
            else:
                kind, rings, polys = want
                assert (g["kind"], g["polygons"], g["vertices"]) == (kind, polys, sum(len(r) for r in rings))
                assert [[(p["x"], p["y"]) for p in r] for r in g["rings"]] == rings


def _inside_numpy(rings, xs, ys):
    """Even-odd containment of many points in one polygon, boundary excluded, vectorised."""
    import numpy as np

    inside = np.zeros(len(xs), dtype=bool)
    boundary = np.zeros(len(xs), dtype=bool)
    for ring in rings:
        pts = np.array([(p["x"], p["y"]) for p in ring], dtype=float)
        x1, y1 = pts[:, 0][None, :], pts[:, 1][None, :]
        x2, y2 = np.roll(pts[:, 0], -1)[None, :], np.roll(pts[:, 1], -1)[None, :]
        px, py = xs[:, None], ys[:, None]
        cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        on = (cross == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
        boundary |= on.any(axis=1)
        crosses = ((y1 > py) != (y2 > py)) & (cross * (y2 - y1) > 0)
        inside ^= (crosses.sum(axis=1) % 2).astype(bool)
    return inside & ~boundary


def test_zone_containment_on_real_tables_equals_brute_force(spark, sf001):
    import numpy as np

    zones = spatial.parse_zones(spark.read.parquet(f"{sf001}/zone_wkt.parquet")).where("kind in ('POLYGON', 'MULTIPOLYGON')").collect()
    pts = spatial.points_of(spark.read.parquet(f"{sf001}/point_lines.parquet")).collect()
    xs = np.array([p["x"] for p in pts])
    ys = np.array([p["y"] for p in pts])
    want = set()
    for z in zones:
        for i in np.nonzero(_inside_numpy(z["rings"], xs, ys))[0]:
            want.add((z["zone_id"], pts[i]["file_name"], pts[i]["line_no"]))
    got = {(r["zone_id"], r["file_name"], r["line_no"]) for r in spatial.zone_point_containment(spark, sf001).collect()}
    assert got == want and len(want) > 50


def test_shapefile_containment_on_real_tables_equals_brute_force(spark, sf001):
    import numpy as np

    recs = spatial.shape_records(spark.read.parquet(f"{sf001}/shape_files.parquet")).cache()
    polys = recs.where("folder = 'polygons' and kind = 'POLYGON'").collect()
    pts = spatial.shape_points(recs).collect()
    xs = np.array([p["x"] for p in pts])
    ys = np.array([p["y"] for p in pts])
    want = set()
    for poly in polys:
        for i in np.nonzero(_inside_numpy(poly["rings"], xs, ys))[0]:
            want.add((poly["file_name"], poly["record_number"], pts[i]["file_name"], pts[i]["record_number"]))
    got = {tuple(r)[:4] for r in spatial.shapefile_containment(recs).collect()}
    recs.unpersist()
    assert got == want and len(want) > 20


def test_zone_envelopes_equal_brute_force(spark, sf001):
    parsed = {r["zone_id"]: r["rings"] for r in spatial.parse_zone_wkt(spark, sf001).collect()}
    got = spatial.zone_envelopes(spark, sf001).collect()
    assert {r["zone_id"] for r in got} == {zone for zone, rings in parsed.items() if rings is not None}
    for r in got:
        rings = parsed[r["zone_id"]]
        xs = [p["x"] for ring in rings for p in ring]
        ys = [p["y"] for ring in rings for p in ring]
        assert (r["min_x"], r["min_y"], r["max_x"], r["max_y"]) == (min(xs), min(ys), max(xs), max(ys))


def test_points_are_inside_or_outside_never_both(spark, sf001):
    inside = {(r["file_name"], r["line_no"]) for r in spatial.zone_point_containment(spark, sf001).collect()}
    outside = {(r["file_name"], r["line_no"]) for r in spatial.points_outside_zones(spark, sf001).collect()}
    every = {(r["file_name"], r["line_no"]) for r in spatial.points_of(spark.read.parquet(f"{sf001}/point_lines.parquet")).collect()}
    assert not inside & outside and inside | outside == every
    counts = {r["zone_id"]: r["points"] for r in spatial.zone_point_counts(spark, sf001).collect()}
    assert sum(counts.values()) == spatial.zone_point_containment(spark, sf001).count()
    assert set(counts) == {r["zone_id"] for r in spatial.parse_zone_wkt(spark, sf001).collect() if r["rings"] is not None}
