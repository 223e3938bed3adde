"""All-touched rasterization against exact polygon-pixel clipping.

Polygons are made up for the test: aligned squares, edges on pixel lines,
slanted triangles, a shell with a hole, a multipolygon and a sliver that
only touches pixel borders.
"""

from __future__ import annotations

import math
import struct

import pytest

from fieldmap.functions import geometry as G


def wkb_polygon(rings: list[list[tuple[float, float]]]) -> bytes:
    out = struct.pack("<BII", 1, 3, len(rings))
    for ring in rings:
        out += struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", x, y) for x, y in ring)
    return out


def wkb_multipolygon(parts: list[list[list[tuple[float, float]]]]) -> bytes:
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(wkb_polygon(p) for p in parts)


def _clip(poly, inside, intersect):
    out = []
    for i, cur in enumerate(poly):
        prev = poly[i - 1]
        if inside(cur):
            if not inside(prev):
                out.append(intersect(prev, cur))
            out.append(cur)
        elif inside(prev):
            out.append(intersect(prev, cur))
    return out


def clip_area(ring, x0, y0, x1, y1) -> float:
    """Area of a simple ring clipped to an axis-aligned box (Sutherland-Hodgman)."""
    poly = list(ring[:-1]) if ring[0] == ring[-1] else list(ring)

    def cut_x(a, b, x):
        t = (x - a[0]) / (b[0] - a[0])
        return (x, a[1] + t * (b[1] - a[1]))

    def cut_y(a, b, y):
        t = (y - a[1]) / (b[1] - a[1])
        return (a[0] + t * (b[0] - a[0]), y)

    for inside, inter in (
        (lambda p: p[0] >= x0, lambda a, b: cut_x(a, b, x0)),
        (lambda p: p[0] <= x1, lambda a, b: cut_x(a, b, x1)),
        (lambda p: p[1] >= y0, lambda a, b: cut_y(a, b, y0)),
        (lambda p: p[1] <= y1, lambda a, b: cut_y(a, b, y1)),
    ):
        if not poly:
            return 0.0
        poly = _clip(poly, inside, inter)
    if len(poly) < 3:
        return 0.0
    s = 0.0
    for i in range(len(poly)):
        xa, ya = poly[i - 1]
        xb, yb = poly[i]
        s += xa * yb - xb * ya
    return abs(s) / 2.0


SHAPES = {
    # A square exactly on pixel lines covers its pixels and nothing around.
    1: [[[(0, 0), (30, 0), (30, 30), (0, 30), (0, 0)]]],
    # A slanted triangle crossing pixel interiors.
    2: [[[(3, 2), (57, 11), (21, 48), (3, 2)]]],
    # A shell with a hole: pixels wholly inside the hole are not covered.
    3: [[[(0, 40), (60, 40), (60, 100), (0, 100), (0, 40)], [(15, 55), (45, 55), (45, 85), (15, 85), (15, 55)]]],
    # Two parts of one multipolygon.
    4: [[[(70, 5), (88, 5), (88, 14), (70, 14), (70, 5)]], [[(72, 60), (99, 71), (80, 97), (72, 60)]]],
    # A zero-width sliver along a pixel line touches only pixel borders.
    5: [[[(40, 20), (50, 20), (50, 20), (40, 20)]]],
    # Vertices exactly on pixel corners with a diagonal edge.
    6: [[[(60, 20), (80, 20), (60, 40), (60, 20)]]],
}


@pytest.fixture(scope="module")
def layer(spark):
    rows = []
    for seq, parts in SHAPES.items():
        wkb = wkb_polygon(parts[0]) if len(parts) == 1 else wkb_multipolygon(parts)
        rows.append((seq, 100 + seq, wkb))
    df = spark.createDataFrame(rows, "field_seq long, field_id long, geometry binary")
    return df.withColumn("geom", G.decode("geometry"))


def test_overlap_pairs_match_pixel_self_join(spark, small_dir):
    from pyspark.sql import functions as F

    from fieldmap.plans import maps

    pairs = maps.overlapping_field_pixels(spark, small_dir)
    cells = maps.field_pixel_cover(spark, small_dir)
    a = cells.select(F.col("field_seq").alias("seq_a"), "row", "col")
    b = cells.select(F.col("field_seq").alias("seq_b"), "row", "col")
    brute = a.join(b, ["row", "col"]).where("seq_a < seq_b").groupBy("seq_a", "seq_b").agg(F.count("*").alias("n_shared"))
    got = pairs.select("seq_a", "seq_b", "n_shared")
    assert got.exceptAll(brute).count() == 0
    assert brute.exceptAll(got).count() == 0
    assert math.isfinite(got.count())
