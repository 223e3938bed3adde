"""WKB geometry decoding and planar measures for polygon layers.

Geometries are stored as WKB (Polygon or MultiPolygon, either byte order,
optional Z/M/SRID flags, extra dimensions dropped).  Operators work on a
decoded struct::

    geom: struct<geom_type string, n_parts int, error string,
                 rings array<struct<part int, ring int,
                                    xs array<double>, ys array<double>>>>

Ring 0 of each part is its shell and later rings are holes.  Decoding is a
small Arrow-batched helper; everything downstream (bounds, areas, edges,
rasterization) is built from Spark's own array and aggregate functions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

RING_TYPE = T.StructType(
    [
        T.StructField("part", T.IntegerType(), False),
        T.StructField("ring", T.IntegerType(), False),
        T.StructField("xs", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("ys", T.ArrayType(T.DoubleType(), False), False),
    ]
)

GEOM_TYPE = T.StructType(
    [
        T.StructField("geom_type", T.StringType(), True),
        T.StructField("n_parts", T.IntegerType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("rings", T.ArrayType(RING_TYPE, False), True),
    ]
)

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
TYPE_NAMES = {WKB_POLYGON: "Polygon", WKB_MULTIPOLYGON: "MultiPolygon"}


class WKBError(ValueError):
    pass


def _header(buf: bytes, off: int) -> tuple[str, int, int, int]:
    """Byte order, base type, coordinate dimension and the offset after the header."""
    if off + 5 > len(buf):
        raise WKBError("truncated header")
    order = buf[off]
    if order not in (0, 1):
        raise WKBError(f"bad byte order {order}")
    endian = "<" if order == 1 else ">"
    code = struct.unpack_from(endian + "I", buf, off + 1)[0]
    off += 5
    dims = 2
    if code & 0x20000000:  # EWKB SRID flag: skip the SRID
        off += 4
    if code & 0x80000000:
        dims += 1
    if code & 0x40000000:
        dims += 1
    code &= 0x0FFFFFFF
    base = code % 1000
    iso = code // 1000
    if iso in (1, 2):
        dims = 3
    elif iso == 3:
        dims = 4
    return endian, base, dims, off


def _read_polygon(buf: bytes, off: int, endian: str, dims: int, part: int, rings: list) -> int:
    if off + 4 > len(buf):
        raise WKBError("truncated polygon")
    n_rings = struct.unpack_from(endian + "I", buf, off)[0]
    off += 4
    for r in range(n_rings):
        if off + 4 > len(buf):
            raise WKBError("truncated ring")
        n = struct.unpack_from(endian + "I", buf, off)[0]
        off += 4
        size = n * dims * 8
        if off + size > len(buf):
            raise WKBError("truncated coordinates")
        coords = np.frombuffer(buf, dtype=np.dtype(endian + "f8"), count=n * dims, offset=off).reshape(n, dims)
        off += size
        rings.append(
            {"part": part, "ring": r, "xs": coords[:, 0].astype(np.float64), "ys": coords[:, 1].astype(np.float64)}
        )
    return off


def decode_wkb(buf: bytes | None) -> dict:
    """Decode one Polygon or MultiPolygon WKB value into the ``geom`` struct."""
    if buf is None:
        return {"geom_type": None, "n_parts": None, "error": None, "rings": None}
    buf = bytes(buf)
    try:
        endian, base, dims, off = _header(buf, 0)
        rings: list = []
        if base == WKB_POLYGON:
            _read_polygon(buf, off, endian, dims, 0, rings)
            n_parts = 1 if rings else 0
        elif base == WKB_MULTIPOLYGON:
            if off + 4 > len(buf):
                raise WKBError("truncated multipolygon")
            n = struct.unpack_from(endian + "I", buf, off)[0]
            off += 4
            for p in range(n):
                e2, b2, d2, off = _header(buf, off)
                if b2 != WKB_POLYGON:
                    raise WKBError(f"multipolygon part of type {b2}")
                off = _read_polygon(buf, off, e2, d2, p, rings)
            n_parts = n
        else:
            raise WKBError(f"unsupported geometry type {base}")
        return {"geom_type": TYPE_NAMES[base], "n_parts": n_parts, "error": None, "rings": rings}
    except (WKBError, struct.error, ValueError) as exc:
        return {"geom_type": None, "n_parts": None, "error": str(exc) or "invalid WKB", "rings": None}


@pandas_udf(GEOM_TYPE)
def _decode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for wkb in batches:
        decoded = [decode_wkb(v) for v in wkb]
        yield pd.DataFrame(
            {
                "geom_type": [d["geom_type"] for d in decoded],
                "n_parts": pd.array([d["n_parts"] for d in decoded], dtype="Int32"),
                "error": [d["error"] for d in decoded],
                "rings": [d["rings"] for d in decoded],
            }
        )


# Decoding is deterministic, but a call marked deterministic is copied into
# every filter pushed below the projection that holds it, which decodes each
# geometry once per copy.  Marked otherwise, it is evaluated exactly once.
_decode_udf = _decode_batches.asNondeterministic()


def decode(wkb: Column | str) -> Column:
    """The decoded ``geom`` struct of a WKB column."""
    col = F.col(wkb) if isinstance(wkb, str) else wkb
    return _decode_udf(col)


def all_xs(geom: Column) -> Column:
    return F.flatten(F.transform(geom["rings"], lambda r: r["xs"]))


def all_ys(geom: Column) -> Column:
    return F.flatten(F.transform(geom["rings"], lambda r: r["ys"]))


def n_vertices(geom: Column) -> Column:
    """Points over all rings, closing points included; null for a null geometry."""
    return F.aggregate(geom["rings"], F.lit(0), lambda acc, r: acc + F.size(r["xs"]))


def has_vertices(geom: Column) -> Column:
    """Non-null and non-empty: at least one vertex."""
    return geom["rings"].isNotNull() & (F.coalesce(n_vertices(geom), F.lit(0)) > 0)


def geometry_state(geom: Column) -> Column:
    """'null', 'empty' or 'ok'."""
    return (
        F.when(geom["rings"].isNull(), F.lit("null"))
        .when(~has_vertices(geom), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def ring_closed_ok(ring: Column) -> Column:
    """At least four points and the first equal to the last."""
    xs, ys = ring["xs"], ring["ys"]
    return (
        (F.size(xs) >= 4)
        & (F.element_at(xs, 1) == F.element_at(xs, -1))
        & (F.element_at(ys, 1) == F.element_at(ys, -1))
    )


def is_usable(geom: Column) -> Column:
    """Non-null, at least one ring, every ring closed with four or more points."""
    return (
        geom["rings"].isNotNull()
        & (F.size(geom["rings"]) > 0)
        & F.forall(geom["rings"], ring_closed_ok)
    )


def ring_signed_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring, implicitly closed.

    Coordinates are taken relative to the ring's first vertex, which keeps
    full precision for projected coordinates in the millions.
    """
    xs, ys = ring["xs"], ring["ys"]
    n = F.size(xs)
    x0, y0 = F.element_at(xs, 1), F.element_at(ys, 1)

    def term(acc, i):
        j = F.pmod(i + 1, n)
        xi, yi = F.get(xs, i) - x0, F.get(ys, i) - y0
        xj, yj = F.get(xs, j) - x0, F.get(ys, j) - y0
        return acc + (xi * yj - xj * yi)

    return F.when(n < 3, F.lit(0.0)).otherwise(
        F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    )


def planar_area(geom: Column) -> Column:
    """Area in CRS units squared: per part, |shell| minus |holes|, summed over parts.

    Null for a null geometry, 0 for an empty one.  Overlaps between parts
    are not removed.
    """
    return F.aggregate(
        geom["rings"],
        F.lit(0.0),
        lambda acc, r: acc
        + F.when(r["ring"] == 0, F.abs(ring_signed_area2(r))).otherwise(-F.abs(ring_signed_area2(r))) / 2.0,
    )


def bounds(geom: Column) -> tuple[Column, Column, Column, Column]:
    """``(xmin, ymin, xmax, ymax)`` over every vertex; null when there is none."""
    xs, ys = all_xs(geom), all_ys(geom)
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)
