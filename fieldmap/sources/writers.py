"""Sinks: crop tables as CSV, vector layers as Parquet with WKB, tables as Parquet.

Every sink is one Spark write job, so its output is committed atomically
by Spark's commit protocol: a failed task or job leaves no partial
dataset behind.  The default save mode refuses to replace an existing
path; callers pass ``mode="overwrite"`` explicitly when they own it.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType(
    [T.StructField("field_id", T.LongType(), True), T.StructField("class_name", T.StringType(), True)]
)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder of this name is in the store that Spark writes to."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def write_predictions(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> str:
    """Write ``field_id,class_name`` as CSV with a header; a missing name is an empty cell."""
    cols = ["field_id", "class_name"] + ([partition_by] if partition_by else [])
    writer = df.select(*cols).write.mode(mode).option("header", True).option("nullValue", "")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read back a crop table written by :func:`write_predictions`."""
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_vector_layer(df: DataFrame, path: str, crs: str | None, mode: str = "errorifexists") -> str:
    """Write a vector layer as Parquet with a WKB ``geometry`` column.

    The CRS and the geometry encoding are recorded as GeoParquet-style
    file metadata in a ``_layer.json`` beside the data, written only after
    the data job has committed.
    """
    df.write.mode(mode).parquet(path)
    meta = {
        "version": "1.0.0",
        "primary_column": "geometry",
        "columns": {"geometry": {"encoding": "WKB", "crs": crs, "geometry_types": ["Polygon", "MultiPolygon"]}},
        "encoding": "UTF-8",
    }
    write_text(df.sparkSession, f"{path.rstrip('/')}/_layer.json", json.dumps(meta, indent=2))
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through Hadoop's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read one small text file, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def open_storage(uri: str):
    """pyarrow's file system for a location as Spark names it, and the path there."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", re.sub(r"^s3[an]:", "s3:", uri)))


def write_bytes_file(uri: str, data: bytes) -> None:
    """Write one file from an executor (local, HDFS or object store URIs)."""
    filesystem, p = open_storage(uri)
    filesystem.create_dir(posixpath.dirname(p), recursive=True)
    with filesystem.open_output_stream(p, compression=None) as out:
        out.write(data)


def read_bytes_file(uri: str) -> bytes:
    filesystem, p = open_storage(uri)
    with filesystem.open_input_stream(p, compression=None) as f:
        return f.read()


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("tile_row", T.IntegerType()),
        T.StructField("tile_col", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_nonzero", T.LongType()),
        T.StructField("n_touched", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def _tile_painter(grid, base: str, palette, compression: str, tile_size: int, fill):
    """An ``applyInPandas`` function: paint one tile with ``fill``, encode and write it."""
    import numpy as np
    import pandas as pd

    from fieldmap.sources.geotiff import encode_tile

    g = grid

    def paint(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        tr, tc = int(key[0]), int(key[1])
        h = min(tile_size, g.height - tr * tile_size)
        w = min(tile_size, g.width - tc * tile_size)
        tile = np.zeros((h, w), dtype=np.uint8)
        touched = np.zeros((h, w), dtype=bool)
        fill(tile, touched, pdf, tr * tile_size, tc * tile_size)
        data = encode_tile(
            tile,
            g.origin_x + tc * tile_size * g.pixel_size,
            g.origin_y - tr * tile_size * g.pixel_size,
            g.pixel_size,
            g.crs,
            palette,
            compression=compression,
        )
        # A task that runs twice writes two files; the manifest names the one that counts.
        name = f"{base}/tiles/tile_r{tr:06d}_c{tc:06d}_{uuid.uuid4().hex[:12]}.tif"
        write_bytes_file(name, data)
        return pd.DataFrame(
            {
                "tile_row": [tr],
                "tile_col": [tc],
                "height": [h],
                "width": [w],
                "n_nonzero": [int((tile > 0).sum())],
                "n_touched": [int(touched.sum())],
                "path": [name],
            }
        )

    return paint


def _finish_raster(spark: SparkSession, manifest: DataFrame, grid, base: str, palette, compression: str, tile_size: int) -> DataFrame:
    """Commit the manifest (one job over every tile), then the raster description."""
    g = grid
    manifest.write.mode("errorifexists").json(f"{base}/manifest")
    meta = {
        "width": g.width,
        "height": g.height,
        "pixel_size": g.pixel_size,
        "origin_x": g.origin_x,
        "origin_y": g.origin_y,
        "transform": list(g.transform()),
        "crs": g.crs,
        "dtype": "uint8",
        "nodata": 0,
        "tile_size": tile_size,
        "compression": compression,
        "palette": [{"index": i, "red": r, "green": gg, "blue": b} for i, r, gg, b in palette],
    }
    write_text(spark, f"{base}/raster.json", json.dumps(meta, indent=2))
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{base}/manifest")


def write_raster_tiles_from_spans(
    tspans: DataFrame, grid, path: str, palette, compression: str = "zstd", tile_size: int = 256
) -> DataFrame:
    """Write tiles straight from tile-cut spans (``tile_row, tile_col, row, c0, c1, field_seq, class``).

    Later parcels end on top, and of a parcel's classes the largest.  A tile's task
    gets only what stays visible, at most 65,536 spans, and no pixel is ever
    materialised outside the tile array.  Tiles without spans are written too.

    The manifest is written by the same job, so Spark commits it only after
    every tile task has succeeded; ``raster.json`` with the grid, CRS and
    palette follows.  Returns the manifest as read back.
    """
    from fieldmap.operators.raster import visible_tile_spans

    return write_raster_tiles(visible_tile_spans(tspans), grid, path, palette, compression, tile_size)


def write_raster_tiles(
    visible: DataFrame, grid, path: str, palette, compression: str = "zstd", tile_size: int = 256, only: DataFrame | None = None
) -> DataFrame:
    """Like :func:`write_raster_tiles_from_spans`, from spans without overlaps.

    With ``only`` (``tile_row, tile_col``), just these tiles are written.
    """
    from fieldmap.operators.raster import all_tiles
    from fieldmap.sources.geotiff import epsg_code

    epsg_code(grid.crs)  # a CRS that tiles can't record fails before any work

    def fill(tile, touched, pdf, r0, c0):
        for r, a, b, v in zip(pdf["row"] - r0, pdf["c0"] - c0, pdf["c1"] - c0 + 1, pdf["class"]):
            tile[r, a:b] = v
            touched[r, a:b] = True

    base = path.rstrip("/")
    cols = visible.select("tile_row", "tile_col", "row", "c0", "c1", F.col("class").cast("int").alias("class"))
    tiles = all_tiles(visible.sparkSession, grid, tile_size)
    if only is not None:
        cols, tiles = (t.join(only.select("tile_row", "tile_col"), ["tile_row", "tile_col"], "left_semi") for t in (cols, tiles))
    # An empty span for every tile, so that each has a group.
    west = F.col("tile_col").cast("long") * tile_size
    every = tiles.select(
        "tile_row", "tile_col", (F.col("tile_row").cast("long") * tile_size).alias("row"),
        west.alias("c0"), (west - 1).alias("c1"), F.lit(0).alias("class"))
    paint = _tile_painter(grid, base, palette, compression, tile_size, fill)
    manifest = cols.unionByName(every).groupBy("tile_row", "tile_col").applyInPandas(paint, MANIFEST_SCHEMA)
    return _finish_raster(visible.sparkSession, manifest, grid, base, palette, compression, tile_size)
