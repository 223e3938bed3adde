"""Written raster tiles: all tiles of the grid, their CRS, and agreement with the pixel table."""

from __future__ import annotations

import numpy as np
import pytest
from fieldmap.plans import maps


def test_tile_files_agree_with_the_grid_and_the_manifest(spark, small_dir):
    grid = maps.raster_grid(spark, small_dir).first()
    files = {(f.tile_row, f.tile_col): f for f in maps.raster_tile_files(spark, small_dir).collect()}
    tiles = {(t.tile_row, t.tile_col): t for t in maps.raster_tiles(spark, small_dir).collect()}
    assert files.keys() == tiles.keys()
    for (row, col), f in files.items():
        assert (f.west, f.north) == (grid.origin_x + 2560 * col, grid.origin_y - 2560 * row)
        assert (f.height, f.width, f.n_nonzero) == (tiles[row, col].height, tiles[row, col].width, tiles[row, col].n_nonzero)
        assert (f.crs, f.compression, f.n_colors, f.bits, f.bands, f.nodata) == (grid.crs, "ZSTD", 20, 8, 1, 0)
