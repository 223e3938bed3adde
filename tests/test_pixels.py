"""Visible spans against painting every span in order, and the pieces of very large layers."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from fieldmap.plans import maps


def made_up_spans(rng, n, lines, width):
    spans = []
    for k in range(n):
        first = rng.randrange(width)
        spans.append((rng.randrange(lines), first, min(first + rng.choice([0, 1, 3, 20]), width - 1), (rng.randrange(n), k % 5)))
    return spans


def painted(spans):
    out = {}
    for line, first, last, rank in sorted(spans, key=lambda s: s[3]):
        out.update({(line, c): rank for c in range(first, last + 1)})
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_parcels_with_repeated_predictions_keep_all_their_pixels(spark, request, folder):
    """A field that was scored twice is burned like any other, inside and at its edges."""
    data = request.getfixturevalue(folder)
    burned = maps.raster_crop_map(spark, data).select("row", "col")
    covered = maps.field_pixel_cover(spark, data).select("row", "col").distinct()
    assert burned.count() == covered.count() and burned.exceptAll(covered).isEmpty()
