"""Crop class dictionary, class naming and the raster palette."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Crop class IDs and their names, shared by every model; 0 means "no
# prediction" in tables and nodata in rasters.
CLASS_NAMES: dict[int, str] = {
    1: "winter wheat",
    2: "spring oats",
    3: "spring barley",
    4: "spring rye",
    5: "corn",
    6: "soybean",
    7: "sunflower",
    8: "sugar beet",
    9: "rapeseed",
    10: "sorghum",
    11: "potato",
    12: "cotton",
    13: "spring wheat",
    14: "winter oats",
    15: "winter barley",
    16: "winter rye",
}

NODATA = 0

# The 20 colours of the "tab20" categorical palette, index 0 to 19, as RGB hex.
TAB20_HEX = (
    "1f77b4 aec7e8 ff7f0e ffbb78 2ca02c 98df8a d62728 ff9896 9467bd c5b0d5 "
    "8c564b c49c94 e377c2 f7b6d2 7f7f7f c7c7c7 bcbd22 dbdb8d 17becf 9edae5"
).split()


def class_map_column() -> Column:
    """A literal map from class ID to crop name (constant-folded by Catalyst)."""
    return F.create_map(
        *itertools.chain.from_iterable(
            (F.lit(k), F.lit(v)) for k, v in sorted(CLASS_NAMES.items())
        )
    )


def class_name(class_col: Column | str) -> Column:
    """Crop name of a class ID column; any ID outside the dictionary gives null."""
    col = F.col(class_col) if isinstance(class_col, str) else class_col
    return F.try_element_at(class_map_column(), col.cast("int"))


def name_classes(df: DataFrame, class_col: str = "class", out: str = "class_name") -> DataFrame:
    """Append the crop name of ``class_col``."""
    return df.withColumn(out, class_name(class_col))


def class_of_name(name_col: Column) -> Column:
    """Class ID of a normalised crop name, null when the name is unknown."""
    inverse = F.create_map(
        *itertools.chain.from_iterable(
            (F.lit(v), F.lit(k)) for k, v in sorted(CLASS_NAMES.items())
        )
    )
    return F.try_element_at(inverse, name_col)


def normalise_name(name_col: Column) -> Column:
    """Lower-case, collapse every run of white space (no-break space too), trim."""
    collapsed = F.regexp_replace(F.lower(name_col), r"(?U)[\s\u00a0\u2007\u202f]+", " ")
    return F.trim(collapsed)


def fill_unclassified(df: DataFrame, class_col: str = "class") -> DataFrame:
    """Replace a missing class with 0 and make the column an integer."""
    return df.withColumn(class_col, F.coalesce(F.col(class_col).cast("int"), F.lit(NODATA)))


def palette_rgb() -> list[tuple[int, int, int, int]]:
    """``(index, red, green, blue)`` for the 20 palette entries.

    Channels are stored as ``n / 255`` floats by plotting libraries and
    truncated back with ``int(c * 255)``; that returns ``n`` for every byte.
    """
    out = []
    for index, code in enumerate(TAB20_HEX):
        channels = [int(code[i : i + 2], 16) for i in (0, 2, 4)]
        out.append((index, *(int((c / 255) * 255) for c in channels)))
    return out
