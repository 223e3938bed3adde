"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks.  Two that differ in few bits agree in all
but as many blocks, so they meet under at least one choice of blocks; pairs
that meet are linked when their distance is small enough.  Only distinct
fingerprints take part, and large meeting places are linked without pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .frames import inner, outer, own, same_row, stored

_BLANK = re.compile(rb"[\t-\r ]")


def _runs_of_words(raw: bytes, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, a piece at a time; only A to Z change case."""
    start = 0
    while start < len(raw):
        cut = _BLANK.search(raw, start + piece)
        end = cut.start() if cut else len(raw)
        yield raw[start:end].lower().split()
        start = end


def fingerprint(raw: bytes, width: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half their hashes.

    A text of fewer than ``width`` words is one shingle, one without words gives 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for run in _runs_of_words(raw):
        words += run
        if len(words) < width:
            continue
        shingles = map(b" ".join, zip(*[words[k:] for k in range(width)], strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
        words = words[len(words) - width + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), 42) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(text: Column, width: int) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(np.array([fingerprint(t or b"", width) for t in raw], np.uint64).view(np.int64))

    return simhash(text)


def _without(bits: Iterable[int]) -> int:
    """A signed 64-bit mask of all bits but these."""
    return int(np.uint64((1 << 64) - 1 - sum(1 << int(b) for b in bits)).astype(np.int64))


def close_links(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart.

    Fingerprints that agree in ``blocks - distance`` blocks meet.  Where few
    meet, all pairs are compared.  Where more meet than there are ways to choose
    ``distance`` of the remaining bits, each fingerprint is linked to the
    smallest one that equals it outside a choice: the cost for a fingerprint has
    the same bound in both cases.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks, choices = [], []
    for free in combinations(range(blocks), distance):
        bits = [b for k in free for b in range(edges[k], edges[k + 1])]
        masks.append(_without(bits))
        choices.append([_without(some) for some in combinations(bits, distance)])
    most = max(map(len, choices))
    met = stored(
        prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("way", "mask"))
        .select("way", F.col("print").bitwiseAND(F.col("mask")).alias("kept"), "print"),
        "fingerprint-blocks",
    )
    groups = stored(met.groupBy("way", "kept").agg(F.count("*").alias("n")).filter("n > 1"), "block-groups")
    few = met.join(groups.filter(F.col("n") <= most), ["way", "kept"]).select("way", "kept", "print")
    pairs = (
        few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["way", "kept"])
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    many = groups.filter(F.col("n") > most).select("way", "kept")
    if many.isEmpty():
        return pairs
    spread = prints.sparkSession.createDataFrame(
        [(way, mask) for way, some in enumerate(choices) for mask in some], "way int, outside long")
    alike = (
        met.join(many, ["way", "kept"])
        .join(F.broadcast(spread), "way")
        .select("print", "way", "outside", F.col("print").bitwiseAND(F.col("outside")).alias("same"))
    )
    least = alike.groupBy("way", "outside", "same").agg(F.min("print").alias("b"), F.count("*").alias("n"))
    least = stored(least.filter("n > 1").drop("n"), "smallest-alike")
    stars = alike.join(least, ["way", "outside", "same"]).select(F.col("print").alias("a"), "b")
    return pairs.unionByName(stars)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 3,
    distance: int = 2,
    blocks: int = 5,
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to every document.

    Documents are linked when the SimHashes of their shingles of ``width`` words
    differ in at most ``distance`` bits; ``component_id`` is the smallest id that
    links lead to.  White space is space and the controls 9 to 13, A to Z are
    lower-cased.  A null, empty or blank text has fingerprint 0 and is linked
    like any other; a null id is never the smallest unless all are null.
    """
    rows = inner(docs, id_col, text_col)
    prints = stored(
        rows.select("row_hash", own(id_col).alias("row_id"), fingerprints(own(text_col), width).alias("print")),
        "fingerprints",
    )
    linked = components(close_links(prints.select("print").distinct(), distance, blocks))
    placed = stored(
        prints.join(linked, prints["print"] == linked["node"], "left")
        .select("row_hash", "row_id", "print", F.coalesce("component", "print").alias("component")),
        "components",
    )
    first = stored(placed.groupBy("component").agg(F.min("row_id").alias("component_id")), "smallest-ids")
    found = placed.join(first, "component").select("row_hash", "row_id", "print", "component_id").distinct()
    return outer(
        rows.join(found, same_row(rows, found, id_col)), docs.columns,
        {"fingerprint": F.lower(F.lpad(F.hex("print"), 16, "0")), "component_id": F.col("component_id")},
    )
