"""Removal of passages that an earlier document already has, byte by byte.

A full suffix array over a corpus is many times its size.  Here only suffixes
that can matter are sorted.  Every string of the wanted length holds one
smallest gram (by hash), so equal strings meet under the same gram.  First only
the grams travel, to find those that several documents share; then the text
around these, whose suffixes are sorted and compared in full.  Text that many
documents have travels once for each group of documents, not for each copy.
Where very many documents share a gram but not what stands around it, the
strings around it are dealt out one by one instead, by hashes of their own, so
that no task gets them all.

Arrays travel packed, one row for each batch and destination, because a row for
each gram would weigh more than the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .suffix_order import rank_windows
from .words import BACK, BASE, _byte_values, _powers, raw_bytes, span_hashes

SMALLEST = -(1 << 63)


def segments(
    data: np.ndarray, starts: np.ndarray, length: int, gram: int, piece: int = 1 << 20
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, begins, ends): the texts cut by the smallest gram of their windows.

    A segment covers the successive windows of ``length`` bytes that share their
    smallest gram.  Windows don't cross texts.  The bytes are taken a piece at a
    time; very long runs of one gram (repetitive text) are cut.
    """
    width, out = length - gram + 1, []
    edges = starts[1:-1]
    for low in range(int(starts[0]), int(starts[-1]) - length + 1, piece):
        chunk = data[low: min(low + piece + length - 1, int(starts[-1]))]
        size = 1 << max(21, len(chunk).bit_length())
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_byte_values()[chunk] * _powers(BASE, size)[: len(chunk)], out=sums[1:])
        least = (sums[gram:] - sums[:-gram]) * _powers(BACK, size)[: len(chunk) - gram + 1]
        least = (least ^ (least >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        least ^= least >> np.uint64(32)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        # A window that holds the start of another text is none.
        ends = np.zeros(len(least) + 1, np.int32)
        cuts = edges[np.searchsorted(edges, low, "right"): np.searchsorted(edges, low + len(chunk))] - low
        np.add.at(ends, np.clip(cuts - length + 1, 0, len(least)), 1)
        np.add.at(ends, np.clip(cuts, 0, len(least)), -1)
        whole = np.cumsum(ends[:-1]) == 0
        change = np.ones(len(least), bool)
        change[1:] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(least))
        first, last = first[whole[first]], last[whole[first]]
        parts = -(-(last - first) // (4 * width))
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, last = np.repeat(first, parts) + nth * 4 * width, np.repeat(last, parts)
        last = np.minimum(last, first + 4 * width)
        out.append((least[first], first + low, last + low + length - 1))
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def _pack(values: np.ndarray, width: int) -> bytes:
    """The lower ``width`` bytes of integers, equal places together so that they compress."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    parts = []
    for raw in packed.to_pylist():
        wide = np.zeros((len(raw) // width, 8), np.uint8)
        wide[:, :width] = np.frombuffer(raw, np.uint8).reshape(width, -1).T
        parts.append(wide.reshape(-1).view("<i8"))
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _deal(to: np.ndarray, columns: dict[str, tuple[np.ndarray, int]], texts=None) -> pa.Table:
    """One row for each destination, with its part of the columns packed."""
    order = np.argsort(to, kind="stable")
    cuts = np.flatnonzero(np.diff(to[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    out = {"to": pa.array([int(to[g[0]]) for g in groups], pa.int32())}
    for name, (values, width) in columns.items():
        out[name] = pa.array([_pack(values[g], width) for g in groups], pa.binary())
    if texts is not None:
        data, begins, ends = texts
        out["text"] = pa.array([_slices(data, begins[g], ends[g]).tobytes() for g in groups], pa.binary())
    return pa.table(out)


def _slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of many slices in a row."""
    sizes = ends - begins
    return data[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _sorted_docs(docs: pa.Table) -> pa.Table:
    """A group's documents in a fixed order, so that their places can serve as addresses."""
    return docs.sort_by([("row_id", "ascending"), ("row_hash", "ascending")])


def _share_grams(length: int, gram: int, groups: int) -> Callable:
    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = raw_bytes(batch["text"])
            least, begins, _ = segments(data, starts, length, gram)
            ids = batch["row_id"].to_numpy(zero_copy_only=False)[np.searchsorted(starts, begins, "right") - 1]
            yield from _deal((least % np.uint64(groups)).astype(np.int64),
                             {"ids": (ids, 8), "grams": (least.view(np.int64), 6)}).to_batches()

    return grams_of


def _shared_grams(groups: int, most: int) -> Callable:
    def shared(table: pa.Table) -> pa.Table:
        """The grams that several documents have, sent back to these documents; ``hot`` if more than ``most`` have it."""
        ids, grams = _unpack(table["ids"], 8), _unpack(table["grams"], 6)
        order = np.lexsort((ids, grams))
        ids, grams = ids[order], grams[order]
        new = np.ones(len(ids), bool)
        new[1:] = grams[1:] != grams[:-1]
        other = np.zeros(len(ids), bool)
        other[1:] = ids[1:] != ids[:-1]
        group = np.cumsum(new) - 1
        several = np.bincount(group, other & ~new) > 0
        keep = several[group] & (new | other)
        hot = np.bincount(group, new | other) > most
        return _deal(ids[keep] % groups, {"grams": (grams[keep], 6), "hot": (hot[group][keep], 1)})

    return shared


def _first_equal(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each segment the one of the same text that has the smallest id."""
    raw = data.tobytes()
    first: dict[bytes, int] = {}
    begins, ends, holder = begins.tolist(), ends.tolist(), np.zeros(len(ids), np.int64)
    for k in np.argsort(ids, kind="stable").tolist():
        holder[k] = first.setdefault(raw[begins[k]:ends[k]], k)
    return holder


def _windows(begins: np.ndarray, ends: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(segment, start within it, hash) of every string of ``length`` bytes in segments."""
    sizes = ends - begins
    n = sizes - length + 1
    segment = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
    at = (np.cumsum(sizes) - sizes)[segment] + start
    return segment, start, span_hashes(_slices(data, begins, ends), at, at + length).view(np.int64)


def _least_id(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string the smallest id among equal ones."""
    _, group = np.unique(hashes, return_inverse=True)
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def _suspect_texts(length: int, gram: int, groups: int) -> Callable:
    def texts_of(home: tuple, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """The text around shared grams, sent to where the gram's other texts arrive.

        A segment that a smaller id of this group has too is a repeat whatever the
        other groups hold.  Its span comes back to this group, in a row without text.
        """
        docs = _sorted_docs(docs)
        wanted = _unpack(replies["grams"], 6)
        hot = np.unique(wanted[_unpack(replies["hot"], 1) > 0])
        data, starts = raw_bytes(docs["text"].combine_chunks()) if len(docs) else raw_bytes(pa.array([], pa.string()))
        least, begins, ends = segments(data, starts, length, gram)
        short = least.view(np.int64) & ((1 << 48) - 1)
        alone = hot_strings(home, docs, data, starts, *(a[np.isin(short, hot)] for a in (begins, ends)))
        keep = np.isin(short, np.setdiff1d(wanted, hot))
        least, begins, ends = least[keep], begins[keep], ends[keep]
        place = np.searchsorted(starts, begins, "right") - 1
        ids = docs["row_id"].to_numpy()[place] if len(place) else place
        here = np.full(len(ids), home[0].as_py())
        known = ids > ids[_first_equal(ids, begins, ends, data)]
        spans = {"place": (place, 4), "begin": (begins - starts[place], 5), "size": (ends - begins, 3)}
        part = lambda columns, rows: {n: (values[rows], width) for n, (values, width) in columns.items()}
        sent = _deal(
            (least[~known] % np.uint64(groups)).astype(np.int64),
            part({"ids": (ids, 8), "grams": (least.view(np.int64), 4), "home": (here, 4)} | spans, ~known),
            (data, begins[~known], ends[~known]))
        settled = _deal(here[known], part(spans, known))
        return pa.concat_tables([sent, settled, *alone], promote_options="default")

    def hot_strings(home: tuple, docs: pa.Table, data: np.ndarray, starts: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[pa.Table]:
        """The strings around very common grams: those that a smaller id of this group has, and hashes of the others."""
        segment, start, hashes = _windows(begins, ends, data, length)
        begin = begins[segment] + start
        place = np.searchsorted(starts, begin, "right") - 1
        ids = docs["row_id"].to_numpy()[place] if len(place) else place
        known = ids > _least_id(hashes, ids)
        here = np.full(len(ids), home[0].as_py())
        spans = {"place": (place, 4), "begin": (begin - starts[place], 5), "size": (np.full(len(ids), length), 3)}
        rows = lambda columns, some: {n: (values[some], width) for n, (values, width) in columns.items()}
        return [_deal(hashes[~known] % groups, rows({"ids": (ids, 8), "hashes": (hashes, 8), "home": (here, 4)} | spans, ~known)),
                _deal(here[known], rows(spans, known))]

    return texts_of


def repeated_windows(ids: np.ndarray, grams: np.ndarray, begins: np.ndarray, ends: np.ndarray, data: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(segment, first, last): the windows of segments that a smaller id has too.

    Of equal segments only the one with the smallest id is looked at further:
    the others repeat it entirely.  Where a gram has several different segments,
    the suffixes that start in them are sorted by their first ``length`` bytes.
    """
    holder = _first_equal(ids, begins, ends, data)
    entire = ids > ids[holder]
    rest = np.flatnonzero(holder == np.arange(len(ids)))
    _, group, n = np.unique(grams[rest], return_inverse=True, return_counts=True)
    rest = rest[n[group] > 1]
    sizes = ends[rest] - begins[rest] - length + 1
    segment = np.repeat(rest, sizes)
    start = np.arange(len(segment)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rank = rank_windows(data, begins[segment] + start, length)
    least = np.full(len(segment), np.iinfo(np.int64).max)
    np.minimum.at(least, rank, ids[segment])
    again = np.flatnonzero(ids[segment] > least[rank])
    segment, start = segment[again], start[again]
    # Successive windows of a segment make one span.
    cut = np.ones(len(again), bool)
    cut[1:] = (np.diff(again) != 1) | (segment[1:] != segment[:-1])
    heads = np.flatnonzero(cut)
    last = start[np.append(heads[1:], len(again))[: len(heads)] - 1] + length
    order = np.argsort(segment[heads], kind="stable")
    owner, first_byte, last = segment[heads][order], start[heads][order], last[order]
    # A document may have equal segments, of which one was looked at for all.
    own = np.flatnonzero(~entire)
    low = np.searchsorted(owner, holder[own])
    n = np.searchsorted(owner, holder[own], "right") - low
    span = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    whole = np.flatnonzero(entire)
    return (np.concatenate([whole, np.repeat(own, n)]),
            np.concatenate([np.zeros(len(whole), np.int64), first_byte[span]]),
            np.concatenate([ends[whole] - begins[whole], last[span]]))


def _find_repeats(length: int) -> Callable:
    def repeats(table: pa.Table) -> pa.Table:
        spans = ["to", "place", "begin", "size"]
        settled = table.filter(pc.and_(pc.is_null(table["text"]), pc.is_null(table["hashes"]))).select(spans)
        alone = table.filter(pc.is_valid(table["hashes"]))
        part = {n: _unpack(alone[n], w) for n, w in (("ids", 8), ("hashes", 8), ("home", 4), ("place", 4), ("begin", 5), ("size", 3))}
        again = part["ids"] > _least_id(part["hashes"], part["ids"])
        strings = _deal(part["home"][again], {n: (part[n][again], w) for n, w in (("place", 4), ("begin", 5), ("size", 3))})
        table = table.filter(pc.is_valid(table["text"]))
        part = {n: _unpack(table[n], w) for n, w in
                (("ids", 8), ("grams", 4), ("home", 4), ("place", 4), ("begin", 5), ("size", 3))}
        data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
        ends = np.cumsum(part["size"])
        segment, first, last = repeated_windows(part["ids"], part["grams"], ends - part["size"], ends, data, length)
        found = _deal(part["home"][segment], {"place": (part["place"][segment], 4),
                                              "begin": (part["begin"][segment] + first, 5), "size": (last - first, 3)})
        return pa.concat_tables([found, strings.cast(found.schema), settled.cast(found.schema)])

    return repeats


def _cut(home: tuple, docs: pa.Table, spans: pa.Table) -> pa.Table:
    """Every document with its spans joined and the bytes outside them."""
    docs = _sorted_docs(docs)
    place, begin, size = _unpack(spans["place"], 4), _unpack(spans["begin"], 5), _unpack(spans["size"], 3)
    order = np.lexsort((begin, place))
    place, begin, end = place[order], begin[order], (begin + size)[order]
    at = np.searchsorted(place, np.arange(len(docs) + 1))
    removed, kept = [], []
    for k, raw in enumerate(docs["text"].cast(pa.large_binary()).to_pylist()):
        runs: list[list[int]] = []
        for a, b in zip(begin[at[k]: at[k + 1]].tolist(), end[at[k]: at[k + 1]].tolist(), strict=True):
            if runs and a <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], b)
            else:
                runs.append([a, b])
        edges = [0, *(x for run in runs for x in run), len(raw)]
        kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        removed.append([{"begin": a, "end": b} for a, b in runs])
    return pa.table({
        "id": docs["row_id"], "n_bytes": pa.array([len(r) for r in docs["text"].cast(pa.large_binary()).to_pylist()], pa.int64()),
        "removed": pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
        "kept": pa.array(kept, pa.binary()),
    })


def _prime(least: int) -> int:
    while any(least % k == 0 for k in range(2, int(least**0.5) + 1)):
        least += 1
    return least


def cut_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    gram: int = 16,
    group_bytes: int = 4 << 20,
    most: int = 20_000,
) -> DataFrame:
    """(id, n_bytes, removed, kept) for every document, texts taken as UTF-8 bytes.

    ``removed`` lists the spans of bytes covered by strings of ``length`` bytes
    that also start in a document with a smaller id; ``kept`` is the rest, as
    bytes, since a span may begin within a character.  Strings are judged on the
    texts as they come in.  Ids are integers; a null id comes back as null and
    counts as the smallest.  Rows with equal ids remove nothing from each other.
    A null text counts as empty.  Other columns are left out.

    Texts and grams are dealt to groups of about ``group_bytes`` of text, which
    bounds what a task holds and how many packed rows travel between groups.  The
    strings around a gram that more than ``most`` documents have are compared by
    64-bit hashes in many groups, all others by their text in the gram's group.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = _prime(size // group_bytes + 2)
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(SMALLEST)).alias("row_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select(F.pmod("row_id", F.lit(groups)).cast("int").alias("home"), "row_id", F.xxhash64("text").alias("row_hash"), "text")
    at_home = rows.groupBy("home")
    packs = lambda *names: ", ".join(["to int", *(f"{n} binary" for n in names)])
    shared = (
        rows.select("row_id", "text").mapInArrow(_share_grams(length, gram, groups), packs("ids", "grams"))
        .groupBy("to").applyInArrow(_shared_grams(groups, most), packs("grams", "hot"))
    )
    texts = at_home.cogroup(shared.groupBy("to")).applyInArrow(
        _suspect_texts(length, gram, groups), packs("ids", "grams", "home", "place", "begin", "size", "text", "hashes"))
    spans = texts.groupBy("to").applyInArrow(_find_repeats(length), packs("place", "begin", "size"))
    return at_home.cogroup(spans.groupBy("to")).applyInArrow(
        _cut, "id long, n_bytes long, removed array<struct<begin:long,end:long>>, kept binary",
    ).withColumn("id", F.nullif("id", F.lit(SMALLEST)))
