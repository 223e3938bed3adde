"""What each text filter removes, alone and after others.

Filters overlap: a document that fails several is removed by whichever comes
first.  The audit counts this for every order of the filters.  The measures
that the filters need come from one pass of a byte transducer: a table gives,
for the state (inside a word or not) and the class of the next byte, what to
count there.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .words import slices, span_hashes

#: Byte classes: white space, capital, symbol, UTF-8 continuation, any other.
BLANK, CAPITAL, SYMBOL, INNER, OTHER = range(5)
CLASS = np.full(256, OTHER, np.uint8)
CLASS[[9, 10, 11, 12, 13, 32]] = BLANK
CLASS[65:91] = CAPITAL
CLASS[[ord(c) for c in "#$%&*|"]] = SYMBOL
CLASS[0x80:0xC0] = INNER
#: What a byte can make the transducer count, as bits.
BEGIN, END, IS_CAPITAL, IS_SYMBOL, IS_INNER = 1, 2, 4, 8, 16
#: By state (0 outside a word, 1 inside) and byte class.
COUNT = np.array([
    [0, BEGIN | IS_CAPITAL, BEGIN | IS_SYMBOL, BEGIN | IS_INNER, BEGIN],
    [END, IS_CAPITAL, IS_SYMBOL, IS_INNER, 0],
], np.uint8)

MEASURES = ("words", "distinct_words", "capitals", "symbols", "chars")


def _transduce(data: np.ndarray, piece: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(offset, bytes, counts there) for successive pieces of ``data``, cut after white space.

    The state before a byte is settled by the byte before it alone, so the
    table is applied to a whole piece at once.  ``data`` ends in white space.
    """
    low = 0
    while low < len(data):
        high = min(low + piece, len(data))
        while CLASS[data[high - 1]] != BLANK:
            stop = np.flatnonzero(CLASS[data[high: high + 4096]] == BLANK)
            high += int(stop[0]) + 1 if len(stop) else 4096
        chunk = data[low:high]
        kind = CLASS[chunk]
        inside = np.zeros(len(chunk), np.uint8)
        inside[1:] = kind[:-1] != BLANK
        yield low, chunk, COUNT[inside, kind]
        low = high


def _same_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans at ``a`` and ``b``, of equal ``size``, hold the same bytes."""
    before = np.cumsum(size) - size
    step = np.arange(int(size.sum())) - np.repeat(before, size)
    differ = data[np.repeat(a, size) + step] != data[np.repeat(b, size) + step]
    return np.add.reduceat(differ, before, dtype=np.int64) == 0 if len(size) else np.zeros(0, bool)


def first_words(data: np.ndarray, begins: np.ndarray, size: np.ndarray, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Put the words of each document into one hash table; True for each word that wasn't there yet.

    A word that meets another in its slot is compared with it byte by byte, and
    goes on to the next slot if they differ.
    """
    room = 2 << len(begins).bit_length()
    table = np.full(room, -1, np.int64)
    slot = ((hashes ^ doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(room - 1)).astype(np.int64)
    new, todo = np.zeros(len(begins), bool), np.arange(len(begins))
    while len(todo):
        here = slot[todo]
        free = table[here] < 0
        table[here[free]] = todo[free]
        there = table[here]
        new[todo[there == todo]] = True
        like = np.flatnonzero((doc[there] == doc[todo]) & (hashes[there] == hashes[todo]) & (size[there] == size[todo]))
        settled = np.zeros(len(todo), bool)
        settled[like] = _same_spans(data, begins[there[like]], begins[todo[like]], size[todo[like]])
        todo = todo[~settled]
        slot[todo] = (slot[todo] + 1) & (room - 1)
    return new


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text; null counts as empty."""
    raw = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    length = np.array([len(t) for t in raw], np.int64)
    starts = np.cumsum(length + 1) - length - 1
    of_bits = {IS_CAPITAL: 2, IS_SYMBOL: 3, IS_INNER: 4}
    out = np.zeros((len(raw), len(MEASURES)), np.int64)
    begins, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    doc_of = lambda at: np.searchsorted(starts, at, "right") - 1
    for low, chunk, counts in _transduce(data):
        first, last = np.flatnonzero(counts & BEGIN), np.flatnonzero(counts & END)
        begins.append(first + low)
        ends.append(last + low)
        hashes.append(span_hashes(chunk, first, last))
        for bit, column in of_bits.items():
            out[:, column] += np.bincount(doc_of(np.flatnonzero(counts & bit) + low), minlength=len(raw))
    begin = np.concatenate(begins)
    doc = doc_of(begin)
    new = first_words(data, begin, np.concatenate(ends) - begin, np.concatenate(hashes), doc)
    out[:, 0] = np.bincount(doc, minlength=len(raw))
    out[:, 1] = np.bincount(doc[new], minlength=len(raw))
    out[:, 4] = length - out[:, 4]
    return out


def text_measures(text: Column) -> Column:
    """Words, distinct words, capitals A to Z, symbols ``#$%&*|`` and code points of a text.

    Words are separated by space and the controls 9 to 13, and differ in case.
    Null counts as empty.
    """
    fields = ", ".join(f"{m}: long" for m in MEASURES)

    @F.arrow_udf(f"struct<{fields}>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *map(measure, slices(texts))])
        return pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(MEASURES))], list(MEASURES))

    # Else every use of a measure would read the texts again.
    return measured.asNondeterministic()(text)


def copies_earlier(docs: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``copied``: whether a row with a smaller id has the same digest.

    A null id counts as the largest; rows equal in id don't count as copies of
    each other.  ``docs`` is read twice, so it should be stored.
    """
    first = stored(
        docs.groupBy(F.col(digest_col).alias("of_digest")).agg(F.min(id_col).alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"), "first-copies")
    later = F.col("first_id").isNotNull() & (F.col(id_col).isNull() | (F.col("first_id") < F.col(id_col)))
    return docs.join(first, docs[digest_col] == first["of_digest"], "left").withColumn("copied", later).drop(
        "of_digest", "first_id")


def audit_filters(
    docs: DataFrame, fails: Mapping[str, Column], part: Column, lost: Mapping[str, Column],
) -> DataFrame:
    """Count what every filter removes at every step of every order of the filters.

    ``fails`` gives, for the one-letter name of each filter, the condition under
    which a document fails it, and ``lost`` names conditions to count among the
    removed.  The result has one row for each value of ``part``, order and step:
    documents that are left (``kept``), that the filter removes there
    (``removed``), that fail it but are gone already (``redundant``), that fail
    it alone (``unique_fails``), those removed for which a condition of ``lost``
    holds, and what the filter removes over all orders together (``shapley``).

    A null condition counts as false.  What a filter removes depends on which
    filters came before it, not on their order, so the documents are counted
    once by the set of filters that they fail, and everything else works on
    these few counts.
    """
    names = list(fails)
    bits = sum((F.when(fails[name], 1 << k).otherwise(0) for k, name in enumerate(names)), F.lit(0))
    counts = {"docs": F.lit(1), **{name: F.when(holds, 1).otherwise(0) for name, holds in lost.items()}}
    patterns = (
        docs.select(part.alias("part"), bits.alias("bits"), *[c.alias(f"n_{name}") for name, c in counts.items()])
        .groupBy("part", "bits").agg(*[F.sum(f"n_{name}").alias(f"n_{name}") for name in counts])
    )
    steps = [
        ("".join(order), k + 1, names.index(name), sum(1 << names.index(b) for b in order[:k]))
        for order in permutations(names) for k, name in enumerate(order)
    ]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    cases = patterns.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))).withColumn(
        "before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))))
    own = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    failing, gone = F.col("bits").bitwiseAND(own) != 0, F.col("bits").bitwiseAND(F.col("before")) != 0
    total = lambda holds, name="docs": F.sum(F.when(holds, F.col(f"n_{name}")).otherwise(0))
    found = cases.filter(F.col("before").bitwiseAND(own) == 0).groupBy("part", "filter", "before").agg(
        total(~failing & ~gone).alias("kept"),
        total(failing & ~gone).alias("removed"),
        total(failing & gone).alias("redundant"),
        total(F.col("bits") == own).alias("unique_fails"),
        *[total(failing & ~gone, name).alias(name) for name in lost],
        # Of the filters that a document fails, each comes first in equally many orders.
        F.sum(F.when(failing, F.col("n_docs") * (factorial(len(names)) / F.bit_count("bits"))).otherwise(0))
        .cast("long").alias("shapley"),
    )
    # One row for each step of each order, whatever the size of the documents.
    return found.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")
