"""Shuffled shards whose order can be computed.

Documents are numbered in the order of their ids, and a keyed permutation of
the numbers 0 to n-1 shuffles them: a Feistel cipher over the next power of
four, applied again while its result is n or more.  A document's shard and slot
follow from its number alone, and its number from its shard and slot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import inner, numbered, outer


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit numbers (multiply and shift, as usual for hash finalisers)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(
    numbers: np.ndarray, n: int, seed: int, rounds: int = 6, back: bool = False, stretch: int | None = None,
) -> np.ndarray:
    """Permutation of 0 to n-1 chosen by ``seed``; with ``back``, its inverse.

    With ``stretch``, numbers stay within their run of so many successive ones,
    and each run has a permutation of its own.
    """
    if stretch:
        run, out = numbers // stretch, numbers.copy()
        for last in (False, True):  # the last run may be shorter
            some = (run == n // stretch) == last
            size = n % stretch if last else stretch
            out[some] = run[some] * stretch + _permute(numbers[some] % stretch, size, seed, rounds, back, run[some])
        return out
    return _permute(numbers, n, seed, rounds, back, np.zeros(len(numbers), np.int64))


def _permute(numbers: np.ndarray, n: int, seed: int, rounds: int, back: bool, run: np.ndarray) -> np.ndarray:
    bits = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = [int(k) for k in np.random.default_rng(seed).integers(1, 1 << 62, rounds)]
    out, run = numbers.astype(np.uint64), run.astype(np.uint64) << np.uint64(32)
    todo = np.arange(len(out))
    while len(todo):
        left, right, of_run = out[todo] >> bits, out[todo] & mask, run[todo]
        for key in reversed(keys) if back else keys:
            if back:
                left, right = right ^ (_mix(left ^ of_run, key) & mask), left
            else:
                left, right = right, left ^ (_mix(right ^ of_run, key) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, n: int, seed: int, stretch: int | None = None) -> int:
    """The row number that stands in a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, back=True, stretch=stretch)[0])


def shard_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 40,
    seed: int = 42,
    order_col: str | None = None,
    stretch: int | None = None,
) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` to every document.

    Shards hold equally many rows, give or take one, and their slots run from 0
    without gaps.  Rows are numbered by ``order_col``, if given, then by id, null
    first, and by a hash of id and text, so reruns agree; each repeated row gets a
    place of its own.  With ``stretch``, rows are shuffled only within so many
    successive ones: slots then follow ``order_col``, as a curriculum needs.
    """
    order = [f"in_{c}" for c in (order_col, id_col) if c]
    rows = numbered(inner(docs, id_col, text_col), [*order, "row_hash"], "row_no", "row-numbers")
    n = rows.count()

    @F.arrow_udf("long")
    def shuffled(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), n, seed, stretch=stretch))

    place = F.col("place")
    return outer(
        rows.withColumn("place", shuffled("row_no")), docs.columns,
        {"row_no": F.col("row_no"), "shard": (place % shards).cast("int"), "slot": F.floor(place / shards)},
    )
