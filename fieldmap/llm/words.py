"""Hashes of all words of a batch of texts, computed on the raw bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Base of the polynomial word hash and its inverse, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 1 << 64)

#: A to Z lower-cased, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Which bytes belong to words: ASCII letters and digits and all of other scripts.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Which bytes are ASCII punctuation.
SIGNS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts; null counts as empty."""
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset: raw.offset + len(raw) + 1] if len(raw) else np.zeros(1, np.int64)
    data = np.frombuffer(raw.buffers()[2], np.uint8) if raw.buffers()[2] else np.zeros(0, np.uint8)
    return data, starts


def slices(texts: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """Successive texts of about ``size`` bytes together, so that work on them needs little memory."""
    _, starts = raw_bytes(texts)
    cuts = np.searchsorted(starts, np.arange(starts[0] + size, starts[-1], size))
    edges = np.unique([0, *cuts.tolist(), len(texts)]).tolist()
    for a, b in zip(edges, edges[1:]):
        yield texts.slice(a, b - a)


def span_hashes(chunk: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span of ``chunk``."""
    size = 1 << max(21, len(chunk).bit_length())
    sums = np.zeros(len(chunk) + 1, np.uint64)
    np.cumsum(_byte_values()[chunk] * _powers(BASE, size)[: len(chunk)], out=sums[1:])
    value = (sums[ends] - sums[begins]) * _powers(BACK, size)[begins]
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


def word_hashes(texts: pa.Array, inside: np.ndarray = LETTERS, piece: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts): a 64-bit hash of every word, and where each text's words start.

    Words are the longest runs of bytes for which ``inside`` holds.  The bytes
    are taken a piece at a time, cut between words, so that memory beyond the
    result doesn't grow with the texts.
    """
    data, starts = raw_bytes(texts)
    hashes, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    low, end = int(starts[0]), int(starts[-1])
    while low < end:
        high = min(low + piece, end)
        while high < end and inside[data[high]] and inside[data[high - 1]]:
            run = data[high: high + 4096]
            stop = np.flatnonzero(~inside[run])
            high = min(high + (int(stop[0]) if len(stop) else len(run)), end)
        chunk = LOWER[data[low:high]]
        word = np.zeros(len(chunk) + 2, bool)
        word[1:-1] = inside[chunk]
        first = word[1:-1] & ~word[:-2]
        last = word[1:-1] & ~word[2:]
        cuts = starts[np.searchsorted(starts, low):np.searchsorted(starts, high)] - low
        first[cuts] |= word[1:-1][cuts]
        inner = cuts[cuts > 0]
        last[inner - 1] |= word[1:-1][inner - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(span_hashes(chunk, begins, ends))
        at.append(begins + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at), starts)
