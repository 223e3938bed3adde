"""Sorting of text suffixes: shallow by multikey quicksort, deep by blind tries."""

from __future__ import annotations

import numpy as np


class _Branch:
    """Inner node of a blind trie: which byte to look at, and a child for each value."""

    __slots__ = ("at", "next")

    def __init__(self, at: int, children: dict):
        self.at, self.next = at, children


def blind_trie(tails: list[bytes]) -> list[list[int]]:
    """The indexes of equally long strings in sorted order, equal strings together.

    Inner nodes hold only the place of the byte on which their strings part.  A
    new string goes down by those bytes alone, is compared once with the string
    it arrives at, and is hung in where the two first differ.
    """
    size = len(tails[0])
    root = (tails[0], [])
    for index, tail in enumerate(tails):
        node = root
        while isinstance(node, _Branch):
            node = node.next.get(tail[node.at]) or next(iter(node.next.values()))
        other = node[0]
        if other == tail:
            node[1].append(index)
            continue
        differ = size - ((int.from_bytes(other) ^ int.from_bytes(tail)).bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, _Branch) and node.at < differ:
            above, node = node, node.next[tail[node.at]]
        leaf = (tail, [index])
        if isinstance(node, _Branch) and node.at == differ:
            node.next[tail[differ]] = leaf
            continue
        branch = _Branch(differ, {other[differ]: node, tail[differ]: leaf})
        if above is None:
            root = branch
        else:
            above.next[tail[above.at]] = branch
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, _Branch):
            todo += [node.next[b] for b in sorted(node.next, reverse=True)]
        else:
            out.append(node[1])
    return out


def rank_windows(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = 24) -> np.ndarray:
    """Rank of the ``length`` bytes from each start, equal strings having equal ranks.

    Down to ``shallow`` bytes the strings are split by a character of eight bytes
    at a time, and only those still equal are split further.  What is left shares
    a long prefix and is ordered by blind tries.
    """
    rank = np.zeros(len(starts), np.int64)
    open_ = np.arange(len(starts))
    depths = range(0, min(shallow, length - 7), 8)
    for depth in depths:
        if not len(open_):
            return rank
        key = data[(starts[open_] + depth)[:, None] + np.arange(8)].view(">u8").ravel()
        order = np.lexsort((key, rank[open_]))
        open_, key = open_[order], key[order]
        old = rank[open_]
        first = np.ones(len(open_), bool)
        first[1:] = (old[1:] != old[:-1]) | (key[1:] != key[:-1])
        # A group's rank is the number of strings before it, so splits keep ranks apart.
        group = np.cumsum(first) - 1
        begins = np.flatnonzero(first)
        outer = np.ones(len(open_), bool)
        outer[1:] = old[1:] != old[:-1]
        base = np.maximum.accumulate(np.where(outer, np.arange(len(open_)), 0))
        rank[open_] = old + (begins[group] - base)
        open_ = open_[np.diff(np.append(begins, len(open_)))[group] > 1]
    if not len(open_):
        return rank
    done = len(depths) * 8
    open_ = open_[np.argsort(rank[open_], kind="stable")]
    cuts = np.flatnonzero(np.diff(rank[open_])) + 1
    raw = data.tobytes()
    for group in np.split(open_, cuts):
        before = int(rank[group[0]])
        for same in blind_trie([raw[s + done: s + length] for s in starts[group].tolist()]):
            rank[group[same]] = before
            before += len(same)
    return rank
