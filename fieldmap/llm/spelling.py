"""Spelling variants: rare words one letter away from a much more frequent one.

The words are arranged in a trie by how many letters of each letter group they
have.  One changed letter adds at most one letter to one group and takes at
most one from another, so the search for near words follows, from each node,
the branch with the same count, and one with a letter more or fewer while that
surplus or deficit has not been spent.  Words in the leaves reached are then
compared letter by letter.  The top levels of the trie are spread over tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored

#: Letter groups are code points modulo ``GROUPS``; the trie takes frequent groups first.
GROUPS = 8
LEVELS = [5, 4, 1, 7, 6, 3, 2, 0]
#: So many levels are spread over tasks.
TOP = 4


def count_words(docs: DataFrame, text_col: str, letters: str, min_letters: int, min_count: int) -> DataFrame:
    """(word, n): words of at least ``min_letters`` letters that occur ``min_count`` times, A to Z lower-cased."""
    word, other = re.compile(f"[{letters}]{{{min_letters},}}"), re.compile(f"[^{letters}]")

    def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
        start = 0
        while start < len(text):
            cut = other.search(text, start + size)
            end = cut.start() if cut else len(text)
            yield text[start:end]
            start = end

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts leave the task in parts, so that its memory doesn't grow with the vocabulary.
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                for piece in pieces((value.as_py() or b"").lower().decode(errors="replace")):
                    counts.update(word.findall(piece))
                if len(counts) > 500_000:
                    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select(F.col(text_col)).mapInArrow(counted, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each group for each word, in the order of the trie's levels."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % GROUPS
    word = np.repeat(np.arange(len(words)), list(map(len, words)))
    return np.bincount(word * GROUPS + codes, minlength=len(words) * GROUPS).reshape(-1, GROUPS)[:, LEVELS]


def _steps() -> np.ndarray:
    """All changes of the top levels' counts by a surplus and a deficit of one at most."""
    one = np.eye(TOP, dtype=np.int64)
    none = np.zeros(TOP, np.int64)
    return np.unique([a - b for a in (none, *one) for b in (none, *one)], axis=0)


def subtrees(word: Column) -> Column:
    """The subtrees below the top levels that can hold a word's near words, and whether it stands there itself."""

    @F.arrow_udf("array<struct<cell:long,own:boolean>>")
    def visited(words: pa.Array) -> pa.Array:
        steps = _steps()
        counts = letter_counts(words.to_pylist())[:, None, :TOP] + steps[None]
        real = (counts >= 0).all(2)
        # 16 bits for each count: words with over 65,000 letters of a group may share a cell, which does no harm.
        cells = ((counts & 0xFFFF) << (16 * np.arange(TOP))).sum(2)
        own = np.broadcast_to((steps == 0).all(1), real.shape)
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(real.sum(1))]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(cells[real]), pa.array(own[real])], ["cell", "own"]))

    return visited(word)


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) < len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and a[k + 1:] == b[k + (len(a) == len(b)):]


class Leaf:
    """Words with the same letter counts, and so of one length, findable by any two thirds of their letters."""

    def __init__(self, length: int):
        self.length, self.first, self.second = length, length // 3, 2 * length // 3
        self.by_start: dict[str, list[str]] = {}
        self.by_end: dict[str, list[str]] = {}
        self.by_ends: dict[tuple[str, str], list[str]] = {}

    def parts(self, word: str) -> tuple[str, str, tuple[str, str]]:
        """What ``word`` has in common with a word of the leaf, if their difference is in the last, first or middle third."""
        longer = len(word) - self.length
        i, j = max(self.first + longer, 0), max(self.second + longer, 0)
        return word[: self.second], word[i:], (word[: self.first], word[j:])

    def add(self, word: str) -> None:
        for table, part in zip((self.by_start, self.by_end, self.by_ends), self.parts(word)):
            table.setdefault(part, []).append(word)

    def near(self, word: str) -> set[str]:
        start, end, ends = self.parts(word)
        alike = {*self.by_start.get(start, ()), *self.by_end.get(end, ()), *self.by_ends.get(ends, ())}
        return {w for w in alike if one_letter_apart(word, w)}


class LetterTrie:
    """Words by their letter counts, level by level."""

    def __init__(self, words: Iterable[tuple[tuple[int, ...], str]]):
        self.root: dict = {}
        self.reached: dict[tuple[int, ...], list[Leaf]] = {}
        for counts, word in words:
            node = self.root
            for c in counts[:-1]:
                node = node.setdefault(c, {})
            if counts[-1] not in node:
                node[counts[-1]] = Leaf(len(word))
            node[counts[-1]].add(word)

    def leaves(self, node: dict | Leaf, counts: tuple[int, ...], surplus: int = 1, deficit: int = 1) -> Iterator[Leaf]:
        """Depth-first, the leaves whose counts differ by what is left of the surplus and the deficit."""
        if not counts:
            yield node
            return
        count, rest = counts[0], counts[1:]
        if count in node:
            yield from self.leaves(node[count], rest, surplus, deficit)
        if surplus and count + 1 in node:
            yield from self.leaves(node[count + 1], rest, 0, deficit)
        if deficit and count - 1 in node:
            yield from self.leaves(node[count - 1], rest, surplus, 0)

    def near(self, counts: tuple[int, ...], word: str) -> Iterator[str]:
        if counts not in self.reached:
            self.reached[counts] = list(self.leaves(self.root, counts))
        for leaf in self.reached[counts]:
            yield from leaf.near(word)


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each visitor of a cell; a cell's own words come first and build its trie."""
    columns = ["word", "n_near", "form", "form_n"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            cells, own, words, n = (c.to_pylist() for c in batch.columns)
            yield from zip(cells, own, map(tuple, letter_counts(words).tolist()), words, n)

    out, home, trie, uses = [], None, LetterTrie(()), {}
    for (cell, own), visitors in groupby(rows(), itemgetter(0, 1)):
        if own:
            visitors = list(visitors)
            home, trie, uses = cell, LetterTrie(v[2:4] for v in visitors), {v[3]: v[4] for v in visitors}
        if cell != home:
            continue
        for _, _, counts, word, _ in visitors:
            found = [(-uses[w], w) for w in trie.near(counts, word)]
            if found:
                most, form = min(found)
                out.append((word, len(found), form, -most))
        if len(out) > 10_000:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], columns)
            out = []
    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)], columns)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for the words of (word, n) that have near words.

    ``form`` is the most frequent near word, of equally frequent ones the first
    in code-point order.  A word visits up to 21 subtrees of the trie; a task
    holds one subtree at a time, about a fiftieth of the vocabulary at most, and
    its visitors stream past.
    """
    visits = words.select(F.inline(subtrees("word")), "word", "n").repartition("cell").sortWithinPartitions("cell", F.desc("own"))
    found = visits.mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of (word, form) that starts at each word ends; each pass doubles the reach."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    letters: str = "A-Za-zÀ-ÿ",
    min_letters: int = 7,
    min_count: int = 2,
    times: int = 10,
) -> DataFrame:
    """One row for each word of all texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are the longest runs of ``letters``, with A to Z lower-cased, that have
    ``min_letters`` letters and occur ``min_count`` times (``n``).  Two are near
    if one inserted, deleted or replaced letter turns one into the other.
    ``form`` is the word's most frequent near word, if that is at least ``times``
    as frequent; ``root`` is where following the forms ends, the word itself if it
    has none.  Null and empty texts have no words.
    """
    words = stored(count_words(docs, text_col, letters, min_letters, min_count), "word-counts")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("form_n") >= times * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")])
    near = stored(near, "near-words")
    return near.join(follow_forms(near.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
