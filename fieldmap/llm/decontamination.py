"""Finding benchmark passages in training documents, also with changed words.

A spaced seed is a mask over a few successive words that ignores some of them.
Documents and benchmark items are hashed under each mask; where hashes agree,
the whole item is laid over the document at that place and compared word by
word.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import inner, outer, own, same_row, stored
from .words import slices, word_hashes

#: Which of successive words count: 1 yes, 0 ignored.  Together they hit nearly
#: every item of 14 words or more in which a fifth of the words was changed.
MASKS = ("11111", "1101011", "11100011", "1100100101")
#: Items of up to so many words get more masks where these miss some changes.
SHORT = 10
FOUND = "array<struct<item_id:long,first_word:long,n_words:long,n_same:long>>"


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the counted words under the mask, laid at each word."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            out = (out ^ hashes[k: k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def _short_masks(n_words: int, similarity: float) -> set[str]:
    """Masks that leave out the changed words of an item wherever none of ``MASKS`` does."""
    out = set()
    for changed in combinations(range(n_words), n_words - math.ceil(similarity * n_words)):
        same = "".join("0" if k in changed else "1" for k in range(n_words))
        if not any(all(a <= b for a, b in zip(mask, same[k:])) for mask in MASKS for k in range(n_words - len(mask) + 1)):
            out.add(same.strip("0"))
    return out - {""}


#: Not part of any word: invisible marks such as soft hyphens and joiners.
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
#: Spaces, quotes, dashes and other signs beyond ASCII.
SEPARATORS = re.compile(r"[^\w\x00-\x7f]+")
#: Letters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, kana and ideographs.
UNSPACED = re.compile("([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def plain_words(text: str) -> str:
    """The text with one spelling for each word, and ASCII white space or signs between all words.

    Case, typography (width, ligatures, quotes, dashes, kinds of space) and invisible
    marks are evened out.  Where a script has no spaces, each letter is a word.
    """
    if text.isascii():
        return text
    # By way of upper case, which ß and SS, ı and I share.
    text = unicodedata.normalize("NFKC", INVISIBLE.sub("", text).upper().casefold())
    text = SEPARATORS.sub(" ", text)
    return UNSPACED.sub(r" \1 ", text) if UNSPACED.search(text) else text


def _plain(texts: pa.Array) -> pa.Array:
    raw = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([t if t is None or t.isascii() else plain_words(t.decode(errors="replace")).encode() for t in raw], pa.large_binary())


class Items:
    """Benchmark items with their words and, for each mask, their sorted seeds."""

    def __init__(self, ids: list[int | None], texts: list[str], min_words: int, similarity: float):
        hashes, starts = word_hashes(_plain(pa.array(texts, pa.large_string())))
        long_enough = np.flatnonzero(np.diff(starts) >= min_words).tolist()
        self.ids, self.words = [ids[k] for k in long_enough], [hashes[starts[k]: starts[k + 1]] for k in long_enough]
        users_of = defaultdict(list, {mask: list(range(len(self.words))) for mask in MASKS})
        short = {n: _short_masks(n, similarity) for n in {len(w) for w in self.words} if n <= SHORT}
        for k, w in enumerate(self.words):
            for mask in short.get(len(w), ()):
                users_of[mask].append(k)
        self.tables = []
        for mask, users in sorted(users_of.items()):
            seeds = [_seeds(self.words[k], mask) for k in users]
            all_seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
            item = np.repeat(np.array(users, np.int64), [len(s) for s in seeds])
            place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(s)) for s in seeds)])
            order = np.argsort(all_seeds, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[all_seeds >> np.uint64(44)] = True
            self.tables.append((mask, maybe, all_seeds[order], item[order], place[order]))

    def found_in(self, doc: np.ndarray, hits: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> list[dict]:
        """Items that cover the document at a hit with enough equal words; the best place of each."""
        best: dict[int, tuple[int, int]] = {}
        tried = np.unique(np.concatenate([np.stack(h, 1) for h in hits]), axis=0)
        for item, shift in tried.tolist():
            words = self.words[item]
            first = max(shift, 0)
            part = doc[first: max(shift + len(words), 0)]
            same = int(np.count_nonzero(part == words[first - shift: first - shift + len(part)]))
            if same >= similarity * len(words) and same > best.get(item, (0, 0))[0]:
                best[item] = same, first
        return [{"item_id": self.ids[k], "first_word": first, "n_words": len(self.words[k]), "n_same": same}
                for k, (same, first) in sorted(best.items())]

    def search(self, texts: pa.Array, similarity: float) -> list[list[dict]]:
        hashes, starts = word_hashes(_plain(texts))
        hits: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for mask, maybe, seeds, items, places in self.tables:
            here = _seeds(hashes, mask)
            at = np.flatnonzero(maybe[here >> np.uint64(44)])
            low, high = np.searchsorted(seeds, here[at]), np.searchsorted(seeds, here[at], "right")
            at, low, n = at[high > low], low[high > low], (high - low)[high > low]
            docs = np.searchsorted(starts, at, "right") - 1
            # Every entry of a seed that several item places share.
            which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            shift = np.repeat(at - starts[docs], n) - places[which]
            docs = np.repeat(docs, n)
            for a, b in zip(*_runs(docs)):
                hits.setdefault(int(docs[a]), []).append((items[which[a:b]], shift[a:b]))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for d, h in hits.items():
            found[d] = self.found_in(hashes[starts[d]: starts[d + 1]], h, similarity)
        return found


def _runs(sorted_values: np.ndarray) -> tuple[list[int], list[int]]:
    """Where runs of equal values start and end."""
    cuts = np.flatnonzero(np.diff(sorted_values)) + 1
    return ([0, *cuts.tolist()], [*cuts.tolist(), len(sorted_values)]) if len(sorted_values) else ([], [])


def _searcher(items: Broadcast, similarity: float):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("item_id", "first_word", "n_words", "n_same")]))
        for texts in batches:
            yield pa.array([f for part in slices(texts) for f in items.value.search(part, similarity)], kind)

    # Else a filter on the result would search every text a second time.
    return search.asNondeterministic()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    min_words: int = 5,
    pass_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``leaks`` to every document: the benchmark items that it holds.

    An item is held where at least ``similarity`` of its words stand in the
    document, in their places.  Words are runs of letters and digits, and single
    letters in scripts without spaces, such as Chinese, Japanese and Thai; case
    and typography don't count.  A leak gives the item, its first word's number in
    the document, the item's words and how many are the same.  Items of fewer than
    ``min_words`` words can't be told from ordinary text and are not looked for,
    nor are null ones.  Items may share an id or have none; each text is looked
    for.  Null and empty documents hold nothing.  A column ``leaks`` of the caller
    is replaced.

    The items go to the tasks in groups of at most ``pass_bytes`` of text.  A
    larger benchmark takes more passes over the documents, one after the other, so
    that no task ever holds more than one group.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).dropna(subset="text")
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1

    def shared(group: int) -> Broadcast:
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).distinct().orderBy("id", "text").collect()
        return docs.sparkSession.sparkContext.broadcast(Items([r.id for r in rows], [r.text for r in rows], min_words, similarity))

    if groups == 1:
        return docs.withColumn("leaks", _searcher(shared(0), similarity)(F.col(text_col)))
    rows, passes = inner(docs, id_col, text_col), []
    for group in range(groups):
        part = shared(group)
        found = rows.select("row_hash", own(id_col).alias("row_id"), _searcher(part, similarity)(own(text_col)).alias("found"))
        passes.append(stored(found.filter(F.size("found") > 0), "benchmark-leaks"))
        part.unpersist()
    # Rows equal in id and text have the same leaks, once in each pass.
    leaks = reduce(DataFrame.unionByName, passes).distinct().groupBy("row_hash", "row_id").agg(
        F.flatten(F.collect_list("found")).alias("found"))
    return outer(rows.join(leaks, same_row(rows, leaks, id_col), "left"), docs.columns,
                 {"leaks": F.coalesce("found", F.array().cast(FOUND))})
