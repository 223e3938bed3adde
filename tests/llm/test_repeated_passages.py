"""Repeated passages against a search through all strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from fieldmap.llm.repeated_passages import _pack, _suspect_texts, cut_repeated_passages, segments
from fieldmap.llm.suffix_order import rank_windows


def brute_force(rows, length):
    """id -> (removed spans, kept bytes), by a set of every earlier string."""
    out, earlier, waiting = {}, set(), set()
    by_id = sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: r[0])
    last = None
    for i, raw in by_id:
        if i != last:
            earlier |= waiting
            waiting = set()
        last = i
        drop = [False] * len(raw)
        for p in range(len(raw) - length + 1):
            if raw[p:p + length] in earlier:
                drop[p:p + length] = [True] * length
            waiting.add(raw[p:p + length])
        spans = sum(d and (k == 0 or not drop[k - 1]) for k, d in enumerate(drop))
        out[i] = sum(drop), spans, bytes(b for b, d in zip(raw, drop) if not d)
    return out


def made_up_texts(seed, n):
    """Random texts that share passages, with repetitive, short, empty and null ones."""
    rng = random.Random(seed)
    words = ["ab", "cé", "der", "the", "an", "zu", "x", "ing"]
    passages = [" ".join(rng.choices(words, k=rng.randint(10, 60))) for _ in range(6)]
    rows = [(0, None), (1, ""), (2, "a" * 700), (3, "b" + "a" * 300), (4, "xyz " * 90), (5, "yz x" * 50)]
    for i in range(6, n):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            p = rng.choice(passages)
            a = rng.randint(0, len(p) // 3)
            parts.insert(rng.randint(0, 3), p[a: a + rng.randint(30, 200)])
        rows.append((i, "".join(parts)))
    return rows


def test_ranks_sort_and_tell_equal_strings():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    starts = rng.integers(0, 3900, 1500)
    rank = rank_windows(data, starts, 30, shallow=8)
    texts = [data[s:s + 30].tobytes() for s in starts]
    assert [texts[k] for k in np.argsort(rank, kind="stable")] == sorted(texts)
    assert len(set(rank.tolist())) == len(set(texts))


def test_removes_what_smaller_ids_have(spark):
    for seed, length in ((1, 50), (2, 30)):
        rows = made_up_texts(seed, 80)
        random.Random(9).shuffle(rows)
        docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, home string")
        found = cut_repeated_passages(docs, length=length).collect()
        want = brute_force(rows, length)
        assert len(found) == len(rows)
        for r in found:
            removed = sum(s.end - s.begin for s in r.removed)
            assert (removed, len(r.removed), bytes(r.kept)) == want[r.id], r.id


def test_empty_table_and_odd_ids(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, text), (7, text), (7, text), (9, "same " + text)]
    found = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.id is not None, r.id, len(r.kept)) for r in found)
    assert left == [(False, None, len(text)), (True, 7, 0), (True, 7, 0), (True, 9, 5)]


def test_copies_in_a_group_send_their_text_once():
    text = " ".join(f"word{k}" for k in range(200))
    raw = np.frombuffer(text.encode(), np.uint8)
    grams, _, _ = segments(raw, np.array([0, len(raw)]), 50, 16)
    replies = pa.table({"to": pa.array([0], pa.int32()), "grams": [_pack(grams.view(np.int64), 6)], "hot": [bytes(len(grams))]})

    def sent(copies):
        ids = list(range(copies))
        docs = pa.table({"row_id": ids, "row_hash": ids, "text": [text] * copies})
        table = _suspect_texts(50, 16, 7)((pa.scalar(0),), docs, replies)
        return sum(len(t) for t in table["text"].to_pylist() if t)

    assert sent(300) == sent(1) > 0


def test_copies_and_shared_passages_over_many_groups(spark):
    rows = made_up_texts(4, 60)
    rows += [(100 + k, rows[20 + k % 3][1]) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute_force(rows, 50)
    for size, most in ((2000, 20_000), (1 << 20, 20_000), (2000, 5), (1 << 20, 0)):
        for r in cut_repeated_passages(docs, group_bytes=size, most=most).collect():
            assert (sum(s.end - s.begin for s in r.removed), len(r.removed), bytes(r.kept)) == want[r.id], r.id


def test_a_passage_in_many_surroundings_is_spread_over_groups():
    """Made-up documents that share a passage and nothing else: no group gets a large part of their strings."""
    rng = random.Random(6)
    passage = " ".join(f"shared{k}" for k in range(20))
    other = lambda: "".join(rng.choices("abcdefghij ", k=60))
    texts = [other() + passage + other() for _ in range(2000)]
    raw = np.frombuffer(passage.encode(), np.uint8)
    grams, _, _ = segments(raw, np.array([0, len(raw)]), 50, 16)
    grams = np.unique(grams)
    replies = lambda hot: pa.table({"to": pa.array([0], pa.int32()), "grams": [_pack(grams.view(np.int64), 6)], "hot": [bytes([hot]) * len(grams)]})
    docs = pa.table({"row_id": range(2000), "row_hash": range(2000), "text": texts})

    def largest(hot):
        table = _suspect_texts(50, 16, 101)((pa.scalar(0),), docs, replies(hot))
        sizes = [len(i or b"") // 8 for i in table["ids"].to_pylist()]
        return max(sizes) / sum(sizes)

    assert largest(0) > 0.2 and largest(1) < 0.02
