"""The filter audit against a plain count over all orders of the filters."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from fieldmap.llm import jobs
from fieldmap.llm.filter_audit import MEASURES, audit_filters, first_words, measure
from pyspark.sql import functions as F

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def made_up_texts():
    rng = random.Random(21)
    words = ["the", "The", "Ünder", "x#y", "Σας", "👍🏽", "a b", "AB|CD", "12", "of", "…", "Z"]
    texts = [None, "", " ", "\n\t", "A", " A", "A ", "é", "w" * 5000, "#" * 70, "word " * 60, "same text", "same text", "same text "]
    for _ in range(150):
        own = rng.sample(words, rng.randint(1, 6)) + [f"w{k}" for k in range(rng.choice([0, 0, 40, 90]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(rng.choices(own, k=rng.randint(0, 120))))
    return texts + rng.choices(texts, k=40)


def plain_measures(text):
    words = WORD.findall(text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(re.findall("[#$%&*|]", text or "")), len(text or ""))


def test_measures_equal_plain_counts():
    texts = made_up_texts()
    long = " ".join(f"w{k % 70000} Ä" for k in range(250_000))
    for some in (texts, [long], ["x" * (3 << 20), None, "x " * 10], []):
        assert [tuple(r) for r in measure(pa.array(some, pa.string())).tolist()] == list(map(plain_measures, some))
    assert len(MEASURES) == 5


def test_words_with_equal_hashes_are_told_apart():
    data = np.frombuffer(b"ab ab cd ab cd ef ", np.uint8)
    begins, doc = np.arange(6) * 3, np.array([0, 0, 0, 0, 1, 1])
    new = first_words(data, begins, np.full(6, 2), np.zeros(6, np.uint64), doc)
    # Which of equal words stands for them all is left open.
    found = Counter((int(d), bytes(data[b:b + 2])) for d, b in zip(doc[new], begins[new]))
    assert found == {(0, b"ab"): 1, (0, b"cd"): 1, (1, b"cd"): 1, (1, b"ef"): 1}


def plain_audit(docs, labels):
    first, rows = {}, []
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, source in docs:
        words, distinct, capitals, symbols, chars = plain_measures(text)
        earliest = first.get(text or "")
        fails = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * chars, "D": symbols > 0,
                 "E": earliest is not None and (i is None or earliest < i)}
        rows.append((source or "", {f for f, bad in fails.items() if bad}, *labels.get(i, (None, None))))
    out, ever = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                ever[part, f] += len(gone)
                failing = sum(f in r[1] for r in everything)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(r[1] == {f} for r in everything),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)]
    return {k: (*v, ever[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_counts_every_order(spark, tmp_path):
    texts = made_up_texts()
    rng = random.Random(22)
    docs = [(k, t, rng.choice(["a", "b", "", None])) for k, t in enumerate(texts)]
    docs += [(None, "same text", "a"), (None, "only without id", "b"), (None, "only without id", "b"), (11, "same text", "a")]
    rng.shuffle(docs)
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 150, 2)}
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.filter_interactions(spark, str(tmp_path)).collect()}
    assert found == plain_audit(docs, labels)


@pytest.mark.parametrize("rows", [[], [(None,), (5,)]])
def test_audit_of_other_filters_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "size int")
    found = audit_filters(docs, {"x": F.col("size") > 3, "y": F.col("size") > 4}, F.lit("all"), {}).collect()
    assert {tuple(r) for r in found} == ({
        ("all", "xy", 1, 1, 1, 0, 0, 1), ("all", "xy", 2, 1, 0, 1, 0, 1),
        ("all", "yx", 1, 1, 1, 0, 0, 1), ("all", "yx", 2, 1, 0, 1, 0, 1)} if rows else set())
