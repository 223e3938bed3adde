"""Licence notices against a plain search, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from fieldmap.llm import jobs
from fieldmap.llm.licenses import NOTICES, PHRASES, scan_licenses
from pyspark.sql import functions as F

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    words = words_of(text)
    return sorted((k, label) for label, phrase in PHRASES for k in range(len(words))
                  if words[k: k + len(phrase.split())] == phrase.split())


def made_up_texts():
    rng = random.Random(31)
    parts = ["Under the MIT License.", "under the mit", "license", "Apache License, Version 2.0", "CC-BY-NC", "cc by\nnc", "ccby nc",
             "CC by nc by nc", "the", "Ärger", "日本語", "2", "version", "underthe mit license", "under the MIT licensé"]
    texts = [None, "", " ", "mit", "cc by", "CC BY-NC", "cc by nc " * 3000]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)]
    return texts


def test_phrases_are_found_in_all_their_places(spark, tmp_path):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(None, "cc by nc"), (None, "cc by nc"), (3, "cc by nc x")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    docs = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in jobs.license_notices(spark, str(tmp_path)).collect()}
    want = set()
    for i, text in rows:
        places = plain_phrases(text)
        want.add((i, len(words_of(text)), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                  ",".join(sorted({label for _, label in places}))))
    assert docs == want


def test_notices_are_found_with_changed_words(spark):
    rng = random.Random(32)
    filler = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    docs, want = [], {}
    for i in range(200):
        k = i % len(NOTICES)
        part = words_of(NOTICES[k][1])
        n = len(part)
        changes = rng.randint(0, n // 5) if n >= 14 else 0
        for at in sorted(rng.sample(range(n), changes), reverse=True):
            part[at: at + 1] = rng.choice([["changed"], [], [part[at], "added"]])
        far = i % 10 == 9
        if far:  # Too few words are left.
            part = [w if j % 2 else "other" for j, w in enumerate(part)]
        before = filler(rng.randint(0, 40))
        docs.append((i, " ".join(before + part + filler(rng.randint(0, 40))), "x"))
        want[i] = set() if far else {NOTICES[k][0]}
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string, places string")).collect()
    assert {r.doc_id: {p.label for p in r.places} for r in found} == want
    assert all(r.doc_id % 10 == 9 or len(PHRASES) + r.doc_id % len(NOTICES) in [p.template for p in r.places] for r in found)
    assert all(0.8 <= p.share <= 1 for r in found for p in r.places)


def test_other_templates_and_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d a b c d")], "doc_id long, text string")
    found = scan_licenses(docs, [("x", "a b c"), ("y", "d A b")]).select(F.inline("places")).collect()
    assert sorted((p.label, p.begin, p.share) for p in found) == [("x", 0, 1.0), ("x", 4, 1.0), ("y", 3, 1.0)]
    assert scan_licenses(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, [("x", "a b")])
