"""Stages of the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import corpus_pipeline
import pytest
from fieldmap.llm.frames import stored


def test_one_document_of_each_group_stays_with_repeated_and_null_ids(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "green", "blue", "grey"))
    rows = [(7, a), (7, a), (9, a), (None, a), (None, b), (None, b), (None, c), (7, d), (8, d)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents-of-a-test")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(7, a), (None, b), (None, c), (7, d)], key=str)


def test_whole_run(spark, tmp_path):
    rng = random.Random(51)
    words = [f"w{k}" for k in range(3000)]
    item = " ".join(f"item{k}" for k in range(20))
    docs, labels = [], []
    for i in range(3000):
        text = rng.choices(words, k=40)
        if i % 10 == 0:  # insults made up for the test
            text[3:3] = ["gnarf", "blork"]
        if i < 2000:
            labels.append((i, 1, int(i % 10 == 0)))
        if i % 50 == 1:
            text[7:7] = item.split()
        docs.append((i, " ".join(text), f"s{i % 3}", "en", f"size {i}", f"print {i}", i / 2, -i))
    docs += [(10_000 + d[0], *d[1:]) for d in docs if d[0] % 7 == 3]
    columns = "doc_id long, text string, source string, lang string, size string, fingerprint string, rating double, row_key long"
    spark.createDataFrame(docs, columns).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "source", "lang", "size", "fingerprint", "rating", "row_key", "shard", "slot"]
    rows = result.collect()
    assert {tuple(r[:8]) for r in rows} <= set(docs)
    kept = {r.doc_id for r in rows}
    good = {i for i in range(3000) if i % 10 and i % 50 != 1}
    assert len(kept - good) <= 0.01 * len(good)
    # By its weight, the mix takes five sixths of the second source and all of the others.
    assert len({i for i in good - kept if i % 3 != 1}) <= 0.01 * len(good) and len(good - kept) <= 0.07 * len(good)

    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The weight of the first source rises during training, that of the third falls.
    middle = max(map(max, slots.values())) / 2
    everything, early = Counter(r.source for r in rows), Counter(r.source for r in rows if r.slot < middle)
    shares = [early[s] / everything[s] for s in ("s0", "s1", "s2")]
    order = sorted(range(3), key=lambda k: shares[k])
    assert order == [0, 1, 2] and shares[1] - shares[0] > 0.08 and shares[2] - shares[1] > 0.08


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table(spark, tmp_path, stage):
    columns = "doc_id long, text string, source string, lang string"
    for name, schema in {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = stored(spark.createDataFrame([], columns), "documents-of-a-test")
    assert stage(spark, docs, str(tmp_path)).count() == 0
