"""Every column of the corpus jobs against plain versions, with repeated and null ids, copies and odd texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from fieldmap.llm import jobs
from test_corpus_operators import ascii_lower, odd_texts, plain_components, plain_fingerprint, plain_targets
from test_repeated_passages import brute_force
from tokenizers import Tokenizer

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source): ids repeat with equal and with other texts, and some are null."""
    texts = [t if t is None or len(t) < 9000 else t[:9000] for t in odd_texts()]
    out = [(k, t, f"s{k % 4}") for k, t in enumerate(texts)]
    out += [(5, texts[5], "s1"), (5, texts[5], "s1"), (6, "another text", "s2"), (None, "no id", None), (None, "no id", None), (None, None, "s0")]
    out += [(100 + k, "shared line\n" + (texts[k] or ""), None) for k in range(12, 30)]
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    mixed = random.Random(15).sample(rows, len(rows))
    spark.createDataFrame(mixed, "doc_id long, text string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, f"http://h{k % 5}.example/{k}", t) for k, (i, t, _) in enumerate(mixed)], "page_id long, url string, html string").write.parquet(
        f"{path}/pages.parquet")
    return str(path)


def same(found, want):
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_exact_copies(spark, folder, rows):
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[ascii_lower(t or "")].append(i)
    want = []
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        left = ids.copy()
        left.remove(top)
        want += [(i, top, len(ids), kept, sha(text)) for kept, some in ((True, [top]), (False, left)) for i in some]
    same(jobs.exact_copies(spark, folder), want)


def test_tokens(spark, folder, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count = lambda t: len(Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids)
    n = {t: count(t or "") for t in {t for _, t, _ in rows}}
    same(jobs.document_tokens(spark, folder), [(i, len((t or "").encode()), n[t], n[t] > 1024) for i, t, _ in rows])


def test_repeated_passages(spark, folder, rows):
    # Ids that repeat with other texts take nothing from each other, so each row is looked at with the rows of smaller ids.
    key = lambda i: -1 if i is None else i
    want = []
    for i, t, _ in rows:
        removed, spans, kept = brute_force([(key(j), x) for j, x, _ in rows if key(j) < key(i)] + [(key(i), t)], 50)[key(i)]
        want.append((i, len((t or "").encode()), removed, spans, sha(kept)))
    same(jobs.repeated_passages(spark, folder), want)


def test_shards(spark, folder, rows):
    found = jobs.document_shards(spark, folder).collect()
    assert Counter(tuple(r[:4]) for r in found) == Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), "rows") for i, t, _ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard is None
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_common_lines(spark, folder, rows):
    key = lambda line: ascii_lower(re.sub("^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$", "", line))
    docs = defaultdict(set)
    for i, t, _ in rows:
        for line in (t or "").split("\n"):
            docs[key(line)].add((i, t))
    want = []
    for i, t, _ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if not key(x) or len(docs[key(x)]) < 10]
        want.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert any(w[2] for w in want)
    same(jobs.common_lines(spark, folder), want)


def test_similar_documents(spark, folder, rows):
    prints = {t: plain_fingerprint(t, 3) for _, t, _ in rows}
    group = plain_components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 2)
    least = defaultdict(list)
    for i, t, _ in rows:
        if i is not None:
            least[group[prints[t]]].append(i)
    same(jobs.similar_documents(spark, folder),
         [(i, f"{prints[t]:016x}", min(least[group[prints[t]]], default=None)) for i, t, _ in rows])


def test_archived_pages(spark, folder, rows):
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    want = []
    for i, t, _ in rows:
        raw = (t or "").encode()
        top = max((j for j in groups[t or ""] if j is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want.append((i, len(raw), digest, *(("response", None) if i == top else ("revisit", top))))
    same(jobs.archived_pages(spark, folder), want)


def test_training_mix(spark, folder, rows):
    size = lambda t: len(WORD.findall(t or ""))
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += size(t)
    order = sorted(sizes, key=lambda s: (s is None, s))
    target = plain_targets(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2.0)
    found = jobs.training_mix(spark, folder).collect()
    by_size = Counter((i, size(t), sizes[s]) for i, t, s in rows)
    assert Counter((r.doc_id, r.size, r.source_size) for r in found) == by_size
    taken = Counter()
    of_size = {n: s for s, n in sizes.items()}
    for r in found:
        assert r.taken <= 2 * r["size"] and r.target == pytest.approx(target[of_size[r.source_size]])
        taken[of_size[r.source_size]] += r.taken
    longest = max(size(t) for _, t, _ in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)
    same(jobs.training_mix(spark, folder), map(tuple, found))
