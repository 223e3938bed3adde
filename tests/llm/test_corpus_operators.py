"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from fieldmap.llm.components import components
from fieldmap.llm.decontamination import benchmark_matches
from fieldmap.llm.exact_dedup import exact_duplicates
from fieldmap.llm.line_dedup import drop_common_lines
from fieldmap.llm.mixing import mix_sources, training_order
from fieldmap.llm.near_duplicates import close_links, fingerprint, near_duplicates
from fieldmap.llm.quality import BUCKETS, TextClassifier, features, rate_documents, train
from fieldmap.llm.sharding import permute, row_at, shard_documents
from fieldmap.llm.token_counts import token_counts
from fieldmap.llm.web_archive import payload_digest, url_keys, write_archive
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLANKS = "[\\x20\\x09-\\x0D]"
#: The names that operators use or return must not disturb them as caller's columns.
SCHEMA = "doc_id long, text string, source string, lang string, kept string, size string, row_hash string"


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def table(spark, texts, ids=None, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, source(k), "en", "x", None, "y") for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Texts made up for the tests: null, empty, blank, long, repeated and nearly repeated ones."""
    rng = random.Random(5)
    words = ["Ärger", "the", "The", "of", "cat", "İ", "ǅ", "x", "..", "sat", "mat", "Σας"]
    long = " ".join(rng.choices(words, k=3000))
    texts = [None, "", "", " \t ", "\n", "a\n", "A\n", "Ä", "ä", long, long, long[:-1], long.upper(), "\x0bline\x0c\nline "]
    for _ in range(60):
        texts.append("\n".join(" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(rng.randint(1, 6))))
    return texts


@pytest.mark.parametrize(("block", "bits"), [(8192, 64), (7, 64), (7, 3)])
def test_exact_duplicates(spark, block, bits):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[ascii_lower(t or "")].append(i)
    found = exact_duplicates(table(spark, texts), block_chars=block, hash_bits=bits).collect()
    assert len(found) == len(texts)
    for r in found:
        same = groups[ascii_lower(r.text or "")]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same)), r.doc_id
        assert r.row_hash == "y"


def test_exact_duplicates_with_null_and_repeated_ids(spark):
    found = exact_duplicates(table(spark, ["a", "a", "A", "b", "b", None, ""], [None, 5, 5, 7, 7, None, None])).collect()
    groups = defaultdict(list)
    for r in found:
        groups[(r.text or "").lower()].append((r.doc_id, r.keep_id, r.group_size, r.kept))
    kept = {text: [r for r in rows if r[3]] for text, rows in groups.items()}
    assert kept == {"a": [(5, 5, 3, True)], "b": [(7, 7, 2, True)], "": [(None, None, 2, True)]}
    assert {text: len(rows) for text, rows in groups.items()} == {"a": 3, "b": 2, "": 2}


def test_common_lines(spark):
    texts = odd_texts()
    key = lambda line: ascii_lower(re.sub(f"^{BLANKS}+|{BLANKS}+$", "", line))
    docs = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    found = drop_common_lines(table(spark, texts), min_docs=4).collect()
    assert len(found) == len(texts) and any(r.n_dropped for r in found)
    for r in found:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if docs[key(x)] < 4]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept)), r.doc_id


def plain_fingerprint(text, width):
    words = re.findall("[^\\x20\\x09-\\x0D]+", ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + width]) for k in range(len(words) - width + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    name = {n: n for n in nodes}
    def top(n):
        while name[n] != n:
            n = name[n]
        return n
    for a in nodes:
        for b in nodes:
            if linked(a, b):
                name[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def test_near_duplicates(spark):
    texts = odd_texts()
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    want = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == want


def test_fingerprint_of_a_long_text_is_built_in_pieces():
    text = " ".join(map(str, range(300_000)))
    words = text.split()
    ones = np.zeros(64, int)
    for k in range(len(words) - 2):
        h = xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42)
        ones += [h >> b & 1 for b in range(64)]
    assert fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if 2 * ones[b] > len(words) - 2)


def test_close_links_join_all_that_are_close_also_in_large_blocks(spark):
    rng = random.Random(6)
    # 900 fingerprints within a few bits of each other, more than are compared in pairs.
    centre, prints = rng.getrandbits(64), set()
    while len(prints) < 900:
        prints.add(centre ^ sum(1 << b for b in {rng.randrange(40, 64) for _ in range(rng.randint(1, 6))}))
    prints = sorted({int(np.uint64(p).astype(np.int64)) for p in prints} | {rng.getrandbits(63) for _ in range(100)})
    links = close_links(spark.createDataFrame([(p,) for p in prints], "print long"), 2, 5)
    assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).isEmpty()
    got = {r.node: r.component for r in components(links).collect()}
    want = plain_components(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {p: got.get(p, p) for p in prints} == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 299)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got.get(k, k) == 0 for k in range(51)) and all(got.get(k, k) == 100 for k in range(100, 160))
    assert got[300] == 299


def test_permutation_and_its_inverse():
    for n in (1, 2, 5, 64, 1000):
        out = permute(np.arange(n), n, seed=3)
        assert sorted(out) == list(range(n)) and (permute(out, n, 3, back=True) == np.arange(n)).all()


def test_shards_are_even_gapless_and_computable(spark):
    texts = odd_texts()
    found = shard_documents(table(spark, texts, ids=[None, *range(1, 30), *[30] * (len(texts) - 30)]), shards=7).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert row_at(r.shard, r.slot, 7, len(texts), 42) == r.row_no
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shard_documents(table(spark, texts), shards=7).collect()
    assert sorted(again) == sorted(shard_documents(table(spark, texts).repartition(5), shards=7).collect())


def plain_targets(sizes, weights, share, most):
    """Share by weight, cut what is above the limit, and share that again until nothing is."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), {s for s in sizes}
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in list(open_):
            target[s] += left * weights[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(8)
    texts = ["w " * rng.randint(0, 30) for _ in range(600)] + [None, ""]
    names = ["b", "a", None, "B", "ä", "empty"]
    pick = lambda k: names[5] if k >= 600 else names[min(int(rng.expovariate(0.8)), 4)]
    rows = mix_sources(table(spark, texts, source=pick), stretches=8).cache()
    found = rows.collect()
    sizes = Counter()
    for r in found:
        assert r.size == len((r.text or "").split())
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = plain_targets(sizes, {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, 1.5, 2.0)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and len(r.due) <= 2
        assert all(0 <= t <= 1 for t in r.due)
        taken[r.source] += r.size * len(r.due)
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    # The first half of training holds as much of a source as its rising or falling weight says.
    early = Counter()
    for r in found:
        early[r.source] += r.size * sum(t < 0.5 for t in r.due)
    for k, s in enumerate(order):
        start = (0.5, 1.0, 1.5)[k % 3]
        assert early[s] == pytest.approx(want[s] * (start / 2 + (1 - start) / 4), abs=40)
    due = [r.due for r in training_order(rows).collect()]
    assert due == sorted(due) and len(due) == sum(len(r.due) for r in found)


def test_token_counts_equal_the_librarys(spark):
    texts = [t for t in odd_texts() if t] + [
        "<|endoftext|>a<|endoftext|>", "it's  we'll\n\n\n x", "ՠ ՙ armenian", "日本語 テキスト", "a b\x1c\x1d c", "👍🏽 ok", "x" * 5000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        docs = spark.createDataFrame([(t,) for t in [None, "", *texts]], "text string")
        got = {r.text: r.n for r in docs.withColumn("n", token_counts(spark, F.col("text"), file)).collect()}
        tokenizer = Tokenizer.from_file(file)
        assert got == {None: 0, "": 0} | {t: len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts}


def test_benchmark_items_are_found_with_changed_words(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 40)))) for i in range(30)] + [(98, None), (99, "to be")]
    docs, want = [(0, None), (1, ""), (2, "to be or not to be")], set()
    for i in range(3, 120):
        words = [word() for _ in range(rng.randint(0, 80))]
        if i % 3 == 0:
            item, text = items[i % 30]
            part = text.upper().split()
            changes = rng.randint(0, len(part) // 3)
            for k in rng.sample(range(len(part)), changes):
                part[k] = word()
            if len(part) - changes >= 0.8 * len(part):
                want.add((i, item))
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((i, ", ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (32 << 20, 1000):
        rows = benchmark_matches(frame, bench, pass_bytes=size).select("doc_id", F.inline("leaks")).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == want
    assert benchmark_matches(frame, bench.limit(0)).filter(F.size("leaks") > 0).isEmpty()


def test_benchmark_items_are_found_in_another_letter_case(spark):
    texts = ["ciónmiírr éa öb üc ñd åe", "straße größe fuß maß gruß spaß", "λόγος σοφός νόμος κόσμος χρόνος", "мир дом лес река поле"]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame(
        [(2 * i + upper, f"so: {t.upper() if upper else t}.") for i, t in enumerate(texts) for upper in (0, 1)], "doc_id long, text string")
    for frame, items in ((docs, bench), (docs, bench.withColumn("text", F.upper("text")))):
        rows = benchmark_matches(frame, items).select("doc_id", F.inline("leaks")).collect()
        assert sorted((r.doc_id, r.item_id, r.first_word, r.n_same == r.n_words) for r in rows) == [(d, d // 2, 1, True) for d in range(8)]


def test_short_benchmark_items_are_found_with_any_words_changed(spark):
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in range(5, 14)}
    docs = [(n, " ".join(["so", *("other" if k in changed else w for k, w in enumerate(words)), "on"]))
            for n, words in items.items() for changed in combinations(range(n), n // 5)]
    docs += [(5, " ".join(items[5][1:])), (5, " ".join(items[5][:-1]))]
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert len(found) == len(docs)
    assert [(r.doc_id, r.text) for r in found if [x.item_id for x in r.leaks] != [r.doc_id]] == []


def test_benchmark_items_with_repeated_and_null_ids_are_all_found(spark):
    texts = [" ".join(f"item{n}word{k}" for k in range(8)) for n in range(6)]
    ids = [1, 1, 1, None, None, 2]
    bench = spark.createDataFrame(list(zip(ids, texts)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size in (32 << 20, 100):
        found = benchmark_matches(docs, bench, pass_bytes=size).collect()
        assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {n: [i] for n, i in enumerate(ids)}


def test_copies_of_benchmark_items_in_other_typography(spark):
    texts = ["“Don’t go – yet”, she said, “it’s half past nine o’clock.”", "私は猫である。名前はまだ無い。どこで生れたか。", "他们昨天在北京的公园里散步，天气很好。",
             "ประเทศไทยเป็นประเทศที่สวยงาม", "Le cœur a ses raisons que la raison ne connaît point : « voilà »"]
    changed = [
        lambda t: t, lambda t: t.replace(" ", "\u00a0"), lambda t: t.replace("’", "'").replace("“", '"').replace("”", '"').replace("–", "-"),
        lambda t: unicodedata.normalize("NFD", t), lambda t: t.replace("a", "a\u00ad").replace("的", "的\u200b"),
        lambda t: t.replace("。", " ").replace("，", ", ").replace("œ", "œ")]
    docs = [(10 * i + k, f"{'前' * 3} so: {change(t)} – {'後' * 3}") for i, t in enumerate(texts) for k, change in enumerate(changed)]
    bench = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), bench)
    assert {(r.doc_id, tuple(x.item_id for x in r.leaks)) for r in found.collect()} == {(d, (d // 10,)) for d, _ in docs}


def test_benchmark_search_equals_a_comparison_at_every_word(spark):
    rng = random.Random(13)
    letters = ["a", "b", "é", "É", "日", "本", "c’d", "e–f"]
    text = lambda n: " ".join(rng.choices(letters, k=n))
    items = [(i, text(rng.randint(8, 14))) for i in range(12)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)] + [(None, items[3][1]), (None, None), (5, items[4][1])]
    split = lambda t: re.findall("[abcdefé]|日|本", (t or "").lower())
    want = set()
    for i, doc in docs:
        words = split(doc)
        for k, item in items:
            part = split(item)
            same = max((sum(a == b for a, b in zip(words[s:], part)) for s in range(len(words))), default=0)
            if same >= 0.9 * len(part):
                want.add((i, doc, k, same))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (32 << 20, 60):
        found = benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string"), similarity=0.9, pass_bytes=size)
        assert {(r.doc_id, r.text, x.item_id, x.n_same) for r in found.collect() for x in r.leaks} == want
        assert found.count() == len(docs)


def test_archive_gives_back_every_page(spark):
    pages = [(1, "http://www.b.example/x?q=1", "<p>\r\n\r\nä</p>"), (2, "http://a.example:80/", "same"), (3, None, "same"),
             (4, "not a url\n\"", None), (5, "http://[bad", ""), (6, "http://a.example:80/", "same"), (7, "", " " * 9000)]
    pages += [(k, f"http://h{k % 5}.example/p{k % 40}", f"page {k % 60}") for k in range(8, 300)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = write_archive(frame, "2024-05-01T00:00:00Z", block_entries=7, file_bytes=2000)
    found = {r.page_id: r for r in archive.read(url_keys(frame)).collect()}
    assert len(found) == len(pages)
    last = {(html or ""): i for i, _, html in pages}
    for i, url, html in pages:
        r, raw = found[i], (html or "").encode()
        assert (r.url, r.payload_bytes) == (url, len(raw))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if last[html or ""] == i else ("revisit", last[html or ""]))
        assert r.payload == (raw if r.refers_to is None else None)
    some = url_keys(spark.createDataFrame([("http://h3.example/p3",), ("http://h9.example/",)], "url string"))
    assert {r.page_id for r in archive.read(some).collect()} == {i for i, url, _ in pages if url == "http://h3.example/p3"}
    assert write_archive(frame.limit(0), "2024-05-01T00:00:00Z").read(some).count() == 0


def test_classifier_rejects_bad_texts_and_keeps_good_ones(spark):
    rng = random.Random(12)
    words = [f"w{k}" for k in range(300)]
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 80))
        bad = i % 4 == 0
        if bad:  # insults made up for the test
            text[3:3] = [rng.choice(["gnarf", "blork"])] * 2
        docs.append((i, " ".join(text), None if i % 50 == 7 else f"s{i % 9}", "en", None, None, None))
        if i < 600:
            labels.append((i, 1, int(bad)) if i % 30 else (i, None, None))
    docs += [(900, None, None, None, None, None, None), (900, None, None, None, None, None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    classifier = train(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = rate_documents(frame, classifier).collect()
    assert len(found) == len(docs)
    right = [r.accepted == (r.doc_id % 4 != 0) for r in found if 600 <= r.doc_id < 900]
    assert sum(right) >= 0.97 * len(right)


def test_ratings_of_sites_and_sections(spark):
    """Each document's posteriors against means over the other documents of its site and section."""
    rng = random.Random(14)
    weights = np.zeros(BUCKETS, np.float32)
    texts = [" ".join(rng.choices(["good", "bad", "dull"], [3 - k % 3, k % 3, 1], k=6)) for k in range(200)]
    for word, weight in (("good", 1.5), ("bad", -2.0)):
        weights[features(pa.array([word]))[0][0]] = weight
        weights[features(pa.array([word]))[0][1]] = weight
    classifier = TextClassifier(weights, 0.1)
    rows = [(k, t, None if k % 3 == 2 else f"s{k % 3}", rng.choice(["en", "de", None])) for k, t in enumerate(texts)]
    rows += [(900, None, "alone", "en"), (901, "", "pair", "en"), (901, "good", "pair", "en")]
    frame = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    chance = [float(1 / (1 + np.exp(-x))) for x in classifier.log_odds(pa.array([r[1] for r in rows], pa.string()))]
    overall = sum(chance) / len(chance)

    def groups(key):
        out = defaultdict(list)
        for r, p in zip(rows, chance):
            out[key(r)].append(p)
        return out

    def counts(own, above):
        """Documents that the level above counts for, by the method of moments."""
        n = sum(map(len, own.values()))
        spread = sum(len(p) * (sum(p) / len(p) - above(k)) ** 2 for k, p in own.items())
        between = max((spread - sum(above(k) * (1 - above(k)) for k in own)) / n, 1e-4)
        return sum(len(p) * above(k) * (1 - above(k)) for k, p in own.items()) / n / between

    sites, sections = groups(lambda r: r[2]), groups(lambda r: (r[2], r[3]))
    of_site = counts(sites, lambda k: overall)
    mean = {k: (sum(p) + of_site * overall) / (len(p) + of_site) for k, p in sites.items()}
    of_section = counts(sections, lambda k: mean[k[0]])
    want = []
    for r, p in zip(rows, chance):
        site = (sum(sites[r[2]]) - p + of_site * overall) / (len(sites[r[2]]) - 1 + of_site)
        own = sections[r[2], r[3]]
        section = (sum(own) - p + of_section * site) / (len(own) - 1 + of_section)
        odds = p / (1 - p) * section / (1 - section) * (1 - overall) / overall
        want.append((r[0], r[1] or "", p, site, section, odds / (1 + odds)))
    found = [(r.doc_id, r.text or "", r.text_rating, r.site_rating, r.section_rating, r.rating) for r in rate_documents(frame, classifier).collect()]
    for got, expected in zip(sorted(found), sorted(want)):
        assert got[:2] == expected[:2] and got[2:] == pytest.approx(expected[2:], rel=1e-5)
    assert len(found) == len(want)


@pytest.mark.parametrize("operator", [
    exact_duplicates, drop_common_lines, near_duplicates, shard_documents, mix_sources,
    lambda d: benchmark_matches(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: rate_documents(d, train(d, d.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_is_base_32(spark):
    row = spark.createDataFrame([("",), ("abc",), ("ä" * 99,)], "t string").select("t", payload_digest(F.col("t")).alias("d"))
    for r in row.collect():
        assert r.d == base64.b32encode(hashlib.sha1(r.t.encode()).digest()).decode()
