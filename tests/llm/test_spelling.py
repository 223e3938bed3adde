"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from fieldmap.llm.spelling import one_letter_apart, spelling_variants

LETTERS = "A-Za-zÀ-ÿ"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_variants(texts, min_letters, min_count, times):
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    n = Counter(lower(w) for t in texts for w in re.findall(f"[{LETTERS}]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and distance(w, x) == 1] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return out


def made_up_texts():
    rng = random.Random(41)
    pick = lambda: "".join(rng.choices("abcÀÿeE", k=rng.randint(1, 8)))
    words = [pick() for _ in range(60)]
    for _ in range(300):
        w = list(rng.choice(words) or "a")
        at = rng.randrange(len(w))
        w[at: at + 1] = rng.choice([[], [rng.choice("abcé")], [w[at], rng.choice("abz")]])
        words.append("".join(w))
    texts = [rng.choice([" ", ".", "1", "\n"]).join(rng.choices(words, [1 / (k + 1) ** 1.3 for k in range(len(words))], k=80)) for _ in range(150)]
    return [None, "", "...", "x" * 3000, "x" * 3000 + " " + "x" * 2999 + "y",
            "lantern " * 800 + "lanterm " * 60 + "lantrm " * 3, *texts]


@pytest.mark.parametrize(("min_letters", "min_count", "times"), [(4, 2, 10), (1, 1, 2)])
def test_variants_equal_a_plain_search(spark, min_letters, min_count, times):
    texts = [t for t in made_up_texts() if min_letters > 1 or len(t or "") < 3000]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").repartition(3)
    found = spelling_variants(docs, min_letters=min_letters, min_count=min_count, times=times).collect()
    want = plain_variants(texts, min_letters, min_count, times)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_one_letter_apart_is_an_edit_distance_of_one():
    rng = random.Random(42)
    for _ in range(20_000):
        a, b = ("".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in "ab")
        assert one_letter_apart(a, b) == (distance(a, b) == 1), (a, b)


def test_no_documents_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
