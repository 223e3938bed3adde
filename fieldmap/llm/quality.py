"""Document quality from a text classifier and the standing of the document's site.

A linear classifier rates the text.  The mean rating of a site, and of each
section of a site, is shrunk toward the level above it: much where a site has
few documents, little where it has many (empirical Bayes).  A document's own
evidence then moves the odds that the other documents of its section give it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import stored
from .words import SIGNS, slices, word_hashes

BUCKETS = 1 << 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, starts): hashed features that each text has.

    They are its words, its runs of punctuation, and the share of words that
    repeat the word before, in tenths.
    """
    words, starts = word_hashes(texts)
    signs, sign_starts = word_hashes(texts, SIGNS)
    n = np.diff(starts)
    doc = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    tenths = np.bincount(doc[again], minlength=len(n)) * 10 // np.maximum(n, 1)
    shift = np.uint64(64 - 18)
    keys = np.concatenate([
        doc * BUCKETS + (words >> shift).astype(np.int64),
        np.repeat(np.arange(len(n)), np.diff(sign_starts)) * BUCKETS + (signs * np.uint64(3) >> shift).astype(np.int64),
        np.arange(len(n)) * BUCKETS + tenths,
    ])
    keys = np.unique(keys)
    return keys % BUCKETS, np.searchsorted(keys, np.arange(len(n) + 1) * BUCKETS)


@dataclass
class TextClassifier:
    """Weights of the features; the sum over a text is the log-odds that it is good."""

    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        buckets, starts = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        return self.bias + sums[starts[1:]] - sums[starts[:-1]]


def fit(buckets: np.ndarray, starts: np.ndarray, good: np.ndarray, min_docs: int = 5, min_z: float = 4.0,
        steps: int = 200) -> TextClassifier:
    """Logistic regression by scaled gradient steps, on the features that tell good from bad.

    A feature counts if at least ``min_docs`` texts have it and the number of good
    ones among them is ``min_z`` standard deviations from what chance gives.
    """
    doc = np.repeat(np.arange(len(good)), np.diff(starts))
    having, share = np.bincount(buckets, minlength=BUCKETS), (good.sum() + 1) / (len(good) + 2)
    surplus = np.bincount(buckets, good[doc], minlength=BUCKETS) - share * having
    useful = (having >= min_docs) & (np.abs(surplus) >= min_z * np.sqrt(having * share * (1 - share)))
    doc, buckets = doc[useful[buckets]], buckets[useful[buckets]]
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    bias = float(np.log(share / (1 - share)))
    for _ in range(steps):
        odds = bias + np.bincount(doc, weights[buckets], minlength=len(good))
        wrong = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - good
        slope = np.bincount(buckets, wrong[doc], minlength=BUCKETS) + 0.1 * weights
        seen += slope * slope
        weights -= 0.3 * slope / np.sqrt(seen)
        bias -= 0.5 * float(wrong.mean())
    return TextClassifier(weights.astype(np.float32), bias)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 12_000,
) -> TextClassifier:
    """Fit the classifier on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    A document is good if its quality is 1 and it isn't toxic, and bad if its
    quality is 0 or it is toxic; labels that leave this open are not used.
    """
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 0.0).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 1.0)
    sample = (
        labels.select(F.col("doc_id").alias("labelled"), good.alias("good")).dropna()
        .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(max_rows)
    )
    @F.arrow_udf("array<int>")
    def feature_lists(texts: pa.Array) -> pa.Array:
        buckets, starts = features(texts)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(buckets, pa.int32()))

    # The sample is small by its parameter, so the documents needn't move.
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), F.col("id") == F.col("labelled"))
        .select("id", "good", feature_lists("text").alias("features"))
        .toArrow().sort_by("id")
    )
    if not len(rows):
        return TextClassifier(np.zeros(BUCKETS, np.float32), 0.0)
    lists = rows["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return fit(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]),
               rows["good"].to_numpy())


def _odds(share: Column) -> Column:
    return F.ln(share / (1 - share))


def _shrink(groups: DataFrame, above: Column) -> Column:
    """How many documents the level above counts for, by the method of moments.

    The variance between the groups' means, less what chance gives, tells how
    much groups differ; the less they do, the more the level above counts.
    """
    mean = F.col("good") / F.col("n")
    spread = F.sum(F.col("n") * (mean - above) ** 2)
    chance = F.sum(above * (1 - above))
    between = F.greatest((spread - chance) / F.sum("n"), F.lit(1e-4))
    within = F.sum(F.col("n") * above * (1 - above)) / F.sum("n")
    return groups.agg((within / between).alias("counts")).first()[0] or 1.0


def rate_documents(
    docs: DataFrame,
    classifier: TextClassifier,
    text_col: str = "text",
    site: str = "source",
    section: str = "lang",
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``text_rating``, ``site_rating``, ``section_rating``, ``rating`` and ``accepted``.

    All are probabilities that a document is good: from its text alone, the
    shrunk means of the other documents of its site and of its section there, and
    all taken together.  ``accepted`` holds for ratings of at least ``threshold``.
    Null sites and sections form groups of their own, and a null text is rated as an
    empty one.  The texts are read once; the columns of ``keep`` (all, unless given)
    are stored with their evidence meanwhile.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.log_odds, slices(texts))]))

    keep = docs.columns if keep is None else list(keep)
    own = lambda c: F.col(f"`{c}`")
    rated = stored(
        docs.select(*[own(c).alias(f"in_{c}") for c in keep], own(site).alias("site"), own(section).alias("section"),
                    log_odds.asNondeterministic()(own(text_col)).alias("evidence")),
        "text-ratings")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    places = stored(
        rated.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "section-ratings")
    total = places.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((total[1] or 0.0) / max(total[0] or 0, 1), 0.01), 0.99)
    sites = places.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    site_counts = _shrink(sites, F.lit(overall))
    shrunk = lambda good, n, counts, above: (good + counts * above) / (n + counts)
    sites = sites.select(F.col("site").alias("of_site"), F.col("n").alias("site_n"), F.col("good").alias("site_good"),
                         shrunk(F.col("good"), F.col("n"), site_counts, overall).alias("site_mean"))
    both = places.join(sites, places["site"].eqNullSafe(sites["of_site"])).drop("of_site")
    section_counts = _shrink(both, F.col("site_mean"))
    both = stored(both.drop("site_mean").withColumnsRenamed({"site": "of_site", "section": "of_section"}), "site-ratings")
    # The document itself is left out of the means that are to say something about it.
    site_rating = shrunk(F.col("site_good") - chance, F.col("site_n") - 1, site_counts, overall)
    section_rating = shrunk(F.col("good") - chance, F.col("n") - 1, section_counts, F.col("site_rating"))
    within = F.least(F.greatest(F.col("section_rating"), F.lit(1e-6)), F.lit(1 - 1e-6))
    odds = F.col("evidence") + _odds(within) - float(np.log(overall / (1 - overall)))
    results = ["text_rating", "site_rating", "section_rating", "rating", "accepted"]
    return (
        rated.join(both, rated["site"].eqNullSafe(both["of_site"]) & rated["section"].eqNullSafe(both["of_section"]))
        .withColumn("text_rating", chance).withColumn("site_rating", site_rating).withColumn("section_rating", section_rating)
        .withColumn("rating", 1 / (1 + F.exp(-odds))).withColumn("accepted", F.col("rating") >= threshold)
        .select(*[F.col(f"`in_{c}`").alias(c) for c in keep if c.lower() not in results], *results)
    )
