"""Licence notices in documents, found by diagonal voting.

All runs of a few successive words are hashed, in the documents and in the
texts looked for.  A run that both share votes for a diagonal: the difference
between its places in the two.  A text that stands in a document word for word
puts all its votes on one diagonal; words added or left out move the rest of
the votes to diagonals nearby.  Where neighbouring diagonals together have
enough votes, the words themselves are compared.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .frames import inner, outer, own, same_row, stored
from .words import slices, word_hashes

#: (label, text): phrases that name a licence.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: (label, text): notices that licences ask for, and their opening sentences.
NOTICES = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the software without restriction"),
)

#: Small tables up to these sizes are sent to every task; larger ones are joined by a shuffle.
MOST_RUNS, MOST_VOTED_BYTES = 1_000_000, 128 << 20


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the run of ``width`` words that starts at each word."""
    out = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        out = (out ^ hashes[k: k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def word_runs(text: Column, width: int) -> Column:
    """The hashes of all runs of ``width`` words of a text, in their order."""

    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        runs, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
        for part in slices(texts):
            hashes, starts = word_hashes(part)
            n = np.diff(starts)
            found = _runs(hashes, width)
            # Runs don't go on from one text into the next.
            left = np.repeat(starts[1:], n) - np.arange(starts[0], starts[-1])
            runs.append(found[left[: len(found)] >= width])
            sizes.append(np.maximum(n - width + 1, 0))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(runs)))

    return hashed(text)


class Template:
    """A text looked for: the hashes of its words, and how many of them may be missing."""

    def __init__(self, text: str, width: int, similarity: float):
        self.words = word_hashes(pa.array([text], pa.large_string()))[0]
        n = len(self.words)
        if n < width:
            raise ValueError(f"{text!r} has fewer than {width} words")
        # Each changed word can cost ``width`` votes, and one vote must be left.
        self.slack = min(math.floor(n * (1 - similarity) + 1e-9), (n - width) // width)
        self.votes = n - width + 1 - width * self.slack

    def share(self, doc: np.ndarray, at: int) -> float:
        """Share of the words that ``doc`` holds in their order around the word ``at``."""
        n = len(self.words)
        if at >= 0 and np.array_equal(doc[at: at + n], self.words):
            return 1.0
        if not self.slack:
            return 0.0
        near = doc[max(at - self.slack, 0): at + n + 2 * self.slack]
        # The longest common subsequence, one row of its table for each word.
        best = np.zeros(len(near) + 1, np.int64)
        for word in self.words:
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], np.where(near == word, best[:-1] + 1, 0)))
        return float(best[-1]) / n

    def places(self, doc: np.ndarray, diagonals: list[tuple[int, int]]) -> list[tuple[int, float]]:
        """(first word, share) of the places where enough words are held, from (votes, diagonal) of each candidate.

        Of diagonals that belong to one place, the one with the most votes stands for it.
        """
        out: list[tuple[int, float]] = []
        for _, at in sorted(diagonals, key=lambda d: (-d[0], d[1])):
            k = bisect(out, (at, 0.0))
            if self.slack and any(abs(at - near) <= 2 * self.slack for near, _ in out[max(k - 1, 0): k + 1]):
                continue
            share = self.share(doc, at)
            if share * len(self.words) >= len(self.words) - self.slack - 1e-9:
                out.insert(k, (at, share))
        return [(max(at, 0), share) for at, share in out]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = PHRASES + NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = 0.8,
    width: int = 3,
) -> DataFrame:
    """Add ``n_words`` and ``places`` to every document: where it holds one of the ``templates``.

    ``templates`` lists labels and texts.  A document holds a text where at least
    ``similarity`` of its words stand close together in their order; texts too
    short to keep a run of ``width`` words after such changes must stand word for
    word.  A place gives the ``template`` by its number in the list, its
    ``label``, the number of its first word in the document (``begin``) and the
    ``share`` of words held.

    Words are runs of ASCII letters and digits and of all other scripts; only A to
    Z are lower-cased.  A null or empty document has no words and no places.  Rows
    equal in id and text share their result, and null ids are ids like others.
    """
    known = [Template(text, width, similarity) for _, text in templates]
    spark = docs.sparkSession
    positions = spark.createDataFrame(
        [(int(run), k, at) for k, t in enumerate(known) for at, run in enumerate(_runs(t.words, width))],
        "run long, template int, place int")
    if sum(len(t.words) for t in known) <= MOST_RUNS:
        positions = F.broadcast(positions)
    rows = inner(docs, id_col, text_col)
    diagonals = (
        rows.select("row_hash", own(id_col).alias("row_id"), F.posexplode(word_runs(own(text_col), width)).alias("at", "run"))
        .join(positions, "run")
        .groupBy("row_hash", "row_id", "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count_distinct("place").alias("votes"))
    )
    limits = F.broadcast(spark.createDataFrame([(k, t.votes) for k, t in enumerate(known)], "template int, needed int"))
    # A frame wider than a text's own slack lets more places through to the comparison and loses none.
    nearby = Window.partitionBy("row_hash", "row_id", "template").orderBy("diagonal").rangeBetween(0, max(t.slack for t in known))
    voted = stored(
        diagonals.withColumn("together", F.sum("votes").over(nearby))
        .join(limits, "template").filter("together >= needed")
        .groupBy("row_hash", "row_id").agg(F.collect_list(F.struct("template", "votes", "diagonal")).alias("voted")),
        "licence-votes")
    size = voted.agg(F.sum(F.lit(64) + F.lit(24) * F.size("voted"))).first()[0] or 0
    if size <= MOST_VOTED_BYTES:
        voted = F.broadcast(voted)
    shared = spark.sparkContext.broadcast(known)

    @F.arrow_udf("struct<n_words:long,places:array<struct<template:int,begin:long,share:double>>>")
    def compared(texts: pa.Array, votes: pa.Array) -> pa.Array:
        sizes, places, done = [np.zeros(0, np.int64)], [], 0
        for part in slices(texts):
            hashes, starts = word_hashes(part)
            sizes.append(np.diff(starts))
            for k, found in enumerate(votes.slice(done, len(part)).to_pylist()):
                places.append(_compare(shared.value, hashes[starts[k]: starts[k + 1]], found) if found else [])
            done += len(part)
        kind = pa.struct([("template", pa.int32()), ("begin", pa.int64()), ("share", pa.float64())])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(places, pa.list_(kind))], ["n_words", "places"])

    labels = F.array(*[F.lit(label) for label, _ in templates])
    found = rows.join(voted, same_row(rows, voted, id_col), "left").withColumn(
        "found", compared.asNondeterministic()(own(text_col), F.col("voted")))
    places = F.transform("found.places", lambda p: F.struct(
        p["template"].alias("template"), F.get(labels, p["template"]).alias("label"), p["begin"].alias("begin"), p["share"].alias("share")))
    return outer(found.select("*", places.alias("places")), docs.columns, {"n_words": F.col("found.n_words"), "places": F.col("places")})


def _compare(templates: list[Template], doc: np.ndarray, votes: list[dict]) -> list[dict]:
    by_template = defaultdict(list)
    for v in votes:
        by_template[v["template"]].append((v["votes"], v["diagonal"]))
    return [{"template": k, "begin": begin, "share": share}
            for k in sorted(by_template) for begin, share in templates[k].places(doc, by_template[k])]
