"""Gradient boosting of symmetric tree ensembles as Spark jobs.

Trains multiclass (softmax) classifiers in the same symmetric-tree format
the scoring operator reads, either from scratch or on top of an existing
model's scores (fine-tuning: the base trees stay unchanged and new trees are
appended).

Distribution follows the histogram method:

* borders: each feature's candidate split values are approximate quantiles
  computed by Spark over all examples;
* the examples are binned by these borders once and cached as blocks of rows,
  with their scores from the starting model;
* one pass per tree level: each task adds the new trees' scores, takes softmax
  gradients and Hessians, and sums them per ``(leaf, feature, bin, class)``;
  the tasks' sums are added up in a tree of tasks;
* the driver receives only the summed histogram, whose size is bounded by
  ``2**depth * features * (borders + 1) * classes`` whatever the data size,
  and picks the split with the best second-order gain;
* the last level's histogram also gives the sums of the tree's leaves, from
  which the Newton leaf values follow.

The state carried between passes is the new trees alone.  Ensembles over
several subsets of the examples grow side by side in the same passes, so a
model on all examples costs no passes beyond those of the model that tells how
many trees are worth having.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmap.operators.scoring import leaf_indexes, raw_scores
from fieldmap.sources.models import TreeEnsemble


@dataclass(frozen=True)
class BoostParams:
    n_trees: int = 20
    depth: int = 4
    learning_rate: float = 0.3
    n_borders: int = 16
    l2: float = 1.0
    quantile_error: float = 0.01


#: Feature values that a task should have at least before the examples are spread over more tasks.
VALUES_PER_TASK = 250_000

PREFIX_SCHEMA = T.StructType(
    [T.StructField("n_trees", T.IntegerType()), T.StructField("n_correct", T.LongType())]
)


def feature_borders(examples: DataFrame, features: list[str], params: BoostParams) -> list[np.ndarray]:
    """Sorted distinct float32 split candidates per feature, from approximate quantiles."""
    probs = [(i + 1) / (params.n_borders + 1) for i in range(params.n_borders)]
    finite = examples.select(
        *[F.when(~F.isnan(F.col(c)) & (F.abs(F.col(c)) < float("inf")), F.col(c)).alias(c) for c in features]
    )
    quantiles = finite.approxQuantile(features, probs, params.quantile_error)
    return [np.unique(np.asarray(q, dtype=np.float32)) for q in quantiles]


def _softmax(scores: np.ndarray) -> np.ndarray:
    z = scores - scores.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _ensemble_payload(model: TreeEnsemble) -> dict:
    return {
        "split_feature": model.split_feature,
        "borders": model.borders,
        "leaves": model.leaves,
        "scale": model.scale,
        "bias": model.bias,
        "missing_passes": model.missing_passes,
    }


def _bins(values: np.ndarray, borders: np.ndarray, missing_passes: bool) -> np.ndarray:
    """Bin ``b`` such that ``value > borders[j]`` exactly when ``j < b``; missing per the rule."""
    b = np.searchsorted(borders, values, side="left")
    nan = np.isnan(values)
    b[nan] = len(borders) if missing_passes else 0
    return b


def _matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return np.column_stack([pdf[c].to_numpy(dtype=np.float32, na_value=np.nan) for c in features]).astype(
        np.float32, copy=False
    )


def _binned_blocks(examples: DataFrame, start: TreeEnsemble, borders: list[list[np.ndarray]]) -> RDD:
    """Blocks of examples: true positions, starting scores, and per subset the rows' bins by that subset's borders.

    ``examples`` has the features, ``label_pos`` and a flag ``in_<i>`` for each subset.
    """
    features = start.features
    bc = examples.sparkSession.sparkContext.broadcast((_ensemble_payload(start), borders))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, by_subset = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, features)
            y, scores = pdf["label_pos"].to_numpy(dtype=np.int64), raw_scores(x, model)
            subsets = []
            for i, subset in enumerate(by_subset):
                rows = np.flatnonzero(pdf[f"in_{i}"].to_numpy(dtype=bool))
                kind = np.min_scalar_type(max(map(len, subset), default=0))
                bins = [_bins(x[rows, f], b, model["missing_passes"]).astype(kind) for f, b in enumerate(subset)]
                subsets.append((rows, np.stack(bins)))
            yield pd.DataFrame({"block": [pickle.dumps((y, scores, subsets))]})

    return examples.mapInPandas(pack, "block binary").rdd.map(lambda r: pickle.loads(r.block))


def _leaves(bins: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
    """Leaf of each row after ``(feature, border position)`` tests; ``bins`` is features by rows."""
    leaf = np.zeros(bins.shape[1], dtype=np.int64)
    for level, (f, j) in enumerate(splits):
        leaf |= (bins[f] > j).astype(np.int64) << level
    return leaf


def _level_histograms(blocks: RDD, growing: dict[int, tuple[list, list]], n_bins: int) -> dict[int, np.ndarray]:
    """Gradient and Hessian sums ``(2, leaf, feature, bin, class)`` of each growing ensemble's level (one Spark job).

    ``growing`` has, by subset, the trees so far as ``(splits, leaf scores)`` and the splits of the current tree.
    """
    bc = blocks.context.broadcast(growing)

    def partial(part: Iterator[tuple]) -> Iterator[dict[int, np.ndarray]]:
        sums: dict[int, np.ndarray] = {}
        for y, start_scores, subsets in part:
            for i, (trees, splits) in bc.value.items():
                rows, bins = subsets[i]
                scores, n_leaves = start_scores[rows], 2 ** len(splits)
                for tree, leaf_scores in trees:
                    scores += leaf_scores[_leaves(bins, tree)]
                prob = _softmax(scores)
                hess = np.maximum(prob * (1.0 - prob), 1e-6)
                prob[np.arange(len(rows)), y[rows]] -= 1.0
                # Gradients are the real and Hessians the imaginary parts, so that one pass adds up both.
                # Each class has its rows next to each other: strided ones take several times as long.
                weights = np.empty(prob.shape[::-1], dtype=np.complex128)
                weights.real, weights.imag = prob.T, hess.T
                if i not in sums:
                    sums[i] = np.zeros((2, n_leaves, len(bins), n_bins, scores.shape[1]))
                first_cell = _leaves(bins, splits) * n_bins
                for f, b in enumerate(bins):
                    cell = first_cell + b
                    found = np.zeros((len(weights), n_leaves * n_bins), dtype=np.complex128)
                    for k, w in enumerate(weights):
                        np.add.at(found[k], cell, w)
                    found = found.reshape(-1, n_leaves, n_bins).transpose(1, 2, 0)
                    sums[i][0, :, f] += found.real
                    sums[i][1, :, f] += found.imag
        if sums:
            yield sums

    def add(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return {i: a[i] + b[i] for i in a}

    try:
        return blocks.mapPartitions(partial).treeReduce(add)
    finally:
        bc.unpersist()


def _best_split(g: np.ndarray, h: np.ndarray, borders: list[np.ndarray], l2: float) -> tuple[int, int] | None:
    """The ``(feature, border position)`` with the largest second-order gain over all leaves."""
    best, best_gain = None, -np.inf
    for f, fb in enumerate(borders):
        if len(fb) == 0:
            continue
        gf, hf = g[:, f, : len(fb) + 1, :], h[:, f, : len(fb) + 1, :]
        g_left = np.cumsum(gf, axis=1)[:, : len(fb), :]
        h_left = np.cumsum(hf, axis=1)[:, : len(fb), :]
        g_right = gf.sum(axis=1, keepdims=True) - g_left
        h_right = hf.sum(axis=1, keepdims=True) - h_left
        gain = (g_left**2 / (h_left + l2) + g_right**2 / (h_right + l2)).sum(axis=(0, 2))
        j = int(np.argmax(gain))
        if gain[j] > best_gain:
            best, best_gain = (f, j), float(gain[j])
    return best


def _append_tree(model: TreeEnsemble, splits: list[tuple[int, np.float32]], leaf_scores: np.ndarray) -> TreeEnsemble:
    sf = np.asarray([[f for f, _ in splits]], dtype=np.int64)
    bd = np.asarray([[b for _, b in splits]], dtype=np.float32)
    lv = (leaf_scores / model.scale)[None, :, :]
    if model.n_trees == 0:
        split_feature, borders, leaves = sf, bd, lv
    else:
        split_feature = np.concatenate([model.split_feature, sf])
        borders = np.concatenate([model.borders, bd])
        leaves = np.concatenate([model.leaves, lv])
    return TreeEnsemble(
        model_id=model.model_id,
        features=model.features,
        labels=model.labels,
        scale=model.scale,
        bias=model.bias,
        missing_passes=model.missing_passes,
        split_feature=split_feature,
        borders=borders,
        leaves=leaves,
        profile=model.profile,
    )


def truncate(model: TreeEnsemble, n_trees: int) -> TreeEnsemble:
    return TreeEnsemble(
        model_id=model.model_id,
        features=model.features,
        labels=model.labels,
        scale=model.scale,
        bias=model.bias,
        missing_passes=model.missing_passes,
        split_feature=model.split_feature[:n_trees],
        borders=model.borders[:n_trees],
        leaves=model.leaves[:n_trees],
        profile=model.profile,
    )


def initial_model(model_id: str, features: list[str], labels: list[int], priors: np.ndarray, missing_passes: bool = True) -> TreeEnsemble:
    """An ensemble without trees whose bias is the log class prior."""
    k = len(labels)
    return TreeEnsemble(
        model_id=model_id,
        features=list(features),
        labels=np.asarray(labels, dtype=np.int64),
        scale=1.0,
        bias=np.log(np.maximum(priors, 1e-9)),
        missing_passes=missing_passes,
        split_feature=np.zeros((0, 0), dtype=np.int64),
        borders=np.zeros((0, 0), dtype=np.float32),
        leaves=np.zeros((0, 1, k)),
    )


def accuracy_by_tree_count(examples: DataFrame, model: TreeEnsemble, first: int) -> pd.DataFrame:
    """Correct predictions on ``examples`` for every prefix of at least ``first`` trees."""
    features = model.features
    bc = examples.sparkSession.sparkContext.broadcast((_ensemble_payload(model), first))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p, start = bc.value
        n_trees = p["leaves"].shape[0]
        correct = np.zeros(n_trees - start + 1, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            x = _matrix(pdf, features)
            y = pdf["label_pos"].to_numpy(dtype=np.int64)
            idx = leaf_indexes(x, p["split_feature"], p["borders"], p["missing_passes"]) if n_trees else None
            total = np.zeros((len(y), len(p["bias"])))
            for t in range(start):
                total += p["leaves"][t][idx[:, t]]
            correct[0] += int((np.argmax(p["scale"] * total + p["bias"], axis=1) == y).sum())
            for t in range(start, n_trees):
                total += p["leaves"][t][idx[:, t]]
                correct[t - start + 1] += int((np.argmax(p["scale"] * total + p["bias"], axis=1) == y).sum())
        yield pd.DataFrame({"n_trees": np.arange(start, n_trees + 1, dtype=np.int32), "n_correct": correct})

    out = examples.mapInPandas(counts, PREFIX_SCHEMA).groupBy("n_trees").agg(F.sum("n_correct").alias("n_correct"))
    return out.orderBy("n_trees").toPandas()


def boost(
    examples: DataFrame, start: TreeEnsemble, params: BoostParams = BoostParams(), subsets: list[Column] | None = None,
) -> list[TreeEnsemble]:
    """Append up to ``params.n_trees`` trees to ``start``, once for each subset of ``examples``.

    ``examples`` holds the model's feature columns and ``label_pos``, the
    position of the true class in ``start.labels``.  ``subsets`` are conditions
    on its rows; without them there is one model, fitted on all rows.  The first
    ``n`` new trees are those that a run for ``n`` trees would give.
    """
    features = start.features
    depth = start.depth if start.n_trees else params.depth
    flags = [s.alias(f"in_{i}") for i, s in enumerate(subsets or [F.lit(True)])]
    data = examples.select(*features, "label_pos", *flags).persist()
    blocks = None
    try:
        borders = [feature_borders(data.where(f"in_{i}"), features, params) for i in range(len(flags))]
        n_bins = max(len(b) for subset in borders for b in subset) + 1
        context = data.sparkSession.sparkContext
        n_tasks = min(data.count() * len(features) // VALUES_PER_TASK + 1, context.defaultParallelism)
        blocks = _binned_blocks(data.repartition(n_tasks), start, borders).persist(StorageLevel.MEMORY_AND_DISK)
        models = [start] * len(flags)
        trees: dict[int, list] = {i: [] for i, subset in enumerate(borders) if any(map(len, subset))}
        for _ in range(params.n_trees if trees else 0):
            splits: dict[int, list[tuple[int, int]]] = {i: [] for i in trees}
            for _level in range(depth):
                sums = _level_histograms(blocks, {i: (trees[i], splits[i]) for i in trees}, n_bins)
                for i, (g, h) in sums.items():
                    splits[i].append(_best_split(g, h, borders[i], params.l2))
            for i, (g, h) in sums.items():
                # The last test parts each leaf's sums in two; rows that pass it are the upper half of the leaves.
                f, j = splits[i][-1]
                gl, hl = (np.concatenate([s[:, f, : j + 1].sum(axis=1), s[:, f, j + 1 :].sum(axis=1)]) for s in (g, h))
                leaf_scores = -params.learning_rate * gl / (hl + params.l2)
                trees[i].append((splits[i], leaf_scores))
                models[i] = _append_tree(models[i], [(f, borders[i][f][j]) for f, j in splits[i]], leaf_scores)
        return models
    finally:
        data.unpersist()
        if blocks is not None:
            blocks.unpersist()
