"""Tree-ensemble classifiers stored as tables.

A model is one ``crop_models`` row (ordered features, labels, scale, bias,
missing-value rule) and ``tree_count`` rows of ``model_trees``.  Each tree is
symmetric (oblivious): one ``(feature, border)`` test per level, shared by
every node of that level, and ``2**depth`` leaves holding one score per label.

``check_models`` validates every stored model as a distributed job.
``load_model`` brings one model to the driver as numpy arrays for scoring;
its size is bounded by ``trees * 2**depth * labels`` and checked before it is
shipped to executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmap.sources import tables

# Refuse to ship a model whose leaf arrays exceed this many bytes to executors.
MAX_MODEL_BYTES = 512 * 1024 * 1024
SPLIT_FIELDS = ("feature", "border", "nan_true")


class ModelError(ValueError):
    """A stored model is malformed or cannot be scored."""


@dataclass
class TreeEnsemble:
    """A symmetric tree ensemble as dense arrays."""

    model_id: str
    features: list[str]
    labels: np.ndarray  # (L,) int class IDs per score position
    scale: float
    bias: np.ndarray  # (L,) float64
    missing_passes: bool
    split_feature: np.ndarray  # (T, D) int index into features
    borders: np.ndarray  # (T, D) float32
    leaves: np.ndarray  # (T, 2**D, L) float64
    profile: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def depth(self) -> int:
        return int(self.split_feature.shape[1])

    @property
    def n_trees(self) -> int:
        return int(self.split_feature.shape[0])

    def nbytes(self) -> int:
        return int(self.leaves.nbytes + self.borders.nbytes + self.split_feature.nbytes)


def check_models(models: DataFrame, trees: DataFrame) -> DataFrame:
    """One row per model with its shape and whether it can be scored.

    Columns: model_id, n_trees, depth, n_features, n_labels, reason, valid.
    ``reason`` says what is wrong and is empty for a valid model, which has: ``tree_count`` trees with IDs 0..n-1, one depth for all trees,
    ``2**depth`` leaves of one value per label, one bias per label, split
    features among the model's features and each split's missing direction
    equal to the model's rule.
    """
    t = trees.dropDuplicates(["model_id", "tree_id"])
    m = models.select("model_id", "features", "labels", "bias", "tree_count", "missing_passes")
    joined = t.join(m, "model_id", "inner")
    per_tree = joined.select(
        "model_id",
        "tree_id",
        F.size("splits").alias("depth"),
        (
            (F.size("leaves") == F.pow(F.lit(2), F.size("splits")).cast("int"))
            & F.forall("leaves", lambda leaf: F.size(leaf) == F.size(F.col("labels")))
        ).alias("leaves_ok"),
        F.forall(
            "splits",
            lambda s: F.array_contains(F.col("features"), s["feature"])
            & (s["nan_true"] == F.col("missing_passes"))
            & s["border"].isNotNull(),
        ).alias("splits_ok"),
    )
    agg = per_tree.groupBy("model_id").agg(
        F.count("*").alias("n_trees"),
        F.min("depth").alias("min_depth"),
        F.max("depth").alias("max_depth"),
        F.min("tree_id").alias("min_tree"),
        F.max("tree_id").alias("max_tree"),
        F.bool_and("leaves_ok").alias("leaves_ok"),
        F.bool_and("splits_ok").alias("splits_ok"),
    )
    out = m.join(agg, "model_id", "left").select(
        "model_id",
        F.coalesce(F.col("n_trees"), F.lit(0)).cast("int").alias("n_trees"),
        F.when(F.col("min_depth") == F.col("max_depth"), F.col("min_depth")).cast("int").alias("depth"),
        F.size("features").cast("int").alias("n_features"),
        F.size("labels").cast("int").alias("n_labels"),
        F.concat_ws(
            "; ",
            F.when(
                ~F.coalesce((F.col("n_trees") == F.col("tree_count")) & (F.col("min_tree") == 0)
                            & (F.col("max_tree") == F.col("n_trees") - 1), F.lit(False)),
                F.lit("tree ids are not 0 to tree_count - 1"),
            ),
            F.when(F.col("min_depth") != F.col("max_depth"), F.lit("trees of unequal depth")),
            F.when(~F.coalesce("leaves_ok", F.lit(False)), F.lit("wrong leaf sizes")),
            F.when(~F.coalesce("splits_ok", F.lit(False)), F.lit("a split that isn't a test of a model input by its missing-value rule")),
            F.when(~F.coalesce(F.size("bias") == F.size("labels"), F.lit(False)), F.lit("not one bias per label")),
        ).alias("reason"),
    )
    return out.withColumn("valid", F.col("reason") == "")


def model_rows(models: DataFrame, trees: DataFrame, model_id: str) -> tuple:
    """Collect one model's header row and its trees (bounded by tree_count)."""
    header = models.where(F.col("model_id") == model_id).collect()
    if not header:
        raise ModelError(f"no model {model_id!r} in crop_models")
    if len(header) > 1:
        raise ModelError(f"model {model_id!r} appears {len(header)} times in crop_models")
    h = header[0]
    tree_df = trees.where(F.col("model_id") == model_id).dropDuplicates(["model_id", "tree_id"])
    # Check the size on the executors before anything reaches the driver.
    shape = tree_df.agg(
        F.count("*").alias("n"),
        F.max(F.size("leaves")).alias("max_leaves"),
    ).collect()[0]
    n_labels = len(h["labels"])
    if shape["n"] and shape["max_leaves"] and shape["n"] * shape["max_leaves"] * n_labels * 8 > MAX_MODEL_BYTES:
        raise ModelError(f"model {model_id!r} is larger than {MAX_MODEL_BYTES} bytes")
    tree_rows = tree_df.orderBy("tree_id").collect()
    return h, tree_rows


def ensemble_from_rows(h, tree_rows) -> TreeEnsemble:
    """Validate collected rows and build the dense arrays."""
    model_id = h["model_id"]
    features = list(h["features"])
    labels = np.asarray(h["labels"], dtype=np.int64)
    bias = np.asarray(h["bias"], dtype=np.float64)
    if len(bias) != len(labels):
        raise ModelError(f"model {model_id!r}: {len(bias)} bias values for {len(labels)} labels")
    if len(tree_rows) != h["tree_count"]:
        raise ModelError(f"model {model_id!r}: {len(tree_rows)} trees found, tree_count is {h['tree_count']}")
    ids = [r["tree_id"] for r in tree_rows]
    if ids != list(range(len(ids))):
        raise ModelError(f"model {model_id!r}: tree IDs are not 0..{len(ids) - 1}")
    depths = {len(r["splits"]) for r in tree_rows}
    if len(depths) > 1:
        raise ModelError(f"model {model_id!r}: trees have unequal depths {sorted(depths)}")
    depth = depths.pop() if depths else 0
    index = {f: i for i, f in enumerate(features)}
    n_trees, n_leaves, n_labels = len(tree_rows), 2**depth, len(labels)
    split_feature = np.zeros((n_trees, depth), dtype=np.int64)
    borders = np.zeros((n_trees, depth), dtype=np.float32)
    leaves = np.zeros((n_trees, n_leaves, n_labels), dtype=np.float64)
    missing_passes = bool(h["missing_passes"])
    for t, r in enumerate(tree_rows):
        for d, s in enumerate(r["splits"]):
            sd = s.asDict()
            if set(sd) - set(SPLIT_FIELDS):
                raise ModelError(f"model {model_id!r} tree {t}: categorical or unknown split fields {sorted(sd)}")
            if sd["feature"] not in index:
                raise ModelError(f"model {model_id!r} tree {t}: split feature {sd['feature']!r} is not a model input")
            if sd["border"] is None:
                raise ModelError(f"model {model_id!r} tree {t}: split without a border")
            if bool(sd["nan_true"]) != missing_passes:
                raise ModelError(f"model {model_id!r} tree {t}: split missing direction differs from the model's rule")
            split_feature[t, d] = index[sd["feature"]]
            borders[t, d] = np.float32(sd["border"])
        lv = r["leaves"]
        if len(lv) != n_leaves or any(len(x) != n_labels for x in lv):
            raise ModelError(
                f"model {model_id!r} tree {t}: expected {n_leaves} leaves of {n_labels} values"
            )
        leaves[t] = np.asarray(lv, dtype=np.float64)
    return TreeEnsemble(
        model_id=model_id,
        features=features,
        labels=labels,
        scale=float(h["scale"]),
        bias=bias,
        missing_passes=missing_passes,
        split_feature=split_feature,
        borders=borders,
        leaves=leaves,
        profile=h["profile"] if "profile" in h else None,
    )


def load_model(models: DataFrame, trees: DataFrame, model_id: str) -> TreeEnsemble:
    """Load and validate one model from the model tables."""
    h, tree_rows = model_rows(models, trees, model_id)
    model = ensemble_from_rows(h, tree_rows)
    if model.nbytes() > MAX_MODEL_BYTES:
        raise ModelError(f"model {model_id!r} is larger than {MAX_MODEL_BYTES} bytes")
    return model


def read_model(spark: SparkSession, data_dir: str, model_id: str) -> TreeEnsemble:
    """Load one model from ``crop_models`` and ``model_trees`` of a data folder."""
    return load_model(tables.read_models(spark, data_dir), tables.read_trees(spark, data_dir), model_id)


def model_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """IDs of the stored models (the model table is small by construction)."""
    return [r["model_id"] for r in tables.read_models(spark, data_dir).select("model_id").orderBy("model_id").collect()]


def ensemble_to_rows(model: TreeEnsemble, created_at=None) -> tuple[dict, list[dict]]:
    """The ``crop_models`` row and ``model_trees`` rows of a model."""
    header = {
        "model_id": model.model_id,
        "profile": model.profile,
        "features": list(model.features),
        "labels": [int(x) for x in model.labels],
        "scale": float(model.scale),
        "bias": [float(x) for x in model.bias],
        "missing_passes": bool(model.missing_passes),
        "tree_count": model.n_trees,
        "created_at": created_at,
    }
    trees = []
    for t in range(model.n_trees):
        trees.append(
            {
                "model_id": model.model_id,
                "tree_id": t,
                "splits": [
                    {
                        "feature": model.features[int(model.split_feature[t, d])],
                        "border": float(model.borders[t, d]),
                        "nan_true": bool(model.missing_passes),
                    }
                    for d in range(model.depth)
                ],
                "leaves": [[float(v) for v in leaf] for leaf in model.leaves[t]],
            }
        )
    return header, trees
