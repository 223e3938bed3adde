"""Batch scoring of symmetric tree ensembles.

The model is broadcast once per executor and evaluated with numpy over Arrow
batches in an iterator ``pandas_udf``: each batch becomes a ``(rows,
features)`` float32 matrix, every tree's leaf index is built level by level
from vectorised comparisons, and leaf values are gathered and summed.  Only
the model's feature columns cross into Python, so the Parquet scan stays
pruned to them.

Scoring rules:

* each value is cast to float32 and passes a level when strictly greater
  than the level's border; infinity compares as a number;
* a null or NaN fails every level, or passes every level when the model's
  ``missing_passes`` is set;
* the leaf index adds ``2**level`` for each passed level;
* the score at label position ``c`` is ``scale * sum(leaves[c]) + bias[c]``;
* the class is the label at the highest score, the first position on ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from fieldmap.operators.profiles import drop_incomplete
from fieldmap.sources.models import ModelError, TreeEnsemble


def leaf_indexes(x: np.ndarray, split_feature: np.ndarray, borders: np.ndarray, missing_passes: bool) -> np.ndarray:
    """Leaf index of every row in every tree, shape ``(rows, trees)``."""
    n_trees, depth = split_feature.shape
    idx = np.zeros((x.shape[0], n_trees), dtype=np.int64)
    for d in range(depth):
        values = x[:, split_feature[:, d]]
        with np.errstate(invalid="ignore"):
            passed = values > borders[:, d]
        if missing_passes:
            passed |= np.isnan(values)
        idx |= passed.astype(np.int64) << d
    return idx


def raw_scores(x: np.ndarray, model: dict) -> np.ndarray:
    """``scale * leaf sum + bias`` per row and label position, shape ``(rows, labels)``."""
    leaves = model["leaves"]
    idx = leaf_indexes(x, model["split_feature"], model["borders"], model["missing_passes"])
    total = np.zeros((x.shape[0], leaves.shape[2]), dtype=np.float64)
    for t in range(leaves.shape[0]):
        total += leaves[t][idx[:, t]]
    return model["scale"] * total + model["bias"]


def model_payload(model: TreeEnsemble) -> dict:
    return {
        "split_feature": model.split_feature,
        "borders": model.borders,
        "leaves": model.leaves,
        "labels": model.labels,
        "scale": model.scale,
        "bias": model.bias,
        "missing_passes": model.missing_passes,
    }


def _matrix(columns: tuple) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype=np.float32, na_value=np.nan) for c in columns]).astype(
        np.float32, copy=False
    )


def _broadcast(df: DataFrame, model: TreeEnsemble):
    return df.sparkSession.sparkContext.broadcast(model_payload(model))


def _feature_columns(df: DataFrame, model: TreeEnsemble) -> list[Column]:
    missing = [c for c in model.features if c not in df.columns]
    if missing:
        raise ModelError(f"model {model.model_id!r} needs columns missing from the table: {missing}")
    return [F.col(c).cast("float") for c in model.features]


def class_udf(df: DataFrame, model: TreeEnsemble):
    """A column expression computing the predicted class ID of each row."""
    bc = _broadcast(df, model)

    @pandas_udf(T.IntegerType())
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        m = bc.value
        labels = m["labels"]
        for cols in batches:
            scores = raw_scores(_matrix(cols), m)
            yield pd.Series(labels[np.argmax(scores, axis=1)].astype(np.int32))

    return predict(*_feature_columns(df, model))


def scores_udf(df: DataFrame, model: TreeEnsemble):
    """A column expression computing the per-position score array of each row."""
    bc = _broadcast(df, model)

    @pandas_udf(T.ArrayType(T.DoubleType(), containsNull=False))
    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        m = bc.value
        for cols in batches:
            s = raw_scores(_matrix(cols), m)
            yield pd.Series(list(s))

    # The array is read by generators and by several derived columns; marked
    # nondeterministic, the call is not copied into each of them and every
    # row is scored once.
    return scores.asNondeterministic()(*_feature_columns(df, model))


def predict(df: DataFrame, model: TreeEnsemble, out: str = "class") -> DataFrame:
    """Append the predicted class of every row, missing values handled by the model's rule."""
    return df.withColumn(out, class_udf(df, model))


def predict_complete(df: DataFrame, model: TreeEnsemble, out: str = "class") -> DataFrame:
    """Drop rows with a null or NaN model feature, then append the class."""
    return predict(drop_incomplete(df, model.features), model, out)


def predict_scores(df: DataFrame, model: TreeEnsemble, out: str = "scores") -> DataFrame:
    """Append the raw score array (one value per label position)."""
    return df.withColumn(out, scores_udf(df, model))


def labels_column(model: TreeEnsemble) -> Column:
    return F.array(*[F.lit(int(x)) for x in model.labels])


def explode_scores(df: DataFrame, model: TreeEnsemble, scores: str = "scores") -> DataFrame:
    """One row per input row and label position: ``label``, ``score``."""
    labels = labels_column(model)
    return df.select(
        "*", F.posexplode(scores).alias("position", "score")
    ).withColumn("label", F.element_at(labels, F.col("position") + 1)).drop(scores)


def softmax(scores: Column) -> Column:
    """``exp(s) / sum(exp(s))`` per array, computed with the maximum subtracted."""
    top = F.array_max(scores)
    exps = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)


def top_two(df: DataFrame, model: TreeEnsemble, scores: str = "scores") -> DataFrame:
    """Best and runner-up label and their score margin, ties to the lower position."""
    labels = labels_column(model)
    s = F.col(scores)
    first_pos = F.array_position(s, F.array_max(s))
    others = F.transform(s, lambda v, i: F.when(i + 1 == first_pos, F.lit(float("-inf"))).otherwise(v))
    second_max = F.array_max(others)
    second_pos = F.array_position(others, second_max)
    return (
        df.withColumn("_first_pos", first_pos)
        .withColumn("_second_pos", second_pos)
        .withColumn("first_class", F.element_at(labels, F.col("_first_pos").cast("int")))
        .withColumn("second_class", F.element_at(labels, F.col("_second_pos").cast("int")))
        .withColumn(
            "margin",
            F.element_at(s, F.col("_first_pos").cast("int")) - F.element_at(s, F.col("_second_pos").cast("int")),
        )
        .drop("_first_pos", "_second_pos")
    )


def multi_class_udf(df: DataFrame, specs: list[tuple[str, TreeEnsemble, bool]]) -> Column:
    """Score several models in one pass over the union of their features.

    ``specs`` holds ``(name, model, complete_only)``.  The result is a struct
    with one integer field per name; a model with ``complete_only`` gives
    null for rows with a null or NaN among its own features.  One Python
    pass and one scan serve every model.
    """
    union: list[str] = []
    for _, model, _ in specs:
        for f in model.features:
            if f not in union:
                union.append(f)
    position = {f: i for i, f in enumerate(union)}
    payloads = []
    for name, model, complete_only in specs:
        cols = np.asarray([position[f] for f in model.features], dtype=np.int64)
        p = model_payload(model)
        p["split_feature"] = cols[model.split_feature]
        p["inputs"] = cols
        p["complete_only"] = complete_only
        payloads.append((name, p))
    bc = df.sparkSession.sparkContext.broadcast(payloads)
    schema = T.StructType([T.StructField(name, T.IntegerType(), True) for name, _, _ in specs])
    missing = [c for c in union if c not in df.columns]
    if missing:
        raise ModelError(f"models need columns missing from the table: {missing}")

    @pandas_udf(schema)
    def predict_many(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        models = bc.value
        for cols in batches:
            x = _matrix(cols)
            out = {}
            for name, m in models:
                classes = m["labels"][np.argmax(raw_scores(x, m), axis=1)].astype(np.float64)
                if m["complete_only"]:
                    incomplete = np.isnan(x[:, m["inputs"]]).any(axis=1)
                    classes[incomplete] = np.nan
                out[name] = pd.array(classes, dtype="Int32") if m["complete_only"] else classes.astype(np.int32)
            yield pd.DataFrame(out)

    return predict_many(*[F.col(c).cast("float") for c in union])
