"""Validating stored examples before training.

Image examples are 28x28x1 pixel rows in [0, 1] with labels 0..9 and a
``train`` or ``test`` split; vector examples pair fixed-length feature rows
with targets.  Invalid rows never reach training: each validator returns the
usable rows and a quarantine table naming the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arrays import is_finite

IMAGE_SHAPE = (28, 28, 1)
N_CLASSES = 10
SPLITS = ("train", "test")


def _any(arr: str, pred) -> Column:
    return F.exists(F.col(arr), pred)


def image_reason(
    shape=IMAGE_SHAPE, n_classes: int = N_CLASSES, splits=SPLITS
) -> Column:
    """The first failing check of an image row, or null when it is valid."""
    n_pixels = 1
    for d in shape:
        n_pixels *= d
    return (
        F.when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != n_pixels, F.lit("wrong_length"))
        .when(_any("features", lambda x: ~is_finite(x)), F.lit("non_finite"))
        .when(_any("features", lambda x: (x < 0) | (x > 1)), F.lit("out_of_range"))
        .when(
            F.col("label_id").isNull() | (F.col("label_id") < 0) | (F.col("label_id") >= n_classes),
            F.lit("bad_label"),
        )
        .when(F.col("split").isNull() | ~F.col("split").isin(*splits), F.lit("bad_split"))
    )


def make_image_examples(
    images: DataFrame, id_col: str = "example_id", shape=IMAGE_SHAPE, n_classes: int = N_CLASSES
) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): valid rows gain ``shape``; quarantined rows carry ``reason``."""
    distinct = images.dropDuplicates([id_col]).withColumn("reason", image_reason(shape, n_classes))
    valid = distinct.filter(F.col("reason").isNull()).select(
        id_col, "features", "label_id", "split", F.array(*[F.lit(d) for d in shape]).alias("shape")
    )
    rejected = distinct.filter(F.col("reason").isNotNull())
    return valid, rejected


def vector_reason(n_features: int = 8, n_targets: int = 1) -> Column:
    """Why a vector row is not a training example, or null when it is one."""
    return (
        F.when(F.col("features").isNull(), F.lit("null_features"))
        .when(F.size("features") != n_features, F.lit("wrong_length"))
        .when(_any("features", lambda x: ~is_finite(x)), F.lit("non_finite"))
        .when(F.col("target").isNull(), F.lit("no_target"))
        .when(
            (F.size("target") != n_targets) | _any("target", lambda x: ~is_finite(x)),
            F.lit("bad_target"),
        )
    )


def valid_vectors(vectors: DataFrame, n_features: int = 8, id_col: str = "id") -> DataFrame:
    """Distinct rows with ``n_features`` finite features, whatever their target (rows to score)."""
    return vectors.dropDuplicates([id_col]).filter(
        F.col("features").isNotNull()
        & (F.size("features") == n_features)
        & F.forall("features", is_finite)
    )


def make_vector_examples(
    vectors: DataFrame, n_features: int = 8, n_targets: int = 1, id_col: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """(examples, quarantined): training rows, and rows rejected for their features."""
    distinct = vectors.dropDuplicates([id_col]).withColumn("reason", vector_reason(n_features, n_targets))
    examples = distinct.filter(F.col("reason").isNull()).select(
        id_col,
        F.col("features").cast("array<float>").alias("features"),
        F.col("target").cast("array<double>").alias("target"),
    )
    rejected = distinct.filter(F.col("reason").isin("null_features", "wrong_length", "non_finite"))
    return examples, rejected


def class_balance(valid: DataFrame, split_col: str = "split", label_col: str = "label_id") -> DataFrame:
    """Rows per (split, class) and each class's share of its split."""
    counts = valid.groupBy(split_col, label_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(split_col))
    return counts.select(split_col, label_col, "n", (F.col("n") / total).alias("share"))
