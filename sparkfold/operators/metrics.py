"""Classification metrics over scored rows, computed per evaluation group.

All metrics derive from the confusion counts, a small table of at most
classes x classes rows per group, so the heavy work is one partial-and-final
hash aggregate over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import is_finite


def _scored(c_label: str, c_pred: str) -> Column:
    return F.col(c_label).isNotNull() & F.col(c_pred).isNotNull()


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str] = (), label_col: str = "label_id", prediction_col: str = "prediction"
) -> DataFrame:
    """``group_cols..., label_id, prediction, n`` over rows with both values present."""
    g = list(group_cols)
    return (
        df.filter(_scored(label_col, prediction_col))
        .groupBy(*g, F.col(label_col).alias("label_id"), F.col(prediction_col).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def accuracy(
    df: DataFrame, group_cols: Sequence[str] = (), label_col: str = "label_id", prediction_col: str = "prediction"
) -> DataFrame:
    """``group_cols..., n, n_unscored, accuracy`` for groups with at least one scored row."""
    g = list(group_cols)
    scored = _scored(label_col, prediction_col)
    return (
        df.groupBy(*g)
        .agg(
            F.count(F.when(scored, 1)).alias("n"),
            F.count(F.when(~scored, 1)).alias("n_unscored"),
            F.avg(F.when(scored, (F.col(label_col) == F.col(prediction_col)).cast("double"))).alias(
                "accuracy"
            ),
        )
        .filter(F.col("n") > 0)
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per class and macro precision, recall, F1 and support from confusion counts.

    Classes are those occurring as a label or a prediction in the group; an
    undefined ratio counts as 0 and the macro row averages the class rows.
    """
    g = list(group_cols)
    by_label = counts.groupBy(*g, F.col("label_id").alias("cls")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label_id") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"),
    )
    by_pred = counts.groupBy(*g, F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    per_class = by_label.join(by_pred, [*g, "cls"], "full_outer").select(
        *g,
        "cls",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("correct", F.lit(0)).alias("correct"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
    )
    precision = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0))
    rows = per_class.select(*g, "cls", "support", precision.alias("precision"), recall.alias("recall"))
    rows = rows.withColumn(
        "f1",
        F.when(
            (F.col("precision") + F.col("recall")) > 0,
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
        ).otherwise(0.0),
    )
    classes = rows.select(
        *g, F.col("cls").cast("string").alias("class"), "support", "precision", "recall", "f1"
    )
    macro = rows.groupBy(*g).agg(
        F.lit("macro").alias("class"),
        F.sum("support").cast("bigint").alias("support"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    ).filter(F.col("support").isNotNull())
    return classes.unionByName(macro)


def log_loss(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label_id",
    probs_col: str = "probs",
    floor: float = 1e-15,
) -> DataFrame:
    """Mean of -ln(max(p, floor)) with p the probability of the true class (0-based index)."""
    g = list(group_cols)
    usable = (
        F.col(label_col).isNotNull()
        & F.col(probs_col).isNotNull()
        & (F.col(label_col) >= 0)
        & (F.col(label_col) < F.size(probs_col))
    )
    p = F.element_at(F.col(probs_col), F.col(label_col) + 1)
    return (
        df.filter(usable)
        .groupBy(*g)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(-F.log(F.greatest(p, F.lit(floor)))).alias("log_loss"),
        )
        .filter(F.col("n") > 0)
    )


def weighted_finite_mean(value: str, weight: str) -> Column:
    """Aggregate: sum(value * weight) / sum(weight) over rows whose value is finite; null if none."""
    ok = is_finite(F.col(value))
    return F.try_divide(
        F.sum(F.when(ok, F.col(value) * F.col(weight))),
        F.sum(F.when(ok, F.col(weight))),
    )


def is_nonfinite(c: Column) -> Column:
    """True for NaN and +/- infinity (null stays false)."""
    return c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
