"""Averaging parameter chunks sent by workers, and statistics over averaged tensors.

Parameters travel as rows of ``tensor, slot, chunk, values`` (a chunk is a
piece of a flattened tensor).  Averaging explodes chunks into elements and
aggregates per element position, so no single task ever holds more than a
slice of one chunk's contributions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arrays import is_finite

STEP_SLOT = "step"


def average_chunks(
    params: DataFrame, group_cols: Sequence[str] = ("run_id", "round")
) -> DataFrame:
    """Weighted element-wise mean of chunks over workers with n > 0 (maximum for ``step``).

    Input: ``group_cols..., worker, tensor, slot, chunk, n, values`` distinct by
    (group, worker, tensor, slot, chunk).  Output: ``group_cols..., tensor, slot,
    chunk, n_workers, n_examples, values``.  NaN in a contributing element gives NaN.
    """
    g = [*group_cols, "tensor", "slot", "chunk"]
    contributing = params.filter(F.col("n") > 0)
    elems = contributing.select(
        *g, "worker", "n", F.posexplode("values").alias("pos", "v")
    )
    per_elem = elems.groupBy(*g, "pos").agg(
        F.sum(F.col("v") * F.col("n")).alias("wsum"),
        F.sum("n").alias("nsum"),
        F.max("v").alias("vmax"),
        F.count(F.lit(1)).alias("nw"),
    )
    value = F.when(F.col("slot") == STEP_SLOT, F.col("vmax")).otherwise(F.col("wsum") / F.col("nsum"))
    return per_elem.groupBy(*g).agg(
        F.max("nw").cast("int").alias("n_workers"),
        F.max("nsum").cast("bigint").alias("n_examples"),
        F.array_sort(F.collect_list(F.struct("pos", value.alias("value")))).alias("_pairs"),
    ).select(
        *g, "n_workers", "n_examples", F.transform("_pairs", lambda p: p["value"]).alias("values")
    )


def round_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """The chunks that training left in its checkpoint ``folder``, with ``at``: their epoch and averaging round.

    ``tensor_stats(round_checkpoints(spark, folder), ["at"])`` follows the weights from round to round.
    """
    at = F.struct("epoch", "round").alias("at")
    return spark.read.parquet(folder).select(at, "tensor", "slot", "chunk", "values")


def tensor_stats(
    averaged: DataFrame, group_cols: Sequence[str] = ("run_id", "round"), bins: int = 20
) -> DataFrame:
    """Per (group, tensor) of weight chunks: finite mean, population std, mean magnitude,
    mean absolute change since the previous round, non-finite count and an equal-width histogram.

    ``group_cols`` ends with the round column; rounds are compared within the
    remaining columns (the run).  Whole chunks are shuffled and joined; single weights
    only meet in partial aggregates.
    """
    g = list(group_cols)
    run_cols, round_col = g[:-1], g[-1]
    order = Window.partitionBy(*run_cols).orderBy(round_col) if run_cols else Window.orderBy(round_col)
    previous = averaged.select(*g).distinct().withColumn("_sf_previous", F.lag(round_col).over(order))
    by_round = Window.partitionBy(*run_cols, "tensor", "chunk").orderBy(round_col)
    chunks = averaged.filter(F.col("slot") == "weight").select(*g, "tensor", "chunk", "values")
    # A chunk that skipped the previous round has nothing to be compared with.
    old = F.when(F.lag(round_col).over(by_round) == F.col("_sf_previous"), F.lag("values").over(by_round))
    elems = (
        chunks.join(previous, g)
        .withColumn("_sf_old", old)
        .select(
            *g,
            "tensor",
            F.inline(
                F.transform("values", lambda v, i: F.struct(v.alias("v"), F.get("_sf_old", i).alias("v_prev")))
            ),
        )
    )
    fin = is_finite(F.col("v"))
    basic = elems.groupBy(*g, "tensor").agg(
        F.avg(F.when(fin, F.col("v"))).alias("mean"),
        F.stddev_pop(F.when(fin, F.col("v"))).alias("std"),
        F.avg(F.when(fin, F.abs("v"))).alias("mean_abs"),
        F.avg(F.when(fin & is_finite(F.col("v_prev")), F.abs(F.col("v") - F.col("v_prev")))).alias("update_mean_abs"),
        F.count(F.when(~fin, 1)).cast("bigint").alias("n_nonfinite"),
        F.min(F.when(fin, F.col("v"))).alias("lo"),
        F.max(F.when(fin, F.col("v"))).alias("hi"),
    )
    width = F.col("hi") - F.col("lo")
    bin_ = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = (
        chunks.join(basic.select(*g, "tensor", "lo", "hi"), [*g, "tensor"])
        .select(*g, "tensor", "lo", "hi", F.explode("values").alias("v"))
        .filter(fin)
        .groupBy(*g, "tensor", bin_.alias("bin"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    hist = counts.groupBy(*g, "tensor").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("_h")
    ).select(
        *g,
        "tensor",
        F.transform(
            F.sequence(F.lit(0), F.lit(bins - 1)),
            lambda b: F.coalesce(F.element_at(F.col("_h"), b), F.lit(0)).cast("bigint"),
        ).alias("histogram"),
    )
    return basic.join(hist, [*g, "tensor"], "left").select(
        *g,
        "tensor",
        "mean",
        "std",
        "mean_abs",
        "update_mean_abs",
        "n_nonfinite",
        F.coalesce("histogram", F.array_repeat(F.lit(0).cast("bigint"), bins)).alias("histogram"),
    )
