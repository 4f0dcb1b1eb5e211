"""Seeded train/test splits and per-worker minibatch assignment.

Both depend only on a hash of the seed and the example id, never on how the
input is partitioned, so the same id lands in the same split, worker and step
at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import hash_fraction_below, seeded_hash

# Ids hash to 32 bits; this many neighbouring hashes are ranked together.
HASHES_PER_RANGE = 1 << 20


def train_test_split(
    df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 42, salt: str = "split"
) -> DataFrame:
    """Add ``split``: ``test`` when the hash of seed:salt:id lies in the lowest ``test_fraction``."""
    h = seeded_hash(seed, salt, F.col(id_col))
    return df.withColumn("split", F.when(hash_fraction_below(h, test_fraction), "test").otherwise("train"))


def assign_batches(
    df: DataFrame,
    id_col: str,
    batch_size: int,
    workers: int,
    averaging_frequency: int = 5,
    seed: int = 12345,
    epoch: int = 0,
) -> DataFrame:
    """Add ``worker``, ``step`` and ``round`` for one epoch.

    ``worker`` is the hash of seed:epoch:id modulo ``workers``; inside a worker
    rows are ranked by (hash, id), ``step`` is rank div batch_size and
    ``round`` is step div averaging_frequency.  The hashes are uniform, so equal
    ranges of them hold about equal numbers of rows: a row's rank is its place in
    its range plus the rows of the worker's earlier ranges.  Rows are shuffled once,
    and a worker's rows are never gathered into one task.
    """
    h = seeded_hash(seed, epoch, F.col(id_col))
    hashed = (
        df.withColumn("_sf_h", h)
        .withColumn("worker", (F.col("_sf_h") % workers).cast("int"))
        .withColumn("_sf_range", F.floor(F.col("_sf_h") / HASHES_PER_RANGE).cast("int"))
    )
    earlier = Window.partitionBy("worker").orderBy("_sf_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        hashed.groupBy("worker", "_sf_range")
        .count()
        .select("worker", "_sf_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_sf_before"))
    )
    place = F.row_number().over(Window.partitionBy("worker", "_sf_range").orderBy("_sf_h", id_col)) - 1
    rank = F.col("_sf_before") + F.col("_sf_place")
    return (
        hashed.withColumn("_sf_place", place)
        .join(starts, ["worker", "_sf_range"])
        .withColumn("step", F.floor(rank / batch_size).cast("int"))
        .withColumn("round", F.floor(F.col("step") / averaging_frequency).cast("int"))
        .withColumn("rank", rank)
        .select(*df.columns, "worker", "step", "round", "rank")
    )


def count_rounds(
    df: DataFrame, id_col: str, batch_size: int, workers: int, averaging_frequency: int = 5, seed: int = 12345, epoch: int = 0
) -> int:
    """How many rounds ``assign_batches`` makes of ``df``: those of the worker with most rows."""
    of_worker = df.groupBy(seeded_hash(seed, epoch, F.col(id_col)) % workers).count()
    rows = of_worker.agg(F.max("count")).first()[0] or 0
    return math.ceil(math.ceil(rows / batch_size) / averaging_frequency)
