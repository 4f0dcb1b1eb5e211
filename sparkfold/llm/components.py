"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import checkpoint_dir

MAX_ROUNDS = 100


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(neighbours: DataFrame, only_larger: bool) -> DataFrame:
    """Point each node's neighbours (all larger ones, or all given ones and the node) to its smallest."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = neighbours.join(smallest, "a")
    if only_larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(
            smallest.select("a", F.col("m").alias("b"))
        )
    return linked.where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` (its smallest member) for every node of the links ``a, b``.

    Alternates two steps that hang a node's larger and then its smaller neighbours on
    the smallest node seen, until every component is a star.  Each round is written to
    the shared checkpoint folder, so lost executors cost one round at most.  Self-links
    and repeated links are harmless; an empty table has no nodes.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where("a != b").select("a", "b").distinct().checkpoint()
    state = None
    for _ in range(MAX_ROUNDS):
        large = _to_smallest(_both_ways(current), only_larger=True)
        downhill = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = _to_smallest(downhill, only_larger=False).distinct().checkpoint()
        previous, state = state, current.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == previous:
            break
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
