"""Dense global row numbering and positional pairing.

``with_row_index`` numbers rows 0, 1, 2, ... in a unique order without a
single-task window: rows are range-partitioned on the order keys, sorted
inside each partition, and tagged with their partition and local position.
That tagged table is checkpointed, because range bounds are sampled and a
recomputation could otherwise move rows between partitions.  Per-partition
counts (one row per partition, so bounded by the partition count) give each
partition's start offset, which is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, shuffle_partitions

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1
# Target bytes per range partition when the partition count is derived from the plan's size estimate.
RANGE_PARTITION_BYTES = 64 * 1024 * 1024
# Groups whose first numbers are sent to every executor, if the caller promises no more.
BROADCAST_GROUPS = 100_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper-bound style estimate; huge when unknown)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return 1 << 62


def range_partitions(df: DataFrame, target_bytes: int = RANGE_PARTITION_BYTES) -> int:
    """Partitions for range-partitioning ``df``: its estimated size over ``target_bytes``,
    at least the cluster's default parallelism and at most ``spark.sql.shuffle.partitions``."""
    limit = max(shuffle_partitions(df.sparkSession), 1)
    floor = min(limit, max(df.sparkSession.sparkContext.defaultParallelism, 1))
    size = estimated_bytes(df)
    return int(min(limit, max(floor, -(-size // target_bytes))))


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str] | str,
    index_col: str = "row_index",
    partition_by: Sequence[str] | str = (),
    num_partitions: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Add a 0-based gapless ``index_col`` following ``order_by`` (which must be unique).

    With ``partition_by`` the numbering restarts at 0 in every group.  If the
    caller knows that there are at most ``max_groups`` of them, and that is no
    more than ``BROADCAST_GROUPS``, rows are not shuffled by group.  The
    result is checkpointed to the session's shared checkpoint folder.  The
    number of range partitions follows the estimated input size (see
    ``range_partitions``) unless ``num_partitions`` is given.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = _names(order_by)
    groups = _names(partition_by)
    keys = [*groups, *order]
    n = num_partitions or range_partitions(df)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_sf_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_sf_rid"), _LOCAL_BITS)
    counts = tagged.groupBy(pid.alias("_sf_pid")).agg(F.count(F.lit(1)).alias("_sf_n"))
    starts = counts.select(
        "_sf_pid",
        F.coalesce(
            F.sum("_sf_n").over(
                Window.orderBy("_sf_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_sf_start"),
    )
    indexed = (
        tagged.join(F.broadcast(starts), pid == F.col("_sf_pid"))
        .withColumn(
            index_col,
            (F.col("_sf_start") + F.col("_sf_rid").bitwiseAND(F.lit(_LOCAL_MASK))).cast("bigint"),
        )
        .drop("_sf_rid", "_sf_pid", "_sf_start")
    )
    if not groups:
        return indexed
    first = indexed.groupBy(*groups).agg(F.min(index_col).alias("_sf_first"))
    if max_groups is not None and max_groups <= BROADCAST_GROUPS:
        first = F.broadcast(first)
    return (
        indexed.join(first, groups)
        .withColumn(index_col, F.col(index_col) - F.col("_sf_first"))
        .drop("_sf_first")
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str] | str,
    right_order: Sequence[str] | str,
    index_col: str = "row_index",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (inner equi-join on i)."""
    li = with_row_index(left, left_order, index_col)
    ri = with_row_index(right, right_order, index_col)
    lcols = [c for c in li.columns if c != index_col]
    rcols = [c for c in ri.columns if c != index_col and c not in lcols]
    return li.select(index_col, *lcols).join(ri.select(index_col, *rcols), index_col, "inner")
