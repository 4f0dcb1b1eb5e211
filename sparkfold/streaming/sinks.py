"""Idempotent micro-batch outputs for ``foreachBatch`` streams.

Each micro-batch is written to its own folder ``b<batch id>-<attempt>``.  A
batch that Spark replays after a failure finds its committed folder (marked
by ``_SUCCESS``) and writes nothing, so appends happen exactly once; a
failed attempt leaves no ``_SUCCESS`` and is ignored by readers.

``KeyedTable`` keeps a table keyed by some columns: each batch appends the
rows whose aggregates changed, and reading picks the newest row per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import _fs


def _complete_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    fs, hpath, jvm = _fs(spark, folder)
    if not fs.exists(hpath):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("b") and "-" in name):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch = int(name[1:].split("-", 1)[0])
        path = f"{folder.rstrip('/')}/{name}"
        if batch not in found or path < found[batch]:
            found[batch] = path
    return found


def write_batch(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Append one micro-batch once; returns False when it was already committed."""
    spark = df.sparkSession
    if batch_id in _complete_batches(spark, folder):
        return False
    target = f"{folder.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(target)
    return True


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All committed batches with a ``_batch`` column (empty with ``schema`` when none)."""
    found = _complete_batches(spark, folder)
    if not found:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(0).cast("long"))
    paths = [path for _, path in sorted(found.items())]
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/b(\d{12})-", 1).cast("long")
    return spark.read.schema(schema).parquet(*paths).withColumn("_batch", batch)


class KeyedTable:
    """A table keyed by ``keys`` built from per-batch updates; the newest row of a key wins."""

    def __init__(self, folder: str, keys: list[str], schema: str):
        self.folder = folder
        self.keys = keys
        self.schema = schema

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        return write_batch(df, self.folder, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = read_batches(spark, self.folder, self.schema)
        newest = Window.partitionBy(*self.keys).orderBy(F.desc("_batch"))
        return (
            rows.withColumn("_rank", F.row_number().over(newest))
            .filter(F.col("_rank") == 1)
            .drop("_rank", "_batch")
        )
