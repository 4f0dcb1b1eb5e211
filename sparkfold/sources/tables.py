"""Reading named tables and storing results so that a replaced target is never half-written.

A stored table lives in ``<path>/<version>/`` where versions sort by time.
Writers always write a new version folder; Spark's job commit marks it
complete with ``_SUCCESS``.  Readers take the newest complete version, so an
older copy stays readable until the new one is whole, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _new_version() -> str:
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders under ``path`` that hold a committed write, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, path: str) -> str:
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version stored under {path}")
    return f"{path.rstrip('/')}/{versions[-1]}"


def write_versioned(
    df: DataFrame, path: str, partition_by: list[str] | None = None, description: str | None = None
) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return the version folder.

    A ``description`` is stored beside the folder before the table, whose commit completes both.
    """
    target = f"{path.rstrip('/')}/{_new_version()}"
    if description is not None:
        write_text_file(df.sparkSession, f"{target}.json", description)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version of the table at ``path``."""
    return spark.read.parquet(latest_version(spark, path))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (a model description) through the Hadoop file system."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath, jvm = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        length = fs.getFileStatus(hpath).getLen()
        buf = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 65536, False)
        data = bytes(buf.toByteArray())
        return data[:length].decode("utf-8")
    finally:
        stream.close()


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote earlier in the same run."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)
