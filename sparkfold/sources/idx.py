"""Raw digit images and labels in IDX format.

An image file (``*-images.idx3-ubyte``) starts with big-endian int32 2051,
count, rows, cols, then one unsigned byte per pixel; a label file
(``*-labels.idx1-ubyte``) starts with 2049, count, then one byte per label.
Files pair by *source*, the path without that suffix.

Headers are read with Spark expressions over the binary column.  Pixel bytes
are decoded per file pair on executors with NumPy (``mapInArrow``): the file
listing is first joined to its label file by source, so decoding needs no
row-level join and moves only raw bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

IMAGE_SUFFIX = "-images.idx3-ubyte"
LABEL_SUFFIX = "-labels.idx1-ubyte"
IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
IMAGE_SIDE = 28
IMAGE_HEADER = 16
LABEL_HEADER = 8
IMAGES_PER_BATCH = 2048


def _int32_at(content: Column, offset: int) -> Column:
    """Big-endian unsigned 32-bit integer at 0-based byte ``offset`` (null past the end)."""
    four = F.substring(content, offset + 1, 4)
    return F.when(F.length(four) == 4, F.conv(F.hex(four), 16, 10).cast("bigint"))


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind`` (images, labels, other), ``source``, ``declared_count`` and ``complete_count``."""
    content = F.col("content")
    is_images = (
        F.col("path").endswith(IMAGE_SUFFIX)
        & (_int32_at(content, 0) == IMAGE_MAGIC)
        & (_int32_at(content, 8) == IMAGE_SIDE)
        & (_int32_at(content, 12) == IMAGE_SIDE)
    )
    is_labels = F.col("path").endswith(LABEL_SUFFIX) & (_int32_at(content, 0) == LABEL_MAGIC)
    kind = F.when(is_images, "images").when(is_labels, "labels").otherwise("other")
    n_bytes = F.length(content)
    record = IMAGE_SIDE * IMAGE_SIDE
    complete_images = F.floor(F.greatest(n_bytes - IMAGE_HEADER, F.lit(0)) / record)
    complete_labels = F.greatest(n_bytes - LABEL_HEADER, F.lit(0))
    declared = _int32_at(content, 4)
    out = files.withColumn("kind", F.coalesce(kind, F.lit("other")))
    return out.select(
        "*",
        F.when(F.col("kind") == "images", F.expr(f"substring(path, 1, length(path) - {len(IMAGE_SUFFIX)})"))
        .when(F.col("kind") == "labels", F.expr(f"substring(path, 1, length(path) - {len(LABEL_SUFFIX)})"))
        .alias("source"),
        F.when(F.col("kind") != "other", declared.cast("int")).alias("declared_count"),
        F.when(F.col("kind") == "images", F.least(complete_images, declared))
        .when(F.col("kind") == "labels", F.least(complete_labels, declared))
        .cast("int")
        .alias("complete_count"),
    )


def validate_files(files: DataFrame) -> DataFrame:
    """One row per file: kind, source, declared and complete counts and a status.

    Status is the first of not_idx, truncated, unpaired (no partner of the
    other kind with the same source), count_mismatch (partner declares another
    count) and ok.
    """
    c = classify_files(files.select("path", "content")).drop("content")
    partners = c.filter(F.col("kind") != "other").select(
        F.col("source").alias("p_source"),
        F.col("kind").alias("p_kind"),
        F.col("declared_count").alias("p_declared"),
    )
    other_kind = F.when(F.col("kind") == "images", "labels").otherwise("images")
    joined = c.join(
        partners,
        (F.col("source") == F.col("p_source")) & (F.col("p_kind") == other_kind),
        "left",
    )
    status = (
        F.when(F.col("kind") == "other", "not_idx")
        .when(F.col("complete_count") < F.col("declared_count"), "truncated")
        .when(F.col("p_source").isNull(), "unpaired")
        .when(F.col("p_declared") != F.col("declared_count"), "count_mismatch")
        .otherwise("ok")
    )
    return joined.select("path", "kind", "source", "declared_count", "complete_count", status.alias("status"))


DECODED_SCHEMA = "source string, position int, label_id int, features array<float>"


def _decode_pairs(batches):
    """Decode each (image file, label file) row into labelled image rows."""
    record = IMAGE_SIDE * IMAGE_SIDE
    for batch in batches:
        cols = batch.to_pydict()
        for source, content, count, labels, n_labels in zip(
            cols["source"], cols["content"], cols["complete_count"], cols["label_content"], cols["label_count"]
        ):
            count = int(count or 0)
            pixels = np.frombuffer(content, dtype=np.uint8, count=count * record, offset=IMAGE_HEADER)
            label_bytes = (
                np.frombuffer(labels, dtype=np.uint8, count=int(n_labels or 0), offset=LABEL_HEADER)
                if labels is not None
                else np.zeros(0, dtype=np.uint8)
            )
            for start in range(0, count, IMAGES_PER_BATCH):
                stop = min(start + IMAGES_PER_BATCH, count)
                n = stop - start
                values = (pixels[start * record : stop * record].astype(np.float32) / np.float32(255.0))
                offsets = np.arange(0, (n + 1) * record, record, dtype=np.int32)
                positions = np.arange(start, stop, dtype=np.int32)
                known = positions < len(label_bytes)
                label_vals = np.zeros(n, dtype=np.int32)
                label_vals[known] = label_bytes[positions[known]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([source] * n, pa.string()),
                        pa.array(positions, pa.int32()),
                        pa.array(label_vals, pa.int32(), mask=~known),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float32())),
                    ],
                    names=["source", "position", "label_id", "features"],
                )


def decode_images(files: DataFrame, require_label: bool = True) -> DataFrame:
    """One row per complete image: ``source, position, label_id, features`` (pixels / 255).

    With ``require_label`` images whose label is missing are dropped, else
    their ``label_id`` is null.
    """
    ship_package(files.sparkSession)
    c = classify_files(files.select("path", "content"))
    images = c.filter(F.col("kind") == "images").select("source", "content", "complete_count")
    labels = c.filter(F.col("kind") == "labels").select(
        "source", F.col("content").alias("label_content"), F.col("complete_count").alias("label_count")
    )
    pairs = images.join(labels, "source", "inner" if require_label else "left")
    decoded = pairs.mapInArrow(_decode_pairs, DECODED_SCHEMA)
    if require_label:
        decoded = decoded.filter(F.col("label_id").isNotNull())
    return decoded


def split_of(source: Column) -> Column:
    """``train`` or ``test`` from the file name prefix; null otherwise."""
    name = F.substring_index(source, "/", -1)
    return F.when(name.startswith("train-"), "train").when(name.startswith("test-"), "test")


def list_idx_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw files under ``path`` as ``path, modified_at, length, content`` (Spark's binary-file source)."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
    )


def read_idx_folder(spark: SparkSession, path: str, require_label: bool = True) -> DataFrame:
    """Decode every image/label file pair under ``path`` into labelled example rows."""
    return decode_images(list_idx_files(spark, path), require_label)
