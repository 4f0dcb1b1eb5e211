"""Labelled text corpora: lines of ``label<TAB>text`` files.

A corpus arrives as a line listing ``file, line_no, line`` (one row per line
of a text file, possibly with repeated rows).  ``read_labeled_text`` gives
every distinct line a stable id, its rank by (file, line_no), and splits
well-formed lines into label and text; ``quarantine`` lists the lines that
cannot be parsed, so a drop policy never loses lines silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import line_label, line_text, malformed_reason

# Line numbers of a file that are ranked together.
BLOCK_LINES = 10_000


class MalformedLinesError(ValueError):
    """Raised by ``on_malformed="error"`` when some line has no tab, label or text."""


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated rows of a line collapse map-side first."""
    return lines.dropDuplicates(["file", "line_no"])


def quarantine(lines: DataFrame) -> DataFrame:
    """Distinct malformed lines with the first reason that applies."""
    return (
        distinct_lines(lines.select("file", "line_no", "line"))
        .withColumn("reason", malformed_reason("line"))
        .filter(F.col("reason").isNotNull())
    )


def _placed_texts(lines: DataFrame) -> DataFrame:
    """``place, label, text`` of every distinct well-formed line.

    ``place`` is a struct of file and line number: it stays comparable where one of them is null.
    """
    return (
        lines.select(F.struct("file", "line_no").alias("place"), "line")
        .dropDuplicates(["place"])
        .filter(malformed_reason("line").isNull())
        .select("place", line_label("line").alias("label"), line_text("line").alias("text"))
    )


def labeled_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, label, text`` of every distinct well-formed line, without numbering them."""
    return _placed_texts(lines).select("place.file", "place.line_no", "label", "text")


def read_labeled_text(
    lines: DataFrame, on_malformed: str = "drop", derive: dict | None = None
) -> DataFrame:
    """Documents of a line listing, numbered by (file, line_no) over all distinct lines.

    Lines are dealt out by file and by blocks of line numbers, which drops repeated
    lines and ranks the others within their block in one shuffle of the texts.  A
    line's number adds the lines of the file's earlier blocks and of earlier files.
    ``derive`` maps new column names to expressions over ``label`` and
    ``text`` (for example the token list).
    """
    if on_malformed not in ("drop", "error"):
        raise ValueError("on_malformed must be 'drop' or 'error'")
    if on_malformed == "error":
        bad = quarantine(lines).select("file", "line_no").limit(1).collect()
        if bad:
            raise MalformedLinesError(f"malformed line {bad[0]['line_no']} in {bad[0]['file']}")
    # Structs stay comparable where a file or a number is null.
    block = F.struct("file", F.floor(F.col("line_no") / BLOCK_LINES).alias("block")).alias("block")
    place = F.struct("file", "line_no").alias("place")
    ranked = (
        lines.select(block, place, "line")
        .repartition("block")
        .dropDuplicates(["block", "place"])
        .withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy("place")) - 1)
    )
    sizes = lines.select(block, place).distinct().groupBy("block").count()
    earlier = [Window.unboundedPreceding, -1]
    in_file = F.sum("count").over(Window.partitionBy("block.file").orderBy("block").rowsBetween(*earlier))
    files = sizes.groupBy(F.struct("block.file").alias("in_file")).agg(F.sum("count").alias("n"))
    files = files.select("in_file", F.sum("n").over(Window.orderBy("in_file").rowsBetween(*earlier)).alias("before_file"))
    starts = sizes.select("block", F.struct("block.file").alias("in_file"), in_file.alias("before")).join(files, "in_file")
    number = F.col("rank") + F.coalesce("before", F.lit(0)) + F.coalesce("before_file", F.lit(0))
    return (
        ranked.where(malformed_reason("line").isNull())
        .join(starts.drop("in_file"), "block")
        .select(
            number.cast("bigint").alias("doc_id"), "place.file", "place.line_no",
            line_label("line").alias("label"), line_text("line").alias("text"),
        )
        .withColumns(derive or {})
    )


def lines_from_folder(spark: SparkSession, path: str) -> DataFrame:
    """List the lines of every text file under ``path`` as ``file, line_no, line, file_time``.

    Files are read in splittable blocks; only ``\\n`` ends a line, so carriage
    returns stay in the text.  A line's number is its position in its block
    plus the lines of the file's earlier blocks (one small row per block), so a
    large file is never read as one row or counted in one task.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_sf_block"),
            F.col("_metadata.file_modification_time").alias("file_time"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("_sf_pos"),
        )
    )
    blocks = raw.groupBy("file", "_sf_block").agg(
        F.min("_sf_pos").alias("_sf_first"), F.count(F.lit(1)).alias("_sf_n")
    )
    earlier = F.sum("_sf_n").over(
        Window.partitionBy("file").orderBy("_sf_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = blocks.select("file", "_sf_block", "_sf_first", F.coalesce(earlier, F.lit(0)).alias("_sf_before"))
    return raw.join(starts, ["file", "_sf_block"]).select(
        "file",
        (F.col("_sf_before") + F.col("_sf_pos") - F.col("_sf_first") + 1).cast("bigint").alias("line_no"),
        "line",
        "file_time",
    )


def read_labeled_folder(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """Documents of a folder of ``label<TAB>text`` files (see ``read_labeled_text``)."""
    return read_labeled_text(lines_from_folder(spark, path), on_malformed)
