"""Remove repeated passages of three or more lines, and repeated shorter texts, across a corpus.

Every run of three consecutive non-blank lines is hashed; a text of one or two is one
shorter window, which only equal texts share.  The first place of each
window (smallest doc_id, then line) stays; all later places are covered, and a line
goes when any covered window holds it.  Only 128-bit hashes and positions are
shuffled for the search; the texts move once, to meet their covered lines.

Defined results for odd rows: a null text stays null and documents without non-blank
lines stay as they are; blank lines are never hashed and stay; rows without a doc_id come
first; rows that share a doc_id but not their text are documents of their own, in the order
of a hash; of rows equal in both, one is the first and the others are its copies; very long
texts are compared whole; an empty table gives an empty result; extra columns pass through,
whatever their names, except ``n_lines`` and ``n_removed``, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.distinct import numbered_copies, row_hashes

WINDOW = 3
BLANK_CHARS = " \t\n\u000b\u000c\r"


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANK_CHARS)) != ""


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: doc_id, its row's hashes, ``at`` (its first line among the non-blank ones), two hashes."""
    lines = F.col("_lines")
    width = F.least(F.size(lines), F.lit(WINDOW))
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(lines) - width),
        lambda i: F.struct(
            i.alias("at"),
            F.xxhash64(*[F.get(lines, i + k) for k in range(WINDOW)]).alias("h1"),
            F.xxhash64(width, *[F.get(lines, i + k) for k in range(WINDOW)]).alias("h2"),
        ),
    )
    rows = [h.alias(name) for name, h in row_hashes(["doc_id", "text"]).items()]
    return (
        docs.select("doc_id", *rows, F.filter(F.split("text", "\n"), _has_word).alias("_lines"))
        .where(F.size("_lines") > 0)
        .select("doc_id", "_hash1", "_hash2", F.inline(hashed))
    )


def covered_lines(docs: DataFrame) -> DataFrame:
    """Per row (by its hashes), the non-blank lines that lie in a window seen earlier: ``covered`` (sorted).

    Windows count as three lines here, so numbers can pass the end of a shorter text.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", "_hash1", "_hash2", "at")
    # Copies of a hot window collapse in the partial aggregate; the join back splits its skewed key.
    first = (
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    )
    later = windows.join(first, ["h1", "h2"]).where(place > F.col("first"))
    return later.groupBy("_hash1", "_hash2").agg(F.collect_set("at").alias("_starts")).select(
        "_hash1",
        "_hash2",
        F.array_sort(
            F.array_distinct(F.flatten(F.transform("_starts", lambda s: F.sequence(s, s + WINDOW - 1))))
        ).alias("covered"),
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Rewrite ``text`` without its repeated lines; add ``n_lines`` and ``n_removed`` (non-blank lines)."""
    split = numbered_copies(docs).join(covered_lines(docs), ["_hash1", "_hash2"], "left").withColumn(
        "split", F.split("row.text", "\n")
    )
    # Windows count non-blank lines; ``places`` maps those numbers to all lines.
    places = F.filter(F.transform("split", lambda line, i: F.when(_has_word(line), i)), lambda i: i.isNotNull())
    covered = F.filter("covered", lambda k: k < F.size("places"))
    gone = F.when(F.col("copy") > 1, F.col("places")).otherwise(
        F.transform(covered, lambda k: F.get(F.col("places"), k))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), F.col("gone"))
    shortened = F.array_join(F.transform(kept, lambda i: F.get(F.col("split"), i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(shortened)
    added = {"n_lines": F.size("places"), "n_removed": F.size("gone")}
    return (
        split.withColumn("places", places)
        .withColumn("gone", gone)
        .select(
            *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in added],
            *[F.greatest(n, F.lit(0)).cast("long").alias(name) for name, n in added.items()],
        )
    )


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its repeated passages removed and the count of lines that went."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
