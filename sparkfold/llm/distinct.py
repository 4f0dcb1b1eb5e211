"""Tell rows apart by their content, for tables whose ids may repeat or be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hashes(columns: list[str]) -> dict[str, Column]:
    """Two 64-bit hashes over ``columns``, by name; only equal rows share both."""
    # Hashes skip nulls, so their places are hashed as well.
    values = [*[F.col(c).isNull() for c in columns], *columns]
    return {"_hash1": F.xxhash64(*values), "_hash2": F.xxhash64(F.lit(1), *values)}


def distinct_rows(df: DataFrame) -> DataFrame:
    """One of each set of equal rows, with its ``row_hashes``."""
    hashes = row_hashes(df.columns)
    return df.withColumns(hashes).dropDuplicates(list(hashes))


def numbered_copies(docs: DataFrame) -> DataFrame:
    """Every row as the struct ``row``, hashes of its id and text, and ``copy``: its number among rows equal in both."""
    hashes = row_hashes(["doc_id", "text"])
    equal = Window.partitionBy(*hashes).orderBy(F.xxhash64("row"))
    return docs.select(F.struct("*").alias("row"), *[h.alias(name) for name, h in hashes.items()]).withColumn(
        "copy", F.row_number().over(equal)
    )
