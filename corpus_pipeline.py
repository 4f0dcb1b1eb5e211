"""Prepare a training corpus: filter, deduplicate, mix and encode the ``documents`` table.

Each stage reads what the one before it wrote as Parquet, so a failed run repeats one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import byte_bpe, line_dedup, mixing, quality_rules, simhash
from sparkfold.session import job_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages seen earlier; those that held nothing else go."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return (
        shorter.where("n_removed = 0 OR n_removed < n_lines")
        .withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text")))
        .select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again."""
    path = byte_bpe.default_tokenizer()
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), path)
    return byte_bpe.decode(encoded, path).select(
        "doc_id",
        "source",
        "lang",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        "ids",
        F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared job folder."""
    folder = job_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
