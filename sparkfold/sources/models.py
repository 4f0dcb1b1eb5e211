"""Storing vocabularies and trained models as Parquet tables.

A vocabulary folder holds ``words/`` (token, token_id, n) and ``labels/``
(label, label_id, n).  A model folder holds ``params/`` with one row per
(tensor, slot, chunk) of flattened values (``slot`` is ``weight`` or an
optimizer state such as ``m``, ``v``, ``velocity`` or ``step``) and a small
JSON description of the network, which names the vocabulary versions that a
text model was trained with.  Every table is written as a new version
(see ``tables``), so an existing model is never removed before the new one is
complete.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from .tables import latest_version, read_text_file, read_versioned, write_versioned

PARAMS_SCHEMA = "tensor string, slot string, chunk int, shape array<int>, values array<double>"


def save_vocab(words: DataFrame, labels: DataFrame, folder: str) -> dict[str, str]:
    """Store a vocabulary and a label index; returns the names of the versions written."""
    base = folder.rstrip("/")
    written = {
        "words": write_versioned(words.select("token", "token_id", "n"), f"{base}/words"),
        "labels": write_versioned(labels.select("label", "label_id", "n"), f"{base}/labels"),
    }
    return {table: path.rsplit("/", 1)[1] for table, path in written.items()}


def load_vocab(spark: SparkSession, folder: str, versions: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The newest vocabulary and label index, or the ``versions`` that ``save_vocab`` returned."""
    base = folder.rstrip("/")
    if versions:
        return tuple(spark.read.parquet(f"{base}/{table}/{versions[table]}") for table in ("words", "labels"))
    return read_versioned(spark, f"{base}/words"), read_versioned(spark, f"{base}/labels")


def save_params(params: DataFrame, folder: str, description: dict | None = None) -> str:
    """Store a parameter table (and its description) as a new version; returns that folder."""
    text = None if description is None else json.dumps(description, sort_keys=True)
    return write_versioned(params, f"{folder.rstrip('/')}/params", description=text)


def load_params(spark: SparkSession, folder: str) -> DataFrame:
    return read_versioned(spark, f"{folder.rstrip('/')}/params")


def load_described_params(spark: SparkSession, folder: str) -> tuple[dict, DataFrame]:
    """Description and parameter table of the newest complete version."""
    version = latest_version(spark, f"{folder.rstrip('/')}/params")
    return json.loads(read_text_file(spark, f"{version}.json")), spark.read.parquet(version)
