"""Helpers shared by the training jobs: network specs, stored models and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import is_finite
from ..kernels.networks import Network, from_spec
from ..kernels.updaters import Updater
from ..kernels.updaters import from_spec as updater_from_spec
from ..operators.training import TrainResult
from ..operators.weights import ModelState
from ..sources.models import load_described_params, load_params, save_params
from ..sources.tables import read_table, write_versioned


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def load_spec(spark: SparkSession, tables_dir: str, name: str) -> dict:
    """The ``network_specs`` row called ``name`` as a plain dict."""
    rows = read_table(spark, tables_dir, "network_specs").filter(F.col("name") == name).collect()
    if not rows:
        raise KeyError(f"no network spec named {name}")
    return _plain(rows[0])


def build(spec: dict, n_vocab: int | None = None, n_outputs: int | None = None,
          learning_rate: float | None = None) -> tuple[Network, Updater]:
    return from_spec(spec, n_vocab, n_outputs), updater_from_spec(spec, learning_rate)


def save_model(spark: SparkSession, result: TrainResult, folder: str, extra: dict | None = None) -> str:
    """Store weights with optimizer state, the description and the loss of every minibatch."""
    description = {"network": result.network.describe(), "epochs_done": result.epochs_done, **(extra or {})}
    version = save_params(result.model.params(), folder, description)
    write_versioned(result.loss_history, f"{folder.rstrip('/')}/loss_history")
    return version


def load_model(spark: SparkSession, folder: str) -> tuple[Network, ModelState, dict]:
    description, params = load_described_params(spark, folder)
    network = Network.from_description(description["network"])
    return network, ModelState.from_frame(params, network.shapes), description


def tensor_summary(params: DataFrame) -> DataFrame:
    """One row per weight tensor: tensor, shape, n_values and whether every value is finite."""
    weights = params.filter(F.col("slot") == "weight")
    return weights.groupBy("tensor").agg(
        F.first("shape").alias("shape"),
        F.sum(F.size("values")).cast("bigint").alias("n_values"),
        F.bool_and(F.forall("values", is_finite)).alias("finite"),
    )


def stored_tensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tensor_summary(load_params(spark, folder))
