"""Regression on numeric vectors: linear local SGD, a ReLU network, held-out error and scoring.

Each job takes ``(spark, tables_dir)``.  Examples come from the
``vector_examples`` table (validated by ``make_vector_examples``) and network
settings from ``network_specs``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import is_finite
from ..kernels.networks import Layer, Network
from ..kernels.updaters import Updater
from ..operators.batching import train_test_split
from ..operators.examples import make_vector_examples, valid_vectors
from ..operators.training import fit_averaged, score
from ..session import job_folder
from ..sources.tables import read_table
from .models import build, load_model, load_spec, save_model, stored_tensor_summary

DENSE_SPEC = "vector_dense_wide"
XOR_SPEC = "xor_dense"
# Training settings of the vector jobs (the spec fixes the network and update rule).
DENSE_BATCH = 1
DENSE_WORKERS = 2
DENSE_AVERAGING = 100
DENSE_EPOCHS = 5


def vector_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return make_vector_examples(read_table(spark, tables_dir, "vector_examples"))[0]


def _round_rows(spark, result, epoch=None) -> DataFrame:
    rows = [
        (rnd, np.append(w["0_W"][:, 0], w["0_b"]).tolist())
        for e, rnd, w in result.round_weights
        if epoch is None or e == epoch
    ]
    return spark.createDataFrame(rows, "round int, weights array<double>")


def linear_network(n_features: int = 8) -> Network:
    return Network("dense", (n_features,), [Layer("output", 1, activation="identity")], "mse")


def fit_averaged_linear(
    spark: SparkSession, tables_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Linear regression by local SGD on 2 workers, averaged every 5 minibatches; weights after each round."""
    result = fit_averaged(
        vector_examples(spark, tables_dir),
        linear_network(),
        Updater("sgd", 0.01),
        id_col="id",
        epochs=1,
        batch_size=32,
        workers=2,
        averaging_frequency=5,
        seed=12345,
        zero_init=True,
        keep_round_weights=True,
        checkpoint_dir=checkpoint_dir,
    )
    return _round_rows(spark, result)


def resume_training(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train epoch 0, store weights and state, then continue epoch 1 from the stored model in a new session."""
    folder = out_dir or job_folder(spark, "resume_linear")
    settings = dict(batch_size=32, workers=2, averaging_frequency=5, seed=12345)
    first = fit_averaged(
        vector_examples(spark, tables_dir), linear_network(), Updater("sgd", 0.01),
        id_col="id", epochs=1, zero_init=True, **settings,
    )
    save_model(spark, first, folder)
    session = spark.newSession()
    network, state, description = load_model(session, folder)
    resumed = fit_averaged(
        vector_examples(session, tables_dir), network, Updater("sgd", 0.01),
        id_col="id", epochs=1, state=state, start_epoch=description["epochs_done"],
        keep_round_weights=True, **settings,
    )
    return _round_rows(session, resumed, epoch=1)


def _dense(spark, tables_dir):
    return build(load_spec(spark, tables_dir, DENSE_SPEC))


def _fit_dense(spark, examples, epochs=DENSE_EPOCHS, on_epoch=None, network=None, updater=None):
    if network is None:
        raise ValueError("network required")
    return fit_averaged(
        examples.select("id", "features", "target"), network, updater, id_col="id", epochs=epochs,
        batch_size=DENSE_BATCH, workers=DENSE_WORKERS, averaging_frequency=DENSE_AVERAGING, on_epoch=on_epoch,
    )


def fit_dense_regressor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the wide ReLU regressor; store it with Adam moments and minibatch losses; summarise its tensors."""
    network, updater = _dense(spark, tables_dir)
    result = _fit_dense(spark, vector_examples(spark, tables_dir), network=network, updater=updater)
    folder = out_dir or job_folder(spark, "dense_regressor")
    save_model(spark, result, folder)
    return stored_tensor_summary(spark, folder).select("tensor", "shape", "n_values", "finite")


def squared_error(scored: DataFrame, target_col: str = "target") -> DataFrame:
    return scored.select(((F.col("output") - F.col(target_col)[0]) ** 2).alias("se"))


def vector_holdout_eval(spark: SparkSession, tables_dir: str, epochs: int = 5) -> DataFrame:
    """Held-out squared error per epoch of the wide regressor, beside a constant-mean baseline."""
    examples = train_test_split(vector_examples(spark, tables_dir), "id", 0.2, 42)
    train = examples.filter(F.col("split") == "train")
    test = examples.filter(F.col("split") == "test").select("id", "features", "target")
    mean_target = train.agg(F.avg(F.col("target")[0])).collect()[0][0]
    baseline = test.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("target")[0] - F.lit(mean_target)) ** 2).alias("b")
    ).collect()[0]
    network, updater = _dense(spark, tables_dir)

    def evaluate(epoch, state):
        scored = score(test, network, state.weights, ["id", "target"])
        mse = squared_error(scored).agg(F.avg("se")).collect()[0][0]
        return [(epoch, int(baseline["n_test"]), mse, baseline["b"])]

    result = _fit_dense(spark, train, epochs=epochs, on_epoch=evaluate, network=network, updater=updater)
    return spark.createDataFrame(result.epoch_rows, "epoch int, n_test bigint, mse double, baseline_mse double")


def vector_regression_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on labelled valid vectors, store the model, and score every valid vector."""
    network, updater = _dense(spark, tables_dir)
    result = _fit_dense(spark, vector_examples(spark, tables_dir), network=network, updater=updater)
    save_model(spark, result, out_dir or job_folder(spark, "vector_regression"))
    valid = valid_vectors(read_table(spark, tables_dir, "vector_examples"))
    return score(valid, network, result.state.weights, ["id"]).select(
        "id", F.col("output").alias("prediction")
    )


XOR_WEIGHTS = {
    "0_W": [[1.0, 1.0], [1.0, 1.0]],
    "0_b": [0.0, -1.0],
    "1_W": [[1.0], [-2.0]],
    "1_b": [0.0],
}


def score_dense_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the first two features of every vector with the fixed two-unit ReLU network (a XOR b on 0/1)."""
    network, _ = build(load_spec(spark, tables_dir, XOR_SPEC))
    weights = {k: np.asarray(v, dtype=np.float64) for k, v in XOR_WEIGHTS.items()}
    rows = read_table(spark, tables_dir, "vector_examples").dropDuplicates(["id"])
    head = F.slice("features", 1, 2).cast("array<double>")
    usable = rows.filter(
        F.col("features").isNotNull() & (F.size("features") >= 2) & F.forall(head, is_finite)
    ).select("id", head.alias("features"))
    return score(usable, network, weights, ["id"])


SCORE_DENSE_FIXED_SQL = """WITH v AS (
  SELECT id, any_value(features) AS features FROM vector_examples GROUP BY id
), ab AS (
  SELECT id, features[1]::DOUBLE AS a, features[2]::DOUBLE AS b FROM v
  WHERE features IS NOT NULL AND len(features) >= 2
)
SELECT id, greatest(a + b, 0) - 2 * greatest(a + b - 1, 0) AS output FROM ab
WHERE NOT isnan(a) AND NOT isinf(a) AND NOT isnan(b) AND NOT isinf(b)"""
