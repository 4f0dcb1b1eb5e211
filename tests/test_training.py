"""Parameter-averaged training against a brute-force replay of the same protocol."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.kernels.networks import Layer, Network
from sparkfold.kernels.updaters import Updater
from sparkfold.operators import training
from sparkfold.operators.batching import assign_batches, count_rounds
from sparkfold.operators.params import round_checkpoints, tensor_stats
from sparkfold.operators.training import fit_averaged, one_task_per_worker, score


def _hash(seed, epoch, i):
    return int(hashlib.md5(f"{seed}:{epoch}:{i}".encode()).hexdigest()[:8], 16)


def _brute_force(ids, x, y, workers, batch, freq, seed, epochs, lr):
    w = np.zeros(x.shape[1])
    b = 0.0
    history = []
    for epoch in range(epochs):
        h = {i: _hash(seed, epoch, i) for i in ids}
        plan = {}
        for wk in range(workers):
            mine = sorted([i for i in ids if h[i] % workers == wk], key=lambda i: (h[i], i))
            for rank, i in enumerate(mine):
                step = rank // batch
                plan.setdefault(step // freq, {}).setdefault(wk, {}).setdefault(step, []).append(i)
        pos = {i: k for k, i in enumerate(ids)}
        for rnd in sorted(plan):
            outs = []
            for wk, steps in sorted(plan[rnd].items()):
                lw, lb, seen = w.copy(), b, 0
                for step in sorted(steps):
                    rows = [pos[i] for i in steps[step]]
                    xb, yb = x[rows], y[rows]
                    p = xb @ lw + lb
                    m = len(rows)
                    gw = (2.0 / m) * ((p - yb)[:, None] * xb).sum(axis=0)
                    gb = (2.0 / m) * (p - yb).sum()
                    lw, lb = lw - lr * gw, lb - lr * gb
                    seen += m
                outs.append((seen, lw, lb))
            total = sum(s for s, _, _ in outs)
            w = sum(s * lw for s, lw, _ in outs) / total
            b = sum(s * lb for s, _, lb in outs) / total
            history.append(np.append(w, b))
    return history


def test_linear_local_sgd_matches_replay(spark):
    rng = np.random.default_rng(4)
    n = 97
    ids = [10_000 + 7 * k for k in range(n)]
    x = rng.normal(size=(n, 3))
    y = x @ np.array([0.5, -1.0, 2.0]) + 0.3 + rng.normal(0, 0.1, n)
    df = spark.createDataFrame(
        [(i, x[k].tolist(), [float(y[k])]) for k, i in enumerate(ids)],
        "id long, features array<double>, target array<double>",
    ).repartition(3)
    net = Network("dense", (3,), [Layer("output", 1, activation="identity")], "mse", seed=1)
    res = fit_averaged(df, net, Updater("sgd", 0.05), id_col="id", epochs=2, batch_size=4, workers=3,
                       averaging_frequency=2, seed=12345, zero_init=True, keep_round_weights=True)
    want = _brute_force(ids, x, y, 3, 4, 2, 12345, 2, 0.05)
    got = [np.append(w["0_W"][:, 0], w["0_b"]) for _, _, w in res.round_weights]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        np.testing.assert_allclose(g, w, rtol=1e-10, atol=1e-12)


def test_repartitioning_changes_nothing_and_one_worker_is_sequential(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=2).tolist(), [float(rng.normal())]) for k in range(40)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("dense", 3, activation="relu"), Layer("output", 1, activation="identity")],
                  "mse", seed=3)
    a = fit_averaged(df.repartition(1), net, Updater("adam", 0.01), id_col="id", epochs=1, batch_size=5, workers=2)
    b = fit_averaged(df.repartition(7), net, Updater("adam", 0.01), id_col="id", epochs=1, batch_size=5, workers=2)
    for k in a.state.weights:
        np.testing.assert_array_equal(a.state.weights[k], b.state.weights[k])
    one = fit_averaged(df, net, Updater("sgd", 0.01), id_col="id", epochs=1, batch_size=5, workers=1,
                       averaging_frequency=3)
    seq = fit_averaged(df, net, Updater("sgd", 0.01), id_col="id", epochs=1, batch_size=5, workers=1,
                       averaging_frequency=1000)
    for k in one.state.weights:
        np.testing.assert_allclose(one.state.weights[k], seq.state.weights[k], rtol=1e-12)


def test_scoring_fixed_dense_network_gives_xor(spark):
    net = Network("dense", (2,), [Layer("dense", 2, activation="relu"), Layer("output", 1, activation="identity")],
                  "mse")
    weights = {"0_W": np.array([[1.0, 1.0], [1.0, 1.0]]), "0_b": np.array([0.0, -1.0]),
               "1_W": np.array([[1.0], [-2.0]]), "1_b": np.array([0.0])}
    # Made-up inputs: the four corners of the unit square and a row without features.
    df = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 1.0]), (4, None)],
                               "id long, features array<double>")
    out = {r.id: r.output for r in score(df, net, weights, ["id"]).collect()}
    assert out == {0: 0.0, 1: 1.0, 2: 1.0, 3: 0.0, 4: None}


def test_optimizer_state_is_averaged_like_weights(spark):
    rng = np.random.default_rng(8)
    rows = [(k, rng.normal(size=3).tolist(), [float(rng.normal())]) for k in range(60)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target array<double>")
    net = Network("dense", (3,), [Layer("dense", 4, activation="relu"), Layer("output", 1, activation="identity")],
                  "mse", seed=2)
    settings = dict(id_col="id", batch_size=4, workers=3, averaging_frequency=2)
    result = fit_averaged(df, net, Updater("adam", 0.01), epochs=2, **settings)
    updater, losses = Updater("adam", 0.01), []
    mean = (net.init(), updater.init_state(net.init()), 0)
    for epoch in range(2):
        batches = assign_batches(df, "id", 4, 3, 2, 12345, epoch).orderBy("rank").toPandas()
        for rnd, of_round in batches.groupby("round"):
            copies = []
            for worker, of_worker in of_round.groupby("worker"):
                weights, slots = ({k: v.copy() for k, v in d.items()} for d in (mean[0], {}))
                slots = {s: {k: v.copy() for k, v in d.items()} for s, d in mean[1].items()}
                step = mean[2]
                for number, batch in of_worker.groupby("step"):
                    x, y = np.stack(batch["features"]), np.stack(batch["target"])
                    loss, grads = net.loss_grad(weights, x, y)
                    step = updater.apply(weights, grads, slots, step)
                    losses.append((epoch, rnd, worker, number, len(batch), loss))
                copies.append((len(of_worker), weights, slots, step))
            n = sum(c[0] for c in copies)
            mean = (
                {k: sum(c[0] * c[1][k] for c in copies) / n for k in mean[0]},
                {s: {k: sum(c[0] * c[2][s][k] for c in copies) / n for k in d} for s, d in mean[1].items()},
                max(c[3] for c in copies),
            )
    assert result.state.step == mean[2]
    for k in mean[0]:
        np.testing.assert_allclose(result.state.weights[k], mean[0][k], rtol=1e-10, atol=1e-14)
        np.testing.assert_allclose(result.state.slots["m"][k], mean[1]["m"][k], rtol=1e-10, atol=1e-14)
    np.testing.assert_allclose(sorted(result.loss_rows), sorted(losses), rtol=1e-10)


def test_optimizer_state_can_restart_every_round(spark):
    rng = np.random.default_rng(9)
    rows = [(k, rng.normal(size=2).tolist(), [float(rng.normal())]) for k in range(30)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse", seed=4)
    settings = dict(id_col="id", epochs=1, batch_size=3, workers=2, averaging_frequency=2)
    sgd_keep = fit_averaged(df, net, Updater("sgd", 0.05), **settings)
    sgd_reset = fit_averaged(df, net, Updater("sgd", 0.05), keep_optimizer_state=False, **settings)
    for k in sgd_keep.state.weights:
        np.testing.assert_array_equal(sgd_keep.state.weights[k], sgd_reset.state.weights[k])
    adam_keep = fit_averaged(df, net, Updater("adam", 0.05), **settings)
    adam_reset = fit_averaged(df, net, Updater("adam", 0.05), keep_optimizer_state=False, **settings)
    assert adam_reset.state.step == 0 and not adam_reset.state.slots["m"]["0_W"].any()
    assert adam_keep.state.step > 0
    assert not np.array_equal(adam_keep.state.weights["0_W"], adam_reset.state.weights["0_W"])


def test_staged_rounds_equal_cached_rounds(spark):
    rng = np.random.default_rng(6)
    n = 70
    ids = [500 + 3 * k for k in range(n)]
    x = rng.normal(size=(n, 2))
    y = x @ np.array([1.5, -0.5]) + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(i, x[k].tolist(), [float(y[k])]) for k, i in enumerate(ids)],
                               "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse")
    settings = dict(id_col="id", epochs=2, batch_size=3, workers=3, averaging_frequency=2, zero_init=True,
                    keep_round_weights=True)
    cached = fit_averaged(df, net, Updater("sgd", 0.05), staging="cache", **settings)
    staged = fit_averaged(df, net, Updater("sgd", 0.05), staging="parquet", **settings)
    want = _brute_force(ids, x, y, 3, 3, 2, 12345, 2, 0.05)
    assert len(staged.round_weights) == len(cached.round_weights) == len(want)
    for (_, _, a), (_, _, b), w in zip(cached.round_weights, staged.round_weights, want):
        np.testing.assert_array_equal(a["0_W"], b["0_W"])
        np.testing.assert_allclose(np.append(b["0_W"][:, 0], b["0_b"]), w, rtol=1e-10, atol=1e-12)


@pytest.mark.parametrize("workers", [2, 4, 8])
def test_every_worker_has_a_task_of_its_own(spark, workers):
    rows = spark.range(100).withColumn("worker", (F.col("id") % workers).cast("int"))
    placed = one_task_per_worker(rows, workers).select("worker", F.spark_partition_id().alias("task")).distinct()
    assert placed.count() == workers == placed.select("task").distinct().count()


def test_statistics_follow_the_round_checkpoints(spark, tmp_path):
    rng = np.random.default_rng(6)
    ids, x = list(range(40)), rng.normal(size=(40, 2))
    y = x @ np.array([1.0, -2.0])
    df = spark.createDataFrame([(i, x[i].tolist(), [float(y[i])]) for i in ids], "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse", seed=1)
    settings = dict(epochs=2, batch_size=4, workers=2, averaging_frequency=2, seed=1, zero_init=True)
    fit_averaged(df, net, Updater("sgd", 0.05), id_col="id", checkpoint_dir=str(tmp_path), **settings)
    weights = np.array(_brute_force(ids, x, y, 2, 4, 2, 1, 2, 0.05))[:, :2]
    stats = tensor_stats(round_checkpoints(spark, str(tmp_path)), ["at"]).where("tensor = '0_W'").orderBy("at").collect()
    assert len(stats) == len(weights) > 3
    assert np.allclose([r["mean"] for r in stats], weights.mean(1))
    assert np.allclose([r["std"] for r in stats], weights.std(1))
    assert stats[0].update_mean_abs is None
    assert np.allclose([r.update_mean_abs for r in stats[1:]], np.abs(np.diff(weights, axis=0)).mean(1))


def test_rounds_need_no_jobs_of_their_own(spark):
    df = spark.range(480).selectExpr("id", "array(id / 480D, 1D) AS features", "array(id / 240D) AS target").cache()
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse", seed=1)
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for rounds in (2, 60):
        group = f"rounds-{rounds}"
        spark.sparkContext.setJobGroup(group, group)
        result = fit_averaged(df, net, Updater("sgd", 0.05), id_col="id", epochs=1, batch_size=2, workers=2,
                              averaging_frequency=240 // 2 // rounds)
        jobs.append(len(tracker.getJobIdsForGroup(group)))
        assert result.loss_history.select("round").distinct().count() >= rounds
    spark.sparkContext.setJobGroup("tests", "tests")
    assert jobs[1] <= jobs[0]


def test_more_workers_than_cores(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(90, 2))
    y = x @ np.array([1.5, -0.5])
    df = spark.createDataFrame([(i, x[i].tolist(), [float(y[i])]) for i in range(90)], "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse")
    result = fit_averaged(df, net, Updater("sgd", 0.05), id_col="id", epochs=1, batch_size=3, workers=7, averaging_frequency=2,
                          zero_init=True, keep_round_weights=True)
    want = _brute_force(range(90), x, y, 7, 3, 2, 12345, 1, 0.05)
    got = [np.append(w["0_W"][:, 0], w["0_b"]) for _, _, w in result.round_weights]
    np.testing.assert_allclose(got, want, rtol=1e-10, atol=1e-12)


def test_examples_are_stored_only_between_jobs(spark, monkeypatch):
    df = spark.range(90).selectExpr("id", "array(id / 90D, 1D) AS features", "array(id / 45D) AS target")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse", seed=1)
    removed, weights = [], []
    remove = training.remove_written
    monkeypatch.setattr(training, "remove_written", lambda spark, path: (removed.append(path), remove(spark, path)))
    for rounds_per_job in (training.ROUNDS_PER_JOB, 4):
        monkeypatch.setattr(training, "ROUNDS_PER_JOB", rounds_per_job)
        result = fit_averaged(df, net, Updater("sgd", 0.05), id_col="id", epochs=1, batch_size=3, workers=2, averaging_frequency=2)
        weights.append(result.state.weights["0_W"])
        assert any("/examples-" in path for path in removed) == (rounds_per_job == 4)
        assert len(result.jobs) == (1 if rounds_per_job > 4 else -(-count_rounds(df, "id", 3, 2, 2) // 4))
    np.testing.assert_array_equal(*weights)
