"""The estimator interface: fit, transform, loss history and per-epoch evaluation."""

import tempfile

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sparkfold.operators.estimators import ConvClassifier, DenseRegressor, LstmTextClassifier, NetworkModel
from sparkfold.sources.corpus import read_labeled_folder


def test_dense_regressor_learns_and_reports(spark):
    rng = np.random.default_rng(0)
    # Made-up rows: two 0/1 inputs whose XOR is the target, plus a noise feature.
    rows = []
    for k in range(200):
        a, b = int(rng.integers(0, 2)), int(rng.integers(0, 2))
        rows.append((k, [float(a), float(b), float(rng.normal())], [float(a ^ b)]))
    df = spark.createDataFrame(rows, "id long, features array<double>, target array<double>")
    est = DenseRegressor(3, hidden=(8,), learning_rate=0.01, id_col="id", epochs=8, batch_size=4, workers=2,
                         averaging_frequency=10, eval_df=df)
    model = est.fit(df)
    out = model.transform(df)
    assert set(out.columns) == {"id", "target", "output"}
    got = out.collect()
    mse = np.mean([(r.output - r.target[0]) ** 2 for r in got])
    assert mse < np.var([r.target[0] for r in got])
    hist = model.loss_history(spark)
    # Every example is in one minibatch an epoch.
    assert {r.epoch: r.n for r in hist.groupBy("epoch").agg(F.sum("n").alias("n")).collect()} == dict.fromkeys(range(8), 200)
    assert model.epoch_metrics(spark).count() == 8
    folder = tempfile.mkdtemp(prefix="estimator-")
    model.save_to(spark, folder)
    again = NetworkModel.load_from(spark, folder)
    same = {r.id: r.output for r in again.transform(df).collect()}
    assert all(same[r.id] == r.output for r in got)


def test_conv_and_lstm_shapes(spark):
    rng = np.random.default_rng(1)
    # Made-up random images and token id lists, only to check shapes and masking.
    imgs = [(k, rng.uniform(size=28 * 28).tolist(), int(k % 10)) for k in range(20)]
    df = spark.createDataFrame(imgs, "example_id long, features array<double>, label_id int")
    model = ConvClassifier(preset="lenet", id_col="example_id", epochs=1, batch_size=8, workers=2).fit(df)
    probs = [r.probs for r in model.transform(df).collect()]
    assert all(abs(sum(p) - 1) < 1e-9 for p in probs)
    docs = spark.createDataFrame([(k, [2 + k % 5, 3, 4][: 1 + k % 3], k % 2) for k in range(30)] + [(99, [], 0)],
                                 "doc_id long, ids array<int>, label_id int")
    lstm = LstmTextClassifier(8, 2, embed_dim=4, hidden=3, id_col="doc_id", epochs=1, batch_size=4, workers=2)
    fitted = lstm.fit(docs.filter("size(ids) > 0"))
    scored = {r.doc_id: r for r in fitted.transform(docs).collect()}
    assert scored[99].prediction is None and scored[0].prediction in (0, 1)


def test_text_folder_is_trained_on_saved_loaded_and_scored(spark, tmp_path):
    # Reviews made up for the test: the label follows from one word.
    lines = [f"{label}\t{'so ' * (i % 4)}{word} film {i}" for i in range(60) for label, word in (("pos", "good"), ("neg", "bad"))]
    for part in range(3):
        (tmp_path / "texts").mkdir(exist_ok=True)
        (tmp_path / "texts" / f"part-{part}.tsv").write_text("\n".join(lines[part::3]))
    docs = read_labeled_folder(spark, str(tmp_path / "texts")).select("doc_id", "text", "label")
    settings = dict(embed_dim=6, hidden=5, learning_rate=0.05, id_col="doc_id", batch_size=4, workers=2)
    stage = LstmTextClassifier(epochs=2, eval_df=docs, checkpoint_dir=str(tmp_path / "rounds"), **settings)
    fitted = Pipeline(stages=[stage]).fit(docs)
    assert fitted.stages[0].epoch_metrics(spark).count() == 2
    assert {r.epoch for r in spark.read.parquet(str(tmp_path / "rounds")).select("epoch").distinct().collect()} == {0, 1}

    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    more = docs.unionByName(spark.createDataFrame([(1000, None, "pos"), (1001, "unheard words", None)], docs.schema))
    scored = {r.doc_id: r for r in loaded.transform(more).collect()}
    assert {r.doc_id: r.probs for r in fitted.transform(more).collect()} == {i: r.probs for i, r in scored.items()}
    assert scored[1000].prediction is None and scored[1001].prediction in ("pos", "neg")
    right = sum(r.prediction == r.label for i, r in scored.items() if i < 1000)
    assert right > 0.9 * len(lines)

    # Two epochs and one more equal three in a row.
    resumed = LstmTextClassifier(epochs=1, resume_from=loaded.stages[0], **settings).fit(docs)
    whole = LstmTextClassifier(epochs=3, **settings).fit(docs)
    assert resumed.epochs_done == 3
    for name, values in whole.state.weights.items():
        np.testing.assert_array_equal(resumed.state.weights[name], values)
