"""Empty inputs, more workers than rows, and documents without tokens."""

import numpy as np

from sparkfold.functions.text import tokenize
from sparkfold.kernels.networks import Layer, Network
from sparkfold.kernels.updaters import Updater
from sparkfold.operators.batching import assign_batches
from sparkfold.operators.indexing import with_row_index
from sparkfold.operators.metrics import accuracy, classification_report, confusion_counts
from sparkfold.operators.training import fit_averaged, score
from sparkfold.operators.vocab import build_vocab, encode_tokens
from sparkfold.sources.corpus import read_labeled_text


def test_empty_tables(spark):
    lines = spark.createDataFrame([], "file string, line_no long, line string")
    docs = read_labeled_text(lines, derive={"tokens": tokenize("text")})
    assert docs.count() == 0
    assert build_vocab(docs).count() == 0
    assert encode_tokens(docs, build_vocab(docs)).count() == 0
    assert with_row_index(spark.createDataFrame([], "k long"), ["k"]).count() == 0
    preds = spark.createDataFrame([], "label_id int, prediction int")
    assert accuracy(preds).count() == 0
    assert classification_report(confusion_counts(preds)).count() == 0
    examples = spark.createDataFrame([], "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse")
    result = fit_averaged(examples, net, Updater("sgd", 0.1), id_col="id", epochs=1, batch_size=2, workers=2)
    assert result.loss_rows == [] and result.epochs_done == 1
    assert score(examples, net, result.state.weights, ["id"]).count() == 0


def test_more_workers_than_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], [1.0]), (2, [0.0, 1.0], [2.0]), (3, [1.0, 1.0], [3.0])],
                               "id long, features array<double>, target array<double>")
    batches = assign_batches(df, "id", batch_size=2, workers=10).collect()
    assert sorted(r.id for r in batches) == [1, 2, 3]
    assert all(r.step == 0 and r["round"] == 0 for r in batches)
    net = Network("dense", (2,), [Layer("output", 1, activation="identity")], "mse")
    result = fit_averaged(df, net, Updater("sgd", 0.1), id_col="id", epochs=1, batch_size=2, workers=10,
                          zero_init=True)
    # Each example is alone on its worker: one SGD step from zero, then the mean of the three copies.
    x = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])
    y = np.array([1.0, 2.0, 3.0])
    copies = [0.1 * 2.0 * y[k] * x[k] for k in range(3)]
    np.testing.assert_allclose(result.state.weights["0_W"][:, 0], np.mean(copies, axis=0), rtol=1e-12)
    np.testing.assert_allclose(result.state.weights["0_b"], [0.1 * 2.0 * y.mean()], rtol=1e-12)


def test_documents_without_tokens_keep_rows(spark):
    # Made-up lines: one with only digits and punctuation, one with only blanks after the tab.
    lines = spark.createDataFrame([("f", 1, "pos\t123 !!!"), ("f", 2, "neg\t   "), ("f", 3, "pos\tword")],
                                  "file string, line_no long, line string")
    docs = read_labeled_text(lines, derive={"tokens": tokenize("text")})
    enc = {r.doc_id: r.ids for r in encode_tokens(docs, build_vocab(docs)).collect()}
    assert enc == {0: [], 1: [], 2: [2]}
