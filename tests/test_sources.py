"""Round trips through files: text folders, raw IDX files, stored examples, models and vocabularies."""

import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.kernels.networks import Layer, Network
from sparkfold.kernels.updaters import Updater
from sparkfold.operators.training import ModelState, fit_averaged
from sparkfold.plans.models import load_model, save_model
from sparkfold.sources.corpus import lines_from_folder, read_labeled_folder
from sparkfold.sources.idx import read_idx_folder, validate_files, list_idx_files
from sparkfold.sources.models import PARAMS_SCHEMA, load_described_params, load_vocab, save_params, save_vocab


def test_text_folder_line_numbers_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    # Made-up labelled lines; one has a carriage return, one is blank, one has no tab.
    files = {
        "a.tsv": [f"pos\tline {i} of a" for i in range(1, 60)] + ["neg\tends with cr\r", "", "no tab"],
        "b.tsv": [f"neg\tb {i}" for i in range(1, 25)],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = {(os.path.basename(r.file), r.line_no): r.line for r in lines_from_folder(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}
    assert got == want
    docs = read_labeled_folder(spark, folder, on_malformed="drop").collect()
    assert len(docs) == 59 + 1 + 24
    assert any(r.text == "ends with cr\r" for r in docs)


def _write_idx(folder, stem, images, labels):
    n = len(images)
    with open(os.path.join(folder, f"{stem}-images.idx3-ubyte"), "wb") as fh:
        fh.write(struct.pack(">4i", 2051, n, 28, 28))
        fh.write(np.asarray(images, dtype=np.uint8).tobytes())
    with open(os.path.join(folder, f"{stem}-labels.idx1-ubyte"), "wb") as fh:
        fh.write(struct.pack(">2i", 2049, len(labels)))
        fh.write(np.asarray(labels, dtype=np.uint8).tobytes())


def _digit(i):
    label = i % 10
    img = np.array([[(i * 31 + r * 17 + c * 7) % 64 for c in range(28)] for r in range(28)], dtype=np.uint8)
    img[4 + 2 * label, :] = 255
    return img, label


def test_idx_round_trip_and_short_label_file(spark):
    folder = tempfile.mkdtemp(prefix="idx-")
    train = [_digit(i) for i in range(12)]
    _write_idx(folder, "train-0", [x for x, _ in train], [y for _, y in train])
    test = [_digit(100 + i) for i in range(5)]
    _write_idx(folder, "test-0", [x for x, _ in test], [y for _, y in test][:3])
    rows = {(os.path.basename(r.source), r.position): r for r in read_idx_folder(spark, folder).collect()}
    assert len(rows) == 12 + 3
    for i, (img, label) in enumerate(train):
        r = rows[("train-0", i)]
        assert r.label_id == label
        np.testing.assert_array_equal(np.array(r.features, dtype=np.float32), img.reshape(-1).astype(np.float32) / 255)
    status = {os.path.basename(r.path): r.status for r in validate_files(list_idx_files(spark, folder)).collect()}
    assert status["train-0-images.idx3-ubyte"] == "ok"
    assert status["test-0-images.idx3-ubyte"] == "count_mismatch"


def test_model_save_load_resume_equals_uninterrupted(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=2).tolist(), [float(rng.normal())]) for k in range(50)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target array<double>")
    net = Network("dense", (2,), [Layer("dense", 3, activation="relu"), Layer("output", 1, activation="identity")],
                  "mse", seed=9)
    settings = dict(id_col="id", batch_size=4, workers=2, averaging_frequency=3)
    whole = fit_averaged(df, net, Updater("adam", 0.01), epochs=2, **settings)
    first = fit_averaged(df, net, Updater("adam", 0.01), epochs=1, **settings)
    folder = tempfile.mkdtemp(prefix="model-")
    save_model(spark, first, folder)
    network, state, description = load_model(spark.newSession(), folder)
    assert isinstance(state, ModelState) and state.step == first.state.step
    rest = fit_averaged(df, network, Updater("adam", 0.01), epochs=1, state=state,
                        start_epoch=description["epochs_done"], **settings)
    for k in whole.state.weights:
        np.testing.assert_array_equal(whole.state.weights[k], rest.state.weights[k])
        np.testing.assert_array_equal(whole.state.slots["v"][k], rest.state.slots["v"][k])


def test_vocab_round_trip(spark):
    words = spark.createDataFrame([("a", 2, 5), ("b", 3, 1)], "token string, token_id int, n long")
    labels = spark.createDataFrame([(" pos", 0, 3)], "label string, label_id int, n long")
    folder = tempfile.mkdtemp(prefix="vocab-")
    save_vocab(words, labels, folder)
    w, lab = load_vocab(spark, folder)
    assert sorted(map(tuple, w.collect())) == [("a", 2, 5), ("b", 3, 1)]
    assert lab.filter(F.col("label") == " pos").count() == 1


def test_text_folder_without_trailing_newline_and_empty_file(spark):
    folder = tempfile.mkdtemp(prefix="corpus-edge-")
    # Made-up files: one ends without a newline, one is empty.
    with open(os.path.join(folder, "c.tsv"), "w", newline="") as fh:
        fh.write("pos\tfirst\nneg\tsecond")
    open(os.path.join(folder, "empty.tsv"), "w").close()
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in lines_from_folder(spark, folder).collect())
    assert got == [("c.tsv", 1, "pos\tfirst"), ("c.tsv", 2, "neg\tsecond")]


def test_interrupted_save_leaves_the_earlier_model(spark, tmp_path):
    params = spark.createDataFrame([("0_W", "weight", 0, [2], [1.0, 2.0])], PARAMS_SCHEMA)
    save_params(params, str(tmp_path), {"name": "first"})
    broken = params.withColumn("tensor", F.when(F.col("chunk") == 0, F.raise_error(F.lit("stopped"))).otherwise("x"))
    with pytest.raises(Exception, match="stopped"):
        save_params(broken, str(tmp_path), {"name": "second"})
    description, stored = load_described_params(spark, str(tmp_path))
    assert description == {"name": "first"} and stored.collect() == params.collect()
