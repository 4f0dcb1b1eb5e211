"""Streaming jobs on files the test lands itself: restart from the checkpoint, repeats, late records."""

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd

from sparkfold.streaming import jobs as sj


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_ingest_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    schema = sj.CORPUS_LINES_SCHEMA
    # Made-up lines; the second batch repeats a line and brings an older (late) file.
    _land(spark, [("a", 1, "pos\tfine", t0), ("a", 2, "no tab", t0)], schema, f"{landing}/s0")
    sj.start_ingest_corpus(spark, f"{landing}/*", out, ckpt, state_partitions=2).awaitTermination()
    first = sj.read_ingested(spark, out).count()
    _land(spark, [("a", 1, "pos\tfine", t0), ("old", 1, "neg\tlate file", t0 - dt.timedelta(days=3))],
          schema, f"{landing}/s1")
    sj.start_ingest_corpus(spark, f"{landing}/*", out, ckpt, state_partitions=2).awaitTermination()
    docs = sorted((r.file, r.line_no, r.label, r.text) for r in sj.read_ingested(spark, out).collect())
    assert first == 1
    assert docs == [("a", 1, "pos", "fine"), ("old", 1, "neg", "late file")]
    bad = [(r.file, r.line_no, r.reason) for r in sj.read_quarantined(spark, out).collect()]
    assert bad == [("a", 2, "no_tab")]


def test_run_status_and_alerts_follow_late_records(spark):
    base = tempfile.mkdtemp(prefix="status-")
    landing, out = os.path.join(base, "landing"), os.path.join(base, "out")
    t = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    schema = sj.SCORE_LOG_SCHEMA
    nan, inf = float("nan"), float("inf")
    # Made-up loss records for one run; the second batch holds an earlier divergence that arrives late.
    _land(spark, [(7, 1, 0, 0, 3, 4, inf, t), (7, 1, 0, 1, 3, 4, 0.5, t + dt.timedelta(minutes=1))],
          schema, f"{landing}/s0")
    for start in (sj.start_run_status, sj.start_divergence_alerts):
        start(spark, f"{landing}/*", out, os.path.join(base, start.__name__), state_partitions=2).awaitTermination()
    _land(spark, [(7, 0, 0, 0, 9, 4, nan, t - dt.timedelta(hours=2)), (7, 1, 0, 1, 3, 4, 0.5, t)],
          schema, f"{landing}/s1")
    for start in (sj.start_run_status, sj.start_divergence_alerts):
        start(spark, f"{landing}/*", out, os.path.join(base, start.__name__), state_partitions=2).awaitTermination()
    status = sj.read_run_status(spark, out).collect()
    assert [(r.run_id, r.n_records, r.last_epoch, r.last_loss) for r in status] == [(7, 3, 1, 0.5)]
    alerts = sj.read_divergence_alerts(spark, out).collect()
    assert [(r.run_id, r.epoch, r.step, r.worker) for r in alerts] == [(7, 0, 9, 0)]


def test_dedup_state_in_rocksdb(spark):
    base = tempfile.mkdtemp(prefix="rocks-")
    landing, out, ckpt = (os.path.join(base, x) for x in ("landing", "out", "ckpt"))
    # Made-up image rows: one repeated, one with too few pixels.
    rows = [(1, [0.0] * 784, 3, "train"), (1, [0.0] * 784, 3, "train"), (2, [1.0] * 10, 1, "test")]
    _land(spark, rows, sj.IMAGE_EXAMPLES_SCHEMA, f"{landing}/s0")
    sj.start_score_images(spark, f"{landing}/*", out, ckpt, state_partitions=2, rocksdb_state=True).awaitTermination()
    got = [(r.example_id, r.prediction, r.top_score) for r in sj.read_scores(spark, out).collect()]
    assert got == [(1, 0, 0.0)]


def test_images_of_a_file_leave_in_slices():
    count = 2 * sj.IMAGES_PER_SLICE + 5
    # Made-up files: a header, then the image number as every pixel and as label (modulo 256).
    numbers = (np.arange(count) % 256).astype(np.uint8)
    images, labels = bytes(16) + np.repeat(numbers, 784).tobytes(), bytes(8) + numbers.tobytes()
    slices = list(sj._decode_rows("made-up", images, count, labels, count))
    assert max(map(len, slices)) == sj.IMAGES_PER_SLICE
    rows = pd.concat(slices)
    assert rows["position"].tolist() == list(range(count)) and rows["label_id"].tolist() == numbers.tolist()
    assert np.allclose([f[783] for f in rows["features"]], numbers / 255)
