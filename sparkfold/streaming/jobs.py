"""Structured Streaming jobs: live ingestion, decoding, scoring and training monitors.

Every job reads files landing in a folder (``maxFilesPerTrigger`` of them
per micro-batch), keeps its state in ``checkpoint_dir`` so that a stopped job
resumes where it left off, and writes either an append-only table (file sink
or idempotent batch folders) or a ``KeyedTable`` updated by key.  Repeated
records are dropped with streaming de-duplication on their natural keys.

``start_*`` functions return the running query; ``read_*`` functions return
the current result table.  ``state_partitions`` fixes how many partitions the
streaming state is spread over (by default the session's shuffle partitions).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.arrays import argmax_lowest, is_finite
from ..functions.text import line_label, line_text, malformed_reason
from ..operators.metrics import is_nonfinite
from ..session import ship_package, shuffle_partitions
from ..sources.idx import IMAGE_HEADER, LABEL_HEADER, classify_files
from .sinks import KeyedTable, read_batches, write_batch

CORPUS_LINES_SCHEMA = "file string, line_no bigint, line string, file_time timestamp"
IDX_FILES_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"
IMAGE_EXAMPLES_SCHEMA = "example_id bigint, features array<float>, label_id int, split string"
SCORE_LOG_SCHEMA = (
    "run_id bigint, epoch int, round int, worker int, step int, n bigint, loss double, logged_at timestamp"
)
PREDICTIONS_SCHEMA = (
    "run_id bigint, epoch int, split string, example_id bigint, label_id int, prediction int, "
    "probs array<double>, scored_at timestamp"
)
WORKER_PARAMS_SCHEMA = (
    "run_id bigint, round int, worker int, tensor string, slot string, chunk int, n bigint, values array<double>"
)
LOG_KEYS = ["run_id", "epoch", "worker", "step"]


def file_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession, state_partitions: int | None, rocksdb_state: bool = False) -> SparkSession:
    """The session to start a stream in.

    With ``state_partitions`` a child session spreads the state over that many
    partitions (fixed at a checkpoint's first start); with ``rocksdb_state`` it
    keeps the state in RocksDB on executor disk, for de-duplication state that
    outgrows memory.
    """
    if state_partitions is None and not rocksdb_state:
        return spark
    child = spark.newSession()
    if state_partitions is not None:
        child.conf.set("spark.sql.shuffle.partitions", str(int(state_partitions)))
    if rocksdb_state:
        child.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return child


def _start(frame, checkpoint_dir: str, available_now: bool, output_mode: str = "append", batch_fn=None,
           path: str | None = None):
    writer = frame.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", path).start()


# --- corpus ingestion ------------------------------------------------------------------------

DOCS_SCHEMA = "file string, line_no bigint, label string, text string, file_time timestamp"
QUARANTINE_SCHEMA = "file string, line_no bigint, line string, reason string"


def start_ingest_corpus(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Parse newly landed corpus lines into documents; malformed lines go to a quarantine table.

    Each line (file, line_no) is taken once, however often it arrives; late
    files are ingested like any other.
    """
    spark = stream_session(spark, state_partitions, rocksdb_state)
    lines = file_stream(spark, source, CORPUS_LINES_SCHEMA).dropDuplicates(["file", "line_no"])

    def each(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        reason = malformed_reason("line")
        docs = batch.filter(reason.isNull()).select(
            "file", "line_no", line_label("line").alias("label"), line_text("line").alias("text"), "file_time"
        )
        bad = batch.filter(reason.isNotNull()).select("file", "line_no", "line", reason.alias("reason"))
        write_batch(docs, f"{out_dir}/documents", batch_id)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return _start(lines, checkpoint_dir, available_now, batch_fn=each)


def read_ingested(spark, out_dir) -> DataFrame:
    return read_batches(spark, f"{out_dir}/documents", DOCS_SCHEMA).drop("_batch")


def read_quarantined(spark, out_dir) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("_batch")


# --- raw image files -------------------------------------------------------------------------------

DECODED_SCHEMA = "source string, position int, label_id int, features array<float>"
PAIR_STATE = (
    "image_path string, image_content binary, image_count int, "
    "label_path string, label_content binary, label_count int, done boolean"
)


# Rows that Spark hands to or takes from Python at a time: whole files go in, slices of their images come out.
FILES_PER_BATCH = 8
IMAGES_PER_SLICE = 512


def _decode_rows(source, content, count, labels, n_labels) -> Iterator[pd.DataFrame]:
    record = 28 * 28
    pixels = np.frombuffer(content, dtype=np.uint8, count=count * record, offset=IMAGE_HEADER)
    label_bytes = np.frombuffer(labels, dtype=np.uint8, count=n_labels, offset=LABEL_HEADER)
    n = min(count, len(label_bytes))
    for start in range(0, n, IMAGES_PER_SLICE):
        stop = min(start + IMAGES_PER_SLICE, n)
        feats = pixels[start * record : stop * record].astype(np.float32) / np.float32(255.0)
        yield pd.DataFrame(
            {
                "source": [source] * (stop - start),
                "position": np.arange(start, stop, dtype=np.int32),
                "label_id": label_bytes[start:stop].astype(np.int32),
                "features": list(feats.reshape(stop - start, record)),
            }
        )


def _pair_files(key, frames, state):
    (source,) = key
    if state.exists:
        (img_path, img, img_n, lab_path, lab, lab_n, done) = state.get
    else:
        img_path = img = img_n = lab_path = lab = lab_n = None
        done = False
    for pdf in frames:
        for row in pdf.itertuples(index=False):
            if row.kind == "images" and img_path is None:
                img_path, img, img_n = row.path, bytes(row.content), int(row.complete_count)
            elif row.kind == "labels" and lab_path is None:
                lab_path, lab, lab_n = row.path, bytes(row.content), int(row.complete_count)
    if not done and img is not None and lab is not None:
        yield from _decode_rows(source, img, img_n, lab, lab_n)
        done, img, lab = True, None, None
    state.update((img_path, img, img_n, lab_path, lab, lab_n, done))


def start_decode_idx(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Decode image and label files as they land; a pair is decoded when its second file arrives.

    Unpaired files wait in state; a file seen again under the same path is ignored.
    A Python worker holds a few files at a time, however many arrive.
    """
    spark = stream_session(spark, state_partitions or shuffle_partitions(spark), rocksdb_state)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(FILES_PER_BATCH))
    ship_package(spark)
    files = file_stream(spark, source, IDX_FILES_SCHEMA)
    classified = classify_files(files.select("path", "content")).filter(F.col("kind") != "other").select(
        "source", "path", "kind", "content", "complete_count"
    )
    decoded = classified.groupBy("source").applyInPandasWithState(
        _pair_files, DECODED_SCHEMA, PAIR_STATE, "append", GroupStateTimeout.NoTimeout
    )
    return _start(decoded, checkpoint_dir, available_now, path=f"{out_dir}/images")


def read_decoded(spark, out_dir) -> DataFrame:
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{out_dir}/images")


# --- live image scoring -------------------------------------------------------------------------------

def row_rule_scores(features: str = "features") -> F.Column:
    """Class c scores the sum of image row 4 + 2c (28 pixels) of a 28x28 image."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda c: F.aggregate(
            F.slice(F.col(features), c * 56 + 113, 28), F.lit(0.0), lambda acc, x: acc + x.cast("double")
        ),
    )


SCORES_SCHEMA = "example_id bigint, prediction int, top_score double"


def start_score_images(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Score each arriving image with the fixed row rule; every example is scored once."""
    spark = stream_session(spark, state_partitions, rocksdb_state)
    images = file_stream(spark, source, IMAGE_EXAMPLES_SCHEMA).dropDuplicates(["example_id"])
    usable = images.filter(
        F.col("features").isNotNull() & (F.size("features") == 784) & F.forall("features", is_finite)
    )
    scored = usable.select("example_id", row_rule_scores().alias("s")).select(
        "example_id", argmax_lowest("s").alias("prediction"), F.array_max("s").alias("top_score")
    )
    return _start(scored, checkpoint_dir, available_now, path=f"{out_dir}/scores")


def read_scores(spark, out_dir) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{out_dir}/scores")


# --- training monitors ------------------------------------------------------------------------------

def _logs(spark, source):
    return file_stream(spark, source, SCORE_LOG_SCHEMA).dropDuplicates(LOG_KEYS)


def _finite(c: str) -> F.Column:
    return is_finite(F.col(c))


LOSS_WINDOW_SCHEMA = "run_id bigint, window_start timestamp, n_records bigint, wsum double, wn bigint, n_nonfinite bigint"


def _keyed(out_dir, name, keys, schema):
    return KeyedTable(f"{out_dir}/{name}", keys, schema)


def start_loss_monitor(
    spark, source, out_dir, checkpoint_dir, available_now=True, minutes: int = 10, state_partitions=None,
    rocksdb_state=False,
):
    """Mean loss per run in fixed windows of log time, kept current as records (late ones too) arrive."""
    spark = stream_session(spark, state_partitions, rocksdb_state)
    logs = _logs(spark, source)
    agg = logs.groupBy("run_id", F.window("logged_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.when(_finite("loss"), F.col("loss") * F.col("n"))).alias("wsum"),
        F.sum(F.when(_finite("loss"), F.col("n"))).alias("wn"),
        F.count(F.when(is_nonfinite(F.col("loss")), 1)).alias("n_nonfinite"),
    )
    table = _keyed(out_dir, "loss_windows", ["run_id", "window_start"], LOSS_WINDOW_SCHEMA)

    def each(batch, batch_id):
        table.upsert(
            batch.select("run_id", F.col("w.start").alias("window_start"), "n_records", "wsum", "wn", "n_nonfinite"),
            batch_id,
        )

    return _start(agg, checkpoint_dir, available_now, "update", each)


def read_loss_monitor(spark, out_dir) -> DataFrame:
    rows = _keyed(out_dir, "loss_windows", ["run_id", "window_start"], LOSS_WINDOW_SCHEMA).read(spark)
    return rows.select(
        "run_id", "window_start", "n_records", F.try_divide(F.col("wsum"), F.col("wn")).alias("mean_loss"),
        "n_nonfinite",
    )


ALERT_SCHEMA = "run_id bigint, epoch int, step int, worker int, logged_at timestamp"


def start_divergence_alerts(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """One alert per run for its first NaN or infinite loss by (epoch, step, worker).

    The alert is replaced if an earlier diverging record arrives late, so the
    table always holds the run's first such record, once.
    """
    spark = stream_session(spark, state_partitions, rocksdb_state)
    bad = _logs(spark, source).filter(is_nonfinite(F.col("loss")))
    first = bad.groupBy("run_id").agg(F.min(F.struct("epoch", "step", "worker", "logged_at")).alias("f"))
    table = _keyed(out_dir, "alerts", ["run_id"], ALERT_SCHEMA)

    def each(batch, batch_id):
        table.upsert(batch.select("run_id", "f.epoch", "f.step", "f.worker", "f.logged_at"), batch_id)

    return _start(first, checkpoint_dir, available_now, "update", each)


def read_divergence_alerts(spark, out_dir) -> DataFrame:
    return _keyed(out_dir, "alerts", ["run_id"], ALERT_SCHEMA).read(spark)


STATUS_SCHEMA = "run_id bigint, n_records bigint, last_epoch int, last_logged_at timestamp, last_loss double"


def start_run_status(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Merge each batch of loss records into a status table keyed by run."""
    spark = stream_session(spark, state_partitions, rocksdb_state)
    logs = _logs(spark, source)
    latest = F.max(
        F.when(F.col("loss").isNotNull(), F.struct("logged_at", "epoch", "step", "worker", "loss"))
    )
    agg = logs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("epoch").alias("last_epoch"),
        F.max("logged_at").alias("last_logged_at"),
        latest.alias("l"),
    )
    table = _keyed(out_dir, "run_status", ["run_id"], STATUS_SCHEMA)

    def each(batch, batch_id):
        table.upsert(
            batch.select("run_id", "n_records", "last_epoch", "last_logged_at", F.col("l.loss").alias("last_loss")),
            batch_id,
        )

    return _start(agg, checkpoint_dir, available_now, "update", each)


def read_run_status(spark, out_dir) -> DataFrame:
    return _keyed(out_dir, "run_status", ["run_id"], STATUS_SCHEMA).read(spark)


EVAL_SCHEMA = "run_id bigint, epoch int, split string, n bigint, n_unscored bigint, correct bigint"


def start_eval_accuracy(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Running accuracy per (run, epoch, split) as scored examples arrive; repeats are ignored."""
    spark = stream_session(spark, state_partitions, rocksdb_state)
    preds = file_stream(spark, source, PREDICTIONS_SCHEMA).dropDuplicates(["run_id", "epoch", "example_id"])
    scored = F.col("label_id").isNotNull() & F.col("prediction").isNotNull()
    agg = preds.groupBy("run_id", "epoch", "split").agg(
        F.count(F.when(scored, 1)).alias("n"),
        F.count(F.when(~scored, 1)).alias("n_unscored"),
        F.count(F.when(scored & (F.col("label_id") == F.col("prediction")), 1)).alias("correct"),
    )
    table = _keyed(out_dir, "accuracy", ["run_id", "epoch", "split"], EVAL_SCHEMA)
    return _start(agg, checkpoint_dir, available_now, "update", lambda b, i: table.upsert(b, i))


def read_eval_accuracy(spark, out_dir) -> DataFrame:
    rows = _keyed(out_dir, "accuracy", ["run_id", "epoch", "split"], EVAL_SCHEMA).read(spark)
    return rows.filter(F.col("n") > 0).select(
        "run_id", "epoch", "split", "n", "n_unscored", (F.col("correct") / F.col("n")).alias("accuracy")
    )


AVERAGED_SCHEMA = (
    "run_id bigint, round int, tensor string, slot string, chunk int, n_workers int, n_examples bigint, "
    "values array<double>"
)
CHUNK_KEYS = ["run_id", "round", "tensor", "slot", "chunk"]


def start_average_params(spark, source, out_dir, checkpoint_dir, available_now=True, state_partitions=None, rocksdb_state=False):
    """Refresh each round's averaged chunks whenever another worker's chunk lands.

    Element sums live in streaming state; a batch re-assembles the chunks it changed.
    """
    spark = stream_session(spark, state_partitions, rocksdb_state)
    params = file_stream(spark, source, WORKER_PARAMS_SCHEMA).dropDuplicates(
        ["run_id", "round", "worker", "tensor", "slot", "chunk"]
    )
    elems = params.filter(F.col("n") > 0).select(
        *CHUNK_KEYS, "n", F.posexplode("values").alias("pos", "v")
    )
    agg = elems.groupBy(*CHUNK_KEYS, "pos").agg(
        F.sum(F.col("v") * F.col("n")).alias("wsum"),
        F.sum("n").alias("nsum"),
        F.max("v").alias("vmax"),
        F.count(F.lit(1)).alias("nw"),
    )
    table = _keyed(out_dir, "averaged", CHUNK_KEYS, AVERAGED_SCHEMA)

    def each(batch, batch_id):
        value = F.when(F.col("slot") == "step", F.col("vmax")).otherwise(F.col("wsum") / F.col("nsum"))
        chunks = batch.groupBy(*CHUNK_KEYS).agg(
            F.max("nw").cast("int").alias("n_workers"),
            F.max("nsum").cast("bigint").alias("n_examples"),
            F.array_sort(F.collect_list(F.struct("pos", value.alias("value")))).alias("_p"),
        ).select(*CHUNK_KEYS, "n_workers", "n_examples", F.transform("_p", lambda p: p["value"]).alias("values"))
        table.upsert(chunks, batch_id)

    return _start(agg, checkpoint_dir, available_now, "update", each)


def read_average_params(spark, out_dir) -> DataFrame:
    return _keyed(out_dir, "averaged", CHUNK_KEYS, AVERAGED_SCHEMA).read(spark)
