"""Data-parallel training by parameter averaging, and scoring with trained weights.

One epoch:

1. ``assign_batches`` deals examples to ``workers`` by a seeded hash and
   numbers their minibatches and averaging rounds.
2. If an epoch takes several jobs, the numbered examples are written to the shared folder by groups of rounds.
3. Each group is one Spark job.  Its barrier tasks hold a worker each and stay for all
   rounds of the group, so a round costs no job of its own.  A task reads the model that
   the job before left, and runs its worker's minibatches in order.  At the end of a
   round it leaves its copy in the shared folder, waits for the others, and goes on from
   the mean of all copies, weighted by the examples each worker saw.  The last mean is
   written as the next model, with a row for the loss of every minibatch.

The driver holds paths, numbers of rounds and an epoch's mean loss: neither examples
nor weights nor single losses.
"""

from __future__ import annotations

import itertools
import logging
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import is_finite
from ..kernels.dense import DenseGradients
from ..kernels.networks import Network, length_groups
from ..kernels.updaters import Updater
from ..session import job_folder, ship_package
from ..sources.tables import remove_written
from .batching import assign_batches, count_rounds
from .weights import (
    CHUNKS,
    LOSS_TENSOR,
    ModelState,
    StoredModel,
    StoredWeights,
    loss_batch,
    params_frame,
    rows_of,
    state_batches,
    write_chunks,
)

LOG = logging.getLogger(__name__)

# Rounds that one Spark job runs: a lost task repeats at most these.
ROUNDS_PER_JOB = 2000
# Losses that leave a training task at a time.
LOSS_ROWS = 50_000
# Values of another worker's copy that are read at a time.
READ_VALUES = 1 << 20


# --- batches of pandas rows -------------------------------------------------------------

def pad_ids(seqs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of documents as rows of equal length, with a mask of the real ones."""
    length = max([len(s) for s in seqs] + [1])
    ids = np.zeros((len(seqs), length), dtype=np.int64)
    mask = np.zeros((len(seqs), length))
    for j, s in enumerate(seqs):
        ids[j, : len(s)] = s
        mask[j, : len(s)] = 1.0
    return ids, mask


def prepare_inputs(net: Network, pdf: pd.DataFrame):
    if net.kind == "lstm":
        return pad_ids([np.asarray(x, dtype=np.int64) for x in pdf["ids"]])
    return np.stack([np.asarray(x, dtype=np.float64) for x in pdf["features"]])


# --- minibatches of Arrow rows ----------------------------------------------------------

def _lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a column of lists."""
    lists = table.column(column).combine_chunks()
    return lists.offsets.to_pylist(), lists.values.to_numpy(zero_copy_only=False)


def _minibatches(net: Network, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(round, worker), step, inputs, targets`` of rows that arrive in training order."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            table, rest = rest, None
        else:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
        if table is None or not table.num_rows:
            continue
        rounds, workers, steps = (table.column(c).to_numpy() for c in ("round", "worker", "step"))
        starts = np.flatnonzero((np.diff(workers) != 0) | (np.diff(steps) != 0)) + 1
        rounds, workers, steps = rounds.tolist(), workers.tolist(), steps.tolist()
        ends = [*starts.tolist(), table.num_rows]
        if batch is not None:
            # The last minibatch may go on in the next batch of rows.
            last = ends[-2] if len(ends) > 1 else 0
            rest = table.slice(last)
            ends.pop()
        if not ends:
            continue
        at, values = _lists(table, "ids" if net.kind == "lstm" else "features")
        if net.classifier:
            targets = table.column("label_id").to_numpy().astype(np.int64)
        else:
            target_at, target_values = _lists(table, "target")
            target_values = target_values.astype(np.float64, copy=False)
        for a, b in zip([0, *ends], ends):
            if net.kind == "lstm":
                inputs = pad_ids([values[at[i] : at[i + 1]] for i in range(a, b)])
            else:
                inputs = values[at[a] : at[b]].reshape(b - a, -1).astype(np.float64, copy=False)
            if net.classifier:
                target = targets[a:b]
            else:
                target = target_values[target_at[a] : target_at[b]].reshape(b - a, -1)
            yield (rounds[a], workers[a]), steps[a], inputs, target


# --- one worker's part of a job -----------------------------------------------------------

class FlatModel:
    """Weights, optimizer slots and step counter in one array, whose parts ``weights`` and ``slots`` show."""

    def __init__(self, shapes: dict, slots: tuple[str, ...], values: np.ndarray | None = None):
        ends = np.cumsum([0, *(int(np.prod(s)) for s in shapes.values())]).tolist()
        n = ends[-1]
        self.shapes, self.values = shapes, np.zeros(n * (1 + len(slots)) + 1) if values is None else values
        self.weights = {name: self.values[a:b].reshape(shapes[name]) for name, a, b in zip(shapes, ends, ends[1:])}
        self.flat = {"": self.values[:n]}
        self.slots = {slot: {"": self.values[n * k : n * (k + 1)]} for k, slot in enumerate(slots, 1)}
        self.dense: DenseGradients | None = None

    def restart_optimizer(self) -> None:
        self.values[self.flat[""].size :] = 0.0

    def copy(self) -> FlatModel:
        return FlatModel(self.shapes, tuple(self.slots), self.values.copy())

    def train(self, net: Network, updater: Updater, rate: float, inputs, targets) -> float:
        # Updates work value by value, so all tensors are updated as one.
        if net.kind == "dense":
            self.dense = self.dense or DenseGradients(net, self.flat[""])
            loss, together = self.dense(inputs, targets), {"": self.dense.grads}
        else:
            loss, grads = net.loss_grad(self.weights, inputs, targets)
            together = {"": np.concatenate([grads[name].reshape(-1) for name in self.shapes])}
        self.values[-1] = updater.apply(self.flat, together, self.slots, int(self.values[-1]), rate)
        return float(loss)

    def state(self, with_slots: bool = True) -> ModelState:
        if not with_slots:
            return ModelState(self.weights, {})
        parts = {slot: FlatModel(self.shapes, (), flat[""]).weights for slot, flat in self.slots.items()}
        return ModelState(self.weights, parts, int(self.values[-1]))

    @staticmethod
    def of(state: ModelState, shapes: dict, slots: tuple[str, ...]) -> FlatModel:
        model = FlatModel(shapes, slots)
        for part, tensors in [(model.weights, state.weights), *(
            (FlatModel(shapes, (), model.slots[slot][""]).weights, state.slots.get(slot, {})) for slot in slots
        )]:
            for name, values in tensors.items():
                part[name][...] = values
        model.values[-1] = state.step
        return model


class SharedCopies:
    """Workers' copies of a model, which tasks exchange as files of the shared folder.

    Waiting for a file takes milliseconds, a barrier of Spark's about a second.
    """

    def __init__(self, folder: str, workers: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder)
        self.workers = workers
        self.mine: list[str] = []

    def put(self, rnd: int, worker: int, examples: int, model: FlatModel | None) -> None:
        """Leave a worker's copy and how many examples it saw; it appears to others when it is whole."""
        path = f"{self.folder}/{rnd}-{worker}"
        with self.files.open_output_stream(f"{path}.part") as out:
            out.write(np.array([float(examples)]))
            if model is not None:
                out.write(model.values)
        self.files.move(f"{path}.part", path)
        self.mine.append(path)

    def _open(self, path: str):
        started = time.monotonic()
        while self.files.get_file_info(path).type == fs.FileType.NotFound:
            time.sleep(min(0.05, 0.0002 + 0.1 * (time.monotonic() - started)))
        return self.files.open_input_stream(path)

    def average(self, rnd: int, into: FlatModel) -> None:
        """Wait for all workers' copies and take their weighted mean (maximum for the step counter)."""
        earlier = [path for path in self.mine if not path.startswith(f"{self.folder}/{rnd}-")]
        streams = [self._open(f"{self.folder}/{rnd}-{worker}") for worker in range(self.workers)]
        seen = [np.frombuffer(stream.read(8))[0] for stream in streams]
        total, steps = sum(seen), 0.0
        for start in range(0, into.values.size, READ_VALUES):
            mean = into.values[start : start + READ_VALUES]
            mean[:] = 0.0
            for stream, n in zip(streams, seen):
                if n:
                    part = np.frombuffer(stream.read(mean.nbytes))
                    mean += part * n
                    if start + mean.size == into.values.size:
                        steps = max(steps, part[-1])
            mean /= total
        into.values[-1] = steps
        for stream in streams:
            stream.close()
        # Whoever left a copy of this round has read those of earlier ones.
        for path in earlier:
            self.files.delete_file(path)
        self.mine = [path for path in self.mine if path not in earlier]


def _worker_task(
    description: dict, updater: Updater, rate: float, keep_state: bool, workers: int, rounds: range, folder: str, keep_rounds: bool
):
    """Train a task's workers for some rounds: its rows are the model's chunks, followed by the examples in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = Network.from_description(description)
        tasks = BarrierTaskContext.get()
        # A repeated attempt exchanges copies in a folder of its own.
        attempt = tasks.allGather(uuid.uuid4().hex)[0]
        copies = SharedCopies(f"{folder}/{attempt}", workers)
        own_workers = range(tasks.partitionId(), workers, len(tasks.getTaskInfos()))
        state, first = ModelState({}, {}), []
        for batch in batches:
            chunks = pc.is_valid(batch.column("tensor"))
            for *key, values in rows_of(batch.filter(chunks)):
                state.put(*key, values, net.shapes)
            if (examples := batch.filter(pc.invert(chunks))).num_rows:
                first.append(examples)
                break
        mean = FlatModel.of(state, net.shapes, updater.slots)
        del state
        minibatches = _minibatches(net, itertools.chain(first, batches))
        ahead, losses, own = next(minibatches, None), [], None
        for rnd in rounds:
            if not keep_state:
                mean.restart_optimizer()
            for worker in own_workers:
                seen = 0
                while ahead is not None and ahead[0] == (rnd, worker):
                    _, step, inputs, targets = ahead
                    if own is None:
                        own = mean.copy()
                    elif not seen:
                        own.values[:] = mean.values
                    losses.append((rnd, worker, step, len(targets), own.train(net, updater, rate, inputs, targets)))
                    seen += len(targets)
                    ahead = next(minibatches, None)
                copies.put(rnd, worker, seen, own if seen else None)
            copies.average(rnd, mean)
            if keep_rounds and tasks.partitionId() == 0:
                yield from state_batches(mean.state(keep_state), rnd)
            if len(losses) >= LOSS_ROWS:
                yield loss_batch(losses)
                losses = []
        if losses:
            yield loss_batch(losses)
        if tasks.partitionId() == 0:
            yield from state_batches(mean.state(keep_state))

    return run


# --- the training loop ----------------------------------------------------------------------

LOSS_HISTORY_SCHEMA = "epoch int, round int, worker int, step int, n bigint, loss double"


@dataclass
class TrainResult:
    """What a run of training left in the shared folder."""

    network: Network
    updater: Updater
    model: StoredModel
    folder: str
    epochs_done: int
    jobs: list[str] = field(default_factory=list)
    epoch_rows: list = field(default_factory=list)

    @cached_property
    def state(self) -> ModelState:
        """The trained model in the driver's memory, for networks that fit there."""
        state = ModelState.from_frame(self.model.chunks(), self.network.shapes)
        for slot, zeros in self.updater.init_state(state.weights).items():
            state.slots.setdefault(slot, zeros)
        return state

    @property
    def loss_history(self) -> DataFrame:
        """One row per worker minibatch."""
        return self._stored("loss").select("epoch", "round", "worker", "step", "n", "loss")

    @property
    def loss_rows(self) -> list[tuple]:
        return [tuple(r) for r in self.loss_history.collect()]

    @property
    def round_weights(self) -> list[tuple[int, int, dict]]:
        """(epoch, round, weights) of every round of a small network trained with ``keep_round_weights``."""
        stored = self._stored("round").where("slot = 'weight'")
        states: dict[tuple[int, int], ModelState] = {}
        for batch in stored.select("epoch", "round", "tensor", "slot", "chunk", "values").toArrow().to_batches():
            places = zip(batch.column("epoch").to_pylist(), batch.column("round").to_pylist())
            for place, chunk in zip(places, rows_of(batch)):
                states.setdefault(place, ModelState({}, {})).put(*chunk, self.network.shapes)
        return [(*key, states[key].weights) for key in sorted(states)]

    def _stored(self, kind: str) -> DataFrame:
        """What all jobs left of a kind, with their epoch."""
        spark, schema = self.model.spark, f"{CHUNKS}, epoch int"
        if not self.jobs:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.folder).parquet(f"{self.folder}/epoch=*/job=*/kind={kind}")


def one_task_per_worker(examples: DataFrame, workers: int) -> DataFrame:
    """Partition examples so that each worker number has a partition of its own."""
    return examples.repartitionById(max(workers, 1), "worker")


def _start(spark: SparkSession, network: Network, state: ModelState | DataFrame | None, zero_init: bool, path: str) -> StoredModel:
    """Store the model that training starts from; new weights are drawn on an executor."""
    if state is None:
        description = network.describe()

        def draw(batches):
            for _ in batches:
                yield from state_batches(ModelState(Network.from_description(description).init(zero=zero_init), {}))

        chunks = spark.range(0, 1, 1, 1).mapInArrow(draw, CHUNKS)
    else:
        chunks = params_frame(spark, state) if isinstance(state, ModelState) else state
        chunks = chunks.withColumn("round", F.lit(None).cast("int"))
    write_chunks(chunks, path)
    return StoredModel(spark, path, network.shapes)


def fit_averaged(
    examples: DataFrame,
    network: Network,
    updater: Updater,
    *,
    id_col: str,
    epochs: int,
    batch_size: int,
    workers: int,
    averaging_frequency: int = 5,
    seed: int = 12345,
    state: ModelState | DataFrame | None = None,
    start_epoch: int = 0,
    zero_init: bool = False,
    lr_decay_factor: float | None = None,
    checkpoint_dir: str | None = None,
    keep_round_weights: bool = False,
    on_epoch: Callable[[int, StoredModel], list] | None = None,
    keep_optimizer_state: bool = True,
    staging: str = "parquet",
) -> TrainResult:
    """Train ``network`` on ``examples`` by averaging worker copies every ``averaging_frequency`` minibatches.

    ``examples`` holds ``id_col`` and the model's input and target columns.
    Passing ``state`` (a stored model, or its table of parameter chunks) resumes training at ``start_epoch``.
    With ``checkpoint_dir`` the averaged weights of every round are written
    there, when the job that ran the round ends.  ``on_epoch(epoch, model)`` may return metric rows kept per epoch.

    With ``keep_optimizer_state`` the optimizer's moments and step counter are
    averaged and carried between rounds like the weights; without it every
    round starts the optimizer afresh on each worker.

    ``staging`` says how an epoch's numbered examples are kept between its jobs, if it has several:
    ``"parquet"`` writes them to the shared folder by the jobs that run them, ``"cache"``
    persists them on the executors.
    """
    spark = examples.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "training")
    model = _start(spark, network, state, zero_init, f"{folder}/start")
    result = TrainResult(network, updater, model, f"{folder}/rounds", start_epoch)
    rate, previous_loss = updater.learning_rate, None
    # Barrier tasks run at the same time; with fewer cores than workers, a task has several workers.
    tasks = max(1, min(workers, spark.sparkContext.defaultParallelism))
    kept = not examples.is_cached
    if kept:
        examples = examples.persist(StorageLevel.MEMORY_AND_DISK)
    for epoch in range(start_epoch, start_epoch + epochs):
        batched = assign_batches(examples, id_col, batch_size, workers, averaging_frequency, seed, epoch)
        bucketed = batched.withColumn("_sf_bucket", F.floor(F.col("round") / ROUNDS_PER_JOB).cast("int"))
        n_rounds = count_rounds(examples, id_col, batch_size, workers, averaging_frequency, seed, epoch)
        kept_between = staging if n_rounds > ROUNDS_PER_JOB else None
        if kept_between is None:
            stored = bucketed
        elif kept_between == "parquet":
            bucketed.write.partitionBy("_sf_bucket").parquet(f"{folder}/examples-{epoch}")
            stored = spark.read.schema(bucketed.schema).parquet(f"{folder}/examples-{epoch}")
        else:
            stored = bucketed.persist(StorageLevel.MEMORY_AND_DISK)
        for job, first_round in enumerate(range(0, n_rounds, ROUNDS_PER_JOB)):
            started = time.time()
            rounds = range(first_round, min(first_round + ROUNDS_PER_JOB, n_rounds))
            everyone = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("worker")
            copies = result.model.chunks().select("tensor", "slot", "chunk", "values", everyone)
            inputs = stored.where(F.col("_sf_bucket") == job).drop("_sf_bucket").unionByName(copies, allowMissingColumns=True)
            keep_rounds = keep_round_weights or checkpoint_dir is not None
            exchange = f"{folder}/copies-{epoch}-{job}"
            train = _worker_task(network.describe(), updater, rate, keep_optimizer_state, workers, rounds, exchange, keep_rounds)
            trained = (
                one_task_per_worker(inputs, tasks)
                .sortWithinPartitions(F.col("round").asc_nulls_first(), "worker", "rank")
                .mapInArrow(train, CHUNKS, barrier=True)
            )
            path = f"{result.folder}/epoch={epoch}/job={job}"
            write_chunks(trained, path)
            remove_written(spark, exchange)
            if not result.model.is_shared:
                for kind in ("weight", "state"):
                    remove_written(spark, f"{result.model.path}/kind={kind}")
            result.model = StoredModel(spark, path, network.shapes)
            result.jobs.append(path)
            if checkpoint_dir:
                by_round = result.model.rounds().repartition("round").write.partitionBy("round")
                by_round.mode("append" if job else "error").parquet(f"{checkpoint_dir}/epoch={epoch}")
                if not keep_round_weights:
                    remove_written(spark, f"{path}/kind=round")
            LOG.info("epoch %d rounds %d to %d: %.2fs", epoch, rounds[0], rounds[-1], time.time() - started)
        if kept_between == "parquet":
            remove_written(spark, f"{folder}/examples-{epoch}")
        elif kept_between is not None:
            stored.unpersist()
        result.epochs_done = epoch + 1
        if on_epoch is not None:
            result.epoch_rows.extend(on_epoch(epoch, result.model))
        if lr_decay_factor is not None:
            losses = result.loss_history.where((F.col("epoch") == epoch) & is_finite(F.col("loss")))
            mean_loss = losses.agg(F.sum(F.col("loss") * F.col("n")) / F.sum("n")).first()[0]
            if mean_loss is not None:
                if previous_loss is not None and mean_loss >= previous_loss:
                    rate *= lr_decay_factor
                previous_loss = mean_loss
    if kept:
        examples.unpersist()
    return result


# --- scoring ----------------------------------------------------------------------------------

SCORE_BATCH = 1024


def score(
    df: DataFrame,
    network: Network,
    weights: dict | StoredWeights,
    keep: list[str],
    output: str | None = None,
) -> DataFrame:
    """Score every row; no shuffle.

    Stored weights are fetched by the executors and shared by their workers; a dict, meant for
    small networks, is broadcast.
    Classifiers add ``probs`` (array<double>) and ``prediction`` (most likely
    class, ties to the lowest id); regressors add ``output`` (first output).
    Rows without input (null features, or no token ids) get nulls.
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = weights if isinstance(weights, StoredWeights) else spark.sparkContext.broadcast(weights)
    description = network.describe()
    input_col = "ids" if network.kind == "lstm" else "features"
    if network.classifier:
        schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep),
                            "probs array<double>", "prediction int"])
    else:
        schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep), "output double"])

    def run(batches):
        net = Network.from_description(description)
        w = shared.load() if isinstance(shared, StoredWeights) else shared.value
        for pdf in batches:
            # Texts are sorted by length: the more of them, the fuller the passes.
            size = max(len(pdf), 1) if net.kind == "lstm" else SCORE_BATCH
            for start in range(0, len(pdf), size):
                part = pdf.iloc[start : start + size]
                usable = part[input_col].map(lambda v: v is not None and len(v) > 0).to_numpy()
                out = part[keep].copy()
                if net.classifier:
                    probs = [None] * len(part)
                    preds = [None] * len(part)
                    idx = np.flatnonzero(usable)
                    chunks = [idx] if len(idx) else []
                    if net.kind == "lstm":
                        # Similar lengths share a pass, so little padding is computed.
                        lengths = part[input_col].iloc[idx].map(len).to_numpy()
                        chunks = [idx[rows] for rows in length_groups(lengths, net.pass_tokens)]
                    for chunk in chunks:
                        p = net.predict(w, prepare_inputs(net, part.iloc[chunk]))
                        for j, row in zip(chunk, p):
                            probs[j] = row.tolist()
                            preds[j] = int(np.argmax(row))
                    out["probs"] = probs
                    out["prediction"] = pd.array(preds, dtype="Int32")
                else:
                    vals = np.full(len(part), np.nan)
                    if usable.any():
                        vals[usable] = net.predict(w, prepare_inputs(net, part[usable]))[:, 0]
                    out["output"] = pd.array(
                        [None if not u else float(v) for u, v in zip(usable, vals)], dtype="Float64"
                    )
                yield out

    cols = list(dict.fromkeys([*keep, input_col]))
    return df.select(*cols).mapInPandas(run, schema)
