"""Models as tables of parameter chunks in the shared folder.

Training and scoring tasks read a model from there, so neither its weights nor a worker's
copy of them passes through the driver.  ``ModelState`` is the same model in memory.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..kernels.networks import Network

CHUNK_VALUES = 65536
# Chunks that leave a task at a time.
BATCH_CHUNKS = 64
UPDATER_TENSOR = "_updater"
LOSS_TENSOR = "_loss"
CHUNKS = "tensor string, slot string, chunk int, round int, worker int, step int, n bigint, loss double, values array<double>"


@dataclass
class ModelState:
    """Weights, optimizer slots and the optimizer's step counter."""

    weights: dict
    slots: dict
    step: int = 0

    def pieces(self) -> Iterator[tuple[str, str, int, np.ndarray]]:
        """(tensor, slot, chunk, values) of every chunk; values are views."""
        for slot, tensors in [("weight", self.weights), *self.slots.items()]:
            for name in sorted(tensors):
                flat = tensors[name].reshape(-1)
                for chunk, start in enumerate(range(0, max(flat.size, 1), CHUNK_VALUES)):
                    yield name, slot, chunk, flat[start : start + CHUNK_VALUES]
        yield UPDATER_TENSOR, "step", 0, np.array([float(self.step)])

    def put(self, tensor: str, slot: str, chunk: int, values: np.ndarray, shapes: dict) -> None:
        """Take in one chunk, in any order."""
        if tensor == UPDATER_TENSOR:
            self.step = int(round(values[0]))
            return
        tensors = self.weights if slot == "weight" else self.slots.setdefault(slot, {})
        if tensor not in tensors:
            tensors[tensor] = np.zeros(shapes[tensor])
        tensors[tensor].reshape(-1)[chunk * CHUNK_VALUES : chunk * CHUNK_VALUES + len(values)] = values

    @staticmethod
    def from_frame(params: DataFrame, shapes: dict) -> ModelState:
        """Collect a table of parameter chunks."""
        state = ModelState({}, {})
        for batch in params.select("tensor", "slot", "chunk", "values").toArrow().to_batches():
            for *key, values in rows_of(batch):
                state.put(*key, values, shapes)
        return state


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[str, str, int, np.ndarray]]:
    """(tensor, slot, chunk, values) of each row, without an object per value."""
    values = batch.column("values")
    offsets, flat = values.offsets.to_numpy(), values.values.to_numpy(zero_copy_only=False)
    keys = [batch.column(c).to_pylist() for c in ("tensor", "slot", "chunk")]
    for i, key in enumerate(zip(*keys)):
        yield *key, flat[offsets[i] : offsets[i + 1]]


_FIELDS = pa.schema([
    ("tensor", pa.string()), ("slot", pa.string()), ("chunk", pa.int32()), ("round", pa.int32()), ("worker", pa.int32()),
    ("step", pa.int32()), ("n", pa.int64()), ("loss", pa.float64()), ("values", pa.list_(pa.float64())),
])


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """Rows of ``CHUNKS``; columns that aren't given are null."""
    filled = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _FIELDS]
    return pa.RecordBatch.from_arrays(filled, schema=_FIELDS)


def loss_batch(losses: list[tuple]) -> pa.RecordBatch:
    """Minibatches ``(round, worker, step, n, loss)`` as rows of ``CHUNKS``."""
    rnd, worker, step, n, loss = zip(*losses)
    return _batch(len(losses), tensor=[LOSS_TENSOR] * len(losses), round=rnd, worker=worker, step=step, n=n, loss=loss)


def state_batches(state: ModelState, rnd: int | None = None) -> Iterator[pa.RecordBatch]:
    """A model's chunks as they leave a task, for the history of rounds if ``rnd`` is given; ``values`` stay NumPy buffers."""
    pieces = state.pieces()
    while rows := list(itertools.islice(pieces, BATCH_CHUNKS)):
        tensor, slot, chunk, values = zip(*rows)
        offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values), pa.float64()))
        yield _batch(len(rows), tensor=tensor, slot=slot, chunk=chunk, round=[rnd] * len(rows), values=lists)


def shape_of(shapes: dict) -> Column:
    """The shape of column ``tensor``."""
    shape = F.array(F.lit(1))
    for name, dims in shapes.items():
        shape = F.when(F.col("tensor") == name, F.array(*map(F.lit, dims))).otherwise(shape)
    return shape


def params_frame(spark: SparkSession, state: ModelState) -> DataFrame:
    """A model in memory as a table of parameter chunks."""
    shapes = {name: w.shape for name, w in state.weights.items()}
    rows = spark.createDataFrame(pa.Table.from_batches(state_batches(state)))
    return rows.select("tensor", "slot", "chunk", shape_of(shapes).alias("shape"), "values")


def write_chunks(chunks: DataFrame, path: str) -> None:
    """Store rows of ``CHUNKS``: losses, the weights of single rounds, and the model's weights and state, in a folder each."""
    kind = (
        F.when(F.col("tensor") == LOSS_TENSOR, "loss")
        .when(F.col("round").isNotNull(), "round")
        .when(F.col("slot") == "weight", "weight")
        .otherwise("state")
    )
    chunks.withColumn("kind", kind).write.partitionBy("kind").parquet(path)


@dataclass
class StoredModel:
    """A model in the shared folder, as ``write_chunks`` left it."""

    spark: SparkSession
    path: str
    shapes: dict

    def chunks(self) -> DataFrame:
        return self.spark.read.schema(CHUNKS).parquet(f"{self.path}/kind=weight", f"{self.path}/kind=state")

    @property
    def is_shared(self) -> bool:
        """Whether executors may still fetch its files."""
        return "weights" in self.__dict__

    def params(self) -> DataFrame:
        """The model as ``tensor, slot, chunk, shape, values``."""
        return self.chunks().select("tensor", "slot", "chunk", shape_of(self.shapes).alias("shape"), "values")

    def rounds(self) -> DataFrame:
        """The model after every round of the job that wrote it, with ``round``."""
        chunks = self.spark.read.schema(CHUNKS).parquet(f"{self.path}/kind=round")
        return chunks.select("round", "tensor", "slot", "chunk", shape_of(self.shapes).alias("shape"), "values")

    @cached_property
    def weights(self) -> StoredWeights:
        """The weights as files that executors fetch."""
        return StoredWeights.of(self.spark.read.schema(CHUNKS).parquet(f"{self.path}/kind=weight"), self.shapes)


@dataclass(frozen=True)
class StoredWeights:
    """Weights in files that every executor has fetched.  Its first Python worker lays them out
    in one file, which all of them map into memory, so they share one copy."""

    files: tuple[str, ...]
    shapes: dict

    @staticmethod
    def of(stored: DataFrame, shapes: dict) -> StoredWeights:
        """Have every executor fetch the files of a stored table of parameter chunks, which must stay in place."""
        files = stored.inputFiles()
        for file in files:
            stored.sparkSession.sparkContext.addFile(file)
        return StoredWeights(tuple(os.path.basename(f) for f in files), shapes)

    def load(self) -> dict[str, np.ndarray]:
        ends = np.cumsum([0, *(int(np.prod(s)) for s in self.shapes.values())]).tolist()
        places = dict(zip(self.shapes, zip(ends, ends[1:])))
        path = f"{SparkFiles.get(self.files[0])}.weights"
        if not os.path.exists(path):
            own = f"{path}.{uuid.uuid4().hex}"
            flat = np.memmap(own, np.float64, "w+", shape=(ends[-1],))
            for file in self.files:
                for batch in pq.ParquetFile(SparkFiles.get(file)).iter_batches(BATCH_CHUNKS):
                    for tensor, slot, chunk, values in rows_of(batch):
                        if slot == "weight":
                            start = places[tensor][0] + chunk * CHUNK_VALUES
                            flat[start : start + len(values)] = values
            flat.flush()
            os.replace(own, path)
        flat = np.memmap(path, np.float64, "r", shape=(ends[-1],))
        return {name: flat[a:b].reshape(self.shapes[name]) for name, (a, b) in places.items()}
