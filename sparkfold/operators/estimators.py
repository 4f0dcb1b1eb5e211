"""``pyspark.ml`` estimators for the three network families, sharing the averaging loop.

``fit(df)`` trains by parameter averaging and returns a model whose
``transform(df)`` scores every row, and which keeps its loss of every minibatch
and its per-epoch evaluation as DataFrames.  Models are stages of a
``PipelineModel`` like any other: they are saved with it and loaded again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokenize
from ..kernels.networks import Layer, Network
from ..kernels.updaters import Updater
from ..sources.models import load_described_params, load_vocab, save_params, save_vocab
from .metrics import accuracy
from .training import LOSS_HISTORY_SCHEMA, fit_averaged, score
from .vocab import broadcast_if_small, build_label_index, build_vocab, encode_labels, encode_tokens
from .weights import ModelState, StoredModel, StoredWeights

EPOCH_SCHEMA = "epoch int, split string, n bigint, metric string, value double"


class TextCoding:
    """How raw text becomes ids: a vocabulary, a label index and the columns that they are for."""

    def __init__(self, vocab: DataFrame, labels: DataFrame, columns: dict):
        self.vocab, self.labels, self.columns = vocab, labels, columns

    @staticmethod
    def learn(dataset: DataFrame, columns: dict, min_count: int) -> TextCoding:
        docs = dataset.select(F.col(columns["label"]).alias("label"), tokenize(columns["text"]).alias("tokens"))
        return TextCoding(build_vocab(docs, min_count=min_count).persist(), build_label_index(docs).persist(), columns)

    def encode(self, dataset: DataFrame) -> DataFrame:
        """Add ``ids``; ids of rows must be unique."""
        docs = dataset.withColumn("_sf_tokens", tokenize(self.columns["text"]))
        return encode_tokens(docs, self.vocab, "_sf_tokens", key_col=self.columns["id"]).drop("_sf_tokens")

    def examples(self, dataset: DataFrame) -> DataFrame:
        """Rows that can be trained on: those with a token and a known label."""
        docs = encode_labels(self.encode(dataset.select(*self.columns.values())), self.labels, self.columns["label"])
        return docs.select(self.columns["id"], "ids", "label_id").where("size(ids) > 0 AND label_id IS NOT NULL")


class NetworkModel(Model, MLWritable, MLReadable):
    """A trained network; ``transform`` adds ``probs`` and ``prediction`` or ``output``.

    A model that was trained on raw text takes raw text and predicts labels.
    """

    def __init__(self, network: Network, params: StoredModel | DataFrame, epochs_done: int = 0,
                 coding: TextCoding | None = None, losses: DataFrame | None = None, epoch_rows=()):
        super().__init__()
        self.network = network
        self._stored = params
        self.params_table = params.params() if isinstance(params, StoredModel) else params
        self.epochs_done = epochs_done
        self.coding = coding
        self._losses = losses
        self._epoch_rows = list(epoch_rows)

    @cached_property
    def weights(self) -> StoredWeights:
        """Fetched by the executors, which share one copy each."""
        if isinstance(self._stored, StoredModel):
            return self._stored.weights
        return StoredWeights.of(self._stored, self.network.shapes)

    @cached_property
    def state(self) -> ModelState:
        """The model in the driver's memory, for small networks."""
        return ModelState.from_frame(self.params_table, self.network.shapes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.coding is None:
            input_col = "ids" if self.network.kind == "lstm" else "features"
            return score(dataset, self.network, self.weights, [c for c in dataset.columns if c != input_col])
        scored = score(self.coding.encode(dataset), self.network, self.weights, dataset.columns)
        names = self.coding.labels.select(F.col("label_id").alias("prediction"), F.col("label").alias("_sf_label"))
        named = scored.join(broadcast_if_small(names), "prediction", "left")
        return named.select(*dataset.columns, "probs", F.col("_sf_label").alias("prediction"))

    def loss_history(self, spark: SparkSession) -> DataFrame:
        """One row per worker minibatch: epoch, round, worker, step, n and loss."""
        return spark.createDataFrame([], LOSS_HISTORY_SCHEMA) if self._losses is None else self._losses

    def epoch_metrics(self, spark: SparkSession) -> DataFrame:
        """One row per epoch and evaluated split with the metric measured after that epoch."""
        return spark.createDataFrame(self._epoch_rows, EPOCH_SCHEMA)

    def save_to(self, spark: SparkSession, folder: str) -> str:
        """Store weights, optimizer state, vocabularies and description as a new version under ``folder``."""
        description = {"network": self.network.describe(), "epochs_done": self.epochs_done}
        if self.coding:
            description["columns"] = self.coding.columns
            description["vocab"] = save_vocab(self.coding.vocab, self.coding.labels, f"{folder}/vocab")
        return save_params(self.params_table, folder, description)

    @staticmethod
    def load_from(spark: SparkSession, folder: str) -> NetworkModel:
        description, params = load_described_params(spark, folder)
        coding = None
        if "vocab" in description:
            coding = TextCoding(*load_vocab(spark, f"{folder}/vocab", description["vocab"]), description["columns"])
        return NetworkModel(Network.from_description(description["network"]), params, description["epochs_done"], coding)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: NetworkModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.save_to(self.sparkSession, path)


class _ModelReader(MLReader):
    def load(self, path: str) -> NetworkModel:
        return NetworkModel.load_from(self.sparkSession, path)


class _Averaged(Estimator):
    """Settings of the averaging loop.

    ``resume_from`` continues a model's training after its last epoch, with its optimizer
    state; ``checkpoint_dir`` receives the averaged weights of every round.
    """

    def __init__(self, *, id_col: str, epochs: int, batch_size: int, workers: int,
                 averaging_frequency: int = 5, seed: int = 12345, eval_df: DataFrame | None = None,
                 eval_split: str = "eval", lr_decay_factor: float | None = None,
                 resume_from: NetworkModel | None = None, checkpoint_dir: str | None = None):
        super().__init__()
        self.id_col = id_col
        self.epochs = epochs
        self.batch_size = batch_size
        self.workers = workers
        self.averaging_frequency = averaging_frequency
        self.seed = seed
        self.eval_df = eval_df
        self.eval_split = eval_split
        self.lr_decay_factor = lr_decay_factor
        self.resume_from = resume_from
        self.checkpoint_dir = checkpoint_dir

    def _prepare(self, dataset: DataFrame) -> tuple[DataFrame, TextCoding | None]:
        """The examples that ``self.network`` trains on, and how they were encoded if they came as text."""
        return dataset.select(self.id_col, "features", "label_id" if self.network.classifier else "target"), None

    def _evaluate(self, coding: TextCoding | None):
        if self.eval_df is None:
            return None
        eval_df = coding.examples(self.eval_df) if coding else self.eval_df

        def run(epoch: int, model):
            input_col = "ids" if self.network.kind == "lstm" else "features"
            scored = score(eval_df, self.network, model.weights, [c for c in eval_df.columns if c != input_col])
            if self.network.classifier:
                rows = accuracy(scored).collect()
                return [(epoch, self.eval_split, r["n"], "accuracy", r["accuracy"]) for r in rows]
            err = scored.select(((F.col("output") - F.col("target")[0]) ** 2).alias("se")).agg(
                F.count("se").alias("n"), F.avg("se").alias("mse")
            ).collect()[0]
            return [(epoch, self.eval_split, err["n"], "mse", err["mse"])]

        return run

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        examples, coding = self._prepare(dataset)
        before = self.resume_from
        result = fit_averaged(
            examples, self.network, self.updater, id_col=self.id_col,
            epochs=self.epochs, batch_size=self.batch_size, workers=self.workers,
            averaging_frequency=self.averaging_frequency, seed=self.seed,
            lr_decay_factor=self.lr_decay_factor, on_epoch=self._evaluate(coding), checkpoint_dir=self.checkpoint_dir,
            state=before.params_table if before else None, start_epoch=before.epochs_done if before else 0,
        )
        return NetworkModel(
            self.network, result.model, result.epochs_done, coding, result.loss_history, result.epoch_rows
        )


class DenseRegressor(_Averaged):
    """Feed-forward regression: ReLU hidden layers, identity output, squared error."""

    def __init__(self, n_features: int, hidden=(16,), n_outputs: int = 1, updater: str = "adam",
                 learning_rate: float = 0.001, l2: float = 0.0, init_seed: int = 7, **kw):
        super().__init__(**kw)
        layers = [Layer("dense", h, activation="relu") for h in hidden]
        layers.append(Layer("output", n_outputs, activation="identity"))
        self.network = Network("dense", (n_features,), layers, "mse", l2=l2, seed=init_seed)
        self.updater = Updater(updater, learning_rate)


CONV_PRESETS = {
    "strided": dict(
        layers=[Layer("conv", 20, 5, 1, "relu"), Layer("maxpool", None, 2, 2), Layer("conv", 50, 5, 2, "relu"),
                Layer("maxpool", None, 2, 2), Layer("dense", 500, activation="relu")],
        updater=("adam", 0.1, None),
    ),
    "lenet": dict(
        layers=[Layer("conv", 20, 5, 1, "identity"), Layer("maxpool", None, 2, 2),
                Layer("conv", 50, 5, 1, "identity"), Layer("maxpool", None, 2, 2),
                Layer("dense", 500, activation="relu")],
        updater=("nesterov", 0.01, 0.9),
    ),
}


class ConvClassifier(_Averaged):
    """Convolution, max-pool, convolution, max-pool, dense and softmax, in two presets."""

    def __init__(self, shape=(28, 28, 1), n_classes: int = 10, preset: str = "strided",
                 learning_rate: float | None = None, l2: float = 0.0005, init_seed: int = 123, **kw):
        super().__init__(**kw)
        spec = CONV_PRESETS[preset]
        layers = [Layer(**vars(x)) for x in spec["layers"]] + [Layer("output", n_classes, activation="softmax")]
        name, rate, momentum = spec["updater"]
        self.network = Network("conv", tuple(shape), layers, "nll", l2=l2, seed=init_seed)
        self.updater = Updater(name, learning_rate or rate, momentum)


class LstmTextClassifier(_Averaged):
    """Embedding, peephole LSTM with softsign, softmax at each document's last real token.

    Takes rows of an id, a text and a label, and builds the vocabulary (words that occur
    ``min_count`` times) and the label index from them.  Where ``n_vocab`` and ``n_classes``
    are given, it takes encoded rows instead: ``ids`` and ``label_id``.
    """

    def __init__(self, n_vocab: int | None = None, n_classes: int | None = None, embed_dim: int = 32,
                 hidden: int = 32, learning_rate: float = 0.005, l2: float = 0.0005, init_seed: int = 1234,
                 text_col: str = "text", label_col: str = "label", min_count: int = 1, **kw):
        super().__init__(**kw)
        self.columns = {"id": self.id_col, "text": text_col, "label": label_col}
        self.min_count = min_count
        self.sizes = dict(embed_dim=embed_dim, hidden=hidden, l2=l2, init_seed=init_seed)
        self.updater = Updater("adam", learning_rate)
        self.encoded = n_vocab is not None
        if self.encoded:
            self.network = self._build(n_vocab, n_classes, **self.sizes)

    @staticmethod
    def _build(n_vocab: int, n_classes: int, embed_dim: int, hidden: int, l2: float, init_seed: int) -> Network:
        layers = [Layer("embedding", embed_dim, activation="identity"),
                  Layer("lstm", hidden, activation="softsign"),
                  Layer("output", n_classes, activation="softmax")]
        return Network("lstm", (None,), layers, "mcxent", l2=l2, seed=init_seed, n_vocab=n_vocab)

    def _prepare(self, dataset):
        if self.encoded:
            return dataset.select(self.id_col, "ids", "label_id"), None
        if self.resume_from:
            coding, self.network = self.resume_from.coding, self.resume_from.network
        else:
            coding = TextCoding.learn(dataset, self.columns, self.min_count)
            self.network = self._build(coding.vocab.count() + 2, coding.labels.count(), **self.sizes)
        return coding.examples(dataset), coding
