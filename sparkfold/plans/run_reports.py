"""Reports over training logs: losses, evaluations, parameter checkpoints and run metadata.

Inputs are the tables a training service writes: ``score_log`` (loss of
every worker minibatch), ``predictions`` (scored evaluation rows),
``worker_params`` (parameter chunks sent for averaging), ``training_runs``
and ``network_specs``.  Each job takes ``(spark, tables_dir)``; the ``*_SQL``
constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import (
    accuracy,
    classification_report,
    confusion_counts,
    is_nonfinite,
    log_loss,
    weighted_finite_mean,
)
from ..operators.params import average_chunks, tensor_stats
from ..session import job_folder
from ..sources.models import save_params
from ..sources.tables import read_table, read_versioned, write_versioned

EVAL_KEYS = ["run_id", "epoch", "split"]


def predictions(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Scored rows, one per (run_id, epoch, example_id).

    Rows sharing that key are copies, so a ``where`` condition is applied
    before de-duplicating: only matching rows are shuffled, and simple
    predicates reach the Parquet scan.
    """
    rows = read_table(spark, tables_dir, "predictions")
    if where is not None:
        rows = rows.filter(where)
    return rows.dropDuplicates(["run_id", "epoch", "example_id"])


def score_log(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    """Minibatch losses, one per (run_id, epoch, worker, step); ``where`` is applied first (copies share keys)."""
    rows = read_table(spark, tables_dir, "score_log")
    if where is not None:
        rows = rows.filter(where)
    return rows.dropDuplicates(["run_id", "epoch", "worker", "step"])


def _scored():
    return F.col("label_id").isNotNull() & F.col("prediction").isNotNull()


def _test_split():
    return F.col("split") == "test"


def worker_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "worker_params").dropDuplicates(
        ["run_id", "round", "worker", "tensor", "slot", "chunk"]
    )


PRED_CTE = """preds AS (
  SELECT run_id, epoch, example_id, any_value(split) AS split, any_value(label_id) AS label_id,
         any_value(prediction) AS prediction, any_value(probs) AS probs
  FROM (SELECT DISTINCT * FROM predictions) GROUP BY run_id, epoch, example_id
)"""

LOG_CTE = """logs AS (
  SELECT run_id, epoch, worker, step, any_value(round) AS round, any_value(n) AS n,
         any_value(loss) AS loss, any_value(logged_at) AS logged_at
  FROM score_log GROUP BY run_id, epoch, worker, step
)"""

FINITE = "(loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss))"
NONFINITE = "(loss IS NOT NULL AND (isnan(loss) OR isinf(loss)))"
WMEAN = f"sum(loss * n) FILTER (WHERE {FINITE}) / sum(n) FILTER (WHERE {FINITE})"

ACC_CTE = """acc AS (
  SELECT run_id, epoch, split,
         count(*) FILTER (WHERE label_id IS NOT NULL AND prediction IS NOT NULL)::BIGINT AS n,
         count(*) FILTER (WHERE label_id IS NULL OR prediction IS NULL)::BIGINT AS n_unscored,
         avg(CASE WHEN label_id = prediction THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
           FILTER (WHERE label_id IS NOT NULL AND prediction IS NOT NULL) AS accuracy
  FROM preds GROUP BY run_id, epoch, split
  HAVING count(*) FILTER (WHERE label_id IS NOT NULL AND prediction IS NOT NULL) > 0
)"""


# --- evaluation ---------------------------------------------------------------

def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_counts(predictions(spark, tables_dir, _scored()), EVAL_KEYS)


CONFUSION_MATRIX_SQL = f"""WITH {PRED_CTE}
SELECT run_id, epoch, split, label_id, prediction, count(*)::BIGINT AS n FROM preds
WHERE label_id IS NOT NULL AND prediction IS NOT NULL
GROUP BY run_id, epoch, split, label_id, prediction"""


def accuracy_by_run_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(predictions(spark, tables_dir), EVAL_KEYS)


ACCURACY_BY_RUN_EPOCH_SQL = f"WITH {PRED_CTE}, {ACC_CTE} SELECT * FROM acc"


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(confusion_counts(predictions(spark, tables_dir, _scored()), EVAL_KEYS), EVAL_KEYS)


CLASSIFICATION_REPORT_SQL = f"""WITH {PRED_CTE}, cm AS (
  SELECT run_id, epoch, split, label_id, prediction, count(*) AS n FROM preds
  WHERE label_id IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
), classes AS (
  SELECT DISTINCT run_id, epoch, split, label_id AS cls FROM cm
  UNION SELECT DISTINCT run_id, epoch, split, prediction AS cls FROM cm
), per_class AS (
  SELECT c.run_id, c.epoch, c.split, c.cls,
         coalesce((SELECT sum(n) FROM cm WHERE cm.run_id = c.run_id AND cm.epoch = c.epoch
                   AND cm.split = c.split AND cm.label_id = c.cls), 0) AS support,
         coalesce((SELECT sum(n) FROM cm WHERE cm.run_id = c.run_id AND cm.epoch = c.epoch
                   AND cm.split = c.split AND cm.prediction = c.cls), 0) AS predicted,
         coalesce((SELECT sum(n) FROM cm WHERE cm.run_id = c.run_id AND cm.epoch = c.epoch
                   AND cm.split = c.split AND cm.label_id = c.cls AND cm.prediction = c.cls), 0) AS correct
  FROM classes c
), pr AS (
  SELECT run_id, epoch, split, cls, support,
         CASE WHEN predicted > 0 THEN correct / predicted ELSE 0.0::DOUBLE END AS precision,
         CASE WHEN support > 0 THEN correct / support ELSE 0.0::DOUBLE END AS recall
  FROM per_class
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                 ELSE 0.0::DOUBLE END AS f1 FROM pr
)
SELECT run_id, epoch, split, cls::VARCHAR AS class, support::BIGINT AS support, precision, recall, f1 FROM f
UNION ALL
SELECT run_id, epoch, split, 'macro', sum(support)::BIGINT, avg(precision), avg(recall), avg(f1)
FROM f GROUP BY run_id, epoch, split"""


def eval_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = F.col("label_id").isNotNull() & F.col("probs").isNotNull()
    return log_loss(predictions(spark, tables_dir, usable), EVAL_KEYS)


EVAL_LOG_LOSS_SQL = f"""WITH {PRED_CTE}
SELECT run_id, epoch, split, count(*)::BIGINT AS n,
       avg(-ln(greatest(probs[label_id + 1], 1e-15))) AS log_loss
FROM preds
WHERE label_id IS NOT NULL AND probs IS NOT NULL AND label_id >= 0 AND label_id < len(probs)
GROUP BY run_id, epoch, split"""


def top_confusions(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent wrong (label, prediction) pairs of each run at its last evaluated epoch."""
    last = read_table(spark, tables_dir, "predictions").groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    wrong = _scored() & (F.col("label_id") != F.col("prediction"))
    preds = predictions(spark, tables_dir, wrong)
    counts = confusion_counts(preds.join(last, ["run_id", "epoch"]), ["run_id", "epoch"])
    wrong = counts.filter(F.col("label_id") != F.col("prediction"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), "label_id", "prediction")
    return (
        wrong.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("run_id", "epoch", "rank", "label_id", "prediction", "n")
    )


TOP_CONFUSIONS_SQL = f"""WITH {PRED_CTE}, last AS (
  SELECT run_id, max(epoch) AS epoch FROM preds GROUP BY run_id
), cm AS (
  SELECT p.run_id, p.epoch, label_id, prediction, count(*)::BIGINT AS n
  FROM preds p JOIN last USING (run_id, epoch)
  WHERE label_id IS NOT NULL AND prediction IS NOT NULL AND label_id <> prediction
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label_id, prediction)::INTEGER AS rank
  FROM cm
)
SELECT run_id, epoch, rank, label_id, prediction, n FROM ranked WHERE rank <= 3"""


def _test_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(predictions(spark, tables_dir, _test_split()), ["run_id", "epoch"])


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best held-out epoch and the epoch where a patience of two would have stopped."""
    acc = _test_accuracy(spark, tables_dir).select("run_id", "epoch", "accuracy")
    w = Window.partitionBy("run_id").orderBy("epoch")
    best_before = F.max("accuracy").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = acc.withColumn("no_gain", F.coalesce(F.col("accuracy") <= best_before, F.lit(False)))
    flagged = flagged.withColumn("prev_no_gain", F.lag("no_gain").over(w))
    return flagged.groupBy("run_id").agg(
        F.min_by("epoch", F.struct(-F.col("accuracy"), F.col("epoch"))).alias("best_epoch"),
        F.max("accuracy").alias("best_accuracy"),
        F.min(F.when(F.col("no_gain") & F.col("prev_no_gain"), F.col("epoch"))).alias("stop_epoch"),
    )


EARLY_STOPPING_SQL = f"""WITH {PRED_CTE}, acc AS (
  SELECT run_id, epoch,
         avg(CASE WHEN label_id = prediction THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS accuracy
  FROM preds WHERE split = 'test' AND label_id IS NOT NULL AND prediction IS NOT NULL
  GROUP BY run_id, epoch
), flagged AS (
  SELECT *, coalesce(accuracy <= max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS no_gain
  FROM acc
), flagged2 AS (
  SELECT *, lag(no_gain) OVER (PARTITION BY run_id ORDER BY epoch) AS prev_no_gain FROM flagged
)
SELECT run_id, arg_min(epoch, struct_pack(a := -accuracy, e := epoch))::INTEGER AS best_epoch, max(accuracy) AS best_accuracy,
       min(epoch) FILTER (WHERE no_gain AND prev_no_gain)::INTEGER AS stop_epoch
FROM flagged2 GROUP BY run_id"""


# --- losses ---------------------------------------------------------------------

def _epoch_loss(logs: DataFrame) -> DataFrame:
    return logs.groupBy("run_id", "epoch").agg(weighted_finite_mean("loss", "n").alias("train_loss"))


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = score_log(spark, tables_dir)
    return logs.groupBy("run_id", "epoch", "round").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("n").cast("bigint").alias("n_examples"),
        weighted_finite_mean("loss", "n").alias("mean_loss"),
        F.count(F.when(F.col("loss").isNull(), 1)).alias("n_missing"),
        F.count(F.when(is_nonfinite(F.col("loss")), 1)).alias("n_nonfinite"),
    )


LOSS_HISTORY_SQL = f"""WITH {LOG_CTE}
SELECT run_id, epoch, round, count(*)::BIGINT AS n_steps, sum(n)::BIGINT AS n_examples,
       {WMEAN} AS mean_loss,
       count(*) FILTER (WHERE loss IS NULL)::BIGINT AS n_missing,
       count(*) FILTER (WHERE {NONFINITE})::BIGINT AS n_nonfinite
FROM logs GROUP BY run_id, epoch, round"""


def epoch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch: mean training loss beside accuracy on every evaluated split."""
    acc = accuracy(predictions(spark, tables_dir), EVAL_KEYS).select(*EVAL_KEYS, "n", "accuracy")
    loss = _epoch_loss(score_log(spark, tables_dir))
    evaluated = acc.join(loss, ["run_id", "epoch"], "left")
    unevaluated = loss.join(acc.select("run_id", "epoch"), ["run_id", "epoch"], "left_anti").select(
        "run_id",
        "epoch",
        F.lit(None).cast("string").alias("split"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("accuracy"),
        "train_loss",
    )
    return evaluated.select("run_id", "epoch", "split", "n", "accuracy", "train_loss").unionByName(unevaluated)


EPOCH_METRICS_SQL = f"""WITH {PRED_CTE}, {ACC_CTE}, {LOG_CTE}, loss AS (
  SELECT run_id, epoch, {WMEAN} AS train_loss FROM logs GROUP BY run_id, epoch
)
SELECT a.run_id, a.epoch, a.split, a.n, a.accuracy, l.train_loss
FROM acc a LEFT JOIN loss l USING (run_id, epoch)
UNION ALL
SELECT l.run_id, l.epoch, NULL, NULL, NULL, l.train_loss FROM loss l
WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE a.run_id = l.run_id AND a.epoch = l.epoch)"""


def diverged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = score_log(spark, tables_dir, is_nonfinite(F.col("loss")))
    first = F.min(F.struct("epoch", "step", "worker"))
    return bad.groupBy("run_id").agg(
        first.alias("f"), F.min("logged_at").alias("first_logged_at"), F.count(F.lit(1)).alias("n_bad")
    ).select(
        "run_id",
        F.col("f.epoch").alias("first_epoch"),
        F.col("f.step").alias("first_step"),
        F.col("f.worker").alias("first_worker"),
        "first_logged_at",
        "n_bad",
    )


DIVERGED_RUNS_SQL = f"""WITH {LOG_CTE}
SELECT run_id, min(struct_pack(epoch := epoch, step := step, worker := worker)).epoch AS first_epoch, min(struct_pack(epoch := epoch, step := step, worker := worker)).step AS first_step,
       min(struct_pack(epoch := epoch, step := step, worker := worker)).worker AS first_worker, min(logged_at) AS first_logged_at,
       count(*)::BIGINT AS n_bad
FROM logs WHERE {NONFINITE} GROUP BY run_id"""


def worker_round_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = score_log(spark, tables_dir)
    per_worker = logs.groupBy("run_id", "epoch", "round", "worker").agg(F.sum("n").alias("ex"))
    per_round = per_worker.groupBy("run_id", "epoch", "round").agg(
        F.count(F.lit(1)).cast("int").alias("active_workers"),
        F.min("ex").cast("bigint").alias("min_examples"),
        F.max("ex").cast("bigint").alias("max_examples"),
    )
    runs = read_table(spark, tables_dir, "training_runs").select("run_id", "workers")
    return per_round.join(runs, "run_id", "left").select(
        "run_id",
        "epoch",
        "round",
        "active_workers",
        (F.col("workers") - F.col("active_workers")).cast("int").alias("idle_workers"),
        "min_examples",
        "max_examples",
    )


WORKER_ROUND_BALANCE_SQL = f"""WITH {LOG_CTE}, pw AS (
  SELECT run_id, epoch, round, worker, sum(n) AS ex FROM logs GROUP BY ALL
)
SELECT pw.run_id, epoch, round, count(*)::INTEGER AS active_workers,
       (any_value(r.workers) - count(*))::INTEGER AS idle_workers,
       min(ex)::BIGINT AS min_examples, max(ex)::BIGINT AS max_examples
FROM pw LEFT JOIN training_runs r ON r.run_id = pw.run_id
GROUP BY pw.run_id, epoch, round"""


def worker_loss_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, epoch and round: how far apart the workers' mean losses are.

    A worker's loss in a round is the n-weighted mean of its finite minibatch
    losses; a wide spread points at one shard drifting before the averaged
    loss shows it.
    """
    per_worker = score_log(spark, tables_dir).groupBy("run_id", "epoch", "round", "worker").agg(
        weighted_finite_mean("loss", "n").alias("wl")
    ).filter(F.col("wl").isNotNull())
    return per_worker.groupBy("run_id", "epoch", "round").agg(
        F.count(F.lit(1)).cast("int").alias("n_workers"),
        F.min("wl").alias("min_loss"),
        F.max("wl").alias("max_loss"),
        F.stddev_pop("wl").alias("std_loss"),
    )


WORKER_LOSS_SPREAD_SQL = f"""WITH {LOG_CTE}, pw AS (
  SELECT run_id, epoch, round, worker, {WMEAN} AS wl FROM logs GROUP BY ALL
)
SELECT run_id, epoch, round, count(*)::INTEGER AS n_workers, min(wl) AS min_loss, max(wl) AS max_loss,
       stddev_pop(wl) AS std_loss
FROM pw WHERE wl IS NOT NULL GROUP BY run_id, epoch, round"""


def lr_decay_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learning rate per logged epoch under score-based decay (factor applied after a non-improving epoch)."""
    loss = _epoch_loss(score_log(spark, tables_dir)).withColumnRenamed("train_loss", "epoch_loss")
    runs = read_table(spark, tables_dir, "training_runs").select("run_id", "spec_id")
    specs = read_table(spark, tables_dir, "network_specs").select("spec_id", "learning_rate", "lr_decay_factor")
    w = Window.partitionBy("run_id").orderBy("epoch")
    p1 = F.lag("epoch_loss", 1).over(w)
    p2 = F.lag("epoch_loss", 2).over(w)
    i = F.row_number().over(w) - 1
    staged = loss.join(runs, "run_id", "left").join(specs, "spec_id", "left").select(
        "run_id", "epoch", "epoch_loss", "learning_rate", "lr_decay_factor", i.alias("i"),
        p1.alias("p1"), p2.alias("p2"),
    )
    decays = (
        (F.col("i") >= 2)
        & F.col("lr_decay_factor").isNotNull()
        & (F.col("p1").isNull() | F.col("p2").isNull() | (F.col("p1") >= F.col("p2")))
    ).cast("int")
    counted = staged.withColumn("k", F.sum(decays).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rate = F.when(
        F.col("lr_decay_factor").isNull(), F.col("learning_rate")
    ).otherwise(F.col("learning_rate") * F.pow(F.col("lr_decay_factor"), F.col("k")))
    return counted.select("run_id", "epoch", "epoch_loss", rate.alias("learning_rate"))


LR_DECAY_SCHEDULE_SQL = f"""WITH {LOG_CTE}, loss AS (
  SELECT run_id, epoch, {WMEAN} AS epoch_loss FROM logs GROUP BY run_id, epoch
), staged AS (
  SELECT l.run_id, l.epoch, l.epoch_loss, s.learning_rate, s.lr_decay_factor,
         row_number() OVER (PARTITION BY l.run_id ORDER BY l.epoch) - 1 AS i,
         lag(l.epoch_loss, 1) OVER (PARTITION BY l.run_id ORDER BY l.epoch) AS p1,
         lag(l.epoch_loss, 2) OVER (PARTITION BY l.run_id ORDER BY l.epoch) AS p2
  FROM loss l LEFT JOIN training_runs r ON r.run_id = l.run_id LEFT JOIN network_specs s ON s.spec_id = r.spec_id
), counted AS (
  SELECT *, sum(CASE WHEN i >= 2 AND lr_decay_factor IS NOT NULL AND (p1 IS NULL OR p2 IS NULL OR p1 >= p2)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM staged
)
SELECT run_id, epoch, epoch_loss,
       CASE WHEN lr_decay_factor IS NULL THEN learning_rate
            ELSE learning_rate * pow(lr_decay_factor, k) END AS learning_rate
FROM counted"""


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run: spec, status, workers, progress, last loss, best test accuracy, divergence."""
    runs = read_table(spark, tables_dir, "training_runs")
    specs = read_table(spark, tables_dir, "network_specs").select("spec_id", F.col("name").alias("spec_name"))
    logs = score_log(spark, tables_dir)
    per_run = logs.groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max(is_nonfinite(F.col("loss")).cast("int")).alias("_bad"),
    )
    last_loss = (
        _epoch_loss(logs)
        .join(per_run.select("run_id", F.col("last_epoch").alias("epoch")), ["run_id", "epoch"])
        .select("run_id", F.col("train_loss").alias("last_loss"))
    )
    best = _test_accuracy(spark, tables_dir).groupBy("run_id").agg(
        F.max("accuracy").alias("best_test_accuracy")
    )
    return (
        runs.join(specs, "spec_id", "left")
        .join(per_run, "run_id", "left")
        .join(last_loss, "run_id", "left")
        .join(best, "run_id", "left")
        .select(
            "run_id",
            "spec_name",
            "status",
            "workers",
            F.col("last_epoch").cast("int").alias("last_epoch"),
            "last_loss",
            F.coalesce(F.col("_bad") == 1, F.lit(False)).alias("diverged"),
            "best_test_accuracy",
        )
    )


RUN_SUMMARY_SQL = f"""WITH {LOG_CTE}, {PRED_CTE}, per_run AS (
  SELECT run_id, max(epoch) AS last_epoch, bool_or({NONFINITE}) AS bad FROM logs GROUP BY run_id
), eloss AS (
  SELECT run_id, epoch, {WMEAN} AS loss FROM logs GROUP BY run_id, epoch
), best AS (
  SELECT run_id, max(accuracy) AS best_test_accuracy FROM (
    SELECT run_id, epoch, avg(CASE WHEN label_id = prediction THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS accuracy
    FROM preds WHERE split = 'test' AND label_id IS NOT NULL AND prediction IS NOT NULL
    GROUP BY run_id, epoch) GROUP BY run_id
)
SELECT r.run_id, s.name AS spec_name, r.status, r.workers, p.last_epoch::INTEGER AS last_epoch,
       e.loss AS last_loss, coalesce(p.bad, false) AS diverged, b.best_test_accuracy
FROM training_runs r
LEFT JOIN network_specs s ON s.spec_id = r.spec_id
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN eloss e ON e.run_id = r.run_id AND e.epoch = p.last_epoch
LEFT JOIN best b ON b.run_id = r.run_id"""


def approx_loss_quantiles(spark: SparkSession, tables_dir: str, accuracy_: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of finite minibatch losses per run and epoch."""
    logs = score_log(spark, tables_dir, ~is_nonfinite(F.col("loss")) & F.col("loss").isNotNull())
    q = F.percentile_approx("loss", [0.5, 0.9], accuracy_)
    return logs.groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "run_id", "epoch", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# --- parameter checkpoints ---------------------------------------------------------

def average_worker_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_chunks(worker_params(spark, tables_dir))


def _params_cte(latest_round_only: bool = False) -> str:
    last = (
        "last AS (SELECT run_id, max(round) AS round FROM worker_params GROUP BY run_id), "
        if latest_round_only
        else ""
    )
    join_last = "JOIN last USING (run_id, round)" if latest_round_only else ""
    return f"""{last}wp AS (
  SELECT run_id, round, worker, tensor, slot, chunk, any_value(n) AS n, any_value("values") AS vals
  FROM worker_params GROUP BY run_id, round, worker, tensor, slot, chunk
), elems AS (
  SELECT run_id, round, worker, tensor, slot, chunk, n, unnest(vals) AS v, generate_subscripts(vals, 1) AS pos
  FROM wp {join_last} WHERE n > 0
), per_elem AS (
  SELECT run_id, round, tensor, slot, chunk, pos,
         CASE WHEN slot = 'step' THEN max(v) ELSE sum(v * n) / sum(n) END AS value,
         count(*) AS nw, sum(n) AS nsum
  FROM elems GROUP BY run_id, round, tensor, slot, chunk, pos
), averaged AS (
  SELECT run_id, round, tensor, slot, chunk, max(nw)::INTEGER AS n_workers, max(nsum)::BIGINT AS n_examples,
         list(value ORDER BY pos) AS "values"
  FROM per_elem GROUP BY run_id, round, tensor, slot, chunk
)"""


PARAMS_CTE = _params_cte()

AVERAGE_WORKER_PARAMS_SQL = f"WITH {PARAMS_CTE} SELECT * FROM averaged"


def parameter_stats(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return tensor_stats(average_chunks(worker_params(spark, tables_dir)), ["run_id", "round"], bins)


PARAMETER_STATS_SQL = f"""WITH {PARAMS_CTE}, el AS (
  SELECT run_id, round, tensor, chunk, unnest("values") AS v, generate_subscripts("values", 1) AS pos
  FROM averaged WHERE slot = 'weight'
), fin AS (SELECT *, (v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)) AS ok FROM el
), basic AS (
  SELECT run_id, round, tensor, avg(v) FILTER (WHERE ok) AS mean, stddev_pop(v) FILTER (WHERE ok) AS std,
         avg(abs(v)) FILTER (WHERE ok) AS mean_abs, count(*) FILTER (WHERE NOT ok)::BIGINT AS n_nonfinite,
         min(v) FILTER (WHERE ok) AS lo, max(v) FILTER (WHERE ok) AS hi
  FROM fin GROUP BY run_id, round, tensor
), binned AS (
  SELECT f.run_id, f.round, f.tensor,
         CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor(20 * (f.v - b.lo) / (b.hi - b.lo)), 19) END::INTEGER AS bin
  FROM fin f JOIN basic b USING (run_id, round, tensor) WHERE f.ok
), hist AS (
  SELECT run_id, round, tensor,
         list_transform(range(0, 20), lambda i: coalesce(list_count(list_filter(bins, lambda x: x = i)), 0)::BIGINT)
           AS histogram
  FROM (SELECT run_id, round, tensor, list(bin) AS bins FROM binned GROUP BY ALL)
), rounds AS (
  SELECT DISTINCT run_id, round FROM averaged
), prev AS (
  SELECT run_id, round, lag(round) OVER (PARTITION BY run_id ORDER BY round) AS prev_round FROM rounds
), upd AS (
  SELECT c.run_id, c.round, c.tensor,
         avg(abs(c.v - o.v)) FILTER (WHERE c.ok AND o.ok) AS update_mean_abs
  FROM fin c JOIN prev p ON p.run_id = c.run_id AND p.round = c.round
  JOIN fin o ON o.run_id = c.run_id AND o.round = p.prev_round AND o.tensor = c.tensor
            AND o.chunk = c.chunk AND o.pos = c.pos
  GROUP BY c.run_id, c.round, c.tensor
)
SELECT b.run_id, b.round, b.tensor, b.mean, b.std, b.mean_abs, u.update_mean_abs, b.n_nonfinite,
       coalesce(h.histogram, list_transform(range(0, 20), lambda i: 0::BIGINT)) AS histogram
FROM basic b LEFT JOIN hist h USING (run_id, round, tensor) LEFT JOIN upd u USING (run_id, round, tensor)"""


def latest_averaged(params: DataFrame) -> DataFrame:
    """Averaged chunks of each run's highest round."""
    last = params.groupBy("run_id").agg(F.max("round").alias("round"))
    return average_chunks(params.join(last, ["run_id", "round"]))


def save_load_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each run's latest averaged parameters (weights and optimizer slots) and load them back."""
    model = latest_averaged(worker_params(spark, tables_dir)).select(
        "run_id", "round", "tensor", "slot", "chunk", "values"
    )
    folder = out_dir or job_folder(spark, "models")
    write_versioned(model, f"{folder}/params", partition_by=None)
    return read_versioned(spark, f"{folder}/params").select(
        "run_id", "round", "tensor", "slot", "chunk", "values"
    )


SAVE_LOAD_MODEL_SQL = f"""WITH {_params_cte(latest_round_only=True)}
SELECT run_id, round, tensor, slot, chunk, "values" FROM averaged"""


def resume_point(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each stopped run: the last complete averaging round, its last epoch and the resuming run.

    The averaged checkpoint of that round is written for restarting.
    """
    runs = read_table(spark, tables_dir, "training_runs")
    params = worker_params(spark, tables_dir)
    stopped = runs.filter(F.col("status") == "stopped").select("run_id")
    keys = F.struct("tensor", "slot", "chunk")
    needed = params.groupBy("run_id").agg(F.count_distinct(keys).alias("k_all"))
    sent = (
        params.filter(F.col("n") > 0)
        .groupBy("run_id", "round")
        .agg(F.count_distinct(keys).alias("k_round"))
    )
    complete = sent.join(needed, "run_id").filter(F.col("k_round") == F.col("k_all"))
    resume = complete.groupBy("run_id").agg(F.max("round").cast("int").alias("resume_round"))
    last_epoch = read_table(spark, tables_dir, "score_log").groupBy("run_id").agg(
        F.max("epoch").cast("int").alias("last_epoch")
    )
    resumed = runs.filter(F.col("resumed_from").isNotNull()).groupBy(
        F.col("resumed_from").alias("run_id")
    ).agg(F.min("run_id").alias("resumed_by"))
    result = (
        stopped.join(resume, "run_id", "left")
        .join(last_epoch, "run_id", "left")
        .join(resumed, "run_id", "left")
        .select("run_id", "resume_round", "last_epoch", "resumed_by")
    )
    chosen = result.filter(F.col("resume_round").isNotNull()).select(
        "run_id", F.col("resume_round").alias("round")
    )
    checkpoint = average_chunks(params.join(chosen, ["run_id", "round"]))
    folder = out_dir or job_folder(spark, "resume")
    save_params(checkpoint, folder, {"kind": "resume_checkpoint"})
    return result


RESUME_POINT_SQL = """WITH wp AS (
  SELECT DISTINCT run_id, round, worker, tensor, slot, chunk, n FROM worker_params
), need AS (
  SELECT run_id, count(DISTINCT (tensor, slot, chunk)) AS k_all FROM wp GROUP BY run_id
), sent AS (
  SELECT run_id, round, count(DISTINCT (tensor, slot, chunk)) AS k_round FROM wp WHERE n > 0 GROUP BY ALL
), res AS (
  SELECT s.run_id, max(s.round)::INTEGER AS resume_round FROM sent s JOIN need n USING (run_id)
  WHERE s.k_round = n.k_all GROUP BY s.run_id
)
SELECT r.run_id, res.resume_round,
       (SELECT max(epoch) FROM score_log l WHERE l.run_id = r.run_id)::INTEGER AS last_epoch,
       (SELECT min(x.run_id) FROM training_runs x WHERE x.resumed_from = r.run_id) AS resumed_by
FROM training_runs r LEFT JOIN res ON res.run_id = r.run_id
WHERE r.status = 'stopped'"""
