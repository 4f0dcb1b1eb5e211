"""Training-log reports against their SQL statements."""

import os

import pytest

from sparkfold.plans import run_reports as rr

from .conftest import data_root
from .oracle import assert_same

CASES = [
    (rr.confusion_matrix, rr.CONFUSION_MATRIX_SQL),
    (rr.accuracy_by_run_epoch, rr.ACCURACY_BY_RUN_EPOCH_SQL),
    (rr.classification_report_job, rr.CLASSIFICATION_REPORT_SQL),
    (rr.eval_log_loss, rr.EVAL_LOG_LOSS_SQL),
    (rr.top_confusions, rr.TOP_CONFUSIONS_SQL),
    (rr.early_stopping, rr.EARLY_STOPPING_SQL),
    (rr.loss_history, rr.LOSS_HISTORY_SQL),
    (rr.epoch_metrics, rr.EPOCH_METRICS_SQL),
    (rr.diverged_runs, rr.DIVERGED_RUNS_SQL),
    (rr.worker_round_balance, rr.WORKER_ROUND_BALANCE_SQL),
    (rr.worker_loss_spread, rr.WORKER_LOSS_SPREAD_SQL),
    (rr.lr_decay_schedule, rr.LR_DECAY_SCHEDULE_SQL),
    (rr.run_summary, rr.RUN_SUMMARY_SQL),
    (rr.average_worker_params, rr.AVERAGE_WORKER_PARAMS_SQL),
    (rr.parameter_stats, rr.PARAMETER_STATS_SQL),
    (rr.save_load_model, rr.SAVE_LOAD_MODEL_SQL),
    (rr.resume_point, rr.RESUME_POINT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
