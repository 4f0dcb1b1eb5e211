"""Vector training jobs: exact replay of local SGD, resuming, learning and fixed-weight scoring."""

import math
import os

import numpy as np

from sparkfold.plans import vector_jobs as vj

from .conftest import data_root
from .oracle import assert_same
from .test_training import _brute_force


def _tables(name="sf0.01"):
    return os.path.join(data_root(), name)


def _examples(spark, tables):
    rows = vj.vector_examples(spark, tables).orderBy("id").collect()
    ids = [r.id for r in rows]
    x = np.array([r.features for r in rows], dtype=np.float64)
    y = np.array([r.target[0] for r in rows])
    return ids, x, y


def test_linear_rounds_match_replay(spark):
    tables = _tables()
    got = [r.weights for r in vj.fit_averaged_linear(spark, tables).orderBy("round").collect()]
    ids, x, y = _examples(spark, tables)
    want = _brute_force(ids, x, y, 2, 32, 5, 12345, 1, 0.01)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        np.testing.assert_allclose(g, w, rtol=1e-9, atol=1e-12)


def test_resume_equals_uninterrupted(spark):
    tables = _tables()
    got = [r.weights for r in vj.resume_training(spark, tables).orderBy("round").collect()]
    ids, x, y = _examples(spark, tables)
    history = _brute_force(ids, x, y, 2, 32, 5, 12345, 2, 0.01)
    first_epoch = len(vj.fit_averaged_linear(spark, tables).collect())
    want = history[first_epoch:]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        np.testing.assert_allclose(g, w, rtol=1e-9, atol=1e-12)


def test_score_dense_fixed_matches_sql(spark):
    for name in ("sf0.01", "odd"):
        assert_same(vj.score_dense_fixed(spark, _tables(name)), _tables(name), vj.SCORE_DENSE_FIXED_SQL)


def test_holdout_error_beats_constant_baseline(spark):
    rows = vj.vector_holdout_eval(spark, _tables()).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [0, 1, 2, 3, 4]
    assert rows[-1].mse < rows[-1].baseline_mse


def test_regression_job_fits_training_rows(spark):
    tables = _tables()
    preds = {r.id: r.prediction for r in vj.vector_regression_job(spark, tables).collect()}
    ids, x, y = _examples(spark, tables)
    fitted = np.array([preds[i] for i in ids])
    assert all(math.isfinite(p) for p in preds.values())
    assert ((fitted - y) ** 2).mean() < y.var()
