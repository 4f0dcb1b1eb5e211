"""One-pass sketches stay within their stated error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from sparkfold.plans import run_reports as rr
from sparkfold.plans import text_jobs as tj

from .conftest import data_root

TABLES = "sf0.01"


def _tables():
    return os.path.join(data_root(), TABLES)


def test_top_words_within_bounds(spark):
    exact = {r.token: r.n for r in tj.word_counts_job(spark, _tables()).collect()}
    total = sum(exact.values())
    k, e = 100, 0.001
    got = {r.token: r.n_est for r in tj.approx_top_words(spark, _tables(), k, e).collect()}
    assert 1 <= len(got) <= k
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for token, n_est in got.items():
        assert abs(n_est - exact[token]) <= e * total
        assert exact[token] >= kth - 2 * e * total
    for token, n in exact.items():
        if n > kth + 2 * e * total:
            assert token in got


def test_distinct_words_within_five_percent(spark):
    docs = tj.tokenized(spark, _tables())
    exact = {
        r.label: r.d
        for r in docs.select("label", F.explode_outer("tokens").alias("t"))
        .groupBy("label")
        .agg(F.count_distinct("t").alias("d"))
        .collect()
    }
    for r in tj.approx_distinct_words(spark, _tables()).collect():
        assert abs(r.distinct_est - exact[r.label]) <= 0.05 * exact[r.label]


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = max(math.ceil(q * n), 1)
    slack = max(math.ceil(0.01 * n), 1)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, (got, q)
    assert any(abs(r - target) <= slack for r in ranks), (got, q)


def test_length_quantiles_rank_error(spark):
    docs = tj.tokenized(spark, _tables()).select("label", F.size("tokens").alias("k")).collect()
    by_label = {}
    for r in docs:
        by_label.setdefault(r.label, []).append(r.k)
    for r in tj.approx_length_quantiles(spark, _tables()).collect():
        vals = by_label[r.label]
        assert r.n_docs == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _rank_ok(vals, got, q)


def test_loss_quantiles_rank_error(spark):
    logs = rr.score_log(spark, _tables()).collect()
    groups = {}
    for r in logs:
        if r.loss is not None and math.isfinite(r.loss):
            groups.setdefault((r.run_id, r.epoch), []).append(r.loss)
    result = rr.approx_loss_quantiles(spark, _tables()).collect()
    assert len(result) == len(groups)
    for r in result:
        vals = groups[(r.run_id, r.epoch)]
        assert r.n == len(vals)
        _rank_ok(vals, r.p50, 0.5)
        _rank_ok(vals, r.p90, 0.9)
