"""Runs on generated examples, against a plain loop over the same rows."""

import hashlib

import pytest

from shardfit.plans import regression
from shardfit.sources import synthetic


def _plain(run_id, rate, size, steps):
    xs = [int(hashlib.md5(f"{run_id}:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in range(size * steps)]
    w = b = 0.0
    for t in range(steps):
        own = xs[size * t : size * (t + 1)]
        gaps = [w * x + b - (0.68 * x + 1.2) for x in own]
        w, b = w - 2 * rate * sum(e * x for e, x in zip(gaps, own)) / size, b - 2 * rate * sum(gaps) / size
    return size * steps, steps, sum(xs) / len(xs), w, b


def test_generated_runs_equal_a_plain_loop(spark, scratch, monkeypatch):
    monkeypatch.setattr(synthetic, "CHUNK", 700)  # several chunks per run, also within a step
    # made-up settings: valid runs, then one of each kind that is left out
    runs = [(9000002, " Linear", 0.1, None, 100), (5, "linear", 0.3, 7, 40), (6, "linear", 0.05, 1500, 2), (7, "linear", 900.0, 10, 400),
            (8, "mlp", 0.1, 10, 10), (9, "linear", 0.0, 10, 10), (10, "linear", 0.1, 0, 10), (11, "linear", 0.1, 10, 0), (12, "linear", float("nan"), 10, 10)]
    rows = [(*r, None, 2, None) for r in runs]
    schema = "run_id long, kind string, learning_rate double, batch_size int, train_steps long, hidden_units int, workers int, resumed_from long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/train_runs.parquet")
    got = {r.run_id: r for r in regression.uniform_source_fit(spark, scratch).collect()}
    assert set(got) == {9000002, 5, 6, 7}
    for run_id, _, rate, size, steps in runs[:3]:
        assert tuple(got[run_id])[1:] == pytest.approx(_plain(run_id, rate, size or 100, steps), rel=1e-9)
    assert (round(got[9000002].weight, 6), round(got[9000002].bias, 6)) == (0.670387, 1.205272)
    assert (got[7].weight, got[7].bias, got[7].rows) == (None, None, 4000)
