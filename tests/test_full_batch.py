"""Distributed full-batch training: sums over many tasks, saves, resumption and damaged saves."""

import numpy as np
import pyarrow as pa
import pytest
from shardfit.operators import mlp
from shardfit.operators import mlp_kernels as K
from shardfit.plans import digits


def _rows(spark, n=240):
    draw = np.random.default_rng(3)
    x, y = draw.random((n, 6)), draw.integers(0, 3, n)
    frame = spark.createDataFrame([(int(b), a.tolist()) for a, b in zip(x, y)], "label int, features array<double>")
    return x, y, frame.repartition(20).persist()


def _plain(x, y, p, steps):
    p = {k: a.copy() for k, a in p.items()}
    m, v, losses = K.zeros_like(p), K.zeros_like(p), []
    for t in range(1, steps + 1):
        loss, g = K.loss_and_gradient(x, y, p)
        K.adam_step(p, m, v, g, t, 0.01)
        losses.append(loss)
    return p, m, v, losses


def _images(spark, folder):
    rows = digits.digits.holdout_split(spark.read.parquet(f"{folder}/digit_images.parquet")).orderBy("image_id").collect()
    parts = {}
    for split in ("train", "validation"):
        own = [r for r in rows if r.split == split]
        parts[split] = np.array([np.frombuffer(r.pixels, np.uint8) for r in own]) / 255.0, np.array([r.label for r in own])
    return parts


def test_digit_full_batch_fit_equals_a_plain_loop(spark, small):
    parts = _images(spark, small)
    start = digits.wave_start(784, 100, 10)
    assert start["hid_w"][1, 2] == pytest.approx(np.sin(102.0**2) / 20) and start["sm_w"][3, 4] == pytest.approx(np.sin(34.0**2) / 7)
    p, _, _, _ = _plain(*parts["train"], start, 3)
    got = {r.split: r for r in digits.digit_full_batch_fit(spark, small, steps=3).collect()}
    assert set(got) == set(parts)
    for split, (x, y) in parts.items():
        assert (got[split].n, got[split].step) == (len(y), 3)
        assert got[split].cross_entropy == pytest.approx(K.loss_and_gradient(x, y, p)[0], rel=1e-9)


def test_resumed_classifier_ends_like_an_unbroken_one(spark, small):
    rows = digits.mlp_checkpoint_resume_check(spark, small, steps=4, stop=2)
    assert rows.columns == ["tensor", "i", "j", "step", "value", "m", "v", "same"]
    p, m, v = mlp.load_state(spark.read.parquet(f"{small}/mlp_params.parquet"), digits.SMALL_RUN, 0)
    x, y = _images(spark, small)["train"]
    want, _, _, _ = _plain(x, y, p, 4)
    got = rows.collect()
    assert len(got) == sum(a.size for a in p.values()) and all(r.same and r.step == 4 for r in got)
    assert all(abs(r.value - want[r.tensor].reshape(-1, want[r.tensor].shape[-1])[r.i, r.j]) < 1e-9 for r in got)


def test_settings_search_equals_plain_loops(spark, small):
    rows = digits.digits.holdout_split(spark.read.parquet(f"{small}/digit_images.parquet")).orderBy("image_id").collect()
    x, y = np.array([np.frombuffer(r.pixels, np.uint8) for r in rows]) / 255.0, np.array([r.label for r in rows])
    fold, want = np.arange(len(y)) % 3, {}
    for width in (5, 8):
        for rate in (0.01, 0.1):
            loss = 0.0
            for f in range(3):
                p = digits.wave_start(784, width, 10)
                m, v = K.zeros_like(p), K.zeros_like(p)
                for t in (1, 2, 3):
                    K.adam_step(p, m, v, K.loss_and_gradient(x[fold != f], y[fold != f], p)[1], t, rate)
                loss += K.loss_and_gradient(x[fold == f], y[fold == f], p)[0]
            want[width, rate] = loss
    got = digits.digit_settings_search(spark, small, widths=(5, 8), rates=(0.01, 0.1), steps=3).collect()
    assert {(r.hidden_units, r.learning_rate): r.cross_entropy for r in got} == pytest.approx(want, rel=1e-9)
    assert [(r.hidden_units, r.learning_rate) for r in got if r.best] == [min(want, key=want.get)] and {r.n for r in got} == {len(y)}
