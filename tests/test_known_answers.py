"""Jobs with answers known in advance, or checkable by a brute-force NumPy run."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from shardfit.operators import mlp_kernels as K
from shardfit.plans import digits, events, regression, streams


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("sf,weight,bias", [("sf0.001", 0.669280, 1.205603), ("sf0.01", 0.669122, 1.205686),
                                            ("sf0.1", 0.669645, 1.205435)])
def test_lineitem_fit(spark, data_root, sf, weight, bias):
    row = events.lineitem_linear_fit(spark, os.path.join(data_root, sf)).collect()[0]
    assert tuple(row) == (100, weight, bias)


def test_event_regressions(spark, mid):
    assert tuple(events.events_two_shard_fit(spark, mid).collect()[0]) == (300, 0.681786, 1.198388)
    assert tuple(events.events_minibatch_fit(spark, mid).collect()[0]) == (300, 0.680996, 1.198095)
    rounds = {r["round"]: (r["step"], r["weight"], r["bias"]) for r in events.events_data_parallel_fit(spark, mid).collect()}
    assert rounds[2] == (300, 0.681087, 1.198986)
    g = events.events_gradient_check(spark, mid).collect()[0]
    assert (g["mse"], g["grad_w"], g["grad_b"]) == (0.092218, -0.373500, -0.577620)
    assert tuple(streams.events_online_fit(spark, mid).collect()[0]) == (100, 0.681900, 1.197555)


def test_embeddings_classifier(spark, mid):
    got = {r["split"]: (r["n"], r["step"], round(r["cross_entropy"], 6))
           for r in digits.embeddings_mlp_fit(spark, mid).collect()}
    assert got == {"train": (450, 100, 32.663948), "validation": (50, 100, 33.130750)}


def test_async_fit_near_least_squares(spark, mid):
    row = regression.fit_linear_async(spark, mid).collect()[0]
    exact = {r["series_id"]: r for r in regression.linear_least_squares(spark, mid).collect()}[regression.MAIN_SERIES]
    assert 30000 <= row["step"] <= 30001
    assert abs(row["weight"] - exact["slope"]) < 0.01 and abs(row["bias"] - exact["intercept"]) < 0.01


def _training_images(folder):
    t = pq.read_table(os.path.join(folder, "digit_images.parquet")).to_pandas()
    t = t.drop_duplicates("image_id")
    ok = (t.height == 28) & (t.width == 28) & (t.pixels.map(len) == 784) & t.label.between(0, 9)
    split = t.split.str.strip().str.lower()
    t = t[ok & ~(split == "test")].sort_values("image_id").reset_index(drop=True)
    n = len(t)
    v = 5000 if n >= 60000 else n // 12
    t = t.iloc[v:]
    x = np.stack([np.frombuffer(p, dtype=np.uint8) for p in t.pixels]).astype(np.float64) / 255.0
    return x, t.label.to_numpy().astype(np.int64)


def _state(folder, run_id, step):
    from shardfit.operators.mlp import state_from_pandas

    t = pq.read_table(os.path.join(folder, "mlp_params.parquet")).to_pandas()
    t = t[(t.run_id == run_id) & (t.step == step)].drop_duplicates(["tensor", "i", "j"])
    return state_from_pandas(t)


def test_one_adam_step_matches_numpy(spark, mid):
    x, y = _training_images(mid)
    p, m, v = _state(mid, 9000007, 0)
    _, g = K.loss_and_gradient(x, y, p)
    K.adam_step(p, m, v, g, 1, 0.01)
    got = digits.mlp_adam_step(spark, mid).collect()
    assert len(got) == sum(a.size for a in p.values())
    for r in got[::97]:
        want = p[r["tensor"]][r["j"]] if r["tensor"].endswith("_b") else p[r["tensor"]][r["i"], r["j"]]
        assert r["value"] == pytest.approx(want, abs=1e-12)
        mw = m[r["tensor"]][r["j"]] if r["tensor"].endswith("_b") else m[r["tensor"]][r["i"], r["j"]]
        assert r["m"] == pytest.approx(mw, abs=1e-12)


def test_resumed_classifier_matches_numpy(spark, mid):
    x, y = _training_images(mid)
    p, m, v = _state(mid, 9000007, 2000)
    nb = len(y) // 100
    for t in range(2001, 10001):
        k = (t - 1) % nb
        _, g = K.loss_and_gradient(x[100 * k: 100 * k + 100], y[100 * k: 100 * k + 100], p)
        K.adam_step(p, m, v, g, t, 0.01)
    got = digits.resume_mlp_fit(spark, mid).collect()
    assert {r["step"] for r in got} == {10000} and {r["run_id"] for r in got} == {9000007}
    for r in got[::53]:
        want = p[r["tensor"]][r["j"]] if r["tensor"].endswith("_b") else p[r["tensor"]][r["i"], r["j"]]
        assert r["value"] == pytest.approx(want, abs=1e-6)
