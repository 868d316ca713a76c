import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfit.operators import mlp
from shardfit.operators import mlp_kernels as K


def _tiny():
    p = {
        "hid_w": np.array([[0.5, -0.5], [0.25, 0.5]]), "hid_b": np.zeros(2),
        "sm_w": np.array([[1.0, -1.0], [0.5, 0.25]]), "sm_b": np.zeros(2),
    }
    x = np.array([[1.0, 2.0], [-1.0, 0.5]])
    return p, x, np.array([0, 1])


def test_tiny_network_by_hand():
    p, x, y = _tiny()
    h, probs = K.forward(x, p)
    assert np.allclose(h, [[1, 0.5], [0, 0.75]])
    assert np.allclose(probs, [[0.893309, 0.106691], [0.546738, 0.453262]], atol=1e-6)
    loss, g = K.loss_and_gradient(x, y, p)
    assert loss == pytest.approx(0.904108, abs=1e-6)
    assert np.allclose(g["hid_w"], [[-0.213381, -0.163357], [-0.426762, 0.014997]], atol=1e-6)
    assert np.allclose(g["hid_b"], [-0.213381, 0.110012], atol=1e-6)
    assert np.allclose(g["sm_w"], [[-0.106691, 0.106691], [0.356708, -0.356708]], atol=1e-6)
    assert np.allclose(g["sm_b"], [0.440048, -0.440048], atol=1e-6)
    m, v = K.zeros_like(p), K.zeros_like(p)
    K.adam_step(p, m, v, g, 1, 0.01)
    assert np.allclose(p["hid_w"], [[0.51, -0.49], [0.26, 0.49]], atol=1e-6)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    p = K.init_params(6, 5, 4, seed=1)
    x = rng.random((20, 6))
    y = rng.integers(0, 4, 20)
    _, g = K.loss_and_gradient(x, y, p)
    eps = 1e-6
    for name in K.TENSORS:
        flat = p[name].ravel()
        for idx in range(0, flat.size, 3):
            old = flat[idx]
            flat[idx] = old + eps
            up, _ = K.loss_and_gradient(x, y, p)
            flat[idx] = old - eps
            down, _ = K.loss_and_gradient(x, y, p)
            flat[idx] = old
            assert g[name].ravel()[idx] == pytest.approx((up - down) / (2 * eps), abs=1e-5)


def test_saturated_row_is_capped_and_gives_no_gradient():
    p = {"hid_w": np.eye(2) * 100, "hid_b": np.zeros(2), "sm_w": np.array([[100.0, -100.0], [0.0, 0.0]]),
         "sm_b": np.zeros(2)}
    x = np.array([[1.0, 0.0]])
    loss, g = K.loss_and_gradient(x, np.array([1]), p)
    assert loss == pytest.approx(23.025851, abs=1e-6)
    assert all(np.all(g[k] == 0) for k in K.TENSORS)


def _features_df(spark, x, y):
    rows = [(i, int(lab), [float(v) for v in row]) for i, (row, lab) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "image_id long, label int, features array<double>")


def test_spark_gradient_and_scores_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.random((300, 8))
    y = rng.integers(0, 3, 300)
    p = K.init_params(8, 6, 3, seed=2)
    df = _features_df(spark, x, y).repartition(4)
    loss, n, g = mlp.gradient_sums(df.select("label", "features"), p)
    want_loss, want = K.loss_and_gradient(x, y, p)
    assert n == 300 and loss == pytest.approx(want_loss, rel=1e-12)
    for k in K.TENSORS:
        assert np.allclose(g[k], want[k], atol=1e-12)
    table = {(r["tensor"], r["i"], r["j"]): r["grad"] for r in mlp.gradient_table(df, p).collect()}
    assert table[("hid_w", 7, 5)] == pytest.approx(want["hid_w"][7, 5], abs=1e-12)
    assert table[("sm_b", 0, 2)] == pytest.approx(want["sm_b"][2], abs=1e-12)
    probs = {r["image_id"]: r["probs"] for r in mlp.score(df, p, "probs").collect()}
    assert np.allclose(probs[17], K.forward(x[17:18], p)[1][0])


def test_state_round_trip(spark):
    p = K.init_params(5, 4, 3, seed=9)
    m = {k: a * 0.5 for k, a in p.items()}
    v = {k: a * a for k, a in p.items()}
    frame = mlp.state_frame(spark, p, m, v)
    got = mlp.state_from_pandas(frame.toPandas())
    for want, have in zip((p, m, v), got):
        for k in K.TENSORS:
            assert np.array_equal(want[k], have[k])


def _pixel_feed(spark, steps, workers=1, seed=0):
    rng = np.random.default_rng(seed)
    rows, ref = [], []
    for t in range(steps):
        for w in range(workers):
            px = rng.integers(0, 256, (4, 784), dtype=np.uint8)
            lab = rng.integers(0, 10, 4)
            ref.append((t, w, px, lab))
            rows += [(t, w, int(lab[i]), bytearray(px[i].tobytes())) for i in range(4)]
    df = spark.createDataFrame(rows, "step long, worker int, label int, pixels binary")
    return df, ref


def test_segments_match_sequential_adam(spark, scratch):
    df, ref = _pixel_feed(spark, 25)
    p0 = K.init_params(784, 8, 10, seed=3)
    p, m, v, updates = mlp.train_segments(
        spark, df, p0, K.zeros_like(p0), K.zeros_like(p0), 0.01, scratch, segment_steps=7,
        first_t=1, first_step=0)
    q, qm, qv = ({k: a.copy() for k, a in p0.items()}, K.zeros_like(p0), K.zeros_like(p0))
    for t, _, px, lab in ref:
        _, g = K.loss_and_gradient(px / 255.0, lab, q)
        K.adam_step(q, qm, qv, g, t + 1, 0.01)
    assert updates == 25
    for k in K.TENSORS:
        assert np.allclose(p[k], q[k], atol=1e-12) and np.allclose(v[k], qv[k], atol=1e-15)


def test_async_segments_use_stale_reads(spark, scratch):
    df, ref = _pixel_feed(spark, 6, workers=2)
    p0 = K.init_params(784, 8, 10, seed=4)
    p, _, _, updates = mlp.train_segments(
        spark, df, p0, K.zeros_like(p0), K.zeros_like(p0), 0.01, scratch, segment_steps=4,
        mode="async", first_t=1, first_step=0)
    q, qm, qv = ({k: a.copy() for k, a in p0.items()}, K.zeros_like(p0), K.zeros_like(p0))
    t = 1
    for tick in range(6):
        snap = {k: a.copy() for k, a in q.items()}
        grads = [K.loss_and_gradient(px / 255.0, lab, snap)[1] for s, _, px, lab in ref if s == tick]
        for g in grads:
            K.adam_step(q, qm, qv, g, t, 0.01)
            t += 1
    assert updates == 12
    for k in K.TENSORS:
        assert np.allclose(p[k], q[k], atol=1e-12)


def test_save_and_load_classifier(spark, scratch):
    p = K.init_params(6, 3, 2, seed=8)
    m = {k: a + 1 for k, a in p.items()}
    v = {k: a * 0 + 2 for k, a in p.items()}
    path = f"{scratch}/saves"
    mlp.save_classifier(spark, path, 7, 10, p, m, v)
    mlp.save_classifier(spark, path, 7, 20, m, p, v)
    step, q, qm, _ = mlp.load_classifier(spark, path, 7)
    assert step == 20 and np.array_equal(q["hid_w"], m["hid_w"]) and np.array_equal(qm["sm_b"], p["sm_b"])


def test_unflatten_copies_and_adam_matches_formula():
    p = K.init_params(6, 5, 4, seed=2)
    vec = K.flatten(p)
    kept = vec.copy()
    q = K.unflatten(vec, p)
    assert not any(np.shares_memory(q[k], vec) for k in K.TENSORS)
    rng = np.random.default_rng(5)
    g = {k: rng.normal(size=a.shape) for k, a in q.items()}
    m = {k: rng.normal(size=a.shape) for k, a in q.items()}
    v = {k: rng.random(size=a.shape) for k, a in q.items()}
    want = {}
    alpha = 0.01 * np.sqrt(1 - 0.999 ** 3) / (1 - 0.9 ** 3)
    for k in K.TENSORS:
        mk = 0.9 * m[k] + 0.1 * g[k]
        vk = 0.999 * v[k] + 0.001 * g[k] * g[k]
        want[k] = (q[k] - alpha * mk / (np.sqrt(vk) + 1e-8), mk, vk)
    K.adam_step(q, m, v, g, 3, 0.01)
    assert np.array_equal(vec, kept)
    for k in K.TENSORS:
        assert np.array_equal(q[k], want[k][0])
        assert np.array_equal(m[k], want[k][1]) and np.array_equal(v[k], want[k][2])


def test_saves_are_evaluated_in_chunks(spark):
    draw = np.random.default_rng(6)
    x, y = draw.random((50, 8)), draw.integers(0, 3, 50)
    rows = _features_df(spark, x, y).withColumn("split", F.when(F.col("image_id") < 10, "test"))
    saves, states = None, {(run, step): K.init_params(8, 4, 3, seed=run + step) for run in (1, 2) for step in (0, 5)}
    for (run, step), p in states.items():
        frame = mlp.state_frame(spark, p).select(F.lit(run).cast("long").alias("run_id"), F.lit(step).cast("long").alias("step"), "*")
        saves = frame if saves is None else saves.unionByName(frame)
    for limit in (60, 120, 10_000):  # one save, two saves and all of them at a time
        got = {(r.run_id, r.step, r.split): (r.n, r.cross_entropy) for r in mlp.evaluate_saves(rows, saves, limit=limit).collect()}
        assert len(got) == 8
        for key, p in states.items():
            assert got[(*key, "test")] == (10, pytest.approx(K.loss_and_gradient(x[:10], y[:10], p)[0]))
            assert got[(*key, None)] == (40, pytest.approx(K.loss_and_gradient(x[10:], y[10:], p)[0]))
    with pytest.raises(ValueError):
        mlp.evaluate_saves(rows, saves, limit=40)


@pytest.mark.parametrize("workers", [2, 11])
def test_two_data_parallel_rounds_equal_a_plain_loop(spark, scratch, workers):
    df, ref = _pixel_feed(spark, 6, workers=workers)
    mlp.store_rounds(df, f"{scratch}/feed", 3)
    weights = {w: 4 + w for w in range(workers)}
    p0 = K.init_params(784, 8, 10, seed=5)
    got = want = (p0, K.zeros_like(p0), K.zeros_like(p0))
    for r in range(2):
        got = mlp.local_round(spark, f"{scratch}/feed", r, got, 0.01, 3 * r + 1, weights)
        total = [K.zeros_like(p0) for _ in range(3)]
        for w, weight in weights.items():
            own = [{k: a.copy() for k, a in part.items()} for part in want]
            for t, _, px, lab in (b for b in ref if b[1] == w and b[0] // 3 == r):
                K.adam_step(*own, K.loss_and_gradient(px / 255.0, lab, own[0])[1], t + 1, 0.01)
            for sums, part in zip(total, own):
                for k in K.TENSORS:
                    sums[k] += part[k] * weight / sum(weights.values())
        want = total
    for a, b in zip(got, want):
        assert all(np.allclose(a[k], b[k], atol=1e-12) for k in K.TENSORS)
    with pytest.raises(RuntimeError):
        mlp.local_round(spark, f"{scratch}/feed", 0, got, 0.01, 1, weights | {workers: 1})
