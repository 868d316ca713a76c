import numpy as np
import pytest
from pyspark.sql import functions as F

from shardfit.operators import batching, linear, training_linear


def _grid(spark, slope=0.68, intercept=1.2):
    rows = [(i, i / 100, slope * (i / 100) + intercept) for i in range(100)]
    return spark.createDataFrame(rows, "point_id long, x double, y double")


@pytest.mark.parametrize(
    "slope,intercept,steps,weight,bias",
    [(0.68, 1.2, 1, 0.163455600, 0.307320000), (0.68, 1.2, 100, 0.670901230, 1.204822196),
     (0.1, 0.3, 100, 0.112194026, 0.293537370), (0.68, 1.2, 30000, 0.68, 1.2)],
)
def test_full_batch_descent_on_grid(spark, slope, intercept, steps, weight, bias):
    m = linear.moments(_grid(spark, slope, intercept)).collect()[0].asDict()
    w, b = linear.scalar_descent(m, 0.1, steps)
    assert abs(w - weight) < 1e-8 and abs(b - bias) < 1e-8
    per_group = linear.full_batch_descent(
        linear.moments(_grid(spark, slope, intercept).withColumn("g", F.lit(1)), ["g"]), ["g"], 0.1, steps
    ).collect()[0]
    assert abs(per_group["weight"] - w) < 1e-12 and abs(per_group["bias"] - b) < 1e-12


def test_least_squares_degenerate(spark):
    df = spark.createDataFrame([(1, 0.5, 1.0), (1, 0.5, 2.0), (2, 0.3, 1.0)], "g int, x double, y double")
    rows = {r["g"]: r for r in linear.least_squares(df, ["g"]).collect()}
    assert rows[1]["slope"] is None and rows[2]["slope"] is None


def test_gradient_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.random(500)
    y = 0.68 * x + 1.2 + rng.normal(0, 0.1, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    g = linear.gradient(df, 0.5, 1.0).collect()[0]
    e = 0.5 * x + 1.0 - y
    assert abs(g["loss"] - np.mean(e * e)) < 1e-12
    assert abs(g["grad_w"] - 2 * np.mean(e * x)) < 1e-12
    assert abs(g["grad_b"] - 2 * np.mean(e)) < 1e-12


def _noisy_points(spark, n, parts=3):
    rng = np.random.default_rng(7)
    ids = np.sort(rng.choice(10 * n, n, replace=False))
    x = rng.random(n)
    y = 0.68 * x + 1.2 + rng.normal(0, 0.3, n)
    rows = [(int(i), float(a), float(b)) for i, a, b in zip(ids, x, y)]
    return spark.createDataFrame(rows, "point_id long, x double, y double").repartition(parts), (ids, x, y)


def _numpy_layout(ids, x, y, shards=2, size=100):
    order = np.argsort(ids)
    x, y = x[order], y[order]
    n = len(x)
    shard = (np.arange(n) * shards) // n
    out = {}
    for s in range(shards):
        xs, ys = x[shard == s], y[shard == s]
        nb = len(xs) // size
        if nb:
            out[s] = (xs[: nb * size].reshape(nb, size), ys[: nb * size].reshape(nb, size))
    return out


def _row_step(w, b, bx, by, lr=0.1):
    e = w * bx + b - by
    return w - lr * 2 * np.mean(e * bx), b - lr * 2 * np.mean(e)


def test_sync_minibatch_matches_rowwise_loop(spark):
    df, (ids, x, y) = _noisy_points(spark, 2350)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 2, 100))
    w, b, loss = training_linear.fit_sync(spark, moments, 0.1, 1500, block=256)
    layout = _numpy_layout(ids, x, y)
    shards = sorted(layout)
    ww = bb = 0.0
    for t in range(1500):
        X, Y = layout[shards[t % len(shards)]]
        k = (t // len(shards)) % len(X)
        last_e = ww * X[k] + bb - Y[k]
        ww, bb = _row_step(ww, bb, X[k], Y[k])
    assert abs(w - ww) < 1e-10 and abs(b - bb) < 1e-10
    assert abs(loss - np.mean(last_e * last_e)) < 1e-10


def test_trainer_advances_through_batches(spark):
    # each batch has its own noise, so cycling differs from re-using the first batch
    df, (ids, x, y) = _noisy_points(spark, 1000)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 1, 100))
    w, b, _ = training_linear.fit_sync(spark, moments, 0.1, 300)
    X, Y = _numpy_layout(ids, x, y, shards=1)[0]
    w1 = b1 = 0.0
    for _ in range(300):
        w1, b1 = _row_step(w1, b1, X[0], Y[0])
    assert abs(w - w1) > 1e-4


def test_resume_equals_unbroken_run(spark):
    df, _ = _noisy_points(spark, 1200)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 2, 100)).persist()
    w, b, _ = training_linear.fit_sync(spark, moments, 0.1, 900)
    wk, bk, _ = training_linear.fit_sync(spark, moments, 0.1, 317)
    w2, b2, _ = training_linear.fit_sync(spark, moments, 0.1, 900, wk, bk, first_step=317)
    assert abs(w - w2) < 1e-12 and abs(b - b2) < 1e-12


def test_trace_has_one_row_per_update(spark, scratch):
    df, _ = _noisy_points(spark, 700)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 2, 100))
    w, b, _ = training_linear.fit_sync(spark, moments, 0.1, 1000, block=128, trace_path=f"{scratch}/t")
    trace = spark.read.parquet(f"{scratch}/t").orderBy("step").collect()
    assert [r["step"] for r in trace] == list(range(1, 1001))
    assert trace[-1]["weight"] == pytest.approx(w, abs=1e-12)
    assert [r["shard"] for r in trace[:4]] == [0, 1, 0, 1]
    assert [r["local_step"] for r in trace[:4]] == [1, 1, 2, 2]


def test_data_parallel_matches_numpy_and_one_shard_is_sequential(spark):
    df, (ids, x, y) = _noisy_points(spark, 1234)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 2, 100))
    rounds = training_linear.fit_data_parallel(spark, moments, 0.1, 20, 4)
    layout = _numpy_layout(ids, x, y)
    w = b = 0.0
    for r in range(4):
        outs, weights = [], []
        for s in sorted(layout):
            X, Y = layout[s]
            ws, bs = w, b
            for i in range(20):
                k = (r * 20 + i) % len(X)
                ws, bs = _row_step(ws, bs, X[k], Y[k])
            outs.append((ws, bs))
            weights.append(X.size)
        c = np.array(weights) / sum(weights)
        w = sum(o[0] * ci for o, ci in zip(outs, c))
        b = sum(o[1] * ci for o, ci in zip(outs, c))
        assert rounds[r][2] == pytest.approx(w, abs=1e-10) and rounds[r][3] == pytest.approx(b, abs=1e-10)
    one = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 1, 100))
    dp = training_linear.fit_data_parallel(spark, one, 0.1, 25, 4)
    ws, bs, _ = training_linear.fit_sync(spark, one, 0.1, 100)
    assert dp[-1][2] == pytest.approx(ws, abs=1e-10) and dp[-1][3] == pytest.approx(bs, abs=1e-10)


def test_async_matches_stale_read_loop(spark):
    df, (ids, x, y) = _noisy_points(spark, 1500)
    moments = batching.batch_moments(batching.sequential_batches(df, ["point_id"], 2, 100))
    steps, w, b = training_linear.fit_async(spark, moments, 0.1, 600, block=64)
    layout = _numpy_layout(ids, x, y)
    ww = bb = 0.0
    for j in range(300):
        read = (ww, bb)
        for s in sorted(layout):
            X, Y = layout[s]
            k = j % len(X)
            nw, nb = _row_step(read[0], read[1], X[k], Y[k])
            ww, bb = ww + (nw - read[0]), bb + (nb - read[1])
    assert steps == 600
    assert w == pytest.approx(ww, abs=1e-10) and b == pytest.approx(bb, abs=1e-10)


def test_evaluate_models_keeps_nonfinite(spark):
    rows = spark.createDataFrame([(0.5, 1.0), (0.25, 2.0)], "x double, y double")
    models = spark.createDataFrame(
        [(1, 1, 1.0, 0.0), (1, 2, float("nan"), 0.0), (2, 1, float("inf"), 1.0)],
        "run_id long, step long, weight double, bias double")
    got = {(r["run_id"], r["step"]): r["mse"] for r in linear.evaluate_models(rows, models).collect()}
    assert got[(1, 1)] == pytest.approx(((0.5 - 1.0) ** 2 + (0.25 - 2.0) ** 2) / 2)
    assert np.isnan(got[(1, 2)]) and np.isinf(got[(2, 1)])


def test_save_and_load_linear(spark, scratch):
    from shardfit.operators.checkpoints import load_linear_model, save_linear_model

    path = f"{scratch}/linear"
    save_linear_model(spark, path, 3, 100, 0.5, 1.0)
    save_linear_model(spark, path, 3, 200, 0.6, 1.1)
    assert load_linear_model(spark, path, 3) == (200, 0.6, 1.1)
    assert load_linear_model(spark, path, 4) is None
